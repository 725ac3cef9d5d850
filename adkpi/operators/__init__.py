"""DataFrame-to-DataFrame operators over the stored spend table."""
