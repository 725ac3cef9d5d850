"""Readers of the stored tables and of landed CSV deliveries."""
