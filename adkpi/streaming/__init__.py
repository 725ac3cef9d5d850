"""Structured Streaming jobs: incremental loads, validation and live answers.

Every stream reads Parquet files with a fixed schema, keeps its progress in
a checkpoint under the shared workspace, and writes through
``foreachBatch`` sinks that are idempotent per batch id: a batch replayed
after a failure overwrites exactly what it wrote before, so a restart
neither skips nor repeats a delivery, question or request.
"""
