"""Structured Streaming loads from landing folders.

Each `start_...` function returns the running query. By default the query processes all available files and stops;
with an `interval` it keeps running. Checkpoints are stored in the warehouse, so a restart resumes where it stopped.

Corrections can arrive months late and must not be dropped, so no watermark could safely evict entries from Spark's
state store. State is kept in warehouse tables instead, and each micro-batch is merged into them idempotently so
that replays are safe.
"""
