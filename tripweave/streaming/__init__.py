"""Structured Streaming versions of the feed ingest and trip jobs.

Every query takes a folder that delivered files land in (Parquet files of
raw feed or ping rows, picked up in arrival order), a folder for its
outputs and a checkpoint folder, and returns the started query. Progress
and state live in the checkpoint, so a stopped query restarts where it
left off.
"""
