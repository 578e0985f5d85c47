"""Streaming jobs that incrementally update tables from the collectors' logs.

Each ``keep_*`` function takes a streaming DataFrame, processes the data that has arrived since its last call, and
returns. Results are unaffected by duplicates, arrival order or restarts: micro-batches are idempotent.
Tables that a batch has to read are partitioned by time, and it reads only the day or year partitions that
it can affect, so its cost doesn't grow with the stream's history.
"""
