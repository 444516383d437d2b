"""Structured Streaming jobs that keep bronze, silver, facts and history current.

Sources are file streams of raw extracts (new Parquet files in a folder), so
progress is a checkpoint of processed files: a stopped job resumes where it
left off.  Sinks are either Spark's exactly-once file sink or ``foreachBatch``
merges that are idempotent per batch (re-running a batch after a failure
gives the same table), which makes at-least-once batch replay safe.  No
watermark is set anywhere: late rows are never dropped, they compete with
what is stored.
"""
