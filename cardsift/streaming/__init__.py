"""Structured Streaming jobs.

The feed has at-least-once delivery and events can arrive days late, but no payment may be lost or
double-counted. These jobs use no watermark because it would drop late payments. They deduplicate
using Spark's keyed state, stored on disk by RocksDB, and write only the rows that a micro-batch
changes. Replaying a batch after a restart is idempotent.

Functions that take ``(spark, data_dir)`` process all available input and return the result.
Calling one again with the same ``out`` resumes it. Use ``StreamJob.start`` to run a job continuously.
"""
