"""Batch jobs that connect operators to sources and sinks.

Each job takes ``(spark, data_dir)``, reads its input tables from that directory and returns its result.
Jobs that write output also take ``out``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
