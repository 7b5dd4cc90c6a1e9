"""Scratch space on storage that is shared by all executors and survives executor loss."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardsift.sources.filesystem import ManagedFolder

log = logging.getLogger(__name__)

_scratch_scope: ContextVar[list[ManagedFolder]] = ContextVar("scratch_scope")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardsift-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, out: str | None) -> str:
    """Return the job's output path: ``out`` if given, otherwise a unique path under the shared folder."""
    if not out:
        out = f"{shared_folder(spark)}/cardsift-run-{uuid4().hex}"
        log.info("no output folder was given; writing to %s", out)
    return out.rstrip("/")


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back.

    This truncates the lineage, freezes nondeterministic values, survives executor loss and gives
    the optimizer accurate size statistics. The files are deleted when the enclosing
    ``scratch_scope`` exits, or on application exit if there is no scope.
    """
    spark = frame.sparkSession
    folder = ManagedFolder(spark, shared_folder(spark), "cardsift-step-")
    folder.remove_on_exit()
    _scratch_scope.get([]).append(folder)
    frame.write.mode("append").parquet(folder.path)
    return spark.read.schema(frame.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized within the block on exit, so that long runs do not accumulate scratch files."""
    folders: list[ManagedFolder] = []
    token = _scratch_scope.set(folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in folders:
            folder.remove()
