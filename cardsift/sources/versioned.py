"""Versioned, partitioned Parquet tables with atomic commits.

Overwriting a table that a job is also reading loses rows if the job fails midway. Instead, each
write puts its partitions in a new folder and then commits a small JSON manifest that maps each
partition to its folder. Readers see the previous version until that manifest exists.

    <table>/data/write=<id>/<column>=<value>/part-*.parquet
    <table>/commits/<version>.json
"""

from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from cardsift.schemas import schema_of
from cardsift.session import cached, local_frame
from cardsift.sources import filesystem

# Version retention: a reader may lag this many versions behind an active writer before its files are deleted.
KEPT_VERSIONS = 20
# A single task merges and sorts each bucket of a keyed store, so the store adds buckets above this size.
MAX_BUCKET_ROWS = 4_000_000


def partition_folder(column: str, value: object) -> str:
    """Return Spark's folder name for a numeric, date or null partition value."""
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def distinct_values(frame: DataFrame, column: Column | str) -> list:
    """Collect the distinct values of a low-cardinality partition column, such as day, month or bucket."""
    return [row[0] for row in frame.select(column).distinct().collect()]


class VersionedTable:
    """A table snapshot that starts at the latest commit and advances only with this instance's writes.

    ``notes`` is metadata committed atomically with the rows. A writer uses it to record which input
    it has processed, so that it can tell after a restart what is still pending.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.version = self._latest_version()
        commit = (
            filesystem.read_json(spark, self._commit(self.version))
            if self.version
            else {}
        )
        self.notes: dict = commit.get("notes", {})
        self._writes: dict[str, str] = commit.get("partitions", {})
        self._own_writes: list[filesystem.ManagedFolder] = []
        self._recently_used: deque[set[str]] = deque(maxlen=KEPT_VERSIONS)

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.version > 0

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table, or only the partitions with the given values."""
        partition_paths = [
            f"{self.path}/data/{self._writes[name]}/{name}"
            for name in sorted(self._folder_names(partitions) & self._writes.keys())
        ]
        if not partition_paths:
            return local_frame(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*partition_paths).select(*self.schema.names)

    def replace(
        self, rows: DataFrame, partitions: Iterable | None = None, **notes
    ) -> None:
        """Commit ``rows`` as the new content of the given partitions, or of the whole table.

        There is no shuffle: each task writes one file per table partition in its data.
        """
        write_folder = filesystem.ManagedFolder(
            self.spark, f"{self.path}/data", "write=w"
        )
        (
            rows.select(
                *(F.col(field.name).cast(field.dataType) for field in self.schema)
            )
            .sortWithinPartitions(self.partition_by, *self.sort_by)
            .write.parquet(
                write_folder.path, mode="append", partitionBy=self.partition_by
            )
        )
        written = {
            name
            for name in filesystem.list_folder(self.spark, write_folder.path)
            if "=" in name
        }
        replaced = self._folder_names(partitions)
        if partitions is not None and not written <= replaced:
            raise ValueError(
                f"rows lie outside the replaced partitions: {written - replaced}"
            )

        unchanged = {
            name: folder
            for name, folder in self._writes.items()
            if name not in replaced
        }
        commit = {
            "partitions": unchanged | dict.fromkeys(written, write_folder.name),
            "notes": self.notes | notes,
        }
        filesystem.commit_json(self.spark, self._commit(self.version + 1), commit)
        self.version += 1
        self._writes, self.notes = commit["partitions"], commit["notes"]
        self._own_writes.append(write_folder)
        self._release_outdated_writes()

    def _commit(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._commit(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _folder_names(self, partitions: Iterable | None) -> set[str]:
        if partitions is None:
            return set(self._writes)
        return {partition_folder(self.partition_by, value) for value in partitions}

    def _release_outdated_writes(self) -> None:
        """Delete folders written by this instance that no retained version references."""
        self._recently_used.append(set(self._writes.values()))
        in_use = set().union(*self._recently_used)
        for folder in [
            folder for folder in self._own_writes if folder.name not in in_use
        ]:
            folder.remove()
            self._own_writes.remove(folder)


class KeyedStore:
    """A versioned table whose first column is its primary key.

    Rows are hash-partitioned into buckets and sorted by key within each file. A point lookup reads
    one bucket and skips data using Parquet statistics; an upsert rewrites only the buckets with
    changed keys. A store starts with ``buckets`` buckets (default: one per core) and adds more as it grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        buckets: int | None = None,
    ):
        self.key = schema.names[0]
        self.table = VersionedTable(
            spark, path, schema_of(schema, bucket=IntegerType()), "bucket", [self.key]
        )
        self._first_buckets = buckets or spark.sparkContext.defaultParallelism

    @property
    def buckets(self) -> int:
        """The current number of hash buckets."""
        return self.table.notes.get("buckets", self._first_buckets)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.table.read().drop("bucket")

    def get(self, key: str) -> DataFrame:
        """Look up the row for a key, if any, without listing or reading the other buckets."""
        lookup_key = local_frame(self.table.spark, [[key]], f"{self.key} string")
        bucket = lookup_key.select(self._bucket(self.buckets)).first()[0]
        return self.table.read([bucket]).filter(F.col(self.key) == key).drop("bucket")

    def overwrite(self, rows: DataFrame, buckets: int | None = None) -> None:
        """Overwrite the store with ``rows``. If ``buckets`` is omitted, derive it from the row count."""
        buckets = buckets or self._buckets_for(rows.count())
        self._replace(self._by_bucket(rows, buckets), buckets)

    def upsert(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        **notes,
    ) -> None:
        """Commit ``merge(existing, changes)`` for the affected buckets. ``changes`` must have one row per key."""
        with cached(changes):
            change_counts = dict(
                changes.groupBy(self._bucket(self.buckets)).count().collect()
            )
            affected_row_count = self.table.read(change_counts).count() + sum(
                change_counts.values()
            )
            buckets = self._buckets_for(
                affected_row_count * self.buckets / max(len(change_counts), 1)
            )
            affected_buckets = list(change_counts) if buckets == self.buckets else None
            existing = self.table.read(affected_buckets).drop("bucket")
            merged = merge(
                self._by_bucket(existing, buckets), self._by_bucket(changes, buckets)
            )
            self._replace(merged, buckets, affected_buckets, **notes)

    def _buckets_for(self, rows: float) -> int:
        """Return the current bucket count if the rows fit, otherwise a count that leaves buckets half full."""
        return (
            self.buckets
            if rows <= self.buckets * MAX_BUCKET_ROWS
            else ceil(2 * rows / MAX_BUCKET_ROWS)
        )

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.hash(self.key), F.lit(buckets))

    def _by_bucket(self, rows: DataFrame, buckets: int) -> DataFrame:
        """Repartition to one bucket per task. Spark uses the same hash, so merging by key needs no extra shuffle."""
        return rows.repartition(buckets, self.key)

    def _replace(
        self,
        rows: DataFrame,
        buckets: int,
        affected_buckets: list[int] | None = None,
        **notes,
    ) -> None:
        self.table.replace(
            rows.withColumn("bucket", self._bucket(buckets)),
            affected_buckets,
            buckets=buckets,
            **notes,
        )
