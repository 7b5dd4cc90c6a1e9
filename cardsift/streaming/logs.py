"""Append-only tables that keep each micro-batch's write volume proportional to its changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from cardsift.operators.skew import skew_join
from cardsift.schemas import schema_of
from cardsift.session import local_frame
from cardsift.sources import filesystem
from cardsift.sources.sinks import rebalance_for_write, write_table
from cardsift.sources.versioned import partition_folder

# Maximum number of keys pushed down to the Parquet reader as a filter. Each key costs one small page read per file.
MAX_PUSHED_KEYS = 500
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "200"}


class BatchLog:
    """An append-only Parquet table in which each micro-batch writes its own ``batch_id`` partitions.

    Writes are idempotent: a replayed batch overwrites its previous rows. Files are sorted by ``key``,
    if set, so that readers can use Parquet statistics to skip the pages of other keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        key: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema_of(schema, batch_id=LongType())
        self.partition_by = partition_by
        self.key = key

    @property
    def partitions(self) -> list[str]:
        """The existing partition values, as they appear in the directory names."""
        prefix = f"{self.partition_by}="
        names = filesystem.list_folder(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of one micro-batch."""
        df = df.withColumn("batch_id", F.lit(batch_id))
        df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        partition_cols = (
            [self.partition_by, "batch_id"] if self.partition_by else ["batch_id"]
        )
        if self.partition_by:
            df = rebalance_for_write(df, self.partition_by)
        if self.key:
            df = df.sortWithinPartitions(*partition_cols, self.key)
        write_table(
            df,
            self.path,
            *partition_cols,
            keep_others=True,
            **(SMALL_PAGE_OPTIONS if self.key else {}),
        )

    def read(self, partitions: list | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        paths = [self.path]
        if partitions is not None:
            paths = [
                f"{self.path}/{partition_folder(self.partition_by, value)}"
                for value in partitions
            ]
        existing_paths = [path for path in paths if filesystem.exists(self.spark, path)]
        if not existing_paths:
            return local_frame(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(*self.schema.names)

    def earlier(
        self, batch: DataFrame, batch_id: int, partitions: list | None = None
    ) -> DataFrame:
        """Return rows from earlier batches whose key appears in ``batch``. Null keys never match."""
        history = self.read(partitions).filter(F.col("batch_id") < batch_id)
        keys = batch.select(self.key).dropna().distinct()
        key_values = [key for (key,) in keys.take(MAX_PUSHED_KEYS + 1)]
        if len(key_values) <= MAX_PUSHED_KEYS:
            # The second predicate enables Parquet page skipping; isin() is much faster on the rows that are read.
            return history.filter(
                F.col(self.key).isin(key_values)
                & F.expr(_build_in_predicate(self.key, key_values))
            )
        return skew_join(history, keys, self.key, "left_semi")


class ChangeLog(BatchLog):
    """A merge-on-read table: updates append a new row version, and reads return the latest version of each row.

    The ``identity`` columns form the primary key and must include the partition column. The first is the lookup key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        primary_key: Sequence[str],
        partition_by: str | None = None,
    ):
        super().__init__(
            spark,
            path,
            schema_of(schema, withdrawn=BooleanType()),
            partition_by,
            primary_key[0],
        )
        self.identity = primary_key
        self.columns = schema.names

    def latest(self, versions: DataFrame | None = None) -> DataFrame:
        """Return the latest version of each row in ``versions`` (default: the whole log), excluding deleted rows."""
        versions = self.read() if versions is None else versions
        latest_version = F.max_by(
            F.struct(*versions.drop(*self.identity).columns), "batch_id"
        ).alias("newest")
        latest_rows = (
            versions.groupBy(*self.identity)
            .agg(latest_version)
            .select(*self.identity, "newest.*")
        )
        return latest_rows.filter(~F.col("withdrawn")).select(*self.columns)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert rows, replacing any with the same primary key."""
        self.append(df.withColumn("withdrawn", F.lit(False)), batch_id)

    def replace(self, old: DataFrame, new: DataFrame, batch_id: int) -> None:
        """Replace ``old`` with ``new``, logging only inserts, updates and tombstones for deleted rows."""
        values = F.struct(*(name for name in self.columns if name not in self.identity))
        combined = old.select(*self.identity, values.alias("old"))
        combined = combined.unionByName(
            new.select(*self.identity, values.alias("new")), allowMissingColumns=True
        )
        changes = combined.groupBy(*self.identity).agg(
            F.max("old").alias("old"), F.max("new").alias("new")
        )
        changes = changes.filter(~F.col("old").eqNullSafe(F.col("new")))
        self.append(
            changes.select(
                *self.identity, "new.*", F.col("new").isNull().alias("withdrawn")
            ),
            batch_id,
        )


def _build_in_predicate(column: str, values: Sequence[str]) -> str:
    """Build SQL for ``IN`` as a balanced OR tree. With a list, Parquet only skips pages outside its min/max range."""
    if len(values) <= 1:
        return (
            f"{column} = string(X'{values[0].encode().hex()}')" if values else "false"
        )
    middle = len(values) // 2
    return f"({_build_in_predicate(column, values[:middle])} OR {_build_in_predicate(column, values[middle:])})"
