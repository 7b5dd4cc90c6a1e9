"""Catalog relations for SQL users: an external table over the raw files and a typed, month-partitioned ORC table."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardsift.functions import signals
from cardsift.functions.exact import to_money, total
from cardsift.functions.parsing import parse_field_sql
from cardsift.operators.statistics import column_statistics
from cardsift.schemas import TRANSACTION, schema_of
from cardsift.sources import delimited, filesystem
from cardsift.sources.scratch import output_folder
from cardsift.sources.sinks import rebalance_for_write, publish
from cardsift.sources.tables import table_path
from cardsift.sources.zones import LakeZones

# Outside a raw zone, only the CSV reader can skip headers. These options make it read each data line as one field.
_WHOLE_LINE_OPTIONS = dict(
    header="true",
    multiLine="true",
    sep="\uffff",
    quote="\ufffe",
    recursiveFileLookup="true",
)


class Warehouse:
    """A database in the session catalog, created if it does not exist.

    ``transaction_lines`` is an external table over the raw files, where malformed values can be inspected as received.
    The ``transactions_raw`` view parses its data lines into the 16 typed columns and is the source for ``transactions``.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        quoted_db = "`" + database.replace("`", "``") + "`"
        self.external_table = f"{quoted_db}.transaction_lines"
        self.raw_view = f"{quoted_db}.transactions_raw"
        self.monthly_table = f"{quoted_db}.transactions"
        location_clause = "LOCATION :location" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted_db} COMMENT 'Card transactions' {location_clause}",
            args=(
                {"location": filesystem.qualify_path(spark, location)}
                if location
                else None
            ),
        )
        self._monthly_folder = (
            f"{spark.catalog.getDatabase(quoted_db).locationUri}/transactions"
        )

    def declare_external(self, raw_dir: str) -> None:
        """Register an external table and typed view over a raw zone or a directory of source files.

        No data is copied, and dropping the table keeps the files. In a plain directory each file is read
        by a single task, so very large files should be landed first.
        """
        is_raw_zone = delimited.is_raw_zone(self.spark, raw_dir)
        if self.spark.catalog.tableExists(self.external_table):
            if self.spark.catalog.getTable(self.external_table).tableType != "EXTERNAL":
                raise FileExistsError(
                    f"{self.external_table} exists and is not an external table"
                )
            self.spark.sql(f"DROP TABLE {self.external_table}")
        self.spark.catalog.createTable(
            self.external_table,
            path=filesystem.qualify_path(self.spark, raw_dir),
            source="text" if is_raw_zone else "csv",
            schema=schema_of(value=StringType()),
            **(delimited.TEXT_READ_OPTIONS if is_raw_zone else _WHOLE_LINE_OPTIONS),
        )
        columns = (
            f"{parse_field_sql(f'get(fields, {i})', f.dataType)} AS {f.name}"
            for i, f in enumerate(TRANSACTION)
        )
        self.spark.sql(
            f"""CREATE OR REPLACE VIEW {self.raw_view} AS
                WITH lines AS (
                  SELECT trim(TRAILING chr(13) FROM value) AS line FROM {self.external_table}
                  WHERE {delimited.is_continuation_sql() if is_raw_zone else "true"}
                )
                SELECT {", ".join(columns)}
                FROM (SELECT split(line, ',') AS fields FROM lines WHERE trim(line) <> '')"""
        )

    def load(self, few_files: bool = False) -> None:
        """Load the raw files into the ORC table, overwriting only the month partitions present in the input.

        Each task writes one file per month in its input. ``few_files`` shuffles first, which reduces the file count
        when the input is poorly clustered by time.
        """
        self._create_monthly_table()
        self.spark.catalog.refreshTable(self.external_table)
        raw_df = self._raw_by_month()
        (
            rebalance_for_write(raw_df, "txn_month") if few_files else raw_df
        ).write.insertInto(self.monthly_table, overwrite=True)

    def description(self) -> dict:
        """Return the ORC table's partitions, and the columns, location and options of each relation."""
        self._create_monthly_table()
        relations = {
            "external": self.external_table,
            "raw": self.raw_view,
            "loaded": self.monthly_table,
        }
        metadata = {
            name: self.spark.sql(f"DESCRIBE EXTENDED {table}").collect()
            for name, table in relations.items()
        }
        partitions = [
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {self.monthly_table}").collect()
        ]
        return {"partitions": partitions} | {
            name: {
                row.col_name: row.data_type
                for row in rows
                if row.data_type and not row.col_name.startswith("#")
            }
            for name, rows in metadata.items()
        }

    def statistics(self) -> DataFrame:
        """Return monthly ``column_statistics`` for the ``raw`` and ``loaded`` relations, each scanned separately."""
        raw_stats_df, loaded_stats_df = (
            column_statistics(df, "txn_month").select(
                F.lit(name).alias("relation_name"), "*"
            )
            for name, df in (
                ("raw", self._raw_by_month()),
                ("loaded", self.spark.table(self.monthly_table)),
            )
        )
        return raw_stats_df.unionByName(loaded_stats_df)

    def monthly_totals(self) -> DataFrame:
        """Return the transaction, fraud and distinct card counts and the total amount per ORC table partition."""
        return (
            self.spark.table(self.monthly_table)
            .groupBy("txn_month")
            .agg(
                F.count("*").alias("txns"),
                F.count_if(signals.is_fraud()).alias("fraud_txns"),
                F.count_distinct("card_id").alias("cards"),
                total(to_money(F.col("amount"))).cast("double").alias("total_amount"),
            )
        )

    def _raw_by_month(self) -> DataFrame:
        return self.spark.table(self.raw_view).withColumn(
            "txn_month", signals.txn_month()
        )

    def _create_monthly_table(self) -> None:
        """Create the table if absent and recover on-disk partitions, as an in-memory catalog lasts only one session."""
        if self.spark.catalog.tableExists(self.monthly_table):
            return
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.monthly_table} ({TRANSACTION.toDDL()}, txn_month INT)
                USING ORC OPTIONS (partitionOverwriteMode 'dynamic')
                PARTITIONED BY (txn_month) LOCATION :folder""",
            args={"folder": self._monthly_folder},
        )
        if filesystem.exists(self.spark, self._monthly_folder):
            self.spark.catalog.recoverPartitions(self.monthly_table)


def load_warehouse(
    spark: SparkSession,
    raw_dir: str,
    database: str,
    location: str | None = None,
    metadata_dir: str | None = None,
    few_files: bool = False,
) -> Warehouse:
    """Register and load the raw files, optionally writing catalog metadata to ``metadata_dir/tables.json``."""
    warehouse = Warehouse(spark, database, location)
    warehouse.declare_external(raw_dir)
    warehouse.load(few_files)
    if metadata_dir:
        filesystem.write_json(
            spark, f"{metadata_dir}/tables.json", warehouse.description()
        )
    return warehouse


def _land_and_load(spark: SparkSession, data_dir: str, base_dir: str) -> Warehouse:
    """Land and load the source files. The database name hashes ``base_dir`` to isolate runs by output directory."""
    zones = LakeZones(spark, base_dir)
    zones.land(table_path(data_dir, "txn_lines"))
    database = f"cardsift_{sha256(base_dir.encode()).hexdigest()[:12]}"
    return load_warehouse(
        spark, zones.raw, database, f"{base_dir}/warehouse", f"{base_dir}/catalogue"
    )


def warehouse_load_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Land the source files and load them into the warehouse; return the monthly totals."""
    return _land_and_load(spark, data_dir, output_folder(spark, out)).monthly_totals()


def warehouse_catalog_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the warehouse and publish monthly column statistics alongside its catalog metadata."""
    base_dir = output_folder(spark, out)
    return publish(
        _land_and_load(spark, data_dir, base_dir).statistics(),
        f"{base_dir}/catalogue/statistics",
    )
