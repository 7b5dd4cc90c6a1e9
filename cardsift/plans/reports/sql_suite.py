"""Standard analyst queries, stored as Spark SQL files in the ``questions`` directory."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.session import run_concurrently
from cardsift.sources.delimited import read_transactions, infer_source_format
from cardsift.sources.scratch import materialize, output_folder, scratch_scope
from cardsift.sources.sinks import publish
from cardsift.sources.tables import read_table

TABLE_NAME = "transactions"
STANDARD_QUERIES = {
    "Q1": "overall",
    "Q2": "by_category",
    "Q3": "by_channel",
    "Q4": "by_hour",
    "Q5": "by_amount",
    "Q6": "by_month",
    "Q7": "by_signals",
    "Q8": "top_merchants",
}
_MEASURE_TYPES = {
    "txns": "long",
    "fraud_txns": "long",
    "fraud_pct": "double",
    "fraud_amount": "double",
    "avg_amount": "double",
}


def load_standard_queries(names: Iterable[str] = STANDARD_QUERIES) -> dict[str, str]:
    """Load the SQL for the given standard queries, keyed by query name."""
    query_dir = files(__package__) / "questions"
    return {
        name: (query_dir / f"{STANDARD_QUERIES[name]}.sql").read_text(encoding="utf-8")
        for name in names
    }


def load_custom_queries(query_dir: str) -> dict[str, str]:
    """Load one custom query per ``.sql`` file in a local directory, keyed by file stem."""
    statements = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(query_dir).glob("*.sql"))
    }
    if not statements:
        raise FileNotFoundError(f"no .sql files in {query_dir}")
    return statements


def run_suite(
    transactions: DataFrame, out: str, statements: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Register the ``transactions`` temp view and publish each query's result as CSV under the query name."""
    spark = transactions.sparkSession
    transactions.createOrReplaceTempView(TABLE_NAME)
    write_tasks = {
        name: partial(publish, spark.sql(sql), f"{out}/{name}")
        for name, sql in statements.items()
    }
    return dict(zip(write_tasks, run_concurrently(spark, write_tasks.values())))


def run_suite_on_source(
    spark: SparkSession,
    source: str,
    out: str,
    statements: Mapping[str, str],
    source_format: str | None = None,
) -> dict[str, DataFrame]:
    """Call ``run_suite`` on a CSV source or table. CSV input is materialized to avoid reparsing it per query."""
    source_format = source_format or infer_source_format(source)
    transactions = read_transactions(spark, source, source_format)
    with scratch_scope():
        return run_suite(
            materialize(transactions) if source_format == "csv" else transactions,
            out,
            statements,
        )


def run_standard_queries(
    spark: SparkSession, source: str, out: str, source_format: str | None = None
) -> DataFrame:
    """Run the eight standard queries on a source, publish the results and return their union."""
    return union_results(
        run_suite_on_source(spark, source, out, load_standard_queries(), source_format)
    )


def union_results(results: dict[str, DataFrame]) -> DataFrame:
    """Union the query results, casting their grouping keys to strings in ``key1`` and ``key2``."""

    def align_schema(name: str, df: DataFrame) -> DataFrame:
        df = df.withColumnRenamed("total_txns", "txns")
        keys = [
            F.col(column) for column in df.columns if column not in _MEASURE_TYPES
        ] + [F.lit(None)] * 2
        return df.select(
            F.lit(name).alias("query_name"),
            keys[0].cast("string").alias("key1"),
            keys[1].cast("string").alias("key2"),
            *(
                (F.col(measure) if measure in df.columns else F.lit(None))
                .cast(data_type)
                .alias(measure)
                for measure, data_type in _MEASURE_TYPES.items()
            ),
        )

    return reduce(
        DataFrame.unionByName, (align_schema(name, df) for name, df in results.items())
    )


def sql_suite_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run all eight standard queries, publish one CSV per query and return the union of the results."""
    transactions = read_table(spark, data_dir, "card_txns")
    return union_results(
        run_suite(transactions, output_folder(spark, out), load_standard_queries())
    )
