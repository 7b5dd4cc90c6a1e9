"""Jobs that land source files in the raw zone, standalone or as the first step of a full analysis."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.plans.reports.analysis import AnalysisResult, analyze
from cardsift.session import run_concurrently
from cardsift.sources.scratch import output_folder
from cardsift.sources.sinks import publish, write_csv
from cardsift.sources.tables import table_path
from cardsift.sources.zones import LakeZones


def land(
    spark: SparkSession, source_path: str, base_dir: str, overwrite: bool = False
) -> DataFrame:
    """Land source files under ``base_dir`` and verify them.

    The source is a CSV file, a directory of CSV files, or a Parquet table of their lines. Three reports
    are written alongside the zones: ``listing`` contains the files in each zone with their sizes,
    ``preview`` contains a few landed rows read back as strings, and ``inventory`` contains the byte, row
    and column counts of each source file as measured in the raw zone. The inventory is also returned.
    """
    zones = LakeZones(spark, base_dir)
    zones.land(source_path, overwrite)
    inventory_df, _, _ = run_concurrently(
        spark,
        [
            lambda: publish(zones.inventory(), f"{base_dir}/inventory"),
            lambda: write_csv(zones.listing(), f"{base_dir}/listing"),
            lambda: write_csv(zones.preview(), f"{base_dir}/preview"),
        ],
    )
    return inventory_df


def analyze_landed(spark: SparkSession, base_dir: str) -> AnalysisResult:
    """Analyze the raw zone and write the outputs to the processed and results zones."""
    zones = LakeZones(spark, base_dir)
    if not zones.has_deliveries():
        raise FileNotFoundError(f"nothing has been landed in {zones.raw}")
    return analyze(zones.read_transactions(), base_dir)


def land_raw_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Idempotently land the transaction files; return the byte, row and column counts of each."""
    return land(spark, table_path(data_dir, "txn_lines"), output_folder(spark, out))


def land_and_analyze(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the pipeline from source files to published results; return control totals for each output."""
    base_dir = output_folder(spark, out)
    land_raw_files(spark, data_dir, base_dir)
    analysis = analyze_landed(spark, base_dir)
    processed_df = analysis.processed.select(
        F.lit(1).alias("txns"), F.col("is_fraud").alias("fraud_txns")
    )
    outputs = analysis.summaries | {"processed": processed_df}
    return reduce(
        DataFrame.unionByName,
        (_control_totals(name, df) for name, df in outputs.items()),
    )


def _control_totals(output_name: str, df: DataFrame) -> DataFrame:
    sums = (
        (F.sum(measure) if measure in df.columns else F.lit(None).cast("long")).alias(
            measure
        )
        for measure in ("txns", "fraud_txns")
    )
    return df.agg(
        F.lit(output_name).alias("output_name"), F.count("*").alias("row_count"), *sums
    )
