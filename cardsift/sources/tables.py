"""The issuer's input tables, each stored as a Parquet file or folder under a common data folder."""

from pyspark.sql import DataFrame, SparkSession

from cardsift import schemas

TABLE_SCHEMAS = {
    "card_txns": schemas.TRANSACTION,
    "txn_lines": schemas.FILE_LINE,
    "txn_corrections": schemas.CORRECTION,
    "auth_events": schemas.PAYMENT_EVENT,
    "score_log": schemas.LOGGED_SCORE,
    "card_risk": schemas.CARD_PROFILE,
    "card_risk_lines": schemas.FILE_LINE,
    "card_risk_puts": schemas.CELL_PUT,
    "label_events": schemas.LABEL_EVENT,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
