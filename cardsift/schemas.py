"""Explicit schemas for all library inputs. Readers never use schema inference."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def schema_of(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the given nullable columns."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTION = schema_of(
    transaction_id=StringType(),
    transaction_ts=TimestampNTZType(),
    card_id=StringType(),
    customer_age=IntegerType(),
    customer_state=StringType(),
    merchant_id=StringType(),
    merchant_category=StringType(),
    channel=StringType(),
    amount=DoubleType(),
    card_present=IntegerType(),
    distance_from_home_km=DoubleType(),
    txn_count_24h=IntegerType(),
    minutes_since_last_txn=DoubleType(),
    is_international=IntegerType(),
    amount_vs_card_avg=DoubleType(),
    is_fraud=IntegerType(),
)

# Columns derived from a card's transaction history. The live feed does not include them.
HISTORY_COLUMNS = ("txn_count_24h", "minutes_since_last_txn", "amount_vs_card_avg")

PAYMENT_EVENT = schema_of(
    StructType([field for field in TRANSACTION if field.name not in HISTORY_COLUMNS]),
    received_ts=TimestampNTZType(),
)

CORRECTION = schema_of(
    schema_of(correction_id=LongType(), corrected_ts=TimestampNTZType()), TRANSACTION
)

LOGGED_SCORE = schema_of(
    transaction_id=StringType(),
    model=StringType(),
    transaction_ts=TimestampNTZType(),
    p=DoubleType(),
    amount=DoubleType(),
    is_fraud=IntegerType(),
)

LABEL_EVENT = schema_of(
    label_id=LongType(),
    transaction_id=StringType(),
    labelled_ts=TimestampNTZType(),
    is_fraud=IntegerType(),
)

CARD_PROFILE = schema_of(
    card_id=StringType(),
    txns=LongType(),
    fraud_txns=LongType(),
    avg_amount=DoubleType(),
    max_txn_24h=IntegerType(),
    risk_flag=StringType(),
)

CELL_PUT = schema_of(
    put_id=LongType(),
    put_ts=TimestampNTZType(),
    card_id=StringType(),
    cell=StringType(),
    cell_value=StringType(),
)

FILE_LINE = schema_of(file_name=StringType(), line_no=LongType(), line=StringType())
