"""Exact column statistics for the SQL data catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField


def column_statistics(df: DataFrame, by: str) -> DataFrame:
    """Profile all other columns per ``by`` group: position, type, row/null/distinct counts and numeric min/max.

    All columns are profiled in one scan. Values are partially aggregated before the shuffle to avoid skew.
    """
    fields = [field for field in df.schema if field.name != by]

    def to_value_struct(field: StructField) -> Column:
        value = F.col(field.name)
        is_numeric = isinstance(field.dataType, NumericType)
        number, text = (value, F.lit(None)) if is_numeric else (F.lit(None), value)
        return F.struct(
            number.cast("double").alias("number"), text.cast("string").alias("text")
        )

    is_null = F.col("number").isNull() & F.col("text").isNull()
    column_index = F.col("place")
    return (
        df.select(
            by,
            F.posexplode(F.array(*map(to_value_struct, fields))).alias("place", "cell"),
        )
        .groupBy(by, "place", "cell.number", "cell.text")
        .agg(F.count("*").alias("cells"))
        .groupBy(
            by,
            F.lit([field.name for field in fields])[column_index].alias("column_name"),
            (column_index + 1).alias("column_no"),
            F.lit(
                [field.dataType.simpleString().removesuffix("_ntz") for field in fields]
            )[column_index].alias("data_type"),
        )
        .agg(
            F.sum("cells").alias("txns"),
            F.sum(F.when(is_null, F.col("cells")).otherwise(0)).alias("null_values"),
            F.count_if(~is_null).alias("distinct_values"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )
