"""Fit and apply the feature encoding shared by all models."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions import signals
from cardsift.operators.tallies import roll_up_by_dimension
from cardsift.session import run_concurrently

# Features in vector slot order. IDs and card profiles are never used as features.
NUMERIC_FEATURES = (
    "log_amount",
    "card_present",
    "distance_from_home_km",
    "txn_count_24h",
    "minutes_since_last_txn",
    "is_international",
    "amount_vs_card_avg",
    "is_night",
    "rapid_repeat",
    "high_velocity",
    "customer_age",
)
CATEGORICAL_FEATURES = ("merchant_category", "channel")
# A model has one weight per category value and must fit in one process, so by default fitting fails above this limit.
MAX_CATEGORY_SLOTS = 200_000

Vocabularies = dict[str, dict[str, int]]


def _numeric_feature_columns(transactions: DataFrame) -> dict[str, Column]:
    return {
        name: signals.dimension(transactions, name).cast("double")
        for name in NUMERIC_FEATURES
    }


def training_rows(
    transactions: DataFrame, test_from: int | datetime = signals.FIRST_TEST_MONTH
) -> DataFrame:
    """Return rows with a valid label before ``test_from``, which is a month number or a timestamp."""
    month = signals.dimension(transactions, "txn_month")
    return transactions.filter(
        signals.is_labelled() & ~signals.in_test_period(test_from, month)
    )


def held_out_rows(
    transactions: DataFrame, test_from: int | datetime = signals.FIRST_TEST_MONTH
) -> DataFrame:
    """Return rows with a valid label in the test period."""
    month = signals.dimension(transactions, "txn_month")
    return transactions.filter(
        signals.is_labelled() & signals.in_test_period(test_from, month)
    )


@dataclass(frozen=True)
class FeatureEncoding:
    """Training statistics used to build a transaction's feature vector and sample weight.

    ``vocabularies`` maps each categorical column to its values and their training frequencies,
    most frequent first. ``constants`` lists the numeric features with zero variance in training.
    """

    rows: int
    frauds: int
    means: dict[str, float]
    constants: list[str]
    vocabularies: Vocabularies

    @classmethod
    def fit(
        cls, training: DataFrame, max_category_slots: int = MAX_CATEGORY_SLOTS
    ) -> "FeatureEncoding":
        """Fit the encoding on the training rows."""
        features = _numeric_feature_columns(training)
        stat_exprs = (
            F.struct(
                F.min(value).alias("low"),
                F.avg(value).alias("mean"),
                F.max(value).alias("high"),
            ).alias(name)
            for name, value in features.items()
        )
        count_exprs = (
            F.count("*").alias("rows"),
            F.count_if(signals.is_fraud()).alias("frauds"),
        )
        fit_vocabularies = partial(learn_vocabularies, training, max_category_slots)
        stats, vocabularies = run_concurrently(
            training.sparkSession,
            [training.agg(*count_exprs, *stat_exprs).first, fit_vocabularies],
        )
        constants = [name for name in features if stats[name].low == stats[name].high]
        means = {
            name: (stats[name].low or 0.0) if name in constants else stats[name].mean
            for name in features
        }
        return cls(stats.rows, stats.frauds, means, constants, vocabularies)

    @property
    def fraud_weight(self) -> float | None:
        """The class weight that balances fraud against genuine rows, or None if there are no frauds."""
        return (self.rows - self.frauds) / self.frauds if self.frauds else None

    @property
    def slots(self) -> dict[str, int | None]:
        """Slot names in vector order, mapped to the category's training frequency (None for numeric features)."""
        return dict.fromkeys(NUMERIC_FEATURES) | {
            f"{column}={value}": count
            for column, values in self.vocabularies.items()
            for value, count in values.items()
        }

    def row_weight(self) -> Column:
        """Return the sample weight: ``fraud_weight`` for fraud rows and 1 otherwise."""
        return F.when(signals.is_fraud(), self.fraud_weight or 1.0).otherwise(1.0)

    def encode(self, transactions: DataFrame) -> DataFrame:
        """Add the ``features`` vector column.

        Numeric nulls are imputed with the training mean. Null or unseen categories are encoded as all zeros.
        """
        numeric_cols = {
            f"_{name}": value
            for name, value in self._filled_numbers(transactions).items()
        }
        df = transactions.withColumns(numeric_cols)
        input_cols = list(numeric_cols)
        for column, vocabulary in self.vocabularies.items():
            if vocabulary:
                df = _one_hot_encode(df, column, list(vocabulary), f"_{column}")
                input_cols.append(f"_{column}")
        assembled = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(df)
        return assembled.select(*transactions.columns, "features")

    @property
    def indexed_columns(self) -> list[str]:
        """The columns that ``index`` adds: the numeric features, then the categorical ones."""
        return [f"_{name}" for name in (*NUMERIC_FEATURES, *self.vocabularies)]

    def index(self, transactions: DataFrame) -> DataFrame:
        """Add the same features as ``encode``, as one column each instead of a vector.

        Categories map to their vocabulary index; null or unseen categories map to ``len(vocabulary)``.
        """
        numeric_cols = {
            f"_{name}": value
            for name, value in self._filled_numbers(transactions).items()
        }
        df = transactions.withColumns(numeric_cols)
        for column, vocabulary in self.vocabularies.items():
            if vocabulary:
                df = _index_categories(df, column, list(vocabulary), f"_{column}")
            else:
                df = df.withColumn(f"_{column}", F.lit(0.0))
        return df.select(*transactions.columns, *self.indexed_columns)

    def dot(self, transactions: DataFrame, slot_weights: Sequence[float]) -> Column:
        """Return the dot product of ``slot_weights`` and the feature vector that ``encode`` would produce."""
        weights = dict(zip(self.slots, slot_weights, strict=True))
        terms = [
            weights[name] * value
            for name, value in self._filled_numbers(transactions).items()
        ]
        for column, vocabulary in self.vocabularies.items():
            weights_json = json.dumps(
                {value: weights[f"{column}={value}"] for value in vocabulary}
            )
            terms.append(
                F.zeroifnull(
                    F.from_json(F.lit(weights_json), "map<string, double>")[
                        F.col(column)
                    ]
                )
            )
        return sum(terms)

    def _filled_numbers(self, transactions: DataFrame) -> dict[str, Column]:
        return {
            name: F.coalesce(value, F.lit(self.means[name]))
            for name, value in _numeric_feature_columns(transactions).items()
        }


def category_counts(training: DataFrame) -> DataFrame:
    """Count each non-null value of each categorical column, returning ``(dimension, segment, rows)``."""
    columns = {name: F.col(name) for name in CATEGORICAL_FEATURES}
    return roll_up_by_dimension(
        training.withColumn("rows", F.lit(1)), columns, measures=["rows"]
    ).dropna(subset="segment")


def learn_vocabularies(
    training: DataFrame, max_slots: int = MAX_CATEGORY_SLOTS
) -> Vocabularies:
    """Collect the non-null value counts of each categorical column, by descending frequency, then by value."""
    value_counts = category_counts(training).limit(max_slots + 1).collect()
    if len(value_counts) > max_slots:
        raise ValueError(
            f"{CATEGORICAL_FEATURES} have over {max_slots} distinct values"
        )
    value_counts.sort(key=lambda row: (-row.rows, row.segment))
    return {
        name: {row.segment: row.rows for row in value_counts if row.dimension == name}
        for name in CATEGORICAL_FEATURES
    }


def _index_categories(
    df: DataFrame, input_col: str, categories: list[str], output_col: str
) -> DataFrame:
    # MLlib rejects empty labels, so prefix every value before indexing.
    token_col = f"{output_col}_token"
    indexer = StringIndexerModel.from_labels(
        [f"={value}" for value in categories], token_col, output_col, "keep"
    )
    return indexer.transform(df.withColumn(token_col, F.concat(F.lit("="), input_col)))


def _one_hot_encode(
    df: DataFrame, input_col: str, categories: list[str], output_col: str
) -> DataFrame:
    """One-hot encode a column. Null and unseen values get the last index, which the encoder drops."""
    index_col = f"{output_col}_index"
    indexed = _index_categories(df, input_col, categories, index_col)
    return (
        OneHotEncoder(inputCol=index_col, outputCol=output_col)
        .fit(indexed)
        .transform(indexed)
    )
