"""Train the three class-weighted fraud models."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from math import isfinite, log

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import ElementwiseProduct
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions import signals
from cardsift.models.binning import BinnedRows, binned
from cardsift.models.boosting import fit_boosted_trees
from cardsift.models.features import (
    CATEGORICAL_FEATURES,
    MAX_CATEGORY_SLOTS,
    NUMERIC_FEATURES,
    FeatureEncoding,
)
from cardsift.models.fitted import FraudModel, RegressionModel, TreeModel
from cardsift.models.forest import fit_forest
from cardsift.operators.ordering import with_row_number
from cardsift.operators.skew import repartition_with_salt
from cardsift.session import cached, run_concurrently
from cardsift.sources.scratch import shared_folder

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"
BOOSTED = "Gradient Boosted Trees"
MODEL_NAMES = (LOGISTIC, FOREST, BOOSTED)

# Estimator and hyperparameters for each model.
L2_STRENGTH = 0.001
SEED = 7
_ESTIMATORS = {
    LOGISTIC: partial(LogisticRegression, maxIter=40, regParam=L2_STRENGTH),
    FOREST: partial(RandomForestClassifier, numTrees=60, maxDepth=8, seed=SEED),
    BOOSTED: partial(GBTClassifier, maxIter=40, maxDepth=4, stepSize=0.1, seed=SEED),
}

# MLlib caches over half a kilobyte of objects per row for each tree model, and slows sharply once they spill.
# Above this row count, train on binned rows instead, with the same hyperparameters and thresholds.
MAX_MLLIB_TREE_ROWS = 250_000
_BINNED_ESTIMATORS = {
    FOREST: partial(fit_forest, trees=60, depth=8, seed=SEED),
    BOOSTED: partial(fit_boosted_trees, rounds=40, depth=4, step=0.1),
}

# Tree models scan the examples hundreds of times, so rebalance the partitions first:
# one per core, subject to these bounds on rows per partition.
MIN_PARTITION_ROWS = 20_000
MAX_PARTITION_ROWS = 1_000_000

# Features that trees tend to split on early, with low-cardinality features first.
_SORT_FEATURES = (
    *CATEGORICAL_FEATURES,
    "is_international",
    "is_night",
    "txn_count_24h",
    "amount_vs_card_avg",
)

# Declaring both classes in the label metadata saves each estimator a scan, and works even if one class is absent.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TrainingLimits:
    """Training size limits. Exceeding ``max_category_slots`` raises an error rather than dropping categories.

    ``max_tree_rows`` is disabled by default. If set, models that share the trees' training data use a sample of at
    most that many rows, with up to half reserved for frauds. Scoring always covers every row.
    """

    max_category_slots: int = MAX_CATEGORY_SLOTS
    max_tree_rows: int | None = None


@contextmanager
def trainer(
    training: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> Iterator[Callable[[str], FraudModel]]:
    """Encode the training rows once, and yield a function that fits a named model on all of them.

    The function is thread-safe, so models can be trained concurrently.
    """
    if limits.max_tree_rows:
        training = _downsample_classes(training, limits.max_tree_rows)
    encoding = _fit_encoding(training, limits)
    sc = training.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        # Boosting truncates its lineage every few trees, but only if a checkpoint directory is set.
        sc.setCheckpointDir(shared_folder(training.sparkSession))
    rows = _partition_tree_rows(training, encoding)
    if encoding.rows > MAX_MLLIB_TREE_ROWS:
        with cached(rows), binned(rows, encoding, SEED) as blocks:
            yield partial(_fit_binned, rows, blocks)
    else:
        with cached(_build_weighted_examples(rows, encoding)) as examples:
            examples.count()
            yield partial(_fit, examples, encoding)


def train_models(
    training: DataFrame,
    names: Sequence[str] = MODEL_NAMES,
    limits: TrainingLimits = TrainingLimits(),
) -> list[FraudModel]:
    """Fit the named models concurrently on all the given rows."""
    with trainer(training, limits) as fit:
        return run_concurrently(
            training.sparkSession, [partial(fit, name) for name in names]
        )


def train_model(
    training: DataFrame, name: str = LOGISTIC, limits: TrainingLimits = TrainingLimits()
) -> FraudModel:
    """Fit one model on all the given rows."""
    if name != LOGISTIC:
        return train_models(training, [name], limits)[0]
    # Logistic regression iterations are too cheap to justify a shuffle, and the estimator caches its own input.
    encoding = _fit_encoding(training, limits)
    return _fit(_build_weighted_examples(training, encoding), encoding, LOGISTIC)


def _downsample_classes(training: DataFrame, max_rows: int) -> DataFrame:
    """Randomly downsample each class. Class weights are computed afterwards, so the classes stay balanced."""
    num_rows, num_frauds = training.agg(
        F.count("*"), F.count_if(signals.is_fraud())
    ).first()
    if num_rows <= max_rows:
        return training
    target_frauds = min(
        num_frauds, max(max_rows // 2, max_rows - (num_rows - num_frauds))
    )
    fractions = {
        1: target_frauds / max(num_frauds, 1),
        0: (max_rows - target_frauds) / max(num_rows - num_frauds, 1),
    }
    sampled = training.sampleBy("is_fraud", fractions, seed=7).withColumn(
        "_ticket", F.xxhash64(*training.columns)
    )
    return (
        with_row_number(sampled, ["_ticket"], "_place")
        .filter(F.col("_place") <= max_rows)
        .select(*training.columns)
    )


def _fit_encoding(training: DataFrame, limits: TrainingLimits) -> FeatureEncoding:
    encoding = FeatureEncoding.fit(training, limits.max_category_slots)
    if not encoding.rows:
        raise ValueError("there are no labelled transactions in the training period")
    return encoding


def _fit(examples: DataFrame, encoding: FeatureEncoding, name: str) -> FraudModel:
    model = _ESTIMATORS[name](weightCol="weight").fit(examples)
    if name != LOGISTIC:
        return TreeModel(name, encoding, model)
    # If only one class is present, MLlib returns an intercept of +inf regardless of which class it is.
    smoothed_log_odds = log(
        (encoding.frauds + 0.5) / (encoding.rows - encoding.frauds + 0.5)
    )
    intercept = model.intercept if isfinite(model.intercept) else smoothed_log_odds
    return RegressionModel(
        name, encoding, intercept, model.coefficients.toArray().tolist()
    )


def _fit_binned(rows: DataFrame, blocks: BinnedRows, name: str) -> FraudModel:
    if name == LOGISTIC:
        return _fit(
            _build_weighted_examples(rows, blocks.encoding), blocks.encoding, name
        )
    return _BINNED_ESTIMATORS[name](name, blocks)


def _build_weighted_examples(
    training: DataFrame, encoding: FeatureEncoding
) -> DataFrame:
    """Return ``(label, weight, features)`` with equal total weight for both classes."""
    return _zero_constant_features(encoding.encode(training), encoding).select(
        F.col("is_fraud").cast("double").alias("label", metadata=_TWO_CLASSES),
        encoding.row_weight().alias("weight"),
        "features",
    )


def _partition_tree_rows(training: DataFrame, encoding: FeatureEncoding) -> DataFrame:
    """Repartition the features and labels evenly and sort within partitions.

    Seeded training depends on partitioning and row order, so rows are partitioned by content hash rather than
    by source file. Sorting also speeds up the forest, because adjacent rows take the same branches.
    """
    num_cores = training.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_cores, encoding.rows // MIN_PARTITION_ROWS),
        encoding.rows // MAX_PARTITION_ROWS + 1,
    )
    input_cols = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "is_fraud")
    df = training.select(*(signals.dimension(training, name) for name in input_cols))
    partitioned = repartition_with_salt(
        df.withColumn("_content", F.xxhash64(*input_cols)), "_content", num_partitions
    )
    return partitioned.sortWithinPartitions(
        *dict.fromkeys((*_SORT_FEATURES, "_content", *input_cols))
    ).drop("_content")


def _zero_constant_features(encoded: DataFrame, encoding: FeatureEncoding) -> DataFrame:
    """Zero out constant features, as rounding error could give them a tiny variance and thus a huge coefficient."""
    if not encoding.constants:
        return encoded
    mask = [float(name not in encoding.constants) for name in encoding.slots]
    masked = ElementwiseProduct(
        scalingVec=mask, inputCol="features", outputCol="masked"
    ).transform(encoded)
    return masked.withColumn("features", F.col("masked")).withMetadata(
        "features", encoded.schema["features"].metadata
    )
