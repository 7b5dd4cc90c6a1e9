"""Bin training rows into compact blocks (about one byte per feature) that tree training scans hundreds of times."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame

from cardsift.models.features import NUMERIC_FEATURES, FeatureEncoding
from cardsift.models.trees import to_bins

MAX_BINS = 32
QUANTILE_ROWS = 10_000

BLOCK_ROWS = 65_536
MAX_TASK_ROWS = 2_000_000
# Blocks are already byte arrays. A serialized storage level would make Spark decompress and copy them on every pass.
BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


@dataclass(frozen=True)
class BinnedRows:
    """Binned training data. ``blocks`` holds ``(block_id, bins)`` pairs, with one row per feature and labels last."""

    blocks: RDD
    encoding: FeatureEncoding
    thresholds: list[list[float]]

    @property
    def sizes(self) -> list[int]:
        return bin_counts(self.encoding, self.thresholds)


def bin_counts(encoding: FeatureEncoding, thresholds: list[list[float]]) -> list[int]:
    """Return the number of bins for each feature."""
    return [
        len(values) + 1 for values in (*thresholds, *encoding.vocabularies.values())
    ]


@contextmanager
def binned(
    training: DataFrame, encoding: FeatureEncoding, seed: int
) -> Iterator[BinnedRows]:
    """Bin all rows and cache them as blocks, with a partition count that is a multiple of the core count.

    The input is assumed to be evenly partitioned.
    """
    thresholds = find_split_points(training, encoding, seed)
    sizes = bin_counts(encoding, thresholds)
    num_cores = training.sparkSession.sparkContext.defaultParallelism
    num_tasks = num_cores * ceil(encoding.rows / (num_cores * MAX_TASK_ROWS))
    blocks_per_partition = ceil(
        max(encoding.rows / BLOCK_ROWS, num_tasks) / training.rdd.getNumPartitions()
    )

    def bin_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [
            to_bins([column.to_numpy() for column in batch.columns], thresholds, sizes)
            for batch in batches
        ]
        blocks = (
            np.array_split(np.hstack(parts), blocks_per_partition, axis=1)
            if parts
            else []
        )
        for block_id, bins in enumerate(
            blocks, TaskContext.get().partitionId() * blocks_per_partition
        ):
            yield pa.RecordBatch.from_pydict(
                {
                    "number": [block_id],
                    "kind": [bins.dtype.str],
                    "bins": [bins.tobytes()],
                }
            )

    rows = encoding.index(training).select(*encoding.indexed_columns, "is_fraud")
    blocks = (
        rows.mapInArrow(bin_partition, "number long, kind string, bins binary")
        .rdd.map(
            lambda row: (
                row.number,
                np.frombuffer(row.bins, row.kind).reshape(len(sizes) + 1, -1),
            )
        )
        .partitionBy(num_tasks, int)
        .persist(BLOCK_STORAGE_LEVEL)
    )
    try:
        blocks.count()
        yield BinnedRows(blocks, encoding, thresholds)
    finally:
        blocks.unpersist()


def find_split_points(
    training: DataFrame, encoding: FeatureEncoding, seed: int
) -> list[list[float]]:
    """Compute class-weighted quantile thresholds for each numeric feature.

    The thresholds match those MLlib's trees use for the same seed, and are likewise estimated from about
    ``QUANTILE_ROWS`` sampled rows. Trees still use all rows to choose among them.
    """
    if non_finite := [
        name for name, mean in encoding.means.items() if not np.isfinite(mean)
    ]:
        raise ValueError(
            f"{non_finite} have infinite or NaN values in the training period"
        )
    fraction = min(QUANTILE_ROWS / encoding.rows, 1.0)
    sample = encoding.index(_sample_like_mllib(training, fraction, seed)).select(
        encoding.row_weight(), *encoding.indexed_columns
    )
    weights, *features = np.array(sample.collect()).T
    total = fraction * (
        encoding.rows
        - encoding.frauds
        + encoding.frauds * (encoding.fraud_weight or 1.0)
    )
    return [
        (
            []
            if name in encoding.constants
            else _compute_thresholds(values, weights, total)
        )
        for name, values in zip(NUMERIC_FEATURES, features)
    ]


def _sample_like_mllib(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib for a seed. ``DataFrame.sample`` would pick others and change the thresholds."""
    if fraction == 1:
        return rows
    spark = rows.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = rows._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
    )


def _compute_thresholds(
    values: np.ndarray, weights: np.ndarray, total: float
) -> list[float]:
    """Select thresholds from the midpoints of adjacent values. Any remaining ``total`` weight is assigned to zero."""
    values, weights = values[values != 0], weights[values != 0]
    if weights.sum() < total * (1 - 1e-10):
        values = np.append(values, 0.0)
        weights = np.append(weights, total - weights.sum())
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = ((distinct[:-1] + distinct[1:]) / 2).tolist()
    if len(midpoints) < MAX_BINS:
        return midpoints
    cum_weights = np.bincount(inverse, weights).cumsum()
    thresholds = []
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        target = (len(thresholds) + 1) * total / MAX_BINS
        if abs(cum_weight - target) < abs(next_cum_weight - target):
            thresholds.append(midpoint)
    return thresholds
