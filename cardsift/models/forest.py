"""Random forest training on binned rows, with one Spark aggregation per level across all trees."""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil, e, factorial, sqrt

import numpy as np
from pyspark import cloudpickle

from cardsift.models.binning import BinnedRows
from cardsift.models.fitted import BinnedTreeModel
from cardsift.models.trees import (
    Splits,
    SplitMaskFn,
    find_best_split,
    histograms,
    mean_target,
    find_rows_in_nodes,
    shares,
    get_feature_slot,
    smaller_child,
    make_split_mask_fn,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SAMPLING_TABLE_SIZE = 1 << 16


def fit_forest(
    name: str, rows: BinnedRows, trees: int, depth: int, seed: int
) -> BinnedTreeModel:
    """Fit each tree on a bootstrap sample of all rows, considering sqrt(n) of the n feature slots per split."""
    sizes, encoding = rows.sizes, rows.encoding
    choose_splits = partial(
        _choose_splits, sizes, len(encoding.slots), encoding.fraud_weight or 1.0, seed
    )
    splits = [[] for _ in range(trees)]
    means, gains = np.zeros((2, trees, 2 << depth))
    growing = counted = {tree: [1] for tree in range(trees)}
    histogram_rdd = rows.blocks.context.emptyRDD()
    for level in range(depth):
        if not growing:
            break
        histogram_rdd = (
            rows.blocks.mapPartitions(
                partial(
                    _compute_histograms,
                    sizes,
                    seed,
                    level,
                    [*map(tuple, splits)],
                    counted,
                )
            )
            .union(
                histogram_rdd.flatMap(
                    partial(_propagate_parent_histograms, level, counted)
                )
            )
            .reduceByKey(np.add, min(trees, rows.blocks.getNumPartitions()), int)
        )
        node_results = histogram_rdd.flatMap(
            partial(choose_splits, level, growing)
        ).collect()
        growing, counted = {}, {}
        for tree, node, mean, best_split, smaller_node in node_results:
            means[tree, node] = mean
            if best_split:
                (
                    feature,
                    split_bin,
                    means[tree, 2 * node : 2 * node + 2],
                    gains[tree, node],
                ) = best_split
                splits[tree].append((node, feature, split_bin))
                growing.setdefault(tree, []).extend([2 * node, 2 * node + 1])
                counted.setdefault(tree, []).append(smaller_node)

    ensemble = [
        (_prune_tree(tree_splits, values), values.clip(0, 1).tolist())
        for tree_splits, values in zip(splits, means)
    ]
    slot_gains = np.zeros((trees, len(encoding.slots)))
    for tree, (retained_splits, _) in enumerate(ensemble):
        for node, feature, split_bin in retained_splits:
            slot_gains[tree, get_feature_slot(feature, split_bin, sizes)] += gains[
                tree, node
            ]
    importances = shares(sum(map(shares, slot_gains))).tolist()
    return BinnedTreeModel(
        name, encoding, rows.thresholds, ensemble, importances, is_boosted=False
    )


def _compute_histograms(
    sizes: list[int],
    seed: int,
    level: int,
    splits: list[Splits],
    counted: dict[int, list[int]],
    blocks: Iterable[tuple[int, np.ndarray]],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's bootstrap sample counts by node, label and bin, for one partition and level.

    Only rows in the ``counted`` nodes are aggregated; their counts are subtracted from the sibling nodes.
    Rows are sampled with a Poisson bootstrap seeded by block ID, so every pass reproduces the same sample
    without storing it.
    """
    blocks, first_node = [
        (block_id, bins, make_split_mask_fn(bins)) for block_id, bins in blocks
    ], 1 << level
    poisson_cdf = np.cumsum([1 / (e * factorial(k)) for k in range(12)])
    sampling_table = np.searchsorted(
        poisson_cdf, (np.arange(_SAMPLING_TABLE_SIZE) + 0.5) / _SAMPLING_TABLE_SIZE
    ).astype(np.uint8)
    num_zeros = int(np.sum(sampling_table == 0))

    def sample_block(
        tree: int, block_id: int, bins: np.ndarray, split_mask_fn: SplitMaskFn
    ) -> tuple:
        table_indices = np.random.default_rng([seed, tree, block_id]).integers(
            _SAMPLING_TABLE_SIZE, size=bins.shape[1], dtype=np.uint16
        )
        row_indices, node_indices = find_rows_in_nodes(
            counted[tree],
            splits[tree],
            bins,
            split_mask_fn,
            among=table_indices >= num_zeros,
        )
        bins = bins.take(row_indices, axis=1)
        return (
            bins,
            2 * node_indices + bins[-1],
            sampling_table.take(table_indices.take(row_indices)).astype(float),
        )

    for tree, nodes in counted.items():
        node_histograms = histograms(
            (sample_block(tree, *block) for block in blocks),
            sizes,
            2 * len(nodes),
            measures=1,
        )
        counts = np.zeros((first_node, 2, sum(sizes)))
        node_offsets = np.array(nodes) - first_node
        counts[node_offsets] = node_histograms.reshape(len(nodes), 2, -1)
        if level:
            counts[node_offsets ^ 1] = -counts[node_offsets]
        yield tree, counts


def _propagate_parent_histograms(
    level: int, counted: dict[int, list[int]], tally: tuple[int, np.ndarray]
) -> Iterator[tuple]:
    """Copy each parent's histogram to its child that is not in ``counted``, for histogram subtraction."""
    tree, parent_counts = tally
    if tree in counted:
        counts = np.zeros((1 << level, *parent_counts.shape[1:]))
        node_offsets = np.array(counted[tree]) - (1 << level)
        counts[node_offsets ^ 1] = parent_counts[node_offsets // 2]
        yield tree, counts


def _choose_splits(
    sizes: list[int],
    slots: int,
    fraud_weight: float,
    seed: int,
    level: int,
    growing: dict[int, list[int]],
    tally: tuple[int, np.ndarray],
) -> Iterator[tuple]:
    """Yield each active node of a tree with its weighted fraud rate and, if any, its best split and smaller child."""
    tree, counts = tally
    rng = np.random.default_rng(np.random.SeedSequence(seed, spawn_key=(tree, level)))
    for node in growing[tree]:
        genuine_counts, fraud_counts = counts[node - (1 << level)]
        histogram = np.array(
            [genuine_counts + fraud_weight * fraud_counts, fraud_weight * fraud_counts]
        )
        candidate_slots = set(
            rng.choice(slots, ceil(sqrt(slots)), replace=False).tolist()
        )
        best_split = find_best_split(histogram, sizes, candidate_slots)
        yield tree, node, mean_target(
            histogram
        ), best_split, best_split and smaller_child(
            node, *best_split[:2], genuine_counts + fraud_counts, sizes
        )


def _prune_tree(splits: Splits, means: np.ndarray) -> Splits:
    """Merge sibling leaves that predict the same class, bottom-up, as MLlib's random forest does."""
    retained_nodes = set()
    for node, _, _ in reversed(splits):
        left, right = 2 * node, 2 * node + 1
        if (
            left in retained_nodes
            or right in retained_nodes
            or (means[left] > 0.5) != (means[right] > 0.5)
        ):
            retained_nodes.add(node)
    return [split for split in splits if split[0] in retained_nodes]
