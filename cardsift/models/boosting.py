"""Gradient-boosted trees on binned rows: one Spark aggregation per level of each tree."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from math import ceil, log

import numpy as np
from pyspark import RDD, cloudpickle

from cardsift.models.binning import BLOCK_STORAGE_LEVEL, BinnedRows
from cardsift.models.fitted import BinnedTreeModel
from cardsift.models.trees import (
    Splits,
    Tree,
    find_best_split,
    histograms,
    leaf_sums,
    mean_target,
    find_rows_in_nodes,
    shares,
    get_feature_slot,
    smaller_child,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of trees between refreshes of the cached margins. Trees added since the last refresh are applied on every pass.
TREES_PER_REFRESH = 4
_HISTOGRAMS_PER_MERGE = 64

# A block's bins and the current ensemble's margin for each of its rows.
Block = tuple[np.ndarray, np.ndarray | float]


def fit_boosted_trees(
    name: str, rows: BinnedRows, rounds: int, depth: int, step: float
) -> BinnedTreeModel:
    """Fit the first tree to the labels and each later tree to the negative gradient of the class-weighted log loss."""
    sizes, encoding = rows.sizes, rows.encoding
    blocks = rows.blocks.map(lambda block: (block[1], 0.0))
    cached_rdds = []
    ensemble = []
    recent = []
    gains = np.zeros(len(encoding.slots))
    try:
        for _ in range(rounds):
            if len(recent) == TREES_PER_REFRESH:
                blocks, recent = (
                    blocks.map(partial(_update_margins, recent)).persist(
                        BLOCK_STORAGE_LEVEL
                    ),
                    [],
                )
                cached_rdds.append(blocks)
            histogram_fn = partial(
                _compute_histograms, sizes, tuple(recent), not ensemble
            )
            splits, means, split_gains = _grow_tree(
                blocks, histogram_fn, sizes, encoding.fraud_weight or 1.0, depth
            )
            recent.append((splits, (means * (step if ensemble else 1.0)).tolist()))
            ensemble.append(recent[-1])
            for (_, feature, cut), gain in zip(splits, split_gains):
                gains[get_feature_slot(feature, cut, sizes)] += gain
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return BinnedTreeModel(
        name,
        encoding,
        rows.thresholds,
        ensemble,
        shares(gains).tolist(),
        is_boosted=True,
    )


def _grow_tree(
    blocks: RDD,
    histogram_fn: partial,
    sizes: list[int],
    fraud_weight: float,
    depth: int,
) -> tuple[Splits, np.ndarray, list[float]]:
    """Grow one regression tree and return its splits, node means and split gains."""
    splits = []
    means = np.zeros(2 << depth)
    gains = []
    sums = {}
    nodes = [1]
    reduce_depth = max(ceil(log(blocks.getNumPartitions(), _HISTOGRAMS_PER_MERGE)), 1)
    while nodes and nodes[0] < 1 << depth:
        node_histograms = blocks.mapPartitions(
            partial(histogram_fn, tuple(splits), nodes)
        ).treeReduce(np.add, reduce_depth)
        sums = _add_sibling_histograms(dict(zip(nodes, node_histograms)), sums)
        nodes = []
        for node, (genuine, frauds) in sorted(sums.items()):
            histogram = genuine + fraud_weight * frauds
            means[node] = mean_target(histogram)
            if best_split := find_best_split(histogram, sizes):
                feature, cut, means[2 * node : 2 * node + 2], gain = best_split
                splits.append((node, feature, cut))
                gains.append(gain)
                nodes.append(
                    smaller_child(node, feature, cut, genuine[0] + frauds[0], sizes)
                )
    return splits, means, gains


def _add_sibling_histograms(
    children: dict[int, np.ndarray], parents: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Derive each sibling's histogram by subtraction from the parent, zeroing rounding error in empty bins."""
    siblings = {
        node ^ 1: parents[node // 2] - sums
        for node, sums in children.items()
        if node > 1
    }
    return children | {
        node: sums * (sums[:, :1] > 0) for node, sums in siblings.items()
    }


def _update_margins(recent: Sequence[Tree], block: Block) -> Block:
    bins, margins = block
    return bins, leaf_sums(recent, bins, margins)


def _compute_histograms(
    sizes: list[int],
    recent: Sequence[Tree],
    is_first: bool,
    splits: Splits,
    nodes: list[int],
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Compute one partition's histograms of row counts and target sums, by node and label."""

    def prepare_block(block: Block) -> tuple:
        (bins, margins), node_indices = block, 0
        if splits:
            positions, node_indices = find_rows_in_nodes(nodes, splits, bins)
            bins, margins = (
                bins.take(positions, axis=1),
                np.broadcast_to(margins, bins.shape[1])[positions],
            )
        signs = 2.0 * bins[-1] - 1
        targets = (
            signs
            if is_first
            else 4 * signs / (1 + np.exp(2 * signs * leaf_sums(recent, bins, margins)))
        )
        return bins, 2 * node_indices + bins[-1], None, targets

    sums = histograms(map(prepare_block, blocks), sizes, 2 * len(nodes), measures=2)
    yield np.moveaxis(sums, 0, 1).reshape(len(nodes), 2, 2, -1)
