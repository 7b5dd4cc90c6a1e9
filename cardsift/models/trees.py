"""Helpers shared by random forests and boosting: tree traversal, histogram aggregation and split finding."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from math import prod

import numpy as np
from pyspark import cloudpickle

from cardsift.models.features import NUMERIC_FEATURES

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUM_NUMERIC_FEATURES = len(NUMERIC_FEATURES)
_MAX_JOINT_CELLS = 20_000
_MAX_CACHED_SPLIT_MASKS = 256

# (node, feature, bin) for each internal node, parents first. The root is 1, and node n has children 2n and 2n + 1.
Splits = Sequence[tuple[int, int, int]]
# A tree's splits and its prediction values, indexed by node.
Tree = tuple[Splits, Sequence[float]]
# Maps a feature and split bin to a packed bitmask of the rows in a block that go to the right child.
SplitMaskFn = Callable[[int, int], np.ndarray]


def to_bins(
    columns: Sequence[np.ndarray],
    thresholds: Sequence[Sequence[float]],
    sizes: Sequence[int],
) -> np.ndarray:
    """Return bin indices with shape (columns, rows). The leading numeric columns are binned by their thresholds."""
    binned_columns = [
        *map(np.searchsorted, thresholds, columns),
        *columns[_NUM_NUMERIC_FEATURES:],
    ]
    return np.array(binned_columns).astype(np.min_scalar_type(max(sizes)))


def concat_into_blocks(parts: Iterable[np.ndarray], rows: int) -> Iterator[np.ndarray]:
    """Concatenate consecutive parts until a block reaches ``rows`` rows, to amortise each split's per-block overhead."""
    buffer, buffered_rows = [], 0
    for bins in parts:
        buffer.append(bins)
        buffered_rows += bins.shape[1]
        if buffered_rows >= rows:
            yield np.hstack(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield np.hstack(buffer)


def make_split_mask_fn(bins: np.ndarray) -> SplitMaskFn:
    """Build a block's split mask function, cached because trees share most splits.

    Numeric values go right if above the split bin; categorical values go right if equal to it.
    """

    @lru_cache(_MAX_CACHED_SPLIT_MASKS)
    def get_right_mask(feature: int, split_bin: int) -> np.ndarray:
        return np.packbits(
            bins[feature] > split_bin
            if feature < _NUM_NUMERIC_FEATURES
            else bins[feature] == split_bin
        )

    return get_right_mask


def assign_leaves(
    splits: Splits,
    bins: np.ndarray,
    node_values: Sequence | None = None,
    split_mask_fn: SplitMaskFn | None = None,
) -> np.ndarray:
    """Return each row's leaf node, or that node's entry in ``node_values`` if given.

    Node membership is stored as a bitmask. All rows traverse the tree together, recording one path bit per level.
    """
    get_right_mask = split_mask_fn or make_split_mask_fn(bins)
    num_rows = bins.shape[1]
    paths = np.zeros(num_rows, np.min_scalar_type(splits[-1][0] if splits else 0))
    node_masks, leaf_by_path = {1: 0xFF}, [1]
    for _, level_splits in groupby(splits, lambda split: split[0].bit_length()):
        level_right_mask = 0
        for node, feature, split_bin in level_splits:
            parent_mask = node_masks.pop(node)
            right_mask = parent_mask & get_right_mask(feature, split_bin)
            node_masks[2 * node], node_masks[2 * node + 1] = (
                parent_mask ^ right_mask,
                right_mask,
            )
            level_right_mask |= right_mask
        paths += paths + np.unpackbits(level_right_mask, count=num_rows)
        leaf_by_path = [
            child if child in node_masks else leaf
            for leaf in leaf_by_path
            for child in (2 * leaf, 2 * leaf + 1)
        ]
    return np.take(
        leaf_by_path if node_values is None else np.take(node_values, leaf_by_path),
        paths,
    )


def find_rows_in_nodes(
    nodes: Sequence[int],
    splits: Splits,
    bins: np.ndarray,
    split_mask_fn: SplitMaskFn | None = None,
    among: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows whose leaf is in ``nodes`` and, for each row, its leaf's index in ``nodes``.

    ``among`` is a boolean mask of eligible rows; by default all rows are eligible.
    """
    node_lookup = np.zeros(2 * max(nodes) + 2, np.min_scalar_type(2 * len(nodes)))
    node_lookup[list(nodes)] = range(1, len(nodes) + 1)
    assignments = assign_leaves(splits, bins, node_lookup, split_mask_fn)
    row_indices = np.flatnonzero(
        assignments > 0 if among is None else among & (assignments > 0)
    )
    return row_indices, assignments.take(row_indices) - 1


def smaller_child(
    node: int, feature: int, split_bin: int, counts: np.ndarray, sizes: Sequence[int]
) -> int:
    """Return the child with fewer rows, given the parent's per-bin row ``counts``.

    Only this child needs aggregating: its sibling's histogram is obtained by subtraction from the parent's.
    """
    feature_counts = counts[sum(sizes[:feature]) :][: sizes[feature]]
    right_count = (
        feature_counts[split_bin + 1 :].sum()
        if feature < _NUM_NUMERIC_FEATURES
        else feature_counts[split_bin]
    )
    return 2 * node + int(2 * right_count < feature_counts.sum())


def leaf_sums(
    trees: Iterable[Tree], bins: np.ndarray, start: np.ndarray | float = 0.0
) -> np.ndarray:
    """Return ``start`` plus the sum of each row's leaf values across all trees."""
    split_mask_fn = make_split_mask_fn(bins)
    return sum(
        (
            assign_leaves(splits, bins, values, split_mask_fn)
            for splits, values in trees
        ),
        start,
    )


def histograms(
    parts: Iterable[tuple], sizes: Sequence[int], keys: int, measures: int
) -> np.ndarray:
    """Compute sums indexed by measure, key and bin, with the bins of all features concatenated.

    Each part is ``(bins, row_keys, *values)`` for one block; a measure of None counts rows. Adjacent features
    are aggregated into joint histograms and marginalised at the end, which takes fewer passes over the rows.
    """
    groups: list[dict[int, int]] = []
    for feature, size in enumerate(sizes):
        if not groups or keys * size * prod(groups[-1].values()) > _MAX_JOINT_CELLS:
            groups.append({})
        groups[-1][feature] = size
    joint_histograms = [np.zeros((measures, keys, *group.values())) for group in groups]

    for bins, row_keys, *values in parts:
        for group, sums in zip(groups, joint_histograms):
            cell_indices = row_keys.astype(np.min_scalar_type(sums[0].size))
            for feature, size in group.items():
                cell_indices = cell_indices * size + bins[feature]
            cell_indices = cell_indices.astype(np.intp)
            for total, measure in zip(sums.reshape(measures, -1), values):
                total += np.bincount(cell_indices, measure, len(total))

    marginals = [
        np.moveaxis(sums, axis, 2).sum(tuple(range(3, sums.ndim)))
        for sums in joint_histograms
        for axis in range(2, sums.ndim)
    ]
    return np.concatenate(marginals, axis=2)


def get_feature_slot(feature: int, split_bin: int, sizes: Sequence[int]) -> int:
    """Return the index of the feature vector slot that a split tests."""
    return (
        feature
        if feature < _NUM_NUMERIC_FEATURES
        else _NUM_NUMERIC_FEATURES
        + sum(size - 1 for size in sizes[_NUM_NUMERIC_FEATURES:feature])
        + split_bin
    )


def mean_target(histogram: np.ndarray) -> float:
    """Compute a node's mean target from its histogram of weights and weighted targets."""
    weight_sum, target_sum = histogram.sum(axis=1)
    return target_sum / weight_sum if weight_sum else 0.0


def find_best_split(
    histogram: np.ndarray, sizes: Sequence[int], candidate_slots: set[int] | None = None
) -> tuple[int, int, np.ndarray, float] | None:
    """Return the feature, bin, child means and gain of the split that most reduces squared error, or None.

    ``candidate_slots`` restricts the search. For binary targets, squared error is half the Gini impurity.
    """
    candidates, left_sums, right_sums = [], [], []
    for feature, sums in enumerate(np.split(histogram, np.cumsum(sizes)[:-1], axis=1)):
        cumulative = sums.cumsum(axis=1)
        candidates += [(feature, split_bin) for split_bin in range(sizes[feature] - 1)]
        left_sums.append(
            cumulative[:, :-1]
            if feature < _NUM_NUMERIC_FEATURES
            else cumulative[:, -1:] - sums[:, :-1]
        )
        right_sums.append(
            cumulative[:, -1:] - cumulative[:, :-1]
            if feature < _NUM_NUMERIC_FEATURES
            else sums[:, :-1]
        )
    weights, targets = np.stack([np.hstack(left_sums), np.hstack(right_sums)], axis=1)
    means = np.divide(targets, weights, out=np.zeros_like(targets), where=weights > 0)
    total_weight = cumulative[0, -1] or 1.0
    gains = weights.prod(axis=0) / total_weight * (means[0] - means[1]) ** 2
    if candidate_slots is not None:
        gains *= [
            get_feature_slot(feature, split_bin, sizes) in candidate_slots
            for feature, split_bin in candidates
        ]
    if not np.any(gains > np.finfo(float).eps * total_weight):
        return None
    # Break near-ties by taking the first split, so the result does not depend on floating-point summation order.
    best_index = np.argmax(gains >= gains.max() * (1 - 1e-9))
    return *candidates[best_index], means[:, best_index], gains[best_index]


def shares(gains: np.ndarray) -> np.ndarray:
    """Normalise per-slot gains to sum to 1, or return zeros if there were no splits."""
    return gains / (gains.sum() or 1.0)
