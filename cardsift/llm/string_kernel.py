"""A support vector machine over the gap-weighted subsequence kernel, approximated with Nystroem landmarks.

The kernel measures word similarity by shared subsequences, with a decay factor for each skipped character
(Lodhi et al., "Text classification using string kernels", JMLR 2002). A word with inserted characters
therefore stays close to the original.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from cardsift.llm.batches import (
    code_points_with_boundaries,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

SUBSEQUENCE_LENGTH = 4
MAX_SKIPS = 3
DECAY = 0.6
# Number of bits in the hash key that identifies a subsequence.
KEY_BITS = 22
# Target number of subsequences enumerated per block.
BLOCK_CELLS = 1 << 17


@dataclass(frozen=True)
class KernelMachine:
    """A kernel SVM whose weighted sum over landmarks is precomputed as one weight per landmark subsequence."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return the decision value of each word."""
        weight_table = np.zeros(1 << KEY_BITS, np.float32)
        weight_table[self.keys] = self.weights
        margins = np.full(len(words), self.bias, np.float32)
        for rows, keys, skips in _iter_subsequence_blocks(words):
            sums = weight_table.take(keys) @ DECAY ** skips.astype(np.float32)
            nonzero = np.flatnonzero(sums)
            margins[rows[nonzero]] += (
                sums[nonzero] / _aggregate_subsequences(keys[nonzero], skips)[3]
            )
        return margins


def fit_kernel_machine(
    words: pa.Array, labels: np.ndarray, costs: np.ndarray, landmarks: pa.Array
) -> KernelMachine:
    """Fit an SVM to words labelled 1 or -1 by minimising the squared hinge loss in the landmark feature space."""
    eigvals, eigvecs = np.linalg.eigh(kernel_matrix(landmarks, landmarks).astype(float))
    whitening = (eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])).astype(
        np.float32
    )
    design = np.column_stack(
        [kernel_matrix(words, landmarks) @ whitening, np.ones(len(words), np.float32)]
    )

    # Newton's method: solve least squares on the active set (words inside the margin) until it stops changing.
    active = np.ones(len(words), bool)
    for _ in range(20):
        weighted = design[active].T * costs[active].astype(np.float32)
        coef = np.linalg.solve(
            weighted @ design[active] + np.eye(design.shape[1]),
            weighted @ labels[active],
        )
        prev_active = active
        active = labels * (design @ coef.astype(np.float32)) < 1
        if (prev_active == active).all() or not active.any():
            break

    landmark_ids, keys, values = _build_sparse_features(landmarks)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return KernelMachine(
        unique_keys,
        np.bincount(inverse, values * (whitening @ coef[:-1])[landmark_ids]),
        float(coef[-1]),
    )


def kernel_matrix(words: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Compute the kernel between each word and each landmark, normalised so that self-similarity is 1."""
    landmark_ids, keys, values = _build_sparse_features(landmarks)
    order = np.argsort(keys)
    landmark_ids = landmark_ids[order]
    keys = keys[order]
    values = values[order]
    matrix = np.zeros((len(words), len(landmarks)), np.float32)
    for start in range(0, len(words), 256):
        rows, word_keys, word_values = _build_sparse_features(
            words[start : start + 256]
        )
        left = np.searchsorted(keys, word_keys)
        counts = np.searchsorted(keys, word_keys, "right") - left
        matches = concat_ranges(left, counts)
        block = matrix[start : start + 256]
        flat_indices = np.repeat(rows, counts) * len(landmarks) + landmark_ids[matches]
        block.flat = np.bincount(
            flat_indices, np.repeat(word_values, counts) * values[matches], block.size
        )
    return matrix


def _build_sparse_features(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build L2-normalised subsequence vectors in sparse COO format: ``(word index, key, value)`` arrays."""
    coo_blocks = [(np.empty(0, np.int64), np.empty(0, np.uint32), np.empty(0))]
    for rows, keys, skips in _iter_subsequence_blocks(words):
        local_rows, unique_keys, values, norms = _aggregate_subsequences(keys, skips)
        coo_blocks.append((rows[local_rows], unique_keys, values / norms[local_rows]))
    return tuple(map(np.concatenate, zip(*coo_blocks)))


def _iter_subsequence_blocks(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(word indices, subsequence keys per word, skip count per column)`` for blocks of equal-length words."""
    code_points, lengths = code_points_with_boundaries(words)
    starts = lengths_to_offsets(lengths)[:-1]
    offsets = np.array(
        [
            (0, *rest)
            for rest in combinations(
                range(1, SUBSEQUENCE_LENGTH + MAX_SKIPS), SUBSEQUENCE_LENGTH - 1
            )
        ]
    )
    for length in np.unique(lengths[lengths >= SUBSEQUENCE_LENGTH]):
        positions = (np.arange(length)[:, None, None] + offsets).reshape(
            -1, SUBSEQUENCE_LENGTH
        )
        positions = positions[positions[:, -1] < length]
        skips = (positions[:, -1] - positions[:, 0] - (SUBSEQUENCE_LENGTH - 1)).astype(
            np.uint32
        )
        word_indices = np.flatnonzero(lengths == length)
        for rows in np.array_split(
            word_indices, len(word_indices) * len(positions) // BLOCK_CELLS + 1
        ):
            chars = code_points[starts[rows, None] + np.arange(length)]
            keys = np.zeros((len(rows), len(positions)), np.uint32)
            for i in range(SUBSEQUENCE_LENGTH):
                char_hashes = (
                    mix64(chars * SUBSEQUENCE_LENGTH + i) >> np.uint64(64 - KEY_BITS)
                ).astype(np.uint32)
                keys ^= char_hashes.take(positions[:, i], axis=1)
            yield rows, keys, skips


def _aggregate_subsequences(
    keys: np.ndarray, skips: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sum subsequence weights by row and key. Return each group's row, key and weight, and each row's L2 norm."""
    packed = np.sort(keys << 8 | skips, axis=1)
    is_group_start = np.ones(keys.shape, bool)
    is_group_start[:, 1:] = (packed[:, 1:] ^ packed[:, :-1]) > 0xFF
    packed = packed.ravel()
    starts = np.flatnonzero(is_group_start)
    values = np.add.reduceat(
        (DECAY ** np.arange(MAX_SKIPS + 1)).take(packed & 0xFF), starts
    )
    rows = starts // keys.shape[1]
    return (
        rows,
        packed[starts] >> 8,
        values,
        np.sqrt(np.bincount(rows, values**2, len(keys))),
    )
