"""Word shingling and MinHash signatures for text columns."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from cardsift.llm.batches import SMALL_SLICE_BYTES, Words, map_texts, mix64

LABEL_BYTES = 2
# Number of shingles hashed per block, chosen so that the hash matrix fits in the CPU cache.
HASH_BLOCK = 512


def shingle_set(shingle_size: int) -> Column:
    """Return the distinct shingles of the ``text`` column as 64-bit hashes."""

    def hash_batch(texts: pa.Array) -> list[list[np.ndarray]]:
        return [
            [
                shingles.view(np.int64)
                for shingles in _hash_shingles(texts, shingle_size)
            ]
        ]

    return map_texts(hash_batch, "shingles array<bigint>", SMALL_SLICE_BYTES).shingles


def min_hash(shingle_size: int, num_perm: int) -> Column:
    """Return a struct with the shingle count ``n_shingles``, a 128-bit ``fingerprint`` and the MinHash ``signature``.

    The signature stores ``LABEL_BYTES`` bytes for the minimum hash under each of ``num_perm`` permutations. An
    empty shingle set has a null fingerprint and signature.
    """
    multipliers = mix64(np.arange(1, num_perm + 1)).astype(np.uint32)[
        :, None
    ] | np.uint32(1)

    def sketch(shingles: np.ndarray) -> tuple[int, str | None, bytes | None]:
        if not len(shingles):
            return 0, None, None
        hashes32 = shingles.astype(np.uint32)
        blocks = (
            hashes32[start : start + HASH_BLOCK]
            for start in range(0, len(hashes32), HASH_BLOCK)
        )
        minima = np.min([(multipliers * block).min(axis=1) for block in blocks], axis=0)
        return (
            len(shingles),
            xxhash.xxh3_128_hexdigest(shingles),
            mix64(minima).astype(f"<u{LABEL_BYTES}").tobytes(),
        )

    schema = "n_shingles bigint, fingerprint string, signature binary"
    return map_texts(
        lambda texts: list(zip(*map(sketch, _hash_shingles(texts, shingle_size)))),
        schema,
        SMALL_SLICE_BYTES,
    )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing.

    A non-empty text with fewer than ``shingle_size`` words produces a single shingle.
    """
    words = Words.split(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]
    remaining = np.repeat(words.offsets[1:], words.counts) - np.arange(len(hashes))
    shingles = np.zeros_like(hashes)
    for shift in range(shingle_size):
        shingles = mix64(shingles + np.roll(hashes, -shift) * (remaining > shift))

    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        ordered = np.sort(
            shingles[start : max(end - shingle_size + 1, min(start + 1, end))]
        )
        shingle_sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return shingle_sets
