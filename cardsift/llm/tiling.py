"""Benchmark decontamination by greedy string tiling, which finds test items even with their parts reordered.

The tiling follows Wise, "String similarity via greedy string tiling and running Karp-Rabin matching", 1993.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.llm.batches import (
    SMALL_SLICE_BYTES,
    Words,
    map_texts,
    concat_ranges,
    mix64,
)
from cardsift.llm.expressions import sanitize_text
from cardsift.operators.skew import broadcast_if_small
from cardsift.sources.scratch import materialize

TOKEN_CHARACTERS = r"\pL\pM\pN"
HASH_BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 8 << 20
# Per-item overhead added to the text size, so that blocks of very small items are also bounded.
ITEM_BYTES = 32

OVERLAPS_SCHEMA = (
    "overlaps array<struct<item_id: bigint, coverage: double, "
    "tiles: array<struct<text_start: int, item_start: int, length: int>>>>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a text as contaminated by a benchmark item.

    Tiles of at least ``min_match`` tokens must cover a ``min_coverage`` fraction of the item. They must also cover
    ``min_tokens`` tokens, or all of a shorter item, since a few common phrases could cover half of a short item.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_tokens: int = 10


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report ``doc_id``, ``contaminated``, the matched item count ``n_items`` and the top match for each input row.

    ``item_id``, ``coverage`` and ``tiles`` describe the item with the highest coverage, with ties broken by lowest
    id; they are null, 0 and null for a clean document. See ``find_overlaps`` for the matching rules. Other input
    columns are ignored.
    """
    top_match = F.min(
        F.struct((-F.col("coverage")).alias("rank"), "item_id", "coverage", "tiles")
    )
    matches_by_doc = (
        find_overlaps(
            docs.select(_row_key().alias("doc_id"), "text"),
            benchmark,
            rule,
            block_bytes,
        )
        .groupBy(F.col("doc_id").alias("key"), "item_id")
        .agg(top_match.alias("worst"))
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), F.min("worst").alias("worst"))
    )
    return (
        docs.select("doc_id", _row_key().alias("key"))
        .join(matches_by_doc, "key", "left")
        .select(
            "doc_id",
            F.col("worst").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "worst.item_id",
            F.coalesce("worst.coverage", F.lit(0.0)).alias("coverage"),
            "worst.tiles",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows that match a benchmark item, along with any rows that share their id. Columns are unchanged."""
    overlaps = find_overlaps(
        docs.select(_row_key().alias("doc_id"), "text"), benchmark, rule, block_bytes
    )
    contaminated_keys = broadcast_if_small(
        overlaps.select(F.col("doc_id").alias("key")).distinct()
    )
    return docs.join(
        contaminated_keys, _row_key() == contaminated_keys["key"], "left_anti"
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, item_id, coverage, tiles)`` for each matching pair of ``docs`` row and ``benchmark`` item.

    Tokens are lowercased words without punctuation, and tile positions are zero-based token offsets. Texts are
    searched in full. Null or empty texts and items shorter than ``rule.min_match`` tokens never match, and
    benchmark items are deduplicated.

    The corpus is never shuffled. The benchmark is sent to the executors in blocks of at most
    ``block_bytes``, at the cost of one corpus scan per block.
    """
    block_overlaps = []
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        index = SeedIndex(items, rule)
        results = docs.select(
            "doc_id",
            map_texts(index.search, OVERLAPS_SCHEMA, SMALL_SLICE_BYTES).alias("found"),
        )
        block_overlaps.append(
            materialize(results.select("doc_id", F.inline("found.overlaps")))
        )
    return reduce(DataFrame.unionByName, block_overlaps)


class SeedIndex:
    """An index of the seeds (``min_match``-token n-grams) in a block of benchmark items, sorted by hash for lookup."""

    def __init__(self, items: pa.Table, rule: ContaminationRule):
        self.rule = rule
        self.item_ids = items["item_id"].to_pylist()
        self.tokens = _tokenize(items["text"].combine_chunks())
        self.item_at = self.tokens.owners
        sizes = self.tokens.counts
        self.needed = np.maximum(
            np.ceil(rule.min_coverage * sizes - 1e-9),
            np.minimum(rule.min_tokens, sizes),
        )
        positions, hashes = self._seeds(self.tokens.codes, self.item_at)
        order = np.argsort(hashes)
        self.places = positions[order]
        self.hashes = hashes[order]

    def search(self, texts: pa.Array) -> list[list]:
        """Find the matching items for a batch of texts, returned as the single field of ``OVERLAPS_SCHEMA``."""
        tokens = _tokenize(texts)
        codes = (
            pc.index_in(tokens.vocabulary, self.tokens.vocabulary)
            .fill_null(-1)
            .to_numpy()[tokens.codes]
        )
        text_indices = tokens.owners
        positions, hashes = self._seeds(codes, text_indices)
        is_match = np.searchsorted(self.hashes, hashes) < np.searchsorted(
            self.hashes, hashes, "right"
        )
        candidate_rows, starts = np.unique(
            text_indices[positions[is_match]], return_index=True
        )

        overlaps = [[] for _ in range(len(texts))]
        for row, seeds in zip(candidate_rows, np.split(hashes[is_match], starts[1:])):
            text = codes[tokens.offsets[row] : tokens.offsets[row + 1]]
            for index in self._reachable_items(np.unique(seeds)):
                item = self.tokens.codes[
                    self.tokens.offsets[index] : self.tokens.offsets[index + 1]
                ]
                tiles = greedy_string_tiling(text, item, self.rule.min_match)
                if (covered := sum(length for *_, length in tiles)) >= self.needed[
                    index
                ]:
                    overlaps[row].append(
                        (self.item_ids[index], covered / len(item), tiles)
                    )
        return [overlaps]

    def _seeds(
        self, codes: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = KarpRabin(codes).windows(self.rule.min_match)
        is_valid = (
            text_indices[: len(hashes)] == text_indices[self.rule.min_match - 1 :]
        )
        for shift in range(self.rule.min_match):
            is_valid &= codes[shift : shift + len(hashes)] >= 0
        return np.flatnonzero(is_valid), hashes[is_valid]

    def _reachable_items(self, seeds: np.ndarray) -> np.ndarray:
        """Return candidate items with enough seed coverage. Tiles consist of seeds, so no other item can match."""
        left = np.searchsorted(self.hashes, seeds)
        positions = np.sort(
            self.places[
                concat_ranges(left, np.searchsorted(self.hashes, seeds, "right") - left)
            ]
        )
        newly_covered = np.minimum(
            np.diff(positions, prepend=-self.rule.min_match), self.rule.min_match
        )
        items, starts = np.unique(self.item_at[positions], return_index=True)
        return items[np.add.reduceat(newly_covered, starts) >= self.needed[items]]


class KarpRabin:
    """Polynomial prefix hashes of a token sequence, which give the hash of any window in constant time."""

    def __init__(self, tokens: np.ndarray):
        powers = np.cumprod(np.full(len(tokens), HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(tokens), pow(HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._running = np.append(np.uint64(0), np.cumsum(mix64(tokens) * powers))

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of each sliding window of ``length`` tokens."""
        sums = self._running[length:] - self._running[:-length]
        return sums * self._inverse_powers[: len(sums)]


def greedy_string_tiling(
    text: np.ndarray, item: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Repeatedly mark the longest match of unmarked tokens and return each as ``(text_start, item_start, length)``.

    Ties are broken by earliest position in the item, then in the text. The match length is found
    by binary search, so a token repeated thousands of times adds no extra cost.
    """
    text, item = text.copy(), item.copy()
    tiles, max_length = [], min(len(text), len(item))
    while max_length >= min_match:
        text_hasher = KarpRabin(text)
        item_hasher = KarpRabin(item)
        length = min_match - 1
        while length < max_length:
            mid = (length + max_length + 1) // 2
            if np.isin(text_hasher.windows(mid), item_hasher.windows(mid)).any():
                length = mid
            else:
                max_length = mid - 1
        if length < min_match:
            break
        text_hashes = text_hasher.windows(length)
        for item_start, item_hash in enumerate(item_hasher.windows(length)):
            tile = item[item_start : item_start + length]
            for text_start in (
                np.flatnonzero(text_hashes == item_hash).tolist()
                if tile.min() >= 0
                else ()
            ):
                if np.array_equal(text[text_start : text_start + length], tile):
                    # Mark tokens with a different sentinel on each side so that they cannot match again.
                    text[text_start : text_start + length], tile[:] = -1, -2
                    tiles.append((text_start, item_start, length))
                    break
        max_length = min(length - 1, np.count_nonzero(item >= 0))
    return tiles


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct items in blocks of at most ``block_bytes``. An oversized item gets its own block."""
    items = materialize(
        benchmark.select(
            F.col("item_id").cast("long"), sanitize_text().alias("text")
        ).distinct()
    )
    pending = [(1, 0)]
    while pending:
        num_buckets, bucket = pending.pop()
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_buckets)) == bucket
        )
        num_rows, num_bytes = block.agg(
            F.count("*"), F.sum(F.octet_length("text") + ITEM_BYTES)
        ).first()
        if num_rows > 1 and num_bytes > block_bytes:
            pending += [
                (2 * num_buckets, bucket),
                (2 * num_buckets, bucket + num_buckets),
            ]
        elif num_rows or num_buckets == 1:
            yield block.toArrow()


def _tokenize(texts: pa.Array) -> Words:
    return Words.split(texts).folded(TOKEN_CHARACTERS).non_empty()


def _row_key() -> Column:
    """Return the join key: ``doc_id``, or a hash of the text if the id is null."""
    return F.coalesce("doc_id", F.xxhash64("text"))
