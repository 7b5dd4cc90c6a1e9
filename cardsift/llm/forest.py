"""Near-duplicate detection with an LSH forest (Bawa, Condie and Ganesan, WWW 2005) over MinHash signatures.

Each tree reads the signature from a different offset, and sorting by it makes documents with long common
prefixes adjacent. Each region (LSH bucket) is split at the smallest depth at which it fits in a leaf. A
document's candidates are the other documents in its leaf and its predecessor in sort order. Entries are range
partitioned, so a large group of near duplicates is spread over many tasks and costs a few comparisons per document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.batches import lengths_to_offsets, concat_ranges
from cardsift.llm.crowds import find_missed_edges
from cardsift.llm.shingles import LABEL_BYTES, min_hash, shingle_set
from cardsift.operators.components import connected_components
from cardsift.operators.skew import broadcast_if_small, skew_join
from cardsift.sources.scratch import materialize

# A million ids take 8 MB, which is worth broadcasting to avoid shuffling the texts.
MAX_BROADCAST_IDS = 1_000_000
# Number of dense trees whose candidates are checked for a document that goes to the exact search.
# Two are enough to connect a group of near duplicates.
CHAINING_TREES = 2


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity threshold and LSH forest parameters for near-duplicate detection.

    ``miss_rate`` bounds the false negative rate for pairs exactly at the threshold; the rate falls steeply for
    more similar pairs. Parameters that cannot meet this bound raise ``ValueError``.
    """

    shingle_words: int = 5
    threshold_pct: int = 80
    trees: int = 40
    min_depth: int = 5
    max_depth: int = 13
    leaf_size: int = 8
    miss_rate: float = 1e-4

    def __post_init__(self):
        if not 0 < self.min_depth < self.max_depth <= self.trees * self.min_depth:
            raise ValueError(
                "max_depth must lie above min_depth and within the signature"
            )
        if not self.crowded_trees:
            raise ValueError(
                "use more trees or a smaller min_depth to keep this miss rate at this threshold"
            )

    @property
    def crowded_trees(self) -> int:
        """The minimum number of trees in which a similar pair shares a region, with probability ``>= 1 - miss_rate``.

        A document whose region was split in fewer trees therefore shares an unsplit leaf with each near duplicate.
        """
        p = (self.threshold_pct / 100) ** self.min_depth
        binomial_pmf = (
            comb(self.trees, k) * p**k * (1 - p) ** (self.trees - k)
            for k in range(self.trees)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))


def find_near_duplicate_groups(
    docs: DataFrame, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` per input row.

    Two documents are connected if their Jaccard similarity meets the threshold, as verified on the full shingle
    sets. Identical sets are first deduplicated to one representative document. In regions too dense for leaf
    candidates to be reliable, ``crowds.find_missed_edges`` completes the search with exact comparisons.

    A null text or one without words has an empty set and matches nothing. A row with a null id matches
    nothing, has a null ``component_id`` and is kept. Rows that share an id are treated as copies of one
    document. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    hashed = docs.select(
        "doc_id",
        min_hash(config.shingle_words, config.trees * config.min_depth).alias("hashed"),
    )
    fingerprint = F.when(
        F.col("doc_id").isNotNull(), F.col("hashed.fingerprint")
    ).alias("fingerprint")
    signatures = materialize(
        hashed.select("doc_id", "hashed.n_shingles", fingerprint, "hashed.signature")
    )
    representatives = materialize(
        signatures.dropna(subset="fingerprint")
        .groupBy("fingerprint", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )

    components = _find_duplicate_components(docs, representatives, config)
    component_ids = components.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    duplicate_fingerprints = materialize(
        representatives.join(
            skew_join(components, component_ids, "component", "inner"), "doc_id", "left"
        )
        .filter(F.col("component_id").isNotNull() | (F.col("copies") > 1))
        .select(
            "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")
        )
    )
    component = F.coalesce("component_id", "doc_id")
    return skew_join(signatures, duplicate_fingerprints, "fingerprint").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep one row for the minimum id of each near-duplicate group, even if that id repeats. Columns are unchanged."""
    duplicates = materialize(
        find_near_duplicate_groups(docs, config)
        .dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.every("kept").alias("kept"), F.count("*").alias("rows"))
        .filter(~F.col("kept") | (F.col("rows") > 1))
    )
    deduplicated = docs.join(
        broadcast_if_small(duplicates.select("doc_id"), MAX_BROADCAST_IDS),
        "doc_id",
        "left_anti",
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        deduplicated = deduplicated.unionByName(
            docs.join(repeated_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        )
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))


def _find_duplicate_components(
    docs: DataFrame, representatives: DataFrame, config: LSHForestConfig
) -> DataFrame:
    """Return ``(doc_id, component)`` for each representative document that has a near duplicate."""
    candidates = materialize(_generate_candidates(representatives, config))
    candidate_ids = candidates.select(
        F.explode(F.array_append("partners", F.col("doc_id"))).alias("doc_id")
    ).distinct()
    shingle_sets = materialize(
        docs.join(
            broadcast_if_small(candidate_ids, MAX_BROADCAST_IDS), "doc_id", "left_semi"
        )
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
        .select("doc_id", shingle_set(config.shingle_words).alias("shingles"))
    )

    pairs = candidates.select("doc_id", F.explode("partners").alias("partner"))
    pairs = pairs.select(
        F.least("doc_id", "partner").alias("a"),
        F.greatest("doc_id", "partner").alias("b"),
    ).distinct()
    pair_shingles = pairs.join(shingle_sets.toDF("a", "left"), "a").join(
        shingle_sets.toDF("b", "right"), "b"
    )
    intersection_size = F.size(F.array_intersect("left", "right")).cast("long")
    size_sum = F.size("left").cast("long") + F.size("right")
    edges = pair_shingles.filter(
        (100 + config.threshold_pct) * intersection_size
        >= config.threshold_pct * size_sum
    )
    components = connected_components(edges).toDF("doc_id", "component")

    dense_docs = (
        candidates.dropna(subset="regions")
        .join(components, "doc_id", "left")
        .select(
            "doc_id", F.coalesce("component", "doc_id").alias("component"), "regions"
        )
    )
    merges = connected_components(
        find_missed_edges(materialize(dense_docs), shingle_sets, config.threshold_pct)
    )
    if merges.isEmpty():
        return components
    joined = skew_join(components, merges.toDF("component", "merged"), "component")
    merged_components = joined.select(
        "doc_id", F.coalesce("merged", "component").alias("component")
    )
    return materialize(merged_components.union(merges).distinct())


def _generate_candidates(
    representatives: DataFrame, config: LSHForestConfig
) -> DataFrame:
    """Return each document's candidate matches as ``(doc_id, partners, regions)``.

    ``regions`` lists the document's dense regions if it has at least ``config.crowded_trees``, and is null otherwise.
    """

    def slice_signature(start_depth: int, end_depth: int):
        start = (F.col("tree") * config.min_depth + start_depth) * LABEL_BYTES + 1
        return F.substring("ring", start, (end_depth - start_depth) * LABEL_BYTES)

    entries = (
        representatives.withColumn("ring", F.concat("signature", "signature"))
        .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(config.trees - 1))))
        .select(
            F.xxhash64("tree", slice_signature(0, config.min_depth)).alias("region"),
            slice_signature(config.min_depth, config.max_depth).alias("path"),
            "tree",
            F.col("doc_id").cast("long"),
            "n_shingles",
        )
    )
    # Break ties between equal paths differently in each tree, so that documents get different neighbours.
    sort_keys = ["region", "path", F.xxhash64("tree", "doc_id")]
    neighbours = (
        entries.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: _find_leaf_candidates(batches, config),
            "doc_id bigint, tree int, region bigint, dense boolean, mates array<bigint>",
        )
    )
    per_document = neighbours.groupBy("doc_id").agg(
        F.collect_list(F.when(~F.col("dense"), F.col("mates"))).alias("sparse"),
        F.sort_array(
            F.collect_list(F.when(F.col("dense"), F.struct("tree", "region", "mates")))
        ).alias("dense"),
    )
    needs_exact_search = F.size("dense") >= config.crowded_trees
    dense_candidates = F.when(
        needs_exact_search, F.slice("dense.mates", 1, CHAINING_TREES)
    ).otherwise(F.col("dense.mates"))
    return per_document.select(
        "doc_id",
        F.array_distinct(F.flatten(F.concat("sparse", dense_candidates))).alias(
            "partners"
        ),
        F.when(needs_exact_search, F.col("dense.region")).alias("regions"),
    )


def _find_leaf_candidates(
    batches: Iterator[pa.RecordBatch], config: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    """For each sorted entry, find the preceding candidates in its leaf and whether its region exceeds the leaf size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        regions, ids, sizes = (
            batch[name].to_numpy() for name in ("region", "doc_id", "n_shingles")
        )
        paths = np.frombuffer(
            b"".join(batch["path"].to_numpy(zero_copy_only=False)), f"u{LABEL_BYTES}"
        )
        paths = paths.reshape(len(ids), -1)
        positions = np.arange(len(ids))
        path_prefix_len = np.logical_and.accumulate(
            paths[1:] == paths[:-1], axis=1
        ).sum(axis=1)
        common_prefix_len = np.append(
            0,
            np.where(
                regions[1:] == regions[:-1], config.min_depth + path_prefix_len, 0
            ),
        )

        window_starts = positions - (common_prefix_len > 0)
        for depth in range(config.max_depth, config.min_depth - 1, -1):
            node_starts = np.flatnonzero(common_prefix_len < depth)
            node_sizes = np.diff(node_starts, append=len(ids))
            fits_leaf = np.repeat(node_sizes <= config.leaf_size, node_sizes)
            window_starts = np.where(
                fits_leaf,
                np.minimum(window_starts, np.repeat(node_starts, node_sizes)),
                window_starts,
            )
        # The first and last regions may continue in another batch, so treat them as dense too.
        is_dense = ~fits_leaf | (regions == regions[0]) | (regions == regions[-1])

        doc_idx = np.repeat(positions, positions - window_starts)
        candidate_idx = concat_ranges(window_starts, positions - window_starts)
        has_similar_size = 100 * np.minimum(
            sizes[doc_idx], sizes[candidate_idx]
        ) >= config.threshold_pct * np.maximum(sizes[doc_idx], sizes[candidate_idx])
        counts = np.bincount(doc_idx[has_similar_size], minlength=len(ids))
        candidates = pa.ListArray.from_arrays(
            lengths_to_offsets(counts), ids[candidate_idx[has_similar_size]]
        )
        columns = {
            "doc_id": ids,
            "tree": batch["tree"],
            "region": regions,
            "dense": is_dense,
            "mates": candidates,
        }
        yield pa.record_batch(columns).filter(is_dense | (counts > 0))
