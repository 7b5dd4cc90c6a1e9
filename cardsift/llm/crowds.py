"""Exact near-duplicate search for documents in LSH forest regions that are too dense for the leaf size.

A crowd is a cluster of connected components that share dense regions. Documents in the same component need no
comparison, so a large component of near duplicates adds no cost by itself. Components with too little shingle
overlap with the rest of their crowd, such as pages that only share a template, are pruned by a count filter.
The remaining documents are compared in blocks of bounded size.
"""

from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.operators.components import connected_components
from cardsift.operators.skew import skew_join
from cardsift.session import shuffle_partitions
from cardsift.sources.scratch import materialize

BLOCK_SHINGLES = 250_000
BLOCK_DOCUMENTS = 1_000
# If full-size blocks would leave tasks idle, use smaller blocks, down to this fraction of the full size.
MIN_BLOCK_FRACTION = 1 / 16
# Number of shingles (columns) per incidence matrix multiplication.
MATRIX_COLUMNS = 4_096


def find_missed_edges(
    dense_docs: DataFrame,
    shingle_sets: DataFrame,
    threshold_pct: int,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return edges ``(a, b)`` between components that connect every similar pair of documents in a crowd.

    ``dense_docs`` has ``doc_id``, its current ``component`` and its dense ``regions``; ``shingle_sets`` has
    ``doc_id`` and ``shingles``. Each block pair emits at most one edge per document.
    """
    component_regions = materialize(
        dense_docs.select("component", F.explode("regions").alias("region")).distinct()
    )
    region_roots = component_regions.groupBy("region").agg(
        F.min("component").alias("b")
    )
    clusters = connected_components(
        skew_join(component_regions, region_roots, "region", "inner").withColumnRenamed(
            "component", "a"
        )
    )
    if clusters.isEmpty():
        return clusters.toDF("a", "b")

    clustered_docs = skew_join(
        dense_docs.drop("regions"),
        clusters.toDF("component", "crowd"),
        "component",
        "inner",
    )
    candidates = materialize(
        _filter_by_shingle_overlap(
            materialize(clustered_docs.join(shingle_sets, "doc_id")), threshold_pct
        )
    )

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        return _find_spanning_edges(block_pair, threshold_pct)

    return (
        _assign_block_pairs(candidates, block_shingles)
        .groupBy("crowd", "low", "high")
        .applyInArrow(compare_blocks, "a long, b long")
    )


def _filter_by_shingle_overlap(docs: DataFrame, threshold_pct: int) -> DataFrame:
    """Keep documents whose component shares enough shingles with other components for a match to be possible."""
    component_shingles = docs.select(
        "crowd", "component", F.explode("shingles").alias("shingle")
    ).distinct()
    shingle_counts = component_shingles.groupBy("crowd", "shingle").agg(
        F.min("component").alias("component"), F.count("*").alias("holders")
    )
    unshared = shingle_counts.filter(F.col("holders") == 1).select(
        "component", F.lit(-1)
    )
    count_deltas = component_shingles.select(
        "component", F.lit(1).alias("change")
    ).union(unshared)
    shared_counts = materialize(
        count_deltas.groupBy("component").agg(F.sum("change").alias("shared"))
    )
    has_enough_overlap = 100 * F.col("shared") >= threshold_pct * F.size(
        "shingles"
    ).cast("long")
    return (
        skew_join(docs, shared_counts, "component", "inner")
        .filter(has_enough_overlap)
        .drop("shared")
    )


def _assign_block_pairs(docs: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate each document for each of its block pairs, skipping pairs within a crowd's largest component."""
    weight = F.greatest(F.size("shingles") / block_shingles, F.lit(1 / BLOCK_DOCUMENTS))
    weights = materialize(
        docs.groupBy("crowd", "component")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("crowd")
        .agg(
            F.max(F.struct("weight", "component")).alias("core"),
            F.sum("weight").alias("total"),
        )
        .withColumn("stray_weight", F.col("total") - F.col("core.weight"))
        .filter(F.col("stray_weight") > 0)
    )
    full_block_pairs = (
        weights.agg(F.sum(F.col("stray_weight") * F.col("total"))).first()[0] or 0
    )
    block_fraction = min(
        max(
            sqrt(full_block_pairs / shuffle_partitions(docs.sparkSession)),
            MIN_BLOCK_FRACTION,
        ),
        1,
    )
    block_counts = weights.select(
        "crowd",
        F.col("core.component").alias("core"),
        F.ceil(F.col("core.weight") / block_fraction).alias("core_blocks"),
        F.ceil(F.col("stray_weight") / block_fraction).alias("stray_blocks"),
    )
    in_core = F.col("component") == F.col("core")
    non_core_blocks = F.col("stray_blocks")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(
        in_core, non_core_blocks + F.pmod(doc_hash, "core_blocks")
    ).otherwise(F.pmod(doc_hash, non_core_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        non_core_blocks + F.when(in_core, 0).otherwise(F.col("core_blocks")) - 1,
    )
    replicated = skew_join(docs, block_counts, "crowd", "inner").select(
        "crowd",
        F.col("component").cast("long"),
        "shingles",
        block.alias("block"),
        F.explode(paired_blocks).alias("partner"),
    )
    return replicated.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )


def _find_spanning_edges(block_pair: pa.Table, threshold_pct: int) -> pa.Table:
    left, right = (
        block_pair.filter(pc.equal(block_pair["block"], block_pair[side]))
        for side in ("low", "high")
    )
    shingle_sets = left["shingles"], right["shingles"]
    size_sums = np.add.outer(
        *(
            pc.list_value_length(side).to_numpy().astype(np.int64)
            for side in shingle_sets
        )
    )
    i, j = np.nonzero(
        (100 + threshold_pct) * _count_intersections(*shingle_sets)
        >= threshold_pct * size_sums
    )

    components = np.append(left["component"].to_numpy(), right["component"].to_numpy())
    component_ids, nodes = np.unique(components, return_inverse=True)
    a = nodes[i]
    b = nodes[len(left) + j]
    root = np.arange(len(component_ids))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.table({"a": component_ids, "b": component_ids[root]}).filter(
        component_ids != component_ids[root]
    )


def _count_intersections(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    sides = [sets.combine_chunks() for sets in (left, right)]
    common = pa.array(np.intersect1d(*(sets.flatten().to_numpy() for sets in sides)))
    coordinates = [
        (
            sets.value_parent_indices().to_numpy(),
            pc.index_in(sets.flatten(), common).fill_null(-1).to_numpy(),
        )
        for sets in sides
    ]
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), MATRIX_COLUMNS):
        matrices = [
            np.zeros((len(sets), min(MATRIX_COLUMNS, len(common) - start)), np.float32)
            for sets in sides
        ]
        for matrix, (rows, columns) in zip(matrices, coordinates):
            in_chunk = (columns >= start) & (columns < start + MATRIX_COLUMNS)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return counts
