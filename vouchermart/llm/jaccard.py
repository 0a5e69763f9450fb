"""Exact Jaccard similarity self-join of documents using block matrix multiplication.

Multiplying the document-by-shingle incidence matrix by its transpose gives every pairwise overlap.
Candidate rows are partitioned into bounded-size blocks, and only the *tiles* (block pairs) that can
contain a link are multiplied. Each tile returns link counts and a spanning forest, so the full list
of pairs is never materialized. Identical sets collapse into one row, as do texts from a frequent
template that differ only in shingles unique to each text. Any other large cluster of near
duplicates is distributed across many tiles.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from vouchermart.llm.corpus import document_key, keyed_texts, store, unpack_row
from vouchermart.llm.incidence import IncidenceLayout, shingle_sets
from vouchermart.llm.sparse_product import overlap_counts
from vouchermart.operators.components import connected_components
from vouchermart.operators.joins import skew_join

# When sizing blocks, this many shingles count as one additional row.
SHINGLES_PER_ROW = 1024

# When link counts aren't needed, a partition (``home``) with more than this many blocks is first
# compared against just one of its blocks.
CROWDED_BLOCKS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents with a Jaccard similarity of at least ``percent`` percent.

    A document is represented by its distinct shingles of ``words`` words, with A-Z lowercased. A
    shorter text forms a single shingle, and a text with no words is never linked. Shingles and sets
    are identified by 64-bit hashes. ``block_rows`` bounds task memory and does not affect results.
    """

    words: int = 5
    percent: int = 80
    block_rows: int = 1024

    def __post_init__(self) -> None:
        if min(self.words, self.block_rows) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words and block_rows must be positive, and percent from 1 to 100"
            )


def link_documents(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    ``component_id`` is the minimum id in the connected component, and ``n_links`` counts the linked
    rows, including exact duplicates. Counting multiplies every tile of a near-duplicate cluster.
    """
    return _cluster_documents(docs, config, count_links=True).select(
        "doc.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id row of each ``link_documents`` component, with all its columns.

    Rows with the same id and text are deduplicated. Rows in a large cluster that are already known
    to be connected aren't compared with each other, so such clusters take roughly linear time.
    """
    canonical_keys = (
        _cluster_documents(docs, config, count_links=False)
        .filter("doc = first")
        .select("doc")
    )
    keyed_docs = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    return unpack_row(
        keyed_docs.dropDuplicates(["doc"]).join(canonical_keys.distinct(), "doc")
    )


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each ``doc`` with its ``size``, ``n_links`` and its component's ``first`` document."""
    texts = keyed_texts(docs)
    layout = IncidenceLayout.of(texts, config.words, config.percent)
    doc_rows = store(layout.describe(texts))
    rows = store(
        doc_rows.filter("size > 0")
        .groupBy("row", "size", "uncounted", "common_leaders", "template")
        .agg(F.min("doc").alias("doc"), count("*").alias("copies"))
    )
    leaders = store(layout.prefix_leaders(texts, rows))
    doc_rows, rows, leaders = _merge_templates(doc_rows, rows, leaders)
    links = _compute_links(
        _assign_home_leaders(leaders), rows, texts, config, count_links
    )
    clustered = store(
        rows.join(
            links.groupBy("row").agg(F.sum("links").alias("links")), "row", "left"
        )
        .join(_components(links), "row", "left")
        .select(
            "row",
            "doc",
            coalesce("component", "row").alias("component"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    canonical_keys = clustered.groupBy("component").agg(F.min("doc").alias("first"))
    row_results = skew_join(clustered.drop("doc"), canonical_keys, "component")
    return skew_join(doc_rows, row_results, "row", "left").select(
        "doc",
        "size",
        coalesce("first", "doc").alias("first"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _merge_templates(
    doc_rows: DataFrame, rows: DataFrame, leaders: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge rows that have the same template and share no other shingles with any row.

    Like exact duplicates, they link to each other and have identical overlaps with all other rows.
    """
    unmergeable = leaders.filter("leader IS NULL")
    leaders = leaders.dropna()
    mergeable = store(
        rows.select("row", "template").dropna().join(unmergeable, "row", "left_anti")
    )
    if mergeable.isEmpty():
        return doc_rows, rows, leaders

    def remap_row_ids(df: DataFrame) -> DataFrame:
        joined = skew_join(df.drop("template"), mergeable, "row", "left")
        return joined.withColumn("row", coalesce("template", "row")).drop("template")

    agg_exprs = F.min("doc").alias("doc"), F.sum("copies").alias("copies")
    merged = store(remap_row_ids(rows).groupBy("row", "size").agg(*agg_exprs))
    return remap_row_ids(doc_rows), merged, store(remap_row_ids(leaders).distinct())


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links.select("row", "root")).toDF("row", "component")


def _assign_home_leaders(leaders: DataFrame) -> DataFrame:
    """Return each row's shared leaders, with the most frequent as its partition key (``home``).

    Near duplicates usually get the same key, which co-locates them in the same blocks.
    """
    leader_counts = leaders.groupBy("leader").count().filter("count > 1")
    return store(
        skew_join(leaders, leader_counts, "leader")
        .groupBy("row")
        .agg(
            F.max(struct("count", "leader")).alias("top"),
            collect_list("leader").alias("all"),
        )
        .select("row", col("top.leader").alias("home"), explode("all").alias("leader"))
    )


def _compute_links(
    assignments: DataFrame,
    rows: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    count_links: bool,
) -> DataFrame:
    """Compute all tiles' links if ``count_links``, otherwise enough to connect every component."""

    def multiply_tiles(seats: DataFrame, first_block_only: bool = False) -> DataFrame:
        enriched = store(seats.join(rows.select("row", "doc", "size", "copies"), "row"))
        tiles = _tiles(enriched, texts, config.block_rows, first_block_only).groupBy(
            "tile"
        )
        schema = "row long, root long, links long"
        return store(
            tiles.applyInArrow(lambda tile: _compute_tile_links(tile, config), schema)
        )

    home_rows = assignments.filter("leader = home").select(
        "row", "home", col("home").alias("opposite")
    )
    hot_keys = home_rows.groupBy("home").count()
    hot_keys = hot_keys.filter(col("count") > CROWDED_BLOCKS * config.block_rows)
    if count_links or hot_keys.isEmpty():
        return multiply_tiles(_assign_candidate_homes(assignments))

    initial_links = multiply_tiles(
        skew_join(home_rows, hot_keys, "home", "left_semi"), first_block_only=True
    )
    components = _components(initial_links)
    large_components = (
        components.groupBy("component")
        .count()
        .filter(col("count") >= config.block_rows)
    )
    # Move each large component to its own partition, which needs no self-comparison.
    roots = large_components.select("component", col("component").alias("row"))
    members = skew_join(
        components, large_components, "component", "left_semi"
    ).unionByName(roots)
    labeled = assignments.join(members, "row", "left")
    component_key = when(col("component").isNotNull(), xxhash64("component"))
    candidates = _assign_candidate_homes(
        store(labeled.withColumn("home", coalesce(component_key, "home")))
    )
    return initial_links.union(
        multiply_tiles(candidates.filter("component IS NULL OR home != opposite"))
    )


def _assign_candidate_homes(assignments: DataFrame) -> DataFrame:
    """Pair each row with the partitions (``opposite``) of all rows that share a leader with it."""
    partitions = assignments.select("leader", col("home").alias("opposite")).distinct()
    return skew_join(assignments, partitions, "leader").drop("leader").distinct()


def _tiles(
    seats: DataFrame, texts: DataFrame, block_rows: int, first_block_only: bool
) -> DataFrame:
    """Replicate each candidate row's text per ``tile``. A pair is compared in at most one tile."""
    weighted_count = F.sum(1 + col("size") / SHINGLES_PER_ROW)
    block_counts = seats.groupBy("home", "opposite").agg(
        ceil(weighted_count / block_rows).alias("blocks")
    )
    partition_pairs = block_counts.join(
        block_counts.toDF("opposite", "home", "facing"), ["home", "opposite"]
    )
    block = pmod("row", "blocks")
    max_other_block = when(lit(first_block_only) & (block > 0), 0).otherwise(
        col("facing") - 1
    )
    block_key = array("home", block)
    other_key = array("opposite", "faced")
    return (
        texts.dropDuplicates(["doc"])
        .join(skew_join(seats, partition_pairs, ["home", "opposite"]), "doc")
        .withColumn("faced", explode(sequence(lit(0), max_other_block)))
        .select(
            "row",
            "size",
            "copies",
            "text",
            concat(least(block_key, other_key), greatest(block_key, other_key)).alias(
                "tile"
            ),
            (block_key <= other_key).alias("is_left"),
            (block_key >= other_key).alias("is_right"),
        )
    )


def _compute_tile_links(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a tile's linked rows with their link count (``links``) and component ``root``."""
    row_ids, sizes, copies = (
        tile[column].to_numpy() for column in ("row", "size", "copies")
    )
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    # Union size = |A| + |B| - overlap, so the minimum overlap depends only on the set sizes.
    min_overlap = (
        config.percent * (sizes[left, None] + sizes[right]) / (100 + config.percent)
    )
    passes_size_filter = np.minimum(sizes[left, None], sizes[right]) >= min_overlap
    left_mask = passes_size_filter.any(axis=1)
    right_mask = passes_size_filter.any(axis=0)
    left, right, min_overlap = (
        left[left_mask],
        right[right_mask],
        min_overlap[left_mask][:, right_mask],
    )

    roots = row_ids.copy()
    link_counts = np.zeros(len(row_ids), np.int64)
    if min_overlap.size:
        sets = shingle_sets(tile["text"].combine_chunks(), config.words)
        overlaps = overlap_counts([sets[i] for i in left], [sets[i] for i in right])
        adjacency = (overlaps >= min_overlap) & (left[:, None] != right)
        link_counts[left], link_counts[right] = (
            adjacency @ copies[right],
            copies[left] @ adjacency,
        )
        while (adjacency & (roots[left, None] != roots[right])).any():
            for side, other_side, edges in (
                (left, right, adjacency),
                (right, left, adjacency.T),
            ):
                min_roots = np.where(edges, roots[other_side], roots[side, None]).min(
                    axis=1
                )
                roots[side] = np.minimum(roots[side], min_roots)
    return pa.table({"row": row_ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )
