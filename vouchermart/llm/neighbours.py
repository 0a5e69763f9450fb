"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is represented by an ordered list of its nearest pivots and added to the posting list of
each. Vectors with similar pivot rankings point in similar directions. See Amato and Savino,
"Approximate similarity search in metric spaces using inverted files", 2008.

The index is split into shards of bounded size whose vectors have nearly the same norm, so that
within a shard cosine similarity is a proxy for the inner product. Every query block searches every
shard, and the per-shard top-k results are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    hypot,
    lit,
    log,
    pmod,
    rint,
    row_number,
    sequence,
    size,
    xxhash64,
)

from vouchermart.llm.corpus import store
from vouchermart.llm.pivot_files import (
    PivotInvertedIndex,
    as_matrix,
    nearest_pivots,
    normalize_rows,
)

# Maximum ratio between vector norms within a shard.
LENGTH_RATIO = 1.1

# Number of vectors compared against the pivots at a time.
DESCRIBE_ROWS = 512


@dataclass(frozen=True)
class PermutationIndex:
    """Sharded index whose ``entries`` have ``vec_id``, ``vector``, ``pivots`` and ``shard``."""

    entries: DataFrame
    shards: int
    pivots: Broadcast
    prefix: int

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        pivots: int = 4096,
        prefix: int = 128,
        shard_rows: int = 8192,
    ) -> PermutationIndex:
        """Index every valid row of ``vectors_df`` by its ``prefix`` nearest pivots, in order.

        The pivots are the unit vectors of at most ``pivots`` rows, sampled by a hash of their id.
        Only the pivots and one shard layout row per norm band are broadcast.
        """
        if not 1 <= pivots < 2**15 or prefix < 1:
            raise ValueError(
                "there must be from 1 to 32,767 pivots, and a prefix of them"
            )
        norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
        band = rint(log(LENGTH_RATIO, norm)) + 0.0
        valid_df = store(filter_valid_vectors(vectors_df).withColumn("band", band))
        band_stats = (
            valid_df.groupBy("band").agg(F.count("*"), F.max(size("vector"))).collect()
        )
        sampled_vectors = (
            valid_df.orderBy(xxhash64("vec_id")).limit(pivots).toArrow()["vector"]
        )
        dim = max((max_dim for _, _, max_dim in band_stats), default=1)
        pivot_matrix = np.unique(
            normalize_rows(as_matrix(sampled_vectors, dim)), axis=0
        )
        pivots_bc = vectors_df.sparkSession.sparkContext.broadcast(pivot_matrix)

        layout, num_shards = [], 0
        for band_id, count, _ in sorted(band_stats):
            layout.append((band_id, num_shards, -(-count // shard_rows)))
            num_shards += layout[-1][2]
        layout_df = vectors_df.sparkSession.createDataFrame(
            layout, "band double, first long, parts long"
        )
        sharded_df = valid_df.join(broadcast(layout_df), "band").select(
            "vec_id",
            "vector",
            (col("first") + pmod(F.hash("vec_id"), "parts")).alias("shard"),
        )
        prefix = min(prefix, len(pivot_matrix))
        return cls(
            store(_describe(sharded_df, pivots_bc, prefix)),
            num_shards,
            pivots_bc,
            prefix,
        )

    def search(
        self,
        queries_df: DataFrame,
        k: int = 20,
        block_rows: int = 1024,
        exact: bool = False,
    ) -> DataFrame:
        """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the exact inner product in double precision. Ranks start at 1, with ties broken
        by the lower id. A query never matches its own id, and matches all other vectors if there
        are ``k`` or fewer. Queries are filtered by ``filter_valid_vectors`` and searched in blocks
        of ``block_rows``. With ``exact``, the pivots are ignored and the search is brute force.
        """
        valid_df = filter_valid_vectors(queries_df).filter(lit(self.shards > 0))
        query_pivots_df = store(_describe(valid_df, self.pivots, self.prefix))
        num_blocks = max(1, -(-query_pivots_df.count() // block_rows))
        block_id = pmod(xxhash64("vec_id"), lit(num_blocks))
        query_side_df = query_pivots_df.withColumns(
            {"block": block_id, "shard": _explode_range(self.shards)}
        )
        index_side_df = self.entries.withColumn("block", _explode_range(num_blocks))
        # Each (shard, block) group is CPU-heavy for its size, so prevent size-based coalescing.
        num_partitions = int(
            queries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        left, right = (
            df.repartition(num_partitions, "shard", "block").groupBy("shard", "block")
            for df in (index_side_df, query_side_df)
        )
        candidates_df = left.cogroup(right).applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, exact),
            "query_id long, vec_id long, score double",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked_df = candidates_df.withColumn("rank", row_number().over(rank_window))
        return ranked_df.filter(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def recall(self, queries_df: DataFrame, k: int = 20) -> float:
        """Return the recall@k of ``search``, or 1 if there are no true neighbours.

        Runs an exact search. Use it to check whether ``pivots`` and ``prefix`` suit the data.
        """
        approx_df = self.search(queries_df, k).select(
            "query_id", "vec_id", lit(True).alias("found")
        )
        exact_df = self.search(queries_df, k, exact=True).join(
            approx_df, ["query_id", "vec_id"], "left"
        )
        hits, total = exact_df.agg(F.count("found"), F.count("*")).first()
        return hits / total if total else 1.0


def filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return one row per ``vec_id``, with its ``embedding`` cast to a ``vector`` of doubles.

    Drops rows with a null id, and vectors that are null, zero or have a null or non-finite
    component. Ids are deduplicated by keeping the lexicographically smallest vector. If dimensions
    differ, the index treats missing components as zero.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_nonzero = exists(vector, lambda x: x != 0)
    return (
        vectors_df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _describe(df: DataFrame, pivots: Broadcast, prefix: int) -> DataFrame:
    def add_nearest_pivots(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, DESCRIBE_ROWS):
                chunk = batch.slice(start, DESCRIBE_ROWS)
                nearest = nearest_pivots(chunk["vector"], pivots.value, prefix)
                yield chunk.append_column(
                    "pivots", pa.array(list(nearest), pa.list_(pa.int16()))
                )

    return df.mapInArrow(
        add_nearest_pivots, f"{df.schema.toDDL()}, pivots array<short>"
    )


def _search_shard(shard: pa.Table, queries: pa.Table, k: int, exact: bool) -> pa.Table:
    result_query_ids = [np.empty(0, np.int64)]
    result_vec_ids = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    if shard.num_rows and queries.num_rows:
        index = PivotInvertedIndex(shard.sort_by("vec_id"))
        vectors = as_matrix(queries["vector"], index.vectors.shape[1])
        query_ids = queries["vec_id"].to_numpy()
        for query_id, vector, pivots in zip(query_ids, vectors, queries["pivots"]):
            if exact:
                ids, products = index.scan(query_id, vector, k)
            else:
                ids, products = index.search(
                    query_id, vector, pivots.values.to_numpy(), k
                )
            result_query_ids.append(np.full(len(ids), query_id))
            result_vec_ids.append(ids)
            scores.append(products)
    columns = {"query_id": result_query_ids, "vec_id": result_vec_ids, "score": scores}
    return pa.table({name: np.concatenate(chunks) for name, chunks in columns.items()})
