"""Test the permutation index against brute-force nearest neighbour search."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from vouchermart.llm.neighbours import PermutationIndex
from vouchermart.llm.pivot_files import PivotInvertedIndex
from vouchermart.llm.queries import nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, shard string"


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(
        [(vec_id, vector, "extra") for vec_id, vector in rows], SCHEMA
    )


def recall(result_df, vectors, k=20):
    """Check scores and ranking, then return mean recall@k. IDs are row indices into ``vectors``."""
    recalls = []
    for query_id, rows in result_df.toPandas().sort_values("rank").groupby("query_id"):
        dot_products = vectors @ vectors[query_id]
        assert rows["rank"].tolist() == list(range(1, k + 1))
        assert rows.score.to_numpy() == pytest.approx(
            dot_products[rows.vec_id], rel=1e-12
        )
        assert rows.score.is_monotonic_decreasing and query_id not in set(rows.vec_id)
        dot_products[query_id] = -np.inf
        recalls.append(np.isin(np.argsort(-dot_products)[:k], rows.vec_id).mean())
    assert len(recalls) == len(vectors[::20])
    return np.mean(recalls)


def test_inverted_index_computes_footrule_distance_over_all_pivots():
    rng = np.random.default_rng(0)
    query_prefix, *indexed_prefixes = (rng.permutation(30)[:6] for _ in range(41))
    shard = pa.table(
        {"vec_id": range(40), "vector": [[1.0]] * 40, "pivots": indexed_prefixes}
    )

    def rank_pivots(prefix):
        return np.array(
            [list(prefix).index(pivot) if pivot in prefix else 6 for pivot in range(30)]
        )

    expected = [
        np.abs(rank_pivots(query_prefix) - rank_pivots(prefix)).sum()
        for prefix in indexed_prefixes
    ]
    assert PivotInvertedIndex(shard).footrule(query_prefix).tolist() == expected


def test_recall_on_sample(spark, data_dir):
    embeddings_pdf = pd.read_parquet(
        data_dir / "sf0.1" / "embeddings.parquet"
    ).sort_values("vec_id")
    result_df = nearest_neighbours(spark, str(data_dir / "sf0.1"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert recall(result_df, np.stack(embeddings_pdf.embedding).astype(float)) >= 0.95


@pytest.mark.parametrize("length_spread", [0.0, 0.5])
def test_recall_across_multiple_shards_and_blocks(spark, length_spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(9000, 32))
    vectors *= (
        rng.lognormal(0, length_spread, (9000, 1))
        / np.linalg.norm(vectors, axis=1)[:, None]
    )
    df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = PermutationIndex.build(df, pivots=512, prefix=48, shard_rows=5000)
    assert index.entries.count() == 9000
    assert (
        recall(index.search(df.where("vec_id % 20 = 0"), block_rows=200), vectors)
        >= 0.95
    )


def test_index_recall_matches_reference(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    queries_df = df.where("vec_id % 20 = 0")
    coarse_index = PermutationIndex.build(df, pivots=8, prefix=2)
    assert recall(coarse_index.search(queries_df, k=2, exact=True), vectors, k=2) == 1
    expected = recall(coarse_index.search(queries_df, k=2), vectors, k=2)
    assert expected < 0.9
    assert coarse_index.recall(queries_df, k=2) == pytest.approx(expected)


def test_breaks_ties_by_lowest_id(spark):
    df = create_embeddings_df(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(1500)]
    )
    result_df = PermutationIndex.build(df, shard_rows=500).search(
        df.where("vec_id = 2"), k=4
    )
    assert [row.vec_id for row in result_df.orderBy("rank").collect()] == [0, 1, 3, 4]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (2, [-3.0, 1.0]),
        (2, [-3.0, 1.0]),
        (3, [50.0]),
        (None, [1.0, 1.0]),
    ]
    df = create_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    assert sorted(map(tuple, PermutationIndex.build(df).search(df).collect())) == [
        (1, 1, 3, 50.0),
        (1, 2, 2, -1.0),
        (2, 1, 1, -1.0),
        (2, 2, 3, -150.0),
        (3, 1, 1, 50.0),
        (3, 2, 2, -150.0),
    ]


def test_handles_empty_index_and_empty_queries(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(1, [1.0])])
    assert PermutationIndex.build(empty_df).search(single_row_df).collect() == []
    index = PermutationIndex.build(single_row_df)
    assert (
        index.search(empty_df).collect() == index.search(single_row_df).collect() == []
    )
    assert index.recall(single_row_df) == 1
