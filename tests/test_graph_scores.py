"""Tests comparing iteratively computed scores with their closed-form solutions."""

from itertools import groupby, pairwise, product

import numpy as np
import pytest

from tests.support import make_order_line, make_order, query_rows, collect_sorted_rows
from vouchermart.merchants.flow import merchant_flow_rank
from vouchermart.ratings.corrections import reviewer_adjusted_ratings

VISITS_SQL = """
SELECT customerid, createdat, orderid, list(DISTINCT merchantid)
FROM order_header JOIN order_line USING (orderid)
WHERE ispaid = 't' AND customerid IS NOT NULL AND createdat IS NOT NULL AND merchantid IS NOT NULL
GROUP BY ALL
"""

VOTES_SQL = """
SELECT DISTINCT tomemberid, customerid, orderid, rating
FROM (
    SELECT tomemberid, rating, unnest(ratingcontext.vouchers).orderid AS orderid
    FROM ratings_and_reviews
    WHERE source = 'INHOUSE' AND tomemberid IS NOT NULL AND rating BETWEEN 1 AND 5
)
JOIN order_header USING (orderid)
WHERE customerid IS NOT NULL
"""


def build_index_map(values):
    return {value: index for index, value in enumerate(sorted(set(values)))}


def assert_matches_pagerank(ranks_df, folder):
    visits = query_rows(folder, VISITS_SQL)
    node_index = build_index_map(
        merchant for *_, merchants in visits for merchant in merchants
    )
    adjacency = np.zeros((len(node_index), len(node_index)))
    for _, customer_visits in groupby(visits, key=lambda visit: visit[0]):
        for prev_merchants, next_merchants in pairwise(
            merchants for *_, merchants in customer_visits
        ):
            for source, target in product(prev_merchants, next_merchants):
                adjacency[node_index[source], node_index[target]] += source != target
    transition_matrix = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1.0)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * transition_matrix.T, np.ones(len(node_index))
    )

    actual = collect_sorted_rows(
        ranks_df, "merchantid", "in_weight", "out_weight", "score"
    )
    assert [row[:3] for row in actual] == list(
        zip(node_index, adjacency.sum(axis=0), adjacency.sum(axis=1))
    )
    assert [row[3] for row in actual] == pytest.approx(
        list(scores / scores.sum()), rel=0.001
    )


def test_flow_rank_matches_pagerank_of_merchant_transitions(spark, source_dir):
    assert_matches_pagerank(merchant_flow_rank(spark, source_dir), source_dir)


def test_flow_rank_matches_pagerank_with_junction_nodes_and_hot_keys(
    spark, messy_dir, small_hot_keys
):
    assert_matches_pagerank(
        merchant_flow_rank(spark, messy_dir, max_fanout=2), messy_dir
    )


def test_flow_rank_handles_cycle_dangling_node_and_isolated_node(spark, sources_of):
    visits = [(1, 1), (1, 2), (1, 3), (1, 2), (2, 1), (2, 4), (3, 5), (3, 5)]
    folder = sources_of(
        order_header=[
            make_order(n, customerid=customer) for n, (customer, _) in enumerate(visits)
        ],
        order_line=[
            make_order_line(n, n, merchantid=merchant)
            for n, (_, merchant) in enumerate(visits)
        ],
    )
    assert_matches_pagerank(merchant_flow_rank(spark, folder), folder)


def assert_ratings_match_ridge_fit(spark, source_dir):
    merchants, customers, _, ratings = map(
        np.array, zip(*query_rows(source_dir, VOTES_SQL))
    )
    merchant_one_hot = merchants[:, None] == np.unique(merchants)
    design_matrix = np.hstack(
        [merchant_one_hot, customers[:, None] == np.unique(customers)]
    ).astype(float)
    regularized_gram = design_matrix.T @ design_matrix + 5 * np.eye(
        design_matrix.shape[1]
    )
    effects = np.linalg.solve(
        regularized_gram, design_matrix.T @ (ratings - ratings.mean())
    )

    merchant_ids, counts, raw_means, adjusted_means = zip(
        *collect_sorted_rows(reviewer_adjusted_ratings(spark, source_dir))
    )
    assert list(zip(merchant_ids, counts)) == list(
        zip(np.unique(merchants), merchant_one_hot.sum(axis=0))
    )
    assert raw_means == pytest.approx(
        ratings @ merchant_one_hot / merchant_one_hot.sum(axis=0)
    )
    assert adjusted_means == pytest.approx(
        ratings.mean() + effects[: len(merchant_ids)], abs=1e-4
    )


def test_adjusted_ratings_match_ridge_fit(spark, sample_dir):
    assert_ratings_match_ridge_fit(spark, sample_dir)


def test_adjusted_ratings_match_ridge_fit_with_hot_keys(
    spark, messy_dir, small_hot_keys
):
    assert_ratings_match_ridge_fit(spark, messy_dir)


def test_adjusted_ratings_are_empty_without_reviews(spark, empty_dir):
    assert reviewer_adjusted_ratings(spark, empty_dir).isEmpty()
