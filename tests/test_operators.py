"""Tests for the distributed operators against plain Python reference implementations."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id, when

from tests.support import edit_distance, executed_plan, collect_sorted_rows
from vouchermart.operators.apportion import apportion
from vouchermart.operators.components import connected_components
from vouchermart.operators.joins import filter_by_keys, skew_join
from vouchermart.operators.key_groups import KeyGroups
from vouchermart.operators.overlap import OverlapThresholds, find_overlapping_pairs
from vouchermart.operators.propagation import ConvergenceError, solve_fixed_point
from vouchermart.operators.running import (
    running_row_number,
    running_min,
    running_sum,
    with_running_aggregates,
)
from vouchermart.operators.similar_text import find_near_duplicates


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: a third of the rows have key 0 and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 5000)
    return spark.range(0, 300_000, 1, 8).select(key.alias("key"), "id")


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_key_groups_join_matches_plain_join_and_keeps_hot_key_distributed(
    spark, lopsided, how
):
    lookup_df = spark.range(0, 5000, 2).select(
        col("id").alias("key"), lit(1).alias("found")
    )
    groups = KeyGroups.of(lopsided, "key")
    assert collect_sorted_rows(groups.hot.select("key").distinct()) == [(None,), (0,)]
    joined_df = groups.join(lookup_df, how).rows()
    aggregates = [count("*"), F.sum("id"), F.sum("found")]
    assert (
        joined_df.agg(*aggregates).first()
        == lopsided.join(lookup_df, "key", how).agg(*aggregates).first()
    )
    assert largest_task_share(joined_df.filter("key = 0")) < 0.2


def test_key_groups_without_hot_keys_shuffle_each_side_once(spark):
    df = spark.range(10_000).select((col("id") % 5000).alias("key"), "id")
    lookup_df = spark.range(5000).groupBy((col("id") % 999).alias("key")).count()
    joined_df = (
        KeyGroups.of(df, "key").distinct().join(lookup_df).rows().groupBy("key").sum()
    )
    assert executed_plan(joined_df).count("Exchange") == 2


def test_skew_join_splits_hot_key_between_aggregations(spark, lopsided, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    key_counts_df = lopsided.groupBy("key").count()
    plain_join_df = lopsided.join(key_counts_df, "key").groupBy("key").sum()
    skew_join_df = skew_join(lopsided, key_counts_df, "key").groupBy("key").sum()
    assert "skew=true" not in executed_plan(plain_join_df)
    assert "skew=true" in executed_plan(skew_join_df)
    assert collect_sorted_rows(skew_join_df) == collect_sorted_rows(plain_join_df)


@pytest.mark.parametrize("wanted", [[], [3, 7, 20]])
def test_filter_by_keys_keeps_only_matching_keys(spark, wanted):
    keys_df = spark.createDataFrame([(key,) for key in wanted], "id long")
    (filtered_df,) = filter_by_keys([spark.range(10)], keys_df)
    assert collect_sorted_rows(filtered_df) == [(key,) for key in wanted if key < 10]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_accumulate_across_partitions(spark, configure, keys):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, 1, 2, 2, 2, 2, 3]),
            position,
            rng.choice([None, None, *range(-99, 99)]),
        )
        for position in range(400)
    ]
    actual_df = with_running_aggregates(
        spark.createDataFrame(rows, "key int, place int, value long"),
        keys,
        [desc("place")],
        number=running_row_number(),
        total=running_sum("value"),
        least=running_min("value"),
    )
    values_by_key, expected = defaultdict(list), set()
    for key, position, value in reversed(rows):
        window_values = values_by_key[key if keys else "all"]
        window_values.append(value)
        non_null = [v for v in window_values if v is not None]
        total = sum(non_null) if non_null else None
        expected.add(
            (
                key,
                position,
                value,
                len(window_values),
                total,
                min(non_null, default=None),
            )
        )
    assert set(collect_sorted_rows(actual_df)) == expected and actual_df.count() == len(
        rows
    )


def allocate_by_largest_remainder(amount, weights):
    if not any(weights.values()):
        weights = dict.fromkeys(weights, 1)
    quotas = {
        item: divmod(abs(amount) * w, sum(weights.values()))
        for item, w in weights.items()
    }
    unallocated = abs(amount) - sum(quotient for quotient, _ in quotas.values())
    rounded_up = sorted(quotas, key=lambda item: (-quotas[item][1], item))[:unallocated]
    return {
        item: (-1 if amount < 0 else 1) * (quotas[item][0] + (item in rounded_up))
        for item in quotas
    }


def test_apportion_uses_largest_remainder_for_regular_and_hot_keys(
    spark, small_hot_keys
):
    rng = random.Random(2)
    weight_pools = [[None, -4, 0], [1, 1, 2, 7, 10**15]]
    items, expected = [], []
    for group in range(40):
        cost = rng.choice([0, 1, -101, 1000, 10**17 + 1])
        weights = {
            item: rng.choice(weight_pools[group % 4 > 0])
            for item in range(rng.randint(1, 10))
        }
        shares = allocate_by_largest_remainder(
            cost, {item: max(w or 0, 0) for item, w in weights.items()}
        )
        items += [(group, item, weight, cost) for item, weight in weights.items()]
        expected += [
            (group, item, weight, shares[item]) for item, weight in weights.items()
        ]
    items_df = spark.createDataFrame(
        items, "group long, item long, weight long, cost long"
    )
    assert (
        collect_sorted_rows(
            apportion(KeyGroups.of(items_df, "group"), ["cost"], "weight", "item")
        )
        == expected
    )


def test_connected_components_on_long_path_star_and_random_edges(spark):
    rng = random.Random(3)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(400, 500)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_rows(actual_df) == sorted(
        (n, min(members)) for n, members in components.items() if n > min(members)
    )


@pytest.mark.parametrize(
    "rule",
    [
        OverlapThresholds(),
        OverlapThresholds(min_shared=3),
        OverlapThresholds(min_size=4, min_jaccard=Fraction(1, 5)),
    ],
    ids=["any", "count", "share"],
)
def test_overlapping_pairs_match_brute_force(spark, rule):
    rng = random.Random(4)
    sets = {
        owner: {int(rng.paretovariate(0.5)) % 60 for _ in range(rng.randint(1, 25))}
        for owner in range(70)
    }
    members = [
        (owner, element) for owner, elements in sets.items() for element in elements
    ]
    actual_df = find_overlapping_pairs(
        spark.createDataFrame(members, "owner long, element long"), rule, 7
    )
    assert collect_sorted_rows(actual_df) == [
        (a, b, len(sets[a]), len(sets[b]), shared_count)
        for a, b in combinations(sets, 2)
        if (shared_count := len(sets[a] & sets[b])) >= rule.min_shared
        and min(len(sets[a]), len(sets[b])) >= rule.min_size
        and shared_count >= rule.min_jaccard * len(sets[a] | sets[b])
    ]


def test_near_duplicates_match_brute_force_for_short_long_and_repetitive_texts(spark):
    rng, letters = random.Random(5), "ab é😀"

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 2)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *letters])
                + text[position + rng.randint(0, 1) :]
            )
        return text or "a"

    # Most scopes have only two or three texts, because in a large scope texts branch at every position.
    rows = []
    for scope in range(400):
        alphabet = letters[: rng.randint(1, 5)]
        base_text = "".join(rng.choices(alphabet, k=rng.choice([1, 2, 3, 6, 12, 90])))
        for _ in range(rng.choice([2, 2, 3]) if scope else 60):
            rows.append((len(rows), str(scope), apply_random_edits(base_text)))
    actual_df = find_near_duplicates(
        spark.createDataFrame(rows, "id long, scope string, text string")
    )
    assert collect_sorted_rows(actual_df) == [
        (a, b, scope, distance)
        for (a, scope, text_a), (b, other_scope, text_b) in combinations(rows, 2)
        if scope == other_scope and (distance := edit_distance(text_a, text_b)) <= 2
    ]


@pytest.fixture
def ring(spark):
    """Return a five-node cycle and its step function; each node passes 90% of its value to the next."""
    nodes_df = spark.createDataFrame(
        [(node, float(node), 0.9, 1e-8) for node in range(5)],
        "node long, constant double, scale double, tolerance double",
    )
    return nodes_df, lambda values_df: values_df.withColumn(
        "node", (col("node") + 1) % 5
    )


def test_solve_fixed_point_matches_exact_linear_solution(ring):
    expected = np.linalg.solve(
        np.eye(5) - 0.9 * np.roll(np.eye(5), 1, axis=0), np.arange(5)
    )
    assert dict(collect_sorted_rows(solve_fixed_point(*ring))) == pytest.approx(
        dict(enumerate(expected)), abs=1e-6
    )


def test_solve_fixed_point_raises_when_not_converged(ring):
    with pytest.raises(ConvergenceError):
        solve_fixed_point(*ring, max_iterations=2)
