"""Tests for the models: holdout accuracy, data leakage and edge cases."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.messy import generate_messy_sources
from tests.support import (
    make_order_line,
    local_ms,
    make_order,
    make_outlet,
    make_payment,
    query_rows,
    collect_sorted_rows,
)
from vouchermart.models.classifier import fit_predict_probability
from vouchermart.models.demand_forecast import category_demand_forecast
from vouchermart.models.payment_failure import payment_failure_model
from vouchermart.models.promo_uplift import promo_uplift_estimate
from vouchermart.models.recommendations import merchant_recommendations
from vouchermart.models.refunds import voucher_refund_model
from vouchermart.models.repeat_purchase import repeat_purchase_model
from vouchermart.models.segments import customer_segments
from vouchermart.models.suspicious_buyers import suspicious_buyer_scores
from vouchermart.operators.propagation import ConvergenceError
from vouchermart.specs import render_spec_sql

CUTOFF_MS = local_ms("2024-04-01")

# Maps each classifier to the SQL spec of its output, excluding the final probability column.
CLASSIFIERS = {
    payment_failure_model: "later_payment_outcomes",
    voucher_refund_model: "later_voucher_outcomes",
    repeat_purchase_model: "later_repeat_purchases",
}


def roc_auc(scores, is_positive):
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.fixture(scope="module")
def large_dir(data_dir):
    return str(data_dir / "sf0.1")


@pytest.mark.parametrize("model", CLASSIFIERS)
def test_classifier_returns_probability_for_every_holdout_example(
    spark, source_dir, model
):
    actual = collect_sorted_rows(model(spark, source_dir))
    assert [row[:-1] for row in actual] == query_rows(
        source_dir, render_spec_sql(CLASSIFIERS[model])
    )
    assert all(0 <= row[-1] <= 1 for row in actual)


@pytest.mark.parametrize(
    ("model", "least_auc"),
    [
        (payment_failure_model, 0.62),
        (voucher_refund_model, 0.58),
        (repeat_purchase_model, 0.75),
    ],
)
def test_classifier_meets_holdout_auc_and_calibration_thresholds(
    spark, large_dir, model, least_auc
):
    scored_pdf = model(spark, large_dir).toPandas()
    is_positive = scored_pdf.iloc[:, -2] == 1
    probability = scored_pdf.iloc[:, -1]
    assert roc_auc(probability, is_positive) >= least_auc
    assert probability.mean() == pytest.approx(is_positive.mean(), abs=0.05)


@pytest.mark.parametrize("model", CLASSIFIERS)
def test_classifier_does_not_leak_holdout_labels(spark, messy_dir, sources_of, model):
    tables = generate_messy_sources(seed=1)
    headers = tables["order_header"]
    holdout_ids = {
        row["orderid"] for row in headers if (row["createdat"] or 0) >= CUTOFF_MS
    }
    flipped_status = {15: 16, 16: 15, 22: 23, 23: 22}

    def update_holdout_rows(name, update):
        return [
            row | update(row) if row["orderid"] in holdout_ids else row
            for row in tables[name]
        ]

    for name in ("order_line", "payment_transaction"):
        tables[name] = update_holdout_rows(
            name, lambda row: {"status": flipped_status.get(row["status"])}
        )
    if model is repeat_purchase_model:
        tables["order_header"] = update_holdout_rows(
            "order_header", lambda row: {"ispaid": "f"}
        )
    original = collect_sorted_rows(model(spark, messy_dir))
    modified = collect_sorted_rows(model(spark, sources_of(**tables)))
    assert [row[-2] for row in original] != [row[-2] for row in modified]
    assert [row[-1] for row in original] == pytest.approx(
        [row[-1] for row in modified], abs=1e-6
    )


def test_classifier_learns_small_scale_and_high_cardinality_features(spark):
    label = (col("id") % 2).alias("label")
    train_df = spark.range(60_000).select("id", label)
    for feature in (0.04 * col("label"), (col("id") % 3000).cast("string")):
        scored_df = fit_predict_probability(
            train_df, train_df.limit(3000), "label", {"feature": feature}, "chance"
        )
        assert scored_df.where(F.abs(col("chance") - col("label")) > 0.3).isEmpty()


def get_merchants_by_customer(source_dir, condition):
    """Return each customer's set of merchants from paid orders matching a SQL condition."""
    sql = f"""SELECT customerid, list(merchantid) FROM ({render_spec_sql("paid_lines")})
    WHERE customerid IS NOT NULL AND merchantid IS NOT NULL AND {condition} GROUP BY ALL"""
    return {
        customer: set(merchants) for customer, merchants in query_rows(source_dir, sql)
    }


def get_validated_recommendations(spark, source_dir):
    """Validate and return each pre-cutoff buyer's recommendations with a popularity baseline.

    The baseline is the five most popular published merchants the buyer has not bought from.
    """
    merchants_by_customer = get_merchants_by_customer(
        source_dir, f"createdat < {CUTOFF_MS}"
    )
    buyer_counts = Counter(
        merchant
        for merchants in merchants_by_customer.values()
        for merchant in merchants
    )
    published = query_rows(
        source_dir, "SELECT DISTINCT merchantid FROM merchant WHERE ispublished"
    )
    popularity_ranking = sorted(
        (m for (m,) in published if m in buyer_counts),
        key=lambda m: (-buyer_counts[m], m),
    )
    recommendations = defaultdict(list)
    for customer, *entry in collect_sorted_rows(
        merchant_recommendations(spark, source_dir)
    ):
        recommendations[customer].append(entry)
    assert recommendations.keys() <= merchants_by_customer.keys()
    results = {}
    for customer, purchased in merchants_by_customer.items():
        candidates = [
            merchant for merchant in popularity_ranking if merchant not in purchased
        ]
        ranks, merchants, scores = (
            [entry[n] for entry in recommendations[customer]] for n in range(3)
        )
        assert ranks == list(range(1, len(candidates[:5]) + 1))
        assert len(set(merchants).intersection(candidates)) == len(ranks)
        assert scores == sorted(scores, reverse=True)
        results[customer] = merchants, candidates[:5]
    return results


def test_recommends_up_to_five_new_published_merchants(spark, source_dir):
    get_validated_recommendations(spark, source_dir)


def test_recommendations_match_brute_force_scoring(spark, sample_dir):
    recency_sql = f"""SELECT customerid, merchantid, DATE '2024-04-01' - max(order_date)
    FROM ({render_spec_sql("paid_lines")})
    WHERE customerid IS NOT NULL AND merchantid IS NOT NULL AND createdat < {CUTOFF_MS}
    GROUP BY ALL"""
    merchants_sql = """SELECT DISTINCT merchantid, lower(trim(redemptionaddress.citytown)), ispublished
    FROM merchant"""
    merchants = {
        merchant: attributes
        for merchant, *attributes in query_rows(sample_dir, merchants_sql)
    }
    purchases = defaultdict(dict)
    merchant_weights = Counter()
    city_weights = Counter()
    for customer, merchant, age_days in query_rows(sample_dir, recency_sql):
        city, is_published = merchants.get(merchant, (None, False))
        purchases[customer][merchant] = city
        if is_published:
            merchant_weights[merchant] += max(0.5 ** (age_days / 21), 1e-9)
            city_weights[city] += max(0.5 ** (age_days / 21), 1e-9)
    recommendations = defaultdict(list)
    total_weight = merchant_weights.total()
    for customer, _, merchant, score in collect_sorted_rows(
        merchant_recommendations(spark, sample_dir)
    ):
        recommendations[customer].append((merchant, score))
    for customer, purchased in purchases.items():
        city_counts = Counter(city for city in purchased.values() if city is not None)
        scores = {
            merchant: weight
            * (0.5 / total_weight + city_counts[city] / city_weights[city])
            for merchant, weight in merchant_weights.items()
            if merchant not in purchased
            for city in merchants[merchant][:1]
        }
        top_scores = pytest.approx(sorted(scores.values(), reverse=True)[:5])
        assert [score for _, score in recommendations[customer]] == top_scores
        assert [
            scores[merchant] for merchant, _ in recommendations[customer]
        ] == top_scores


def test_recommends_all_candidates_when_fewer_than_five_remain(spark, sources_of):
    purchases = [(1, m) for m in range(12)] + [(2, m) for m in range(10)] + [(3, 11)]
    source_dir = sources_of(
        order_header=[
            make_order(n, customerid=customer)
            for n, (customer, _) in enumerate(purchases)
        ],
        order_line=[
            make_order_line(n, n, merchantid=merchant)
            for n, (_, merchant) in enumerate(purchases)
        ],
        merchant=[
            make_outlet(m, city=["Ashby", "Brook", None][m % 3]) for m in range(12)
        ],
    )
    results = get_validated_recommendations(spark, source_dir)
    assert [len(results[customer][0]) for customer in (1, 2, 3)] == [0, 2, 5]


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    holdout_merchants = get_merchants_by_customer(
        large_dir, f"createdat >= {CUTOFF_MS}"
    )
    hits = np.zeros(2)
    for customer, rankings in get_validated_recommendations(spark, large_dir).items():
        hits += [
            not holdout_merchants.get(customer, set()).isdisjoint(ranking)
            for ranking in rankings
        ]
    assert hits[0] >= 1.1 * hits[1]


def test_every_buyer_has_features_and_segment(spark, source_dir):
    actual = collect_sorted_rows(customer_segments(spark, source_dir))
    assert [row[:-1] for row in actual] == query_rows(
        source_dir, render_spec_sql("buyer_traits")
    )
    assert {row[-1] for row in actual} <= set(range(5))


def test_segments_are_compact(spark, sample_dir):
    buyers_pdf = customer_segments(spark, sample_dir).toPandas()
    log_spend = np.log1p(buyers_pdf.spend.astype(float).clip(lower=0))
    recency = buyers_pdf.recency_days.clip(upper=365)
    features = [
        np.log(buyers_pdf.order_count),
        log_spend,
        buyers_pdf.promo_share,
        recency,
    ]
    points = np.column_stack(
        [(feature - feature.mean()) / feature.std() for feature in features]
    )
    centroids = np.array(
        [points[buyers_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == buyers_pdf.segment).mean() >= 0.95
    assert ((points - centroids[buyers_pdf.segment]) ** 2).sum() <= (
        points**2
    ).sum() / 2


def test_identical_buyers_share_a_segment(spark, sources_of):
    source_dir = sources_of(
        order_header=[make_order(n, customerid=n) for n in range(3)]
    )
    assert (
        collect_sorted_rows(customer_segments(spark, source_dir), "segment")
        == [(0,)] * 3
    )


def test_segmentation_raises_when_not_converged(spark, sample_dir):
    with pytest.raises(ConvergenceError):
        customer_segments(spark, sample_dir, max_iterations=1)


def test_forecast_includes_oldest_history_and_zero_demand_days(spark, sources_of):
    # Two orders per day for 10 weeks, then none for 30 weeks, averages 0.5 orders per day.
    order_dates = [date(2024, 6, 2) - timedelta(days=210 + n // 2) for n in range(140)]
    source_dir = sources_of(
        order_header=[make_order(n, str(day)) for n, day in enumerate(order_dates)],
        order_line=[make_order_line(n, n) for n in range(140)],
        deal=[{"_id": 1, "categoryid": "spa"}],
    )
    forecasts = category_demand_forecast(
        spark, source_dir, half_life_days=1e6
    ).collect()
    assert [row.forecast_orders for row in forecasts] == pytest.approx(
        [0.5] * 28, rel=1e-3
    )


def test_forecast_covers_every_category_and_day(spark, source_dir):
    actual = collect_sorted_rows(category_demand_forecast(spark, source_dir))
    assert [row[:-1] for row in actual] == query_rows(
        source_dir, render_spec_sql("category_demand")
    )
    assert all(0 <= row[-1] < float("inf") for row in actual)


@pytest.mark.parametrize(("size", "most"), [("sf0.01", 1.05), ("sf0.1", 0.8)])
def test_forecast_error_is_bounded_relative_to_recent_mean_baseline(
    spark, data_dir, size, most
):
    predictions = [col("forecast_orders"), col("baseline_orders")]
    errors = [
        F.sum(F.abs(prediction - col("actual_orders"))) for prediction in predictions
    ]
    forecast_error, baseline_error = (
        category_demand_forecast(spark, str(data_dir / size)).agg(*errors).first()
    )
    assert forecast_error <= most * baseline_error


def test_uplift_separates_treatment_effect_from_selection_bias(spark, sources_of):
    # Synthetic data: LOYAL targets high spenders with no effect; BOOST adds 300 to any buyer's billing.
    rng, headers, lines = random.Random(1), [], []

    def add_order(customer, day, price, promo_code=None):
        headers.append(
            make_order(
                len(headers), str(day), customerid=customer, promocode=promo_code
            )
        )
        lines.append(make_order_line(len(lines), len(lines), unitprice=price))

    for customer in range(2000):
        base_spend = rng.choice([10_000, 200_000])
        promo_code = rng.choice(
            [None, None, "BOOST", "LOYAL" if base_spend > 10_000 else None]
        )
        day = date(2024, 4, 20) + timedelta(days=rng.randrange(5))
        add_order(customer, day, base_spend, promo_code)
        followup_spend = (
            base_spend + rng.randrange(5000) + (30_000 if promo_code == "BOOST" else 0)
        )
        add_order(customer, day + timedelta(days=30), followup_spend)
    estimates_df = promo_uplift_estimate(
        spark, sources_of(order_header=headers, order_line=lines)
    )
    boost, loyal = sorted(estimates_df.collect())
    assert boost.uplift_low < 300 < boost.uplift_high < 310
    assert -10 < loyal.uplift_low < 0 < loyal.uplift_high
    assert loyal.naive_uplift > 500


@pytest.mark.parametrize("effect", [0, 300])
def test_uplift_excludes_treated_buyers_prior_purchases_from_controls(
    spark, sources_of, effect
):
    # Synthetic data: all buyers spend 100 per day for nine days; half use a promo code on day nine.
    sales = [
        (buyer, f"2024-03-0{day}", 100, "BOOST" if day == 9 and buyer % 2 else None)
        for buyer in range(1000)
        for day in range(1, 10)
    ]
    sales += [
        (buyer, "2024-04-10", 100 + effect * (buyer % 2), None) for buyer in range(1000)
    ]
    source_dir = sources_of(
        order_header=[
            make_order(n, s[1], customerid=s[0], promocode=s[3])
            for n, s in enumerate(sales)
        ],
        order_line=[
            make_order_line(n, n, unitprice=100 * sale[2])
            for n, sale in enumerate(sales)
        ],
    )
    (boost,) = promo_uplift_estimate(spark, source_dir).collect()
    assert (boost.matched_buyers, boost.uplift) == (500, pytest.approx(effect))


def test_uplift_counts_each_outlet_bill_within_horizon_once(spark, sources_of):
    # Synthetic data: all buyers pay a bill of 100; promo users pay 40 more on the horizon's last day.
    payments = [(buyer, "2024-04-10", 100) for buyer in range(20)]
    for promo_user in range(1, 20, 2):
        payments += [
            (promo_user, "2024-04-30", 40),
            (promo_user, "2024-05-01", 999),
            (promo_user, "2024-02-20", 999),
        ]
    payments += [(None, "2024-04-10", 999), (77, "2024-04-10", 999)]
    bills = [
        {
            "billid": n,
            "customerid": payer,
            "paidat": local_ms(day),
            "amount": 100 * amount,
        }
        for n, (payer, day, amount) in enumerate(payments)
    ]
    source_dir = sources_of(
        order_header=[
            make_order(n, customerid=n, promocode="BOOST" * (n % 2)) for n in range(20)
        ],
        order_line=[make_order_line(n, n) for n in range(20)],
        outlet_bill=bills * 2,
    )
    (boost,) = promo_uplift_estimate(
        spark, source_dir, outcome="outlet_bills"
    ).collect()
    assert (boost.matched_buyers, boost.expected_billing, boost.uplift) == (10, 100, 40)
    with pytest.raises(ValueError, match="outcome"):
        promo_uplift_estimate(spark, source_dir, outcome="tips")


def test_uplift_is_estimated_only_from_matched_buyers(spark, source_dir):
    for estimate in promo_uplift_estimate(spark, source_dir).collect():
        assert estimate.matched_buyers <= estimate.buyers
        assert (estimate.uplift is None) == (estimate.matched_buyers == 0)


def test_repeated_failures_or_refunds_rank_above_single_incident(spark, sources_of):
    # Synthetic data: customer 1 fails every payment, 2 has every voucher refunded, 3 does both once.
    buyers = (
        [1] * 20
        + [2] * 20
        + [3]
        + [customer for customer in range(4, 60) for _ in range(4)]
    )
    source_dir = sources_of(
        order_header=[
            make_order(n, customerid=buyer) for n, buyer in enumerate(buyers)
        ],
        order_line=[
            make_order_line(n, n, status=16 if b in (2, 3) else 15)
            for n, b in enumerate(buyers)
        ],
        payment_transaction=[
            make_payment(n, status=23 - (b in (1, 3))) for n, b in enumerate(buyers)
        ],
    )
    scores_df = suspicious_buyer_scores(spark, source_dir)
    ranked = collect_sorted_rows(scores_df, "risk_rank", "customerid", "main_signal")
    assert ranked[:2] == [(1, 1, "failure"), (2, 2, "refund")]
    assert ranked[2][1] == 3 and ranked[3][2] is None


def test_confirmed_abusers_rank_above_cleared_buyers(spark, large_dir):
    cases_df = spark.read.parquet(f"{large_dir}/buyer_case.parquet").select(
        "customerid", "verdict"
    )
    resolved_df = cases_df.where(col("verdict").isin("ABUSE", "CLEARED")).distinct()
    scored_pdf = (
        suspicious_buyer_scores(spark, large_dir)
        .join(resolved_df, "customerid")
        .toPandas()
    )
    assert roc_auc(scored_pdf.score, scored_pdf.verdict == "ABUSE") >= 0.85


def test_every_buyer_has_a_risk_rank(spark, source_dir):
    ranked = collect_sorted_rows(
        suspicious_buyer_scores(spark, source_dir), "risk_rank", "score"
    )
    ((buyer_count,),) = query_rows(
        source_dir, "SELECT count(DISTINCT customerid) FROM order_header"
    )
    assert [rank for rank, _ in ranked] == list(range(1, buyer_count + 1))
    assert [score for _, score in ranked] == sorted(
        (score for _, score in ranked), reverse=True
    )
