"""Estimate the causal effect of promo codes on subsequent billing."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    log,
    nullif,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from vouchermart.functions.codes import promo_code
from vouchermart.functions.dates import (
    calendar_window,
    local_date,
    order_date,
    ordered_by,
)
from vouchermart.functions.money import discount
from vouchermart.functions.numbers import total
from vouchermart.operators.joins import skew_join, union_by_name
from vouchermart.periods import YEAR_END
from vouchermart.sources import Sources
from vouchermart.staging.orders import (
    aggregate_lines_by_order,
    purchases,
    with_order_facts,
)
from vouchermart.storage import materialize

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96

# Billing types supported as the outcome metric.
OUTCOMES = ("vouchers", "outlet_bills")


def promo_uplift_estimate(
    spark: SparkSession,
    source_dir: str,
    as_of: date = YEAR_END,
    horizon_days: int = 60,
    min_controls: int = 5,
    outcome: str = "vouchers",
) -> DataFrame:
    """Estimate each code's gross billing uplift per buyer in the ``horizon_days`` after first use.

    Promo users differ from other buyers, so an unadjusted comparison (``naive_uplift``) suffers
    from selection bias. Coarsened exact matching instead compares each first use with non-promo
    purchases of similar value, by buyers with a similar history who never used that code. Controls
    come from the same day, falling back to the same month if there are fewer than ``min_controls``.
    Uses that still have too few controls count in ``buyers`` but not in ``matched_buyers``. Uses
    whose horizon extends past ``as_of`` are excluded from both. Amounts are in major units per
    matched buyer.

    ``outcome`` selects the subsequent spend to measure: ``vouchers``, or ``outlet_bills`` paid
    through the marketplace. The estimate is causal only to the extent that the matched covariates
    explain who uses a code.
    """
    if outcome not in OUTCOMES:
        raise ValueError(f"outcome must be one of {', '.join(OUTCOMES)}")
    sources = Sources(spark, source_dir)
    billing = aggregate_lines_by_order(
        sources["order_line"], F.sum("unitprice").alias("billing")
    )
    paid_orders = purchases(
        sources["order_header"].filter(ordered_by(as_of)),
        order_date().alias("day"),
        promo_code().alias("promo_code"),
        discount().alias("discount"),
    )
    billed_orders = materialize(with_order_facts(paid_orders, billing))
    if outcome == "vouchers":
        activity = billed_orders.withColumn("spent", col("billing"))
    else:
        activity = union_by_name(billed_orders, _paid_bills(sources["outlet_bill"]))
    last_day = as_of - timedelta(horizon_days)
    purchase_days = materialize(
        _purchase_days(activity, horizon_days).filter(col("day") <= last_day)
    )
    non_promo_days = purchase_days.filter(~col("promoted"))
    first_uses = materialize(
        billed_orders.filter(col("promo_code").isNotNull())
        .groupBy("customerid", "promo_code")
        .agg(F.min(struct("day", "orderid", "discount")).alias("first"))
        .select("customerid", "promo_code", "first.day", "first.discount")
    )
    treated = skew_join(first_uses, purchase_days, ["customerid", "day"])
    treated = _with_controls(treated, non_promo_days, first_uses, min_controls)
    margin_of_error = Z_95 * col("standard_error")
    return _estimate_uplift(treated).withColumns(
        {
            "uplift_low": col("uplift") - margin_of_error,
            "uplift_high": col("uplift") + margin_of_error,
            "naive_uplift": col("later_billing")
            - non_promo_days.agg(avg("later")).scalar(),
        }
    )


def _paid_bills(bills: DataFrame) -> DataFrame:
    """Deduplicate bills and drop those with a null customer, payment date or amount."""
    return (
        bills.dropDuplicates(["billid"])
        .select(
            "customerid",
            local_date("paidat").alias("day"),
            col("amount").alias("spent"),
        )
        .dropna()
    )


def _purchase_days(activity: DataFrame, horizon_days: int) -> DataFrame:
    """Return the day and month ``strata`` and the outcome (``later``) per buyer and purchase day.

    ``promoted`` is null on days with spend but no order. Those days contribute only to ``later``.
    """
    buyer_window = calendar_window("day", "customerid")
    history_window = buyer_window.rangeBetween(Window.unboundedPreceding, -1)
    lookback_window = buyer_window.rangeBetween(-horizon_days, -1)

    def log_bucket(value: Column, base: int) -> Column:
        return floor(log(float(base), 1.5 + greatest(value, lit(0))))

    covariates = [
        log_bucket(col("billing"), 4).alias("value"),
        log_bucket(count("promoted").over(history_window), 2).alias("past_days"),
        log_bucket(count("promoted").over(lookback_window), 2).alias("recent_days"),
        bool_or("promoted").over(history_window).alias("used_codes"),
    ]
    strata = array(
        struct(lit(False).alias("is_month"), col("day").alias("start"), *covariates),
        struct(
            lit(True).alias("is_month"),
            trunc("day", "month").alias("start"),
            *covariates,
        ),
    )
    future_spend = (
        coalesce(
            F.sum("spent").over(buyer_window.rangeBetween(1, horizon_days)), lit(0)
        )
        / 100
    )
    has_promo = when(count("orderid") > 0, count("promo_code") > 0).alias("promoted")
    return (
        activity.groupBy("customerid", "day")
        .agg(*(total(name).alias(name) for name in ("billing", "spent")), has_promo)
        .select(
            "customerid",
            "day",
            "promoted",
            strata.alias("strata"),
            future_spend.alias("later"),
        )
        .filter(col("promoted").isNotNull())
    )


def _with_controls(
    treated: DataFrame,
    non_promo_days: DataFrame,
    promo_users: DataFrame,
    min_controls: int,
) -> DataFrame:
    """Add each use's control mean (``expected``) from the finest ``stratum`` with enough controls.

    A code's control totals are the totals of all buyers minus those of the code's own users, whose
    subsequent billing includes the treatment effect.
    """
    future_spend = col("later")
    moments = ["buyers", "days", "sum", "squares"]
    buyer_stats = materialize(
        non_promo_days.withColumn("stratum", explode("strata"))
        .groupBy("customerid", "stratum")
        .agg(lit(1), count("*"), F.sum(future_spend), F.sum(future_spend**2))
        .toDF("customerid", "stratum", *moments)
    )
    stratum_stats = buyer_stats.groupBy("stratum").agg(
        *(F.sum(m).alias(f"all_{m}") for m in moments)
    )
    promo_user_stats = (
        skew_join(
            promo_users.select("customerid", "promo_code"), buyer_stats, "customerid"
        )
        .groupBy("promo_code", "stratum")
        .agg(*(F.sum(m).alias(f"own_{m}") for m in moments))
    )
    num_buyers, num_days, sum_spend, sum_squares = (
        col(f"all_{m}") - coalesce(f"own_{m}", lit(0)) for m in moments
    )
    sum_sq_deviations = greatest(sum_squares - sum_spend**2 / num_days, lit(0))
    control_stats = struct(
        "stratum",
        (sum_spend / num_days).alias("expected"),
        try_divide(sum_sq_deviations, (num_days - 1) * num_buyers).alias(
            "expected_variance"
        ),
    )
    treated_strata = treated.withColumn("stratum", explode("strata"))
    candidates = skew_join(treated_strata, stratum_stats, "stratum", "left")
    return (
        skew_join(candidates, promo_user_stats, ["promo_code", "stratum"], "left")
        .groupBy("customerid", "promo_code", "discount", "later")
        .agg(
            F.min(when(num_days >= max(min_controls, 1), control_stats)).alias("finest")
        )
        .select("promo_code", "discount", "later", "finest.*")
    )


def _estimate_uplift(treated: DataFrame) -> DataFrame:
    """Compute each code's mean uplift, with a standard error from treated and control variance."""
    uplift = col("later") - col("expected")
    is_matched = col("expected").isNotNull()
    stratum_stats = treated.groupBy("promo_code", "stratum").agg(
        count("*").alias("buyers"),
        count_if(is_matched).alias("matched"),
        total(when(is_matched, col("discount"))).alias("discount"),
        F.sum("expected").alias("expected"),
        F.sum(uplift).alias("excess"),
        F.sum(uplift**2).alias("squares"),
        (count("*") ** 2 * F.max("expected_variance")).alias("control_variance"),
    )
    num_matched = nullif(F.sum("matched"), lit(0))
    sum_sq_deviations = greatest(
        F.sum("squares") - F.sum("excess") ** 2 / num_matched, lit(0)
    )
    variance = num_matched * try_divide(sum_sq_deviations, num_matched - 1) + F.sum(
        "control_variance"
    )
    return stratum_stats.groupBy("promo_code").agg(
        F.sum("buyers").alias("buyers"),
        F.sum("matched").alias("matched_buyers"),
        (F.sum("discount") / 100 / num_matched).alias("discount"),
        (F.sum(col("expected") + col("excess")) / num_matched).alias("later_billing"),
        (F.sum("expected") / num_matched).alias("expected_billing"),
        (F.sum("excess") / num_matched).alias("uplift"),
        (sqrt(variance) / num_matched).alias("standard_error"),
    )
