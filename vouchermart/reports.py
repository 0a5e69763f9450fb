"""Registry of reports by name. Each report takes a SparkSession and the source directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from vouchermart.audits import reconciliation, refresh_effects, source_quality, volumes
from vouchermart.customers import active_buyers, loyalty, promotions
from vouchermart.finance import allocation, ledger, settlement
from vouchermart.merchants import audiences, documents, flow, identity
from vouchermart.models import (
    demand_forecast,
    payment_failure,
    promo_uplift,
    recommendations,
    refunds,
    repeat_purchase,
    segments,
    suspicious_buyers,
)
from vouchermart.payments import attempts, recovery
from vouchermart.ratings import averages, corrections
from vouchermart.revenue import breakdowns, deals, merchant_sales, redemption, vouchers
from vouchermart.storage import publish
from vouchermart.supply import availability, demand

REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        source_quality.source_column_profile,
        source_quality.orphan_key_audit,
        source_quality.unmapped_code_audit,
        source_quality.mapping_id_repairs,
        volumes.source_volume_audit,
        reconciliation.order_total_reconciliation,
        reconciliation.paid_flag_reconciliation,
        refresh_effects.payment_fanout_overcount,
        refresh_effects.catalog_fanout_overcount,
        refresh_effects.dropped_outlet_audit,
        breakdowns.daily_platform_revenue,
        breakdowns.city_category_revenue_rollup,
        breakdowns.chain_account_revenue,
        breakdowns.approx_order_value_quantiles,
        merchant_sales.merchant_trailing_billing,
        merchant_sales.merchant_revenue_concentration,
        deals.top_deals_per_city,
        deals.deals_bought_together,
        deals.approx_heavy_deals,
        vouchers.deal_type_voucher_outcomes,
        vouchers.unredeemed_voucher_aging,
        redemption.voucher_redemption_curves,
        allocation.voucher_cost_allocation,
        ledger.voucher_ledger,
        ledger.deal_profitability,
        settlement.merchant_settlement_statement,
        attempts.gateway_daily_failures,
        attempts.payment_mix_and_retries,
        recovery.unpaid_order_recovery,
        loyalty.customer_cohort_retention,
        loyalty.customer_rfm_scores,
        promotions.promo_code_performance,
        promotions.promo_reuse_bursts,
        active_buyers.approx_trailing_buyers,
        availability.outlet_status_history,
        availability.city_live_supply,
        availability.merchant_monthly_churn,
        demand.outlet_day_sales,
        demand.sales_outside_live_days,
        averages.merchant_rating_scorecard,
        averages.running_inhouse_rating,
        averages.rating_band_sales,
        corrections.review_voucher_verification,
        corrections.reviewer_adjusted_ratings,
        documents.merchant_catalog_documents,
        identity.merchant_duplicate_candidates,
        identity.merchant_ownership_groups,
        audiences.merchant_audience_overlap,
        flow.merchant_flow_rank,
        payment_failure.payment_failure_model,
        refunds.voucher_refund_model,
        repeat_purchase.repeat_purchase_model,
        recommendations.merchant_recommendations,
        segments.customer_segments,
        demand_forecast.category_demand_forecast,
        promo_uplift.promo_uplift_estimate,
        suspicious_buyers.suspicious_buyer_scores,
    )
}


def get_report_options(name: str) -> dict[str, Any]:
    """Return a report's configurable keyword arguments and their defaults."""
    return {
        option: parameter.default
        for option, parameter in inspect.signature(REPORTS[name]).parameters.items()
        if option not in ("spark", "source_dir", "target_dir")
    }


def publish_report(
    spark: SparkSession, name: str, source_dir: str, target_dir: str, **options: Any
) -> DataFrame:
    """Run a report, overwrite the table of the same name in ``target_dir``, and return it."""
    report = REPORTS[name]
    if "target_dir" in inspect.signature(report).parameters:
        return report(spark, source_dir, target_dir, **options)
    return publish(report(spark, source_dir, **options), name, target_dir)
