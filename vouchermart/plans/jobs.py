"""Entry points for loading the reporting tables: both jobs, a single job or a single table.

Each writes to ``target_dir``, or to a new scratch directory if omitted, and returns the written
data. The run date defaults to yesterday.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vouchermart.periods import YEAR_END
from vouchermart.plans.loads import build_from_sources, get_reporting_table
from vouchermart.plans.refresh import RefreshAttempt
from vouchermart.sources import Sources
from vouchermart.storage import scratch_folder


def nightly_refresh_status(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Run both jobs and return the status and row count of each of the eleven tables."""
    refresh = RefreshAttempt(
        Sources(spark, source_dir), _resolve_target_dir(spark, target_dir), run_date
    )
    refresh.run()
    return refresh.recorded_status().select(
        "job", "table_name", "run_date", "status", "row_count"
    )


def year_end_refresh_status(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Run ``nightly_refresh_status`` for the last day of the business year."""
    return nightly_refresh_status(spark, source_dir, target_dir, YEAR_END)


def transaction_refresh(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Rebuild the five order tables and return the final table of vouchers by payment outcome."""
    refresh = RefreshAttempt(
        Sources(spark, source_dir), _resolve_target_dir(spark, target_dir), run_date
    )
    refresh.run(["transaction"])
    return refresh.tables["transaction_final"].read()


def merchant_refresh(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Rebuild the six merchant tables and return the final rated catalog by reporting date."""
    refresh = RefreshAttempt(
        Sources(spark, source_dir), _resolve_target_dir(spark, target_dir), run_date
    )
    refresh.run(["merchant"])
    return refresh.tables["merchant_final"].read()


def load_table(
    spark: SparkSession, source_dir: str, name: str, target_dir: str | None = None
) -> DataFrame:
    """Overwrite one reporting table directly from the sources, leaving other tables unchanged."""
    table = get_reporting_table(spark, _resolve_target_dir(spark, target_dir), name)
    table.replace(build_from_sources(Sources(spark, source_dir), name))
    return table.read()


def transaction_headerline(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load each voucher with its order, local order date, gross billing and gross revenue."""
    return load_table(spark, source_dir, "transaction_headerline", target_dir)


def transaction_headerlinebom(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load each voucher's billing and revenue with its order's merchant-funded cashback."""
    return load_table(spark, source_dir, "transaction_headerlinebom", target_dir)


def transaction_credit(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the distinct outcomes of each order's credit payments."""
    return load_table(spark, source_dir, "transaction_credit", target_dir)


def transaction_cash(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the distinct outcomes of each order's cash payments."""
    return load_table(spark, source_dir, "transaction_cash", target_dir)


def transaction_final(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the vouchers by payment outcome without writing the four upstream tables."""
    return load_table(spark, source_dir, "transaction_final", target_dir)


def merchant_part1(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the deal catalog of the published merchants."""
    return load_table(spark, source_dir, "merchant_part1", target_dir)


def rating_source_zt(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the distinct merchant ratings from external review sites."""
    return load_table(spark, source_dir, "rating_source_zt", target_dir)


def rating_source_nb_without_avg(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the in-house ratings by reviewed order, merchant and deal."""
    return load_table(spark, source_dir, "rating_source_nb_without_avg", target_dir)


def rating_source_nb(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the daily average in-house rating of merchants without external reviews."""
    return load_table(spark, source_dir, "rating_source_nb", target_dir)


def merchant_part2(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load each outlet's daily deal records with live flag and rating."""
    return load_table(spark, source_dir, "merchant_part2", target_dir)


def merchant_final(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the rated catalog by reporting date without writing the five upstream tables."""
    return load_table(spark, source_dir, "merchant_final", target_dir)


def _resolve_target_dir(spark: SparkSession, target_dir: str | None) -> str:
    return target_dir or scratch_folder(spark, "tables")
