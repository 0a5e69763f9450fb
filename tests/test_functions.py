"""Tests for the local time, money and code column expressions."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import struct

from tests.support import LOCAL_ZONE, local_ms
from vouchermart.functions import codes, dates, money, numbers


def evaluate(spark, schema, rows, expression):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Kiritimati"])
def test_local_date_and_hour_ignore_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    midnights = [local_ms(day) for day in ("2024-03-01", "1970-01-01", "1969-07-20")]
    timestamps = [
        midnight + offset
        for midnight in midnights
        for offset in (-1, 0, 3_599_999, 3_600_000)
    ]
    actual = evaluate(
        spark,
        "createdat long",
        [(ts,) for ts in timestamps],
        struct(dates.order_date(), dates.order_month(), dates.order_hour()),
    )
    local_times = [datetime.fromtimestamp(ts / 1000, LOCAL_ZONE) for ts in timestamps]
    assert actual == [
        (dt.date(), dt.date().replace(day=1), dt.hour) for dt in local_times
    ]


def test_order_date_is_null_for_null_or_out_of_range_timestamps(spark):
    timestamps = [(None,), (2**63 - 1,), (-(2**63),)]
    assert (
        evaluate(spark, "createdat long", timestamps, dates.order_date()) == [None] * 3
    )


def test_date_predicates_use_local_midnight_as_boundary(spark):
    day = date(2024, 3, 1)
    timestamps = [
        (local_ms(date_str) + offset,)
        for date_str in ("2024-03-01", "2024-03-02")
        for offset in (-1, 0)
    ]
    predicates = struct(dates.ordered_before(day), dates.ordered_by(day))
    assert evaluate(spark, "createdat long", timestamps, predicates) == [
        (True, True),
        (False, True),
        (False, True),
        (False, False),
    ]


def test_major_units_are_exact_beyond_double_precision(spark):
    amounts = [(1,), (-250,), (999_999_999_999_999_999,), (None,)]
    assert evaluate(spark, "amount long", amounts, money.major_units("amount")) == [
        Decimal("0.01"),
        Decimal("-2.50"),
        Decimal("9999999999999999.99"),
        None,
    ]


def test_flat_commission_overrides_margin_even_when_zero(spark):
    lines = [
        (150, 10, 999),
        (0, 10, 999),
        (None, 7, 999),
        (None, None, 999),
        (None, 7, None),
    ]
    schema = "flatcommission long, marginpercentage int, unitprice long"
    assert evaluate(spark, schema, lines, money.revenue(money.commission())) == [
        Decimal("1.5"),
        Decimal(0),
        Decimal("0.6993"),
        None,
        None,
    ]


def test_rounded_mean_rounds_half_away_from_zero(spark):
    cases = [
        (total, count)
        for total in (-201, -33, 0, 10, 33, 201)
        for count in (1, 3, 8, 200)
    ]
    actual = evaluate(
        spark, "s long, n long", [*cases, (0, 0)], numbers.rounded_mean("s", "n")
    )
    expected = [
        (Decimal(s) / n).quantize(Decimal("0.01"), ROUND_HALF_UP) for s, n in cases
    ]
    assert actual == [*expected, None]


def test_unknown_and_null_codes_decode_to_null(spark):
    gateway = codes.decode("mode", codes.PAYMENT_GATEWAYS)
    actual = evaluate(spark, "mode int", [(0,), (4,), (5,), (9,), (None,)], gateway)
    assert actual == ["Credits", "Citrus", "Citrus", None, None]


def test_promo_codes_are_trimmed_and_uppercased(spark):
    raw_codes = [(" save10 ",), ("SAVE 10",), ("  ",), ("",), (None,)]
    actual = evaluate(spark, "promocode string", raw_codes, codes.promo_code())
    assert actual == ["SAVE10", "SAVE 10", None, None, None]
