"""Check that every report with a SQL spec returns the same results as that spec."""

import pytest

from tests.support import assert_matches_spec
from vouchermart.reports import REPORTS
from vouchermart.specs import list_spec_names

EXACT_REPORTS = [name for name in REPORTS if name in list_spec_names()]


@pytest.mark.parametrize("name", EXACT_REPORTS)
def test_report_matches_sql_spec(spark, source_dir, name):
    assert_matches_spec(REPORTS[name](spark, source_dir), name, source_dir)


@pytest.mark.parametrize("name", EXACT_REPORTS)
def test_report_matches_sql_spec_with_large_data_plans(
    spark, messy_dir, large_data_plans, name
):
    assert_matches_spec(REPORTS[name](spark, messy_dir), name, messy_dir)
