"""Test helpers for writing small source tables and comparing results against DuckDB."""

import math
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from vouchermart.operators import sizing
from vouchermart.operators.key_groups import KeyGroups
from vouchermart.sources import SCHEMAS
from vouchermart.specs import render_spec_sql

LOCAL_ZONE = timezone(timedelta(hours=5, minutes=30))


def local_ms(local_time):
    """The epoch milliseconds of a local time such as '2024-03-01 10:00'."""
    return round(
        datetime.fromisoformat(local_time).replace(tzinfo=LOCAL_ZONE).timestamp() * 1000
    )


def write_rows(path, source, rows):
    """Write dicts as a Parquet file with a source's schema; missing fields are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[source])), path
    )


def write_sources(folder, **tables):
    """Write all source tables to a folder and return its path; omitted tables are written empty."""
    assert tables.keys() <= SCHEMAS.keys()
    for name in SCHEMAS:
        write_rows(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_order(orderid, time="2024-03-01 12:00", **overrides):
    """Build an order header row, paid by default."""
    defaults = {
        "customerid": 1,
        "source": "web",
        "ispaid": "t",
        "totalprice": 1000,
        "payable": 1000,
    }
    return {"orderid": orderid, "createdat": local_ms(time), **defaults, **overrides}


def make_order_line(orderid, orderlineid, **overrides):
    """Build an order line row, redeemed by default."""
    defaults = {
        "unitprice": 1000,
        "marginpercentage": 10,
        "status": 15,
        "merchantid": 1,
        "dealid": 1,
    }
    return {"orderid": orderid, "orderlineid": orderlineid, **defaults, **overrides}


def make_payment(orderid, **overrides):
    """Build a payment row, a successful cash payment by default."""
    defaults = {"transactiontype": 2, "paymentmode": 1, "status": 23, "paymentflag": 2}
    return {"orderid": orderid, **defaults, **overrides}


def make_outlet(merchantid, name="Cafe", city="Northtown", ispublished=True):
    """Build a merchant row."""
    profile = {
        "name": name,
        "ispublished": ispublished,
        "redemptionaddress": {"citytown": city},
    }
    return {"merchantid": merchantid, **profile}


def make_mapping(dealid, merchants, chains=(), accounts=(), kind="deal"):
    """Build a deal mapping row."""
    ids_by_entity = {
        "merchant": merchants,
        "chain": chains,
        "businessaccount": accounts,
    }
    mappings = {
        name: [{"id": str(key)} for key in keys] for name, keys in ids_by_entity.items()
    }
    return {"id": str(dealid), "type": kind, "mappings": mappings}


def make_review(merchantid, rating, *vouchers, source="INHOUSE"):
    """Build a review row for vouchers given as (orderid, dealid) pairs."""
    context = {
        "vouchers": [
            {"orderid": orderid, "dealid": dealid} for orderid, dealid in vouchers
        ]
    }
    return {
        "tomemberid": merchantid,
        "source": source,
        "rating": rating,
        "ratingcontext": context,
    }


def make_outlet_report(day, merchant_id=1, deal_id=1, status="Live Outlet"):
    """Build an outlet report row for an ISO date such as '2024-03-01'."""
    ids = {"merchant_id": merchant_id, "deal_id": deal_id}
    return {
        "reporting_date": date.fromisoformat(day),
        **ids,
        "outlet_live_status": status,
    }


def run_duckdb_query(folder, sql):
    """Run SQL in DuckDB against the source tables in a folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def query_rows(folder, sql):
    """Return the result of ``run_duckdb_query`` as a sorted list of tuples."""
    return _sorted_rows(run_duckdb_query(folder, sql))


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(
        map(tuple, df.select(*(columns or df.columns)).collect()), key=_sort_key
    )


def assert_matches_spec(df, spec_name, folder):
    """Assert that the DataFrame's schema and rows match the result of the named SQL spec."""
    assert_same_table(df, run_duckdb_query(folder, render_spec_sql(spec_name)))


def assert_same_table(df, expected):
    """Assert that the DataFrame's schema and rows match an Arrow table, ignoring row order."""
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    actual_rows = _sorted_rows(df.toArrow())
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def edit_distance(left, right):
    """Return the Levenshtein distance between two strings, in code points."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def executed_plan(df):
    """Execute a DataFrame and return its final adaptive (AQE) physical plan as text."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def expect_small_tasks(folder):
    """Set rows per task to 1/12 of the order lines and assert the block partitions accordingly."""
    ((line_count,),) = query_rows(folder, "SELECT count(*) FROM order_line")
    original_of, captured_groups = KeyGroups.of, []

    def capture_groups(*args, **kwargs):
        captured_groups.append(groups := original_of(*args, **kwargs))
        return groups

    with patch.object(sizing, "ROWS_PER_TASK", line_count // 12), patch.object(
        KeyGroups, "of", capture_groups
    ):
        yield
    lines_df = next(
        groups.ordinary
        for groups in captured_groups
        if "orderlineid" in groups.ordinary.columns
    )
    partition_sizes = [
        row["count"] for row in lines_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) > sizing.get_shuffle_partitions(lines_df)
        and max(partition_sizes) < line_count / 6
    )


def _sorted_rows(table):
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row):
    nested_types = list | dict
    return [
        (value is not None, repr(value) if isinstance(value, nested_types) else value)
        for value in row
    ]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
