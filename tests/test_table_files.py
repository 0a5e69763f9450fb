"""Tests for Parquet column encoding in the order tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import make_order_line, make_order, make_payment
from vouchermart.plans.jobs import load_table


@pytest.mark.parametrize("name", ["transaction_headerline", "transaction_final"])
def test_dictionary_encodes_labels_but_not_ids(spark, sources_of, target_dir, name):
    source_dir = sources_of(
        order_header=[make_order(1)],
        order_line=[
            make_order_line(1, n, merchantid=5, dealid=7, status=15) for n in range(100)
        ],
        payment_transaction=[make_payment(1)],
    )
    assert load_table(spark, source_dir, name, target_dir).count() == 100
    largest_file = max(
        Path(target_dir).rglob("*.parquet"), key=lambda path: path.stat().st_size
    )
    columns = pq.read_metadata(largest_file).row_group(0).to_dict()["columns"]
    dict_encoded = {
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    }
    assert "order_status" in dict_encoded and not dict_encoded & {
        "merchantid",
        "dealid",
    }
