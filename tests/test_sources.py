"""Tests for reading source tables and ingesting their CSV and JSON exports."""

from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, lit, struct

from tests.support import local_ms, make_order, collect_sorted_rows
from vouchermart.operators.joins import union_by_name
from vouchermart.sources import SCHEMAS, SchemaMismatch, Sources, read_checked
from vouchermart.sources.exports import CSV_DIALECT, ingest_orders, ingest_reviews
from vouchermart.sources.footers import sample_file_per_schema

CSV_HEADER = ",".join(SCHEMAS["order_header"].names)


@pytest.fixture
def export_of(tmp_path):
    """Provide a function that writes lines to a single-file export and returns its directory."""

    def write_export(*lines):
        (tmp_path / "export").mkdir()
        (tmp_path / "export" / "part-0").write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )
        return str(tmp_path / "export")

    return write_export


@pytest.mark.parametrize("name", SCHEMAS)
def test_sample_data_matches_declared_schema(spark, sample_dir, name):
    assert Sources(spark, sample_dir).checked(name).schema == SCHEMAS[name]


def test_schema_mismatch_lists_all_missing_columns_and_type_errors(
    spark, messy_dir, target_dir
):
    deals_df = Sources(spark, messy_dir)["deal"]
    invalid_units = array(struct(lit("PAL").alias("kind")))
    deals_df.withColumns({"categoryid": lit(7), "units": invalid_units}).write.parquet(
        target_dir
    )
    with pytest.raises(SchemaMismatch) as exc_info:
        read_checked(spark, "deal", target_dir)
    assert str(exc_info.value).split("; ")[:-1] == [
        "deal.categoryid is int, expected string",
        "deal.units[].contracttype is missing, expected string",
    ]


@pytest.mark.parametrize("bad_file", ["a", "z"])
@pytest.mark.parametrize(
    "bad_columns", [{"amount": [5]}, {}, {"cashbackamount": ["5"]}]
)
def test_schema_drift_is_detected_in_any_file(spark, tmp_path, bad_file, bad_columns):
    for filename in "bcd":
        pq.write_table(
            pa.table({"orderid": [1], "cashbackamount": [5]}), tmp_path / filename
        )
    assert read_checked(spark, "order_bom", str(tmp_path)).count() == 3
    pq.write_table(pa.table({"orderid": [1], **bad_columns}), tmp_path / bad_file)
    with pytest.raises(SchemaMismatch, match=f"cashbackamount is .*/{bad_file}$"):
        read_checked(spark, "order_bom", str(tmp_path))


def test_validation_samples_one_file_when_partitions_share_schema(
    spark, sources_of, tmp_path
):
    path = str(tmp_path / "with space")
    orders_df = Sources(
        spark, sources_of(order_header=[make_order(1), make_order(2, source="a:b")])
    )["order_header"]
    orders_df.write.parquet(path, partitionBy="source")
    assert len(sample_file_per_schema(spark, path)) == 1
    assert collect_sorted_rows(read_checked(spark, "order_header", path), "source") == [
        ("a:b",),
        ("web",),
    ]


def test_validation_ignores_extra_columns_column_order_and_case(spark, target_dir):
    file_schema = "note string, CashbackAmount long, OrderId long"
    spark.createDataFrame([("x", 250, 1)], file_schema).write.parquet(target_dir)
    assert collect_sorted_rows(read_checked(spark, "order_bom", target_dir)) == [
        (1, 250)
    ]


def test_csv_round_trip_preserves_all_distinct_orders(
    spark, source_dir, tmp_path, target_dir
):
    orders_df = Sources(spark, source_dir)["order_header"]
    orders_df.write.options(**CSV_DIALECT).csv(str(tmp_path / "export"))
    ingested_df = union_by_name(
        *ingest_orders(spark, str(tmp_path / "export"), target_dir)
    )
    assert collect_sorted_rows(ingested_df, *orders_df.columns) == collect_sorted_rows(
        orders_df.distinct()
    )


def test_csv_round_trip_preserves_special_characters(
    spark, sources_of, tmp_path, target_dir
):
    # Synthetic codes: every combination of up to three tokens that need special handling in CSV.
    tokens = [
        "",
        '"',
        ",",
        "\\",
        "\r",
        "\n",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "NULL",
        "😀",
    ]
    codes = [None, *sorted({"".join(parts) for parts in product(tokens, repeat=3)})]
    rows = [
        make_order(orderid, source=code, promocode=code)
        for orderid, code in enumerate(codes)
    ]
    orders_df = Sources(spark, sources_of(order_header=rows))["order_header"]
    orders_df.write.options(**CSV_DIALECT).csv(str(tmp_path / "export"))
    loaded_df, _ = ingest_orders(spark, str(tmp_path / "export"), target_dir)
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(orders_df)


def test_invalid_orders_are_quarantined_with_first_matching_reason(
    spark, export_of, target_dir
):
    epoch_ms = local_ms("2024-03-01")
    # Synthetic orders, most of them intentionally invalid.
    export_dir = export_of(
        CSV_HEADER,
        f"1,7,web,t,100,100,{epoch_ms},",
        f"1,7,web,t,100,100,{epoch_ms},",
        "2,7,web,T,,100,,",
        f"3,7,web,T,,100,{epoch_ms // 1000},",
        f"4,7,web,T,,100,{epoch_ms},",
        f"5,7,web,T,100,101,{epoch_ms},",
        f"6,7,web,T,100,0,{epoch_ms},",
        f"7,seven,web,t,100,100,{epoch_ms},",
    )
    loaded_df, quarantined_df = ingest_orders(spark, export_dir, target_dir)
    assert collect_sorted_rows(loaded_df, "orderid") == [(1,)]
    assert collect_sorted_rows(quarantined_df, "orderid", "reject_reason") == [
        (2, "NO_TIME"),
        (3, "BAD_TIME"),
        (4, "NO_AMOUNT"),
        (5, "BAD_AMOUNT"),
        (6, "BAD_PAID_FLAG"),
        (7, "MALFORMED"),
    ]
    assert quarantined_df.filter("orderid = 7").first().raw_text.startswith("7,seven,")


def test_json_round_trip_preserves_all_reviews(spark, source_dir, tmp_path, target_dir):
    reviews_df = Sources(spark, source_dir)["ratings_and_reviews"]
    reviews_df.write.json(str(tmp_path / "export"))
    loaded_df, quarantined_df = ingest_reviews(
        spark, str(tmp_path / "export"), target_dir
    )
    context = col("ratingcontext")
    expected = collect_sorted_rows(
        reviews_df, *reviews_df.columns[:3], context.isNotNull(), context["vouchers"]
    )
    assert collect_sorted_rows(loaded_df) == expected
    assert quarantined_df.isEmpty()


def test_malformed_reviews_are_quarantined_with_raw_text(spark, export_of, target_dir):
    # Synthetic lines, intentionally malformed.
    malformed_lines = [
        '{"tomemberid": 1, "rating": 4',
        '{"tomemberid": 1, "rating": "four"}',
        '{"rating": 4}{"rating": 5}',
        '{"rating": 4}, {"rating": 5}',
        '{"ratingcontext": {"vouchers": 7}}',
        '[{"rating": 4}]',
        "null",
        "not JSON",
    ]
    export_dir = export_of('{"tomemberid": 9007199254740993}', "{}", *malformed_lines)
    loaded_df, quarantined_df = ingest_reviews(spark, export_dir, target_dir)
    assert collect_sorted_rows(loaded_df, "tomemberid") == [
        (None,),
        (9_007_199_254_740_993,),
    ]
    assert collect_sorted_rows(quarantined_df, "raw_text") == [
        (line,) for line in sorted(malformed_lines)
    ]
