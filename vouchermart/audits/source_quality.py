"""Data quality checks that detect source issues before a refresh masks them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    substring_index,
    translate,
    trim,
    unix_date,
    when,
)
from pyspark.sql.types import AtomicType, DateType, StringType, StructField

from vouchermart.functions import codes
from vouchermart.functions.numbers import total
from vouchermart.operators.joins import union_by_name
from vouchermart.sources import NIGHTLY_SOURCES, SCHEMAS, Sources
from vouchermart.staging.catalog import deal_mappings, id_as_string
from vouchermart.storage import materialize

COLUMN_TYPES = {
    f"{name}.{field.name}": field.dataType
    for name in NIGHTLY_SOURCES
    for field in SCHEMAS[name]
}

# Code values recognized by the refresh, by table and column. None represents null.
KNOWN_CODES = {
    "order_header": {"ispaid": [codes.PAID, codes.UNPAID]},
    "order_line": {"status": [*codes.VOUCHER_STATUSES]},
    "payment_transaction": {
        "transactiontype": [codes.CREDIT, codes.CASH],
        "paymentmode": [*codes.PAYMENT_GATEWAYS],
        "failurereason": [*codes.FAILURE_REASONS, None],
        "status": [codes.UNREPORTED, *codes.PAYMENT_STATUSES],
    },
    "ratings_and_reviews": {"source": [*codes.REVIEW_SOURCES]},
    "outlets_open_with_deals": {"outlet_live_status": [codes.LIVE_OUTLET]},
}


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows, nulls, distinct values and duplicate rows for every column of the ten sources.

    Counts are exact and computed in a single scan. Nested columns have no distinct count.
    """
    sources = Sources(spark, source_dir)
    column_stats = union_by_name(
        *(
            _aggregate_column_stats(_cells(name, sources[name]))
            for name in NIGHTLY_SOURCES
        )
    )
    columns = spark.tvf.posexplode(lit(list(COLUMN_TYPES))).toDF("place", "name")
    nested_columns = [
        name
        for name, dtype in COLUMN_TYPES.items()
        if not isinstance(dtype, AtomicType)
    ]
    return (
        columns.join(column_stats, "place", "left")
        .fillna(0)
        .select(
            substring_index("name", ".", 1).alias("table_name"),
            substring_index("name", ".", -1).alias("column_name"),
            "row_count",
            "null_count",
            when(~col("name").isin(nested_columns), col("distinct_count")).alias(
                "distinct_count"
            ),
            "repeated_rows",
        )
    )


def _cells(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot each distinct row, with its ``count`` and ``place`` (the index in ``COLUMN_TYPES``).

    Values are stored in ``text`` or ``number``. Nested values only record whether they are null.
    """
    null = lit(None)

    def build_cell_struct(field: StructField) -> Column:
        value = col(field.name)
        number = null
        text = null
        match field.dataType:
            case StringType():
                text = value
            case DateType():
                number = unix_date(value)
            case AtomicType():
                number = value
            case _:
                number = when(value.isNotNull(), 0)
        return struct(
            lit(list(COLUMN_TYPES).index(f"{table_name}.{field.name}")).alias("place"),
            number.cast("long").alias("number"),
            text.cast("string").alias("text"),
        )

    cells = inline(array([build_cell_struct(field) for field in df.schema]))
    return df.groupBy(df.columns).count().select("count", cells)


def _aggregate_column_stats(cells: DataFrame) -> DataFrame:
    is_null = col("number").isNull() & col("text").isNull()
    return (
        cells.groupBy("place", "number", "text")
        .agg(F.sum("count").alias("rows"), count("*").alias("different_rows"))
        .groupBy("place")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(is_null, col("rows"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            (F.sum("rows") - F.sum("different_rows")).alias("repeated_rows"),
        )
    )


def orphan_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and orphan keys for each of the twelve foreign key relationships between sources.

    The refresh joins silently drop these rows or leave their joined columns null.
    """
    sources = Sources(spark, source_dir)
    lines = sources["order_line"]
    reviews = sources["ratings_and_reviews"]
    outlets = sources["outlets_open_with_deals"]
    mappings = deal_mappings(sources["deal_mapping"])
    return union_by_name(
        _audit_foreign_keys(
            sources["order_header"].select("orderid"),
            line_order=lines.select("orderid"),
            bom_order=sources["order_bom"].select("orderid"),
            payment_order=sources["payment_transaction"].select("orderid"),
            review_order=reviews.select(explode("ratingcontext.vouchers.orderid")),
        ),
        _audit_foreign_keys(
            sources["merchant"].select(id_as_string("merchantid")),
            line_merchant=lines.select(id_as_string("merchantid")),
            outlet_merchant=outlets.select(id_as_string("merchant_id")),
            review_merchant=reviews.select(id_as_string("tomemberid")),
            mapping_merchant=mappings.select(explode("mappings.merchant.id")),
        ),
        _audit_foreign_keys(
            sources["deal"].select(id_as_string("_id")),
            line_deal=lines.select(id_as_string("dealid")),
            outlet_deal=outlets.select(id_as_string("deal_id")),
            offer_deal=sources["offer"].select(id_as_string("_id")),
            mapping_deal=mappings.select("id"),
        ),
    )


def _audit_foreign_keys(parent_keys: DataFrame, **foreign_keys: DataFrame) -> DataFrame:
    """Return one audit row per foreign key. Keys are pre-aggregated so each is joined only once."""
    key_counts = (
        union_by_name(
            *(
                df.toDF("key").withColumn("link_name", lit(name))
                for name, df in foreign_keys.items()
            )
        )
        .groupBy("link_name", "key")
        .count()
        .join(
            parent_keys.toDF("key").distinct().withColumn("found", lit(True)),
            "key",
            "left",
        )
    )
    link_names = parent_keys.sparkSession.tvf.explode(lit(list(foreign_keys))).toDF(
        "link_name"
    )
    is_orphan = col("key").isNotNull() & col("found").isNull()
    return (
        union_by_name(key_counts, link_names)
        .groupBy("link_name")
        .agg(
            total("count").alias("reference_count"),
            total(when(col("key").isNull(), col("count"))).alias("null_count"),
            total(when(is_orphan, col("count"))).alias("orphan_count"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )


def unmapped_code_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return code values missing from ``KNOWN_CODES``, with their row count and share of rows."""
    sources = Sources(spark, source_dir)
    column_keys = ["table_name", "column_name"]
    code_counts = materialize(
        union_by_name(*(_code_values(name, sources[name]) for name in KNOWN_CODES))
        .groupBy(*column_keys, "code_value", "is_known")
        .agg(F.sum("count").alias("row_count"))
    )
    # Small enough to broadcast: one row per column in KNOWN_CODES.
    row_totals = broadcast(
        code_counts.groupBy(column_keys).agg(F.sum("row_count").alias("table_rows"))
    )
    row_share = col("row_count") / col("table_rows")
    return (
        code_counts.filter(~col("is_known"))
        .join(row_totals, column_keys)
        .select(*column_keys, "code_value", "row_count", row_share.alias("row_share"))
    )


def _code_values(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot each distinct code combination to one row per code, keeping its ``count``."""

    def build_code_struct(column_name: str, known_values: list) -> Column:
        value = col(column_name)
        is_known = value.isin(known_values).eqNullSafe(True) | (
            value.isNull() & lit(None in known_values)
        )
        return struct(
            lit(table_name).alias("table_name"),
            lit(column_name).alias("column_name"),
            value.cast("string").alias("code_value"),
            is_known.alias("is_known"),
        )

    code_structs = array(
        [
            build_code_struct(name, values)
            for name, values in KNOWN_CODES[table_name].items()
        ]
    )
    return (
        df.groupBy(*KNOWN_CODES[table_name])
        .count()
        .select("count", inline(code_structs))
    )


def mapping_id_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find mapping IDs that match a deal or merchant only after trimming spaces and leading zeros.

    The refresh joins IDs by exact string match, so each of these drops a listing from the catalog
    until it is corrected to ``intended_id`` at the source.
    """
    sources = Sources(spark, source_dir)
    mappings = deal_mappings(sources["deal_mapping"])
    merchant_ids = mappings.select(explode("mappings.merchant.id"))
    return union_by_name(
        _find_id_repairs("deal", mappings.select("id"), sources["deal"].select("_id")),
        _find_id_repairs(
            "merchant",
            merchant_ids,
            sources["merchant"].select("merchantid").distinct(),
        ),
    )


def _find_id_repairs(
    id_kind: str, raw_ids: DataFrame, valid_ids: DataFrame
) -> DataFrame:
    trimmed_id = trim("written_id")
    parsed_id = when(
        translate(trimmed_id, "0123456789", "") == "", trimmed_id.try_cast("long")
    )
    return (
        raw_ids.toDF("written_id")
        .withColumn("intended_id", parsed_id)
        .filter(col("written_id") != id_as_string("intended_id"))
        .groupBy(lit(id_kind).alias("id_kind"), "written_id", "intended_id")
        .agg(count("*").alias("reference_count"))
        .join(valid_ids.toDF("intended_id"), "intended_id", "left_semi")
        .select("id_kind", "written_id", "intended_id", "reference_count")
    )
