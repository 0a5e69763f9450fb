"""Ingest CSV and JSON exports of the sources. Invalid records are quarantined, never dropped."""

from __future__ import annotations

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    json_array_length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from vouchermart.functions import codes
from vouchermart.sources.schemas import SCHEMAS
from vouchermart.storage import materialize, publish

# CSV with a header line, in which a quote inside quotes is doubled and nothing else is escaped.
# An empty field is null and "" is an empty string.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}

# 2000-01-01 UTC. Earlier order timestamps are placeholders, or seconds mistaken for milliseconds.
EARLIEST_ORDER_MS = 946_684_800_000


class IngestResult(NamedTuple):
    """The loaded and quarantined records of an export."""

    loaded: DataFrame
    quarantined: DataFrame


def ingest_reviews(
    spark: SparkSession, export_dir: str, target_dir: str
) -> IngestResult:
    """Load newline-delimited JSON reviews into table ``reviews``.

    A line that isn't exactly one record of the declared schema goes to ``reviews_quarantine`` with
    its raw text and file path. Duplicate reviews are kept.
    """
    record = from_json(
        "value",
        _schema_with_raw_text("ratings_and_reviews"),
        {"columnNameOfCorruptRecord": "raw_text"},
    )
    # from_json stops after the first record, so wrap the line in an array to detect trailing data.
    is_single_record = json_array_length(
        concat(lit("["), "value", lit("]"))
    ).eqNullSafe(1)
    is_malformed = ~is_single_record | col("record.raw_text").isNotNull()
    parsed = materialize(
        spark.read.text(export_dir)
        .select("value", "_metadata.file_path", record.alias("record"))
        .select(
            "record", when(is_malformed, struct("value", "file_path")).alias("broken")
        )
    )
    reviews = parsed.filter(col("broken").isNull()).select(
        "record.tomemberid",
        "record.source",
        "record.rating",
        col("record.ratingcontext").isNotNull().alias("has_context"),
        "record.ratingcontext.vouchers",
    )
    quarantined = parsed.filter(col("broken").isNotNull()).select(
        col("broken.value").alias("raw_text"), "broken.file_path"
    )
    return IngestResult(
        publish(reviews, "reviews", target_dir),
        publish(quarantined, "reviews_quarantine", target_dir),
    )


def ingest_orders(
    spark: SparkSession, export_dir: str, target_dir: str
) -> IngestResult:
    """Load order headers in ``CSV_DIALECT`` into table ``orders``, removing duplicates.

    Invalid orders go to ``orders_quarantine`` with their ``reject_reason``, plus the raw text if
    parsing failed. Values may contain line breaks, so files are not splittable and each is read by
    one task; a large export should be delivered as many files.
    """
    records = spark.read.options(**CSV_DIALECT).csv(
        export_dir,
        schema=_schema_with_raw_text("order_header"),
        columnNameOfCorruptRecord="raw_text",
        multiLine=True,
        enforceSchema=False,
        # Spark reads strings equal to nullValue ("" by default) as null, so use a unique sentinel.
        nullValue=uuid4().hex,
    )
    validated = materialize(
        records.distinct().withColumn("reject_reason", _reject_reason())
    )
    is_valid = col("reject_reason").isNull()
    return IngestResult(
        publish(
            validated.filter(is_valid).drop("raw_text", "reject_reason"),
            "orders",
            target_dir,
        ),
        publish(validated.filter(~is_valid), "orders_quarantine", target_dir),
    )


def _schema_with_raw_text(source_name: str) -> StructType:
    return StructType([*SCHEMAS[source_name], StructField("raw_text", StringType())])


def _reject_reason() -> Column:
    total_price = col("totalprice")
    payable = col("payable")
    return (
        when(col("raw_text").isNotNull() | col("orderid").isNull(), "MALFORMED")
        .when(col("createdat").isNull(), "NO_TIME")
        .when(col("createdat") < EARLIEST_ORDER_MS, "BAD_TIME")
        .when(total_price.isNull() | payable.isNull(), "NO_AMOUNT")
        .when(~payable.between(0, total_price), "BAD_AMOUNT")
        .when(
            ~col("ispaid").isin(codes.PAID, codes.UNPAID).eqNullSafe(True),
            "BAD_PAID_FLAG",
        )
    )
