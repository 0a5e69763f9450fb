"""Range-based data skipping for matching a small batch against a large table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    log2,
    percentile_approx,
    signum,
    unix_date,
)
from pyspark.sql.types import DateType

MAX_RANGES = 16


def is_date(df: DataFrame, column: str) -> bool:
    """Return whether ``column`` is of ``DateType``."""
    return isinstance(df.schema[column].dataType, DateType)


def as_number(df: DataFrame, column: str) -> Column:
    """Cast an id or date column to long, converting dates to epoch days."""
    return (unix_date(column) if is_date(df, column) else col(column)).cast("long")


@dataclass(frozen=True)
class ValueRanges:
    """A few inclusive ``ranges`` of ids or epoch days covering all non-null values in a batch."""

    ranges: list[tuple[int, int]]
    of_dates: bool

    @classmethod
    def of(cls, df: DataFrame, column: str) -> ValueRanges:
        """Build ranges covering ``column``, split at the widest gaps. Scans ``df`` twice.

        Values are grouped into at most 512 bins that widen with distance from the median, so a
        single very old id among recent ones gets its own narrow range.
        """
        values_df = df.select(as_number(df, column).alias("number")).dropna()
        (median,) = values_df.agg(percentile_approx("number", 0.5, 100)).first()
        if median is None:
            return cls([], is_date(df, column))
        offset = col("number") - float(median)
        bin_id = floor(4 * signum(offset) * log2(1 + F.abs(offset)))
        bins = sorted(
            values_df.groupBy(bin_id).agg(F.min("number"), F.max("number")).collect()
        )
        _, lows, highs = zip(*bins)
        splits = nlargest(
            MAX_RANGES - 1, range(1, len(bins)), lambda i: lows[i] - highs[i - 1]
        )
        bounds = pairwise([0, *sorted(splits), len(bins)])
        return cls(
            [(lows[start], highs[end - 1]) for start, end in bounds],
            is_date(df, column),
        )

    def overlap(self, lower_bound: int, upper_bound: int) -> bool:
        """Return whether any range overlaps ``[lower_bound, upper_bound]``."""
        return any(
            low <= upper_bound and lower_bound <= high for low, high in self.ranges
        )

    def hold(self, column: str) -> Column:
        """Return a predicate that is true when ``column`` falls in any of the ranges.

        The predicate is pushed down to Parquet scans. When values increase over time, as order ids
        do, this skips most of a large table.
        """

        def to_literal(bound: int) -> Column:
            return date_from_unix_date(lit(bound)) if self.of_dates else lit(bound)

        predicates = (
            col(column).between(to_literal(low), to_literal(high))
            for low, high in self.ranges
        )
        return reduce(or_, predicates, lit(False))
