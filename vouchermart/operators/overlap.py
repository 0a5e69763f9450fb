"""Exact set similarity join using prefix filtering.

A self-join on an element is quadratic in that element's frequency. However, two sets that must
share ``k`` elements also share one outside the ``k - 1`` most frequent of either. Each set is
therefore split into a *prefix* of rarer elements and a *suffix* of its most frequent ones. Only
prefixes generate candidate pairs, and suffixes are checked only for pairs that can still qualify
(Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", 2007). An element found in
nearly every set never generates candidates, unless there are so many that the sets do overlap.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from vouchermart.functions.numbers import quotient, total
from vouchermart.operators.joins import skew_join
from vouchermart.storage import materialize


@dataclass(frozen=True)
class OverlapThresholds:
    """Thresholds for matching two sets. A pair must meet all three."""

    min_shared: int = 1
    min_size: int = 1
    min_jaccard: Fraction = Fraction(0)

    def needed(self, size: Column, other_size: Column) -> Column:
        """Return the minimum number of elements that two sets of these sizes must share."""
        jaccard_bound = _ceil_multiply(
            size + other_size, self.min_jaccard / (1 + self.min_jaccard)
        )
        return greatest(jaccard_bound, lit(self.min_shared))

    def smallest_partner(self, size: Column) -> Column:
        """Return the minimum size of a set that can match a set of this size."""
        return greatest(_ceil_multiply(size, self.min_jaccard), lit(self.min_size))


def find_overlapping_pairs(
    members: DataFrame, thresholds: OverlapThresholds, block_size: int = 1000
) -> DataFrame:
    """Return all set pairs that meet ``thresholds``, given distinct (``owner``, ``element``) rows.

    The result has ``owner_a`` < ``owner_b``, ``size_a``, ``size_b`` and ``shared``. Sets joined on
    the same element are distributed across tasks in blocks of about ``block_size``.
    """
    size = col("size")
    sizes = members.groupBy("owner").agg(count("*").alias("size"))
    with_sizes = skew_join(
        members,
        sizes.filter(size >= max(thresholds.min_size, thresholds.min_shared)),
        "owner",
    )
    frequencies = with_sizes.groupBy("element").agg(count("*").alias("popularity"))
    shared_members = materialize(
        skew_join(with_sizes, frequencies.filter(col("popularity") > 1), "element")
    )

    # The smaller set of a pair must share a larger fraction of its elements, so a shorter prefix
    # is sufficient.
    prefix_bounds = _compute_prefix_bounds(
        shared_members,
        small=thresholds.needed(size, size),
        large=thresholds.needed(size, thresholds.smallest_partner(size)),
    )
    with_bounds = skew_join(
        shared_members.drop("size"), materialize(prefix_bounds), "owner"
    )
    min_overlap = thresholds.needed(col("small.size"), col("large.size"))
    pairs = _add_suffix_overlap(
        _find_prefix_candidates(with_bounds, min_overlap, block_size),
        with_bounds,
        min_overlap,
    )

    first = least("small", "large")
    second = greatest("small", "large")
    return pairs.filter(col("shared") >= min_overlap).select(
        first["owner"].alias("owner_a"),
        second["owner"].alias("owner_b"),
        first["size"].alias("size_a"),
        second["size"].alias("size_b"),
        "shared",
    )


def _ceil_multiply(value: Column, factor: Fraction) -> Column:
    return quotient(
        value * factor.numerator + (factor.denominator - 1), factor.denominator
    )


def _compute_prefix_bounds(
    shared_members: DataFrame, **min_overlap_by_role: Column
) -> DataFrame:
    """Compute the set size, maximum prefix frequency and suffix length per owner and role.

    The window runs over an owner's distinct element frequencies, whose count is bounded by roughly
    the square root of the row count.
    """
    frequency_window = Window.partitionBy("owner").orderBy(desc("popularity"))
    frequency_counts = (
        shared_members.groupBy("owner", "size", "popularity")
        .count()
        .withColumn("so_far", F.sum("count").over(frequency_window))
    )

    def build_bounds(role: str) -> Column:
        in_suffix = col("so_far") < min_overlap_by_role[role]
        return struct(
            "owner",
            "size",
            F.max(when(~in_suffix, col("popularity"))).alias("cutoff"),
            total(when(in_suffix, col("count"))).alias("tail"),
        ).alias(role)

    return (
        frequency_counts.groupBy("owner", "size")
        .agg(*map(build_bounds, min_overlap_by_role))
        .drop("size")
    )


def _find_prefix_candidates(
    members: DataFrame, min_overlap: Column, block_size: int
) -> DataFrame:
    """Return size-compatible pairs whose prefixes intersect, with the overlap in ``shared``."""
    num_blocks = ceil(col("popularity") / block_size)

    def select_prefixes(role: str, block: Column) -> DataFrame:
        in_prefix = col("popularity") <= col(f"{role}.cutoff")
        return members.filter(in_prefix).select("element", role, block.alias("block"))

    small, large = col("small"), col("large")
    is_ordered = (small["size"] < large["size"]) | (
        (small["size"] == large["size"]) & (small["owner"] < large["owner"])
    )
    return (
        select_prefixes("small", pmod(xxhash64("owner"), num_blocks))
        .join(
            select_prefixes("large", explode(sequence(lit(0), num_blocks - 1))),
            ["element", "block"],
        )
        .filter(is_ordered & (min_overlap <= small["size"]))
        .groupBy("small", "large")
        .agg(count("*").alias("shared"))
    )


def _add_suffix_overlap(
    pairs: DataFrame, members: DataFrame, min_overlap: Column
) -> DataFrame:
    """Add suffix matches to ``shared`` for the pairs that can still reach ``min_overlap``.

    All uncounted elements are in the suffix of the set with the lower prefix cutoff.
    """
    probe_is_small = col("small.cutoff") <= col("large.cutoff")
    probe = when(probe_is_small, col("small")).otherwise(col("large"))
    other = when(probe_is_small, col("large")).otherwise(col("small"))
    candidates = pairs.filter(col("shared") + probe["tail"] >= min_overlap).withColumns(
        {"probe": probe["owner"], "as_small": probe_is_small, "owner": other["owner"]}
    )
    cutoff = when(col("as_small"), col("small.cutoff")).otherwise(col("large.cutoff"))
    suffixes = (
        members.withColumn("as_small", explode(lit([True, False])))
        .filter(col("popularity") > cutoff)
        .select(col("owner").alias("probe"), "as_small", "element")
    )
    membership_lookup = members.select("owner", "element", lit(True).alias("held"))
    candidate_suffixes = skew_join(candidates, suffixes, ["probe", "as_small"], "left")
    return (
        skew_join(candidate_suffixes, membership_lookup, ["owner", "element"], "left")
        .groupBy("small", "large")
        .agg((F.max("shared") + count("held")).alias("shared"))
    )
