"""Find all pairs of texts within edit distance 2 without a cross join.

Two such texts become equal after deleting at most two characters from each, so texts that share a
deletion variant are candidates. Trying every pair of positions would produce millions of variants
for a long text. However, the first edit can be assumed to be at the first mismatch from the start,
and the last edit at the first mismatch from the end. A text therefore needs variants only at its
*branch positions*, where it diverges from another text that matches up to that point. Even long
texts have few of these, and common words such as a brand or business type do not create candidates
from texts that differ elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_position,
    array_remove,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    reverse,
    split,
    substr,
    substring,
    when,
    xxhash64,
    zip_with,
)

from vouchermart.operators.joins import skew_join
from vouchermart.storage import materialize

# Characters consumed from each text by a substitution, a deletion and an insertion.
EDIT_OFFSETS = [(1, 1), (1, 0), (0, 1)]


def find_near_duplicates(rows: DataFrame) -> DataFrame:
    """Return all pairs of rows with the same ``scope`` whose ``text`` is within edit distance 2.

    ``rows`` has a unique ``id``, a ``scope`` and a ``text``, all non-null. The result has ``id_a``
    < ``id_b``, ``scope`` and ``distance``. An edit inserts, deletes or substitutes one code point.
    """
    # Deduplicate so each text is searched only once, keyed by its lowest id.
    spellings = materialize(
        rows.groupBy("scope", "text").agg(F.min("id").alias("spelling"))
    )
    exact_matches = spellings.select(
        col("spelling").alias("spelling_a"),
        col("spelling").alias("spelling_b"),
        "scope",
        lit(0).alias("distance"),
    )
    ids = skew_join(rows, spellings, ["scope", "text"]).select("spelling", "id")
    pairs = _join_both_spellings(
        _find_similar_spellings(spellings).unionByName(exact_matches), ids
    )
    return pairs.filter((col("distance") > 0) | (col("id_a") < col("id_b"))).select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "scope",
        "distance",
    )


def _find_similar_spellings(spellings: DataFrame) -> DataFrame:
    variants = materialize(
        _hash_deletion_variants(
            spellings.join(_find_branch_positions(spellings), "spelling", "left")
        )
    )
    candidates = (
        skew_join(
            variants.withColumnRenamed("spelling", "spelling_a"),
            variants.withColumnRenamed("spelling", "spelling_b"),
            "form",
        )
        .filter(col("spelling_a") < col("spelling_b"))
        .select("spelling_a", "spelling_b")
        .distinct()
    )
    return (
        _strip_common_prefix_and_reverse(
            _strip_common_prefix_and_reverse(
                _join_both_spellings(candidates, spellings)
            )
        )
        .withColumn("distance", _bounded_edit_distance(col("text_a"), col("text_b")))
        .filter((col("distance") > 0) & (col("scope_a") == col("scope_b")))
        .select("spelling_a", "spelling_b", col("scope_a").alias("scope"), "distance")
    )


def _strip_common_prefix_and_reverse(pairs: DataFrame) -> DataFrame:
    """Strip the common prefix and reverse the remainders. Apply twice to trim both ends."""
    char_matches = zip_with(
        split("text_a", ""), split("text_b", ""), lambda a, b: a.eqNullSafe(b)
    )
    first_mismatch = array_position(array_append(char_matches, False), False).cast(
        "int"
    )
    remainders = {
        column: reverse(substr(column, "parting")) for column in ("text_a", "text_b")
    }
    return pairs.withColumn("parting", explode(array(first_mismatch))).withColumns(
        remainders
    )


def _bounded_edit_distance(left: Column, right: Column) -> Column:
    """Return the edit distance of texts that differ at both ends, or null if it exceeds 2.

    Runs in linear time: unless both texts are at most one character long, each end requires an
    edit and the remaining characters must match.
    """

    def trim_ends(text: Column, front: int, back: int) -> Column:
        length = F.length(text) - front - back
        return when(length >= 0, substring(text, front + 1, length))

    max_length = greatest(F.length(left), F.length(right))
    two_edit_matches = array(
        *(
            trim_ends(left, front[0], back[0]) == trim_ends(right, front[1], back[1])
            for front in EDIT_OFFSETS
            for back in EDIT_OFFSETS
        )
    )
    return when(max_length <= 1, max_length).when(
        array_contains(two_edit_matches, True), 2
    )


def _find_branch_positions(spellings: DataFrame) -> DataFrame:
    """Return the 1-based ``front`` and ``back`` branch positions of each spelling."""
    depth = col("depth")
    length = col("length")
    backwards = col("backwards")
    position = when(
        depth < length, when(backwards, length - depth).otherwise(depth + 1)
    )
    characters = split(when(backwards, reverse("text")).otherwise(col("text")), "")
    # Build prefix hashes incrementally from per-character hashes, so each text takes one pass.
    scan_window = Window.partitionBy("spelling", "backwards").orderBy(depth)
    prefix_window = scan_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_hash = bit_xor(xxhash64(depth, "next")).over(prefix_window)
    prefixes = materialize(
        spellings.repartition("spelling")
        .withColumn("backwards", explode(lit([False, True])))
        .withColumns(
            {"length": F.length("text"), "scope": xxhash64("scope", "backwards")}
        )
        .select(
            "spelling",
            "backwards",
            "length",
            "scope",
            posexplode(array_append(array_remove(characters, ""), "")).alias(
                "depth", "next"
            ),
        )
        .select(
            "spelling",
            "backwards",
            position.alias("position"),
            xxhash64("scope", prefix_hash).alias("read"),
            xxhash64("next").alias("next"),
        )
    )
    branching_prefixes = (
        prefixes.groupBy("read")
        .agg((F.min("next") != F.max("next")).alias("parts"))
        .filter("parts")
        .select("read")
    )
    return (
        skew_join(prefixes, branching_prefixes, "read", "left_semi")
        .groupBy("spelling")
        .agg(
            collect_list(when(~backwards, col("position"))).alias("front"),
            collect_list(when(backwards, col("position"))).alias("back"),
        )
    )


def _hash_deletion_variants(spellings: DataFrame) -> DataFrame:
    """Hash the variants of each text with up to two characters deleted.

    The first deletion is at a front branch position, and the second at a back branch position or
    the next character. Either is optional: a position just outside the text deletes nothing.
    """
    first, second = col("first"), col("second")

    def explode_positions(branch_col: str, *extra_positions: Column) -> Column:
        return explode(
            array_union(coalesce(branch_col, array()), array(*extra_positions))
        )

    variant = concat(
        F.left("text", first - 1),
        substring("text", first + 1, second - first - 1),
        substr("text", second + 1),
    )
    return (
        spellings.withColumn("first", explode_positions("front", lit(0)))
        .withColumn(
            "second", explode_positions("back", first + 1, F.length("text") + 1)
        )
        .filter(first < second)
        .select("spelling", xxhash64("scope", variant).alias("form"))
        .distinct()
    )


def _join_both_spellings(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join ``lookup`` to both spellings of each pair, with suffixes ``_a`` and ``_b``."""
    for side in "ab":
        suffixed = lookup.toDF(*(f"{column}_{side}" for column in lookup.columns))
        pairs = skew_join(pairs, suffixed, f"spelling_{side}")
    return pairs
