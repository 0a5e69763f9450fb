"""Document-level and host-level quality rules, implemented with built-in Spark functions.

If most of a host's documents fail a rule, its other documents are likely to be low quality too.
Each host's failure rate is smoothed towards the mean over all hosts, so that small hosts aren't
rejected because of sampling noise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_parse_url,
    var_pop,
    when,
    xxhash64,
)

from vouchermart.llm.corpus import store, unpack_row, text_or_empty
from vouchermart.llm.expressions import bind, array_length, split_words
from vouchermart.operators.joins import skew_join

# Regex fragments for word delimiters and for characters counted as symbols.
WHITE_SPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"

# Minimum and maximum weight of the prior, as a pseudo-count of documents.
PRIOR_WEIGHTS = (2.0, 1e6)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for a document's text statistics and its host's smoothed failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.5
    max_host_failure_rate: float = 0.5

    def base_failures(self, counts: Column) -> dict[str, Column]:
        """Return the failure conditions for short and repetitive texts, keyed by rule name."""
        return {
            "short": counts.n_words < self.min_words,
            "repetitive": 100 * counts.n_repeat_words
            > self.max_repeat_percent * counts.n_words,
        }

    def failures(self, counts: Column) -> Column:
        """Return the names of all rules that fail for the given counts."""
        conditions = self.base_failures(counts) | {
            "symbols": counts.n_symbols > self.max_symbols_per_word * counts.n_words,
            "repeated_lines": counts.n_dup_lines
            > self.max_dup_line_share * counts.n_lines,
        }
        return array_compact(
            array(*(when(fails, name) for name, fails in conditions.items()))
        )


def evaluate_documents(
    docs_df: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_counts`` and ``kept`` flag.

    A document is kept if it passes every rule and its host is accepted. ``failed_rules`` lists the
    rules it fails, and ``base_failed`` is true if they include either base rule, as for a null or
    empty text. ``host_col`` holds hostnames or URLs; a row without one has a null
    ``host_failure_rate`` and is evaluated on its text alone. Duplicate rows each count towards
    their host's failure rate.
    """
    is_short, is_repetitive = thresholds.base_failures(col("counts")).values()
    return _evaluate_rules(docs_df, struct("doc_id"), thresholds, host_col).select(
        "row.doc_id",
        *(f"counts.{name}" for name in ("n_words", "word_chars", "n_symbols")),
        *(f"counts.{name}" for name in ("n_dup_lines", "n_repeat_words")),
        (is_short | is_repetitive).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
    )


def filter_by_quality(
    docs_df: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, with all input columns."""
    return unpack_row(
        _evaluate_rules(docs_df, struct("*"), thresholds, host_col).filter("kept")
    )


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules, computed per row.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, of which
    ``n_dup_lines`` duplicate an earlier one. ``n_repeat_words`` counts the words covered by a
    trigram that occurs more than once in the text.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    words = split_words(text, f"[{WHITE_SPACE}]")
    num_symbols = octet_length(text) - octet_length(regexp_replace(text, SYMBOLS, ""))
    return bind(
        struct(words.alias("words"), lines.alias("lines")),
        lambda parts: struct(
            array_length(parts.words).alias("n_words"),
            length(concat_ws("", parts.words)).cast("long").alias("word_chars"),
            num_symbols.cast("long").alias("n_symbols"),
            array_length(parts.lines).alias("n_lines"),
            (
                array_length(parts.lines) - array_length(array_distinct(parts.lines))
            ).alias("n_dup_lines"),
            bind(_trigram_hashes(parts.words), _count_words_in_repeated_trigrams).alias(
                "n_repeat_words"
            ),
        ),
    )


def normalize_host(host: Column) -> Column:
    """Return the lower-case host of a URL or hostname without ``www.``, or null if it has none."""
    hostname = lower(coalesce(try_parse_url(host, lit("HOST")), trim(host)))
    return nullif(regexp_replace(hostname, r"^www\.", ""), lit(""))


def smoothed_failure_rates(host_stats_df: DataFrame) -> DataFrame:
    """Compute ``host_failure_rate`` per ``host`` from its ``failures`` and ``documents`` counts.

    The rate is the posterior mean under a beta prior fitted by the method of moments: the less
    overdispersed the host rates are, the stronger the prior. Hosts are weighted equally in the
    fit, so a very large host doesn't dominate the prior.
    """
    rate = col("failures") / col("documents")
    mean, variance, noise = host_stats_df.agg(
        avg(rate), var_pop(rate), avg(1 / col("documents"))
    ).first()
    mean, prior_weight = mean or 0.0, PRIOR_WEIGHTS[1]
    if 0 < mean < 1 and noise < 1:
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        if correlation > 0:
            prior_weight = min(max(1 / correlation - 1, PRIOR_WEIGHTS[0]), prior_weight)
    smoothed_rate = (col("failures") + mean * prior_weight) / (
        col("documents") + prior_weight
    )
    return host_stats_df.select(
        "host", F.round(smoothed_rate, 9).alias("host_failure_rate")
    )


def _evaluate_rules(
    docs_df: DataFrame,
    passthrough: Column,
    thresholds: QualityThresholds,
    host_col: str,
) -> DataFrame:
    doc_stats_df = store(
        docs_df.select(
            passthrough.alias("row"),
            normalize_host(col(host_col)).alias("host"),
            text_counts(text_or_empty()).alias("counts"),
        )
    ).withColumn("failed_rules", thresholds.failures(col("counts")))
    has_failures = size("failed_rules") > 0
    host_stats_df = store(
        doc_stats_df.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(count("*").alias("documents"), count_if(has_failures).alias("failures"))
    )
    is_rejected_host = (
        col("host_failure_rate") > thresholds.max_host_failure_rate
    ).eqNullSafe(True)
    evaluated_df = skew_join(
        doc_stats_df, smoothed_failure_rates(host_stats_df), "host", "left"
    )
    return evaluated_df.withColumn("kept", ~has_failures & ~is_rejected_host)


def _trigram_hashes(words: Column) -> Column:
    """Hash each word trigram. With 64 bits, collisions within a text are negligible."""
    third_words = F.slice(words, 3, size(words))
    return transform(
        third_words, lambda word, i: xxhash64(words[i], words[i + 1], word)
    )


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    """Count the words in repeated trigrams, sorting by hash so that duplicates are adjacent."""

    def count_covered_words(sorted_trigrams: Column) -> Column:
        repeated = F.filter(
            sorted_trigrams,
            lambda item, i: (item.key == get(sorted_trigrams, i - 1).key)
            | (item.key == get(sorted_trigrams, i + 1).key),
        )
        positions = transform(
            repeated, lambda item: array(item.at, item.at + 1, item.at + 2)
        )
        return array_length(array_distinct(flatten(positions)))

    indexed = transform(
        trigrams, lambda key, i: struct(key.alias("key"), i.alias("at"))
    )
    has_repeats = size(array_distinct(trigrams)) < size(trigrams)
    return when(has_repeats, bind(sort_array(indexed), count_covered_words)).otherwise(
        0
    )
