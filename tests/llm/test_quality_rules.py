"""Test text metrics against a pure-Python reference, and the document and host quality rules."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    create_documents_df,
    sort_rows,
    generate_text,
)
from vouchermart.llm.quality_rules import (
    evaluate_documents,
    filter_by_quality,
    smoothed_failure_rates,
)
from vouchermart.llm.queries import quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_text_counts(doc_id, text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    num_symbols, num_duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        num_repeated_words,
        failed,
    )


def create_documents_without_host(spark, rows):
    return create_documents_df(spark, rows).withColumn(
        "source", lit(None).cast("string")
    )


def test_counts_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "A ",
        "é🙂",
        "\n",
        "\r\n",
        " ",
        "#",
        "|",
        "\xa0",
        "\x0b",
        "\x85",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(200)]
    rows = [
        *enumerate([*texts, generate_text(1, 100_000) * 2, "word " * 100_000]),
        *EDGE_CASE_ROWS,
    ]
    actual = (
        row[:7]
        for row in evaluate_documents(
            create_documents_without_host(spark, rows)
        ).collect()
    )
    assert sort_rows(actual) == sort_rows(reference_text_counts(*row) for row in rows)


def test_rule_threshold_boundaries(spark):
    def generate_repetitive_text(num_repeated, num_unique):
        return f"{generate_text(1, num_repeated)} {generate_text(2, num_unique)} {generate_text(1, num_repeated)}"

    texts_by_rule = {
        "": [
            generate_text(1, 50),
            generate_repetitive_text(25, 50),
            generate_text(1, 50) + "#" * 5,
            generate_text(1, 50) + "\nx" * 3,
        ],
        "short": [generate_text(1, 49), None],
        "repetitive": [generate_repetitive_text(25, 49)],
        "symbols": [generate_text(1, 50) + "#" * 6],
        "repeated_lines": [generate_text(1, 50) + "\nx" * 4],
    }
    cases = [(rule, text) for rule, texts in texts_by_rule.items() for text in texts]
    result_df = evaluate_documents(
        create_documents_without_host(
            spark, [(i, case[1]) for i, case in enumerate(cases)]
        )
    )
    actual = [
        (row.failed_rules, row.kept) for row in result_df.orderBy("doc_id").collect()
    ]
    assert actual == [(rule, not rule) for rule, _ in cases]


def test_rejects_high_failure_rate_host_only_with_enough_documents(
    spark, large_data_plans
):
    hosts = {f"good{i}.example": (5, 45) for i in range(20)}
    hosts |= {
        "https://WWW.spam.example/a": (80, 0),
        "spam.example": (0, 20),
        "tiny.example": (2, 1),
    }
    rows = [
        (host, text)
        for host, (num_failing, num_passing) in hosts.items()
        for text in ["too short"] * num_failing
        + [generate_text(host, 60)] * num_passing
    ]
    docs = spark.createDataFrame(rows, "source string, text string").withColumn(
        "doc_id", lit(1)
    )
    retained_counts = Counter(row.source for row in filter_by_quality(docs).collect())
    assert retained_counts == {
        host: num_passing
        for host, (_, num_passing) in hosts.items()
        if "spam" not in host
    }


@pytest.mark.parametrize(
    ("hosts", "expected"),
    [
        # Mean 0.3, variance 0.04 and sampling noise 0.01 give a prior strength of 4.4855 documents.
        ([(100, 10), (100, 50)], [0.108586, 0.491414]),
        ([(100, 10), (100, 12)], [0.11, 0.11]),
        ([(1, 1), (1, 0)], [0.5, 0.5]),
        ([(5, 0)], [0.0]),
    ],
)
def test_failure_rates_shrink_toward_mean_based_on_sampling_noise(
    spark, hosts, expected
):
    rows = [(host_id, *counts) for host_id, counts in enumerate(hosts)]
    df = spark.createDataFrame(rows, "host int, documents long, failures long")
    actual = [rate for _, rate in sorted(smoothed_failure_rates(df).collect())]
    assert actual == pytest.approx(expected, abs=1e-5)


def test_filter_preserves_columns_and_duplicate_rows(spark):
    docs = create_documents_without_host(
        spark,
        [
            (1, generate_text(1)),
            (1, generate_text(1)),
            (None, generate_text(2)),
            *EDGE_CASE_ROWS,
        ],
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sort_rows(filtered_df.select("doc_id").collect()) == [(1,), (1,), (None,)]
    assert_preserves_columns(filtered_df)


def test_sample_matches_reference(spark, sample_dir, sample_documents):
    actual = quality_verdicts(spark, sample_dir).collect()
    assert sort_rows(row[:7] for row in actual) == sort_rows(
        reference_text_counts(*row) for row in sample_documents
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_handles_empty_input(spark):
    assert evaluate_documents(create_documents_without_host(spark, [])).collect() == []
