"""Test license scanning against a brute-force comparison of every block with every template."""

import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)
from vouchermart.llm.licenses import TEMPLATES, scan_licenses
from vouchermart.llm.queries import license_labels

PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_license_scan(doc_id, text, percent=90, stride=32):
    words = tokenize(text)
    phrase_matches = [
        (i, label)
        for label, phrase in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    label_scores = [(label, 1.0) for _, label in phrase_matches]
    for label, template in TEMPLATES:
        template_words, step = set(tokenize(template)), stride
        while step < len(tokenize(template)):
            step *= 2
        blocks = (set(words[i : i + 2 * step]) for i in range(0, len(words), step))
        max_overlap = max((len(template_words & block) for block in blocks), default=0)
        if 100 * max_overlap >= percent * len(template_words):
            label_scores.append((label, max_overlap / len(template_words)))
    positions = [i for i, _ in phrase_matches]
    return (
        *(
            doc_id,
            len(words),
            len(phrase_matches),
            min(positions, default=None),
            max(positions, default=None),
        ),
        ",".join(sorted({label for _, label in phrase_matches})),
        ",".join(sorted({label for label, _ in label_scores})),
        max((score for _, score in label_scores), default=0.0),
    )


@pytest.mark.parametrize(("percent", "stride"), [(90, 32), (60, 6), (100, 16)])
def test_prefilters_have_no_false_negatives(spark, percent, stride):
    rng = random.Random(percent)
    rows = list(EDGE_CASE_ROWS)
    for doc_id in range(200):
        notice = [
            word for word in rng.choice(TEMPLATES)[1].split() if rng.random() < 0.9
        ]
        filler = [
            generate_text(doc_id + seed_offset, rng.randint(0, 70))
            for seed_offset in (0, 1000)
        ]
        rows.append((doc_id, " ".join([filler[0], *notice, filler[1]])))
    actual = scan_licenses(
        create_documents_df(spark, rows), percent=percent, stride=stride
    ).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force_license_scan(*row, percent, stride) for row in rows
    )


def test_detects_known_phrases_and_notices(spark):
    rows = [
        (1, "CC-BY, cc by; All\nRights_Reserved"),
        (2, "all rights réserved, cc\xa0by, general public lİcense"),
        (3, generate_text(3, 100_000) + " Under the MIT\nlicense this was released."),
    ]
    assert sort_rows(scan_licenses(create_documents_df(spark, rows)).collect()) == [
        (1, 7, 3, 0, 4, "cc-by,reserved", "cc-by,reserved", 1.0),
        (2, 7, 0, None, None, "", "", 0.0),
        (3, 100_007, 0, None, None, "", "mit", 1.0),
    ]


def test_matches_long_template_at_any_offset_without_widening_short_template_blocks(
    spark,
):
    # Synthetic license terms, much longer than a block.
    terms = generate_text("terms", 400)
    templates = [("long", terms), ("short", "Shared on kind terms")]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 97 * doc_id)} {terms} {generate_text(-doc_id, 50)}",
        )
        for doc_id in range(12)
    ]
    rows += [
        (12, terms[: len(terms) // 2]),
        (13, f"Shared on {generate_text(13, 100)} kind terms"),
    ]
    result_df = scan_licenses(create_documents_df(spark, rows), templates).select(
        "doc_id", "labels"
    )
    assert dict(result_df.collect()) == dict.fromkeys(range(12), "long") | {
        12: "",
        13: "",
    }


def test_sample_matches_reference(spark, sample_dir, sample_documents):
    expected = (brute_force_license_scan(*row) for row in sample_documents)
    assert sort_rows(license_labels(spark, sample_dir).collect()) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
