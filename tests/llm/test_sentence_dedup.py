"""Tests for sentence-span deduplication, checked against a brute-force reference."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    create_documents_df,
    sort_rows,
    generate_text,
)
from vouchermart.llm.queries import repeated_sentence_removal
from vouchermart.llm.sentence_dedup import (
    SpanRule,
    drop_repeated_passages,
    remove_repeated_spans,
)


def reference_sentence_dedup(corpus, rule):
    """Return each document's sentences without duplicate spans that meet the rule's thresholds."""
    seen, deduplicated = set(), []
    for sentences in corpus:
        duplicate_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:end])
                word_count = len(" ".join(span).split())
                if word_count >= rule.long_words or (
                    len(span) >= rule.sentences and word_count >= rule.words
                ):
                    duplicate_indices |= (
                        set(range(start, end)) if span in seen else set()
                    )
                    seen.add(span)
        deduplicated.append(
            [
                sentence
                for i, sentence in enumerate(sentences)
                if i not in duplicate_indices
            ]
        )
    return deduplicated


def run_sentence_dedup(spark, rows):
    return (
        remove_repeated_spans(create_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )


def test_matches_brute_force_reference(spark, large_data_plans):
    rng = random.Random(3)
    sentence_pool = [
        generate_text(seed, word_count, word_count) + " "
        for seed, word_count in enumerate([1, 2, 5, 9, 14, 17, 33])
    ]
    corpus = [
        rng.choices(sentence_pool, [4, 4, 4, 4, 3, 3, 1], k=rng.randint(0, 25))
        for _ in range(60)
    ]
    expected = dict(
        enumerate(map("".join, reference_sentence_dedup(corpus, SpanRule())))
    )
    assert (
        dict(run_sentence_dedup(spark, list(enumerate(map("".join, corpus)))))
        == expected
    )


def test_keeps_first_occurrence_and_ignores_whitespace_differences(spark):
    passage = generate_text("passage", 56)
    unique_texts = [generate_text(seed, 40) for seed in range(5)]
    rows = [
        (5, f"{unique_texts[0]}\n{passage.replace(' ', '  ')}\n{unique_texts[1]}"),
        (2, f"{unique_texts[2]} {passage} {unique_texts[3]} {passage}"),
        (None, passage),
        (7, f"Yes. No. Maybe. {unique_texts[4]} Yes. No. Maybe."),
    ]
    assert dict(run_sentence_dedup(spark, rows)) == {
        5: f"{unique_texts[0]}\n{unique_texts[1]}",
        2: f"{unique_texts[2]} {passage} {unique_texts[3]} ",
        None: "",
        7: rows[3][1],
    }


def generate_unpunctuated_text(seed, word_count):
    return generate_text(seed, word_count).replace(".", "")


def test_removes_duplicate_passage_from_unpunctuated_text(spark):
    passage = generate_unpunctuated_text("passage", 120)
    unique_texts = [generate_unpunctuated_text(seed, 40) for seed in range(5)]
    rows = [
        (1, f"{unique_texts[0]} {passage} {unique_texts[1]}"),
        (2, f"{unique_texts[2]} {passage} {unique_texts[3]}"),
    ]
    rows.append((3, generate_unpunctuated_text("other", 50_000)))
    first, second, unrelated = (
        text for _, text in sorted(run_sentence_dedup(spark, rows))
    )
    assert (first, unrelated) == (rows[0][1], rows[2][1])
    assert second.startswith(unique_texts[2]) and second.endswith(unique_texts[3])
    assert len(second.split()) < 80 + 4 * SpanRule().piece_words


def test_single_repeated_word_is_deduplicated_before_shuffle(spark):
    text = "again " * 100_000
    # Expect the first span, one merged span for its duplicates, and spans ending in the longer last chunk.
    assert len(SpanRule().spans(text.encode())[0]) <= 2 + SpanRule().piece_words
    ((_, deduplicated_text),) = run_sentence_dedup(spark, [(1, text)])
    assert 1 <= len(deduplicated_text.split()) < SpanRule().words


WORDS = st.text("abcé", min_size=1, max_size=2)


@given(
    st.lists(WORDS, min_size=51, max_size=51),
    st.lists(st.lists(WORDS), min_size=4, max_size=4),
)
def test_unpunctuated_51_word_passage_yields_shared_span_at_any_offset(
    passage, contexts
):
    texts = (
        " ".join([*prefix, *passage, *suffix])
        for prefix, suffix in (contexts[:2], contexts[2:])
    )
    first_spans, second_spans = (
        set(SpanRule().spans(text.encode())[0]) for text in texts
    )
    assert first_spans & second_spans


def test_removes_whole_sentences_from_cjk_text(spark):
    def generate_cjk_sentences(seed, count):
        rng = random.Random(seed)
        code_points = (rng.choices(range(0x4E00, 0x9FA0), k=15) for _ in range(count))
        return "".join("".join(map(chr, sentence)) + "。" for sentence in code_points)

    passage = generate_cjk_sentences("passage", 3)
    greeting = generate_cjk_sentences("hello", 1)
    unique_text = generate_cjk_sentences(1, 2)
    rows = [
        (1, greeting + generate_cjk_sentences(2, 1) + passage),
        (2, greeting + unique_text + passage),
    ]
    assert dict(run_sentence_dedup(spark, rows)) == {
        1: rows[0][1],
        2: greeting + unique_text,
    }


@pytest.mark.parametrize(
    "mark", [". ", "!\t", '?") ', ".” ", ".» ", "\n", "। ", "؟ ", "！"]
)
def test_detects_sentence_boundaries(mark):
    first_sentence = f"costs 3.50 at example.org{mark}".encode()
    _, _, starts, _ = SpanRule(1, 1, 1).spans(first_sentence + b"next one")
    assert starts.tolist() == [0, len(first_sentence)]


def test_edge_case_rows_and_long_unique_text_are_unchanged(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 200_000)),
        (2, generate_text(2)),
        (2, generate_text(2)),
        (3, "." * 100_000),
    ]
    assert sort_rows(run_sentence_dedup(spark, rows)) == sort_rows(rows)


def test_drop_repeated_passages_preserves_columns_and_drops_only_emptied_rows(spark):
    docs_df = create_documents_df(
        spark, [(1, generate_text(1)), (2, generate_text(1)), (3, None), (4, "")]
    )
    deduplicated_df = drop_repeated_passages(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3, 4]
    assert_preserves_columns(deduplicated_df)


def test_deduplicates_sample_corpus_and_counts_removed_bytes(
    spark, sample_dir, sample_documents
):
    result = {
        row.doc_id: row
        for row in repeated_sentence_removal(spark, sample_dir).collect()
    }
    seen = set()
    for doc_id, text in sorted(sample_documents):
        assert len(result[doc_id].text.encode()) + result[
            doc_id
        ].n_removed_bytes == len(text.encode())
        if text in seen and len(text.split()) >= SpanRule().long_words:
            assert result[doc_id].text == ""
        seen.add(text)


def test_empty_input_returns_no_rows(spark):
    assert run_sentence_dedup(spark, []) == []
