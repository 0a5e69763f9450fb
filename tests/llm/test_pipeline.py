"""Test the pipeline end to end on a synthetic corpus with a case for each stage."""

import numpy as np

import corpus_pipeline
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, corpus_dir, rows):
    df = spark.createDataFrame([(*row, None, None, None) for row in rows], SCHEMA)
    extra_columns = {name: df.doc_id for name in CONFLICTING_COLUMNS}
    df.withColumns(extra_columns).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages(spark, tmp_path, tokenizer):
    unique_texts = [generate_text(seed, 200) for seed in range(6)]
    passage = generate_text("passage", 64)
    long_text = generate_text("long", 30_000)
    rows = [
        (1, unique_texts[0]),
        (1, unique_texts[0]),
        (2, unique_texts[0]),
        (3, unique_texts[0] + " One more."),
        (4, "spam " * 100),
        (5, f"{unique_texts[1]} {passage}"),
        (6, f"{passage} {unique_texts[2]}"),
        (7, f"{unique_texts[3]} Write to someone@example.org."),
        (8, long_text),
        (None, unique_texts[4]),
        *EDGE_CASE_ROWS,
    ]
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    token_ids_by_doc = {}
    for row in packed_df.orderBy("piece").collect():
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.tokens, "<u2").tolist()
        )
    assert {
        doc_id: tokenizer.decode(ids) for doc_id, ids in token_ids_by_doc.items()
    } == {
        1: unique_texts[0],
        5: f"{unique_texts[1]} {passage}",
        6: unique_texts[2],
        7: f"{unique_texts[3]} Write to [EMAIL].",
        8: long_text,
        None: unique_texts[4],
    }


def test_stages_before_packing_preserve_schema_on_edge_cases(spark, tmp_path):
    corpus_dir = write_corpus(
        spark, tmp_path, [(1, generate_text(1) + " a@example.org"), *EDGE_CASE_ROWS]
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, corpus_dir)
        assert result_df.dtypes == docs.dtypes
        (first_doc,) = (row for row in result_df.collect() if row.doc_id == 1)
        if name in ("substring_dedup", "personal_data"):
            assert first_doc.n_chars == len(first_doc.text)


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
