"""Test the factorization machine against pairwise sums, and the classifier on held-out labels."""

import math
import shutil
import zlib
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)
from vouchermart.llm.factorization_machine import FactorizationMachine, SparseRows
from vouchermart.llm.quality_classifier import QualityClassifier, TrainingConfig
from vouchermart.llm.queries import quality_scores

LABEL_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def sample_scores(spark, sample_dir):
    return quality_scores(spark, sample_dir).toPandas().set_index("doc_id").sort_index()


def test_sum_of_squares_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.4, (4, 20))
    rows = [(rng.integers(20, size=size), rng.normal(size=size)) for size in (1, 2, 9)]
    expected = []
    for indices, values in rows:
        pairs = combinations(zip(indices, values), 2)
        logit = sum(weights[1:, a] @ weights[1:, b] * x * y for (a, x), (b, y) in pairs)
        expected.append(1 / (1 + math.exp(-logit - weights[0, indices] @ values)))
    actual = FactorizationMachine(weights).probabilities(SparseRows.of(rows))
    assert actual == pytest.approx(expected)


def test_learns_nonlinear_interaction_between_word_and_metadata(spark):
    rows = [
        (doc_id, ["apple", "melon"][doc_id % 2], ["shop", "blog"][doc_id // 2 % 2])
        for doc_id in range(80)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    labels = {doc_id: (doc_id + doc_id // 2) % 2 for doc_id in range(80)}
    train_labels_df = spark.createDataFrame(list(labels.items())[:60], LABEL_SCHEMA)
    scores_df = QualityClassifier.fit(
        docs, train_labels_df, ["kind"], TrainingConfig(steps=400)
    ).score(docs)
    assert {doc_id: round(score) for doc_id, score in scores_df.collect()} == labels


def test_held_out_accuracy_on_sample(sample_dir, sample_scores, sample_documents):
    assert len(sample_scores) == len(sample_documents)
    assert all(
        sample_scores.held_out
        == [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in sample_scores.index]
    )
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet").set_index("doc_id")
    holdout = sample_scores[sample_scores.held_out].join(labels, how="inner")
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.9


def test_scores_are_independent_of_held_out_labels_language_source_and_row_order(
    spark, sample_dir, sample_scores, tmp_path
):
    labels = pd.read_parquet(
        shutil.copy(f"{sample_dir}/labels.parquet", tmp_path / "old.parquet")
    )
    labels.loc[sample_scores.held_out[labels.doc_id].to_numpy(), "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet").assign(
        lang="xx", source="other"
    )
    docs[::-1].to_parquet(tmp_path / "documents.parquet", index=False)
    new_scores = (
        quality_scores(spark, str(tmp_path)).toPandas().set_index("doc_id").sort_index()
    )
    assert new_scores.score.to_numpy() == pytest.approx(
        sample_scores.score.to_numpy(), abs=1e-12
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [(1, generate_text(1, 100_000)), (2, generate_text(2)), *EDGE_CASE_ROWS]
    labels = [
        (1, 1),
        (2, 1),
        (2, 0),
        (9001, 0),
        (9005, 0),
        (9004, None),
        (None, 1),
        (77, 1),
        (9002, 7),
    ]
    docs = create_documents_df(spark, rows)
    classifier = QualityClassifier.fit(
        docs,
        spark.createDataFrame(labels, LABEL_SCHEMA),
        ["host"],
        TrainingConfig(steps=10),
    )
    scores = classifier.score(docs).collect()
    assert sort_rows((doc_id,) for doc_id, _ in scores) == sort_rows(
        (doc_id,) for doc_id, _ in rows
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[9001] == dict(scores)[9002] < dict(scores)[1]


def test_scores_default_to_half_without_training_data(spark):
    classifier = QualityClassifier.fit(
        create_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert classifier.score(create_documents_df(spark, [])).collect() == []
    assert {
        score
        for _, score in classifier.score(
            create_documents_df(spark, EDGE_CASE_ROWS)
        ).collect()
    } == {0.5}
