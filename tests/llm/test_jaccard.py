"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    create_documents_df,
    sort_rows,
    generate_text,
)
from vouchermart.llm import incidence, jaccard
from vouchermart.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    link_documents,
)
from vouchermart.llm.queries import near_duplicate_groups
from vouchermart.llm.sparse_product import overlap_counts


def brute_force_links(rows, width=5, threshold_percent=80):
    """Return (doc_id, distinct shingle count, connected component ID, link count) for each row."""
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - width + 1))
        shingle_sets.append({tuple(words[i : i + width]) for i in starts} - {()})

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    links = [
        {i for i, right in enumerate(shingle_sets) if is_similar(left, right)}
        for left in shingle_sets
    ]
    result, components = [], {}
    for i, (doc_id, _) in enumerate(rows):
        if i not in components:
            visited = {i}
            while frontier := set().union(*(links[node] for node in visited)) - visited:
                visited |= frontier
            ids = [rows[node][0] for node in visited if rows[node][0] is not None]
            components |= dict.fromkeys(visited, min(ids, default=None))
        result.append(
            (doc_id, len(shingle_sets[i]), components[i], len(links[i] - {i}))
        )
    return sort_rows(result)


def generate_near_duplicates(seed):
    """Generate clusters of varying size, with many pairs close to the similarity threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id, size in enumerate([150, 30, 8, 3, 2, 2, 1, 1]):
        members = [
            (
                generate_text("boilerplate", 30)
                + " "
                + generate_text(cluster_id, rng.randint(2, 90))
            ).split()
        ]
        for _ in range(size):
            words = list(rng.choice(members))
            start = rng.randrange(len(words))
            words[start : start + rng.randint(0, 2)] = rng.choices(
                "xyz", k=rng.randint(0, 2)
            )
            members.append(words)
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture
def tiles(monkeypatch):
    """Capture the DataFrames returned by ``jaccard._tiles`` during the test."""
    tile_dfs, make_tiles = [], jaccard._tiles
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda *args: tile_dfs.append(make_tiles(*args)) or tile_dfs[-1],
    )
    return tile_dfs


def test_overlap_counts_handles_sparse_and_dense_columns():
    rng = np.random.default_rng(0)

    def sample_columns():
        return np.union1d(rng.integers(5000, size=4000), rng.integers(10**6, size=900))

    left = [sample_columns() for _ in range(20)]
    right = [sample_columns() for _ in range(40)]
    expected = [
        [len(np.intersect1d(left_row, right_row)) for right_row in right]
        for left_row in left
    ]
    assert overlap_counts(left, right).tolist() == expected


@pytest.mark.parametrize(
    ("probe_share", "block_rows", "width", "percent"),
    [(0.0, 1024, 5, 80), (0.5, 16, 5, 80), (1.0, 40, 2, 55)],
)
def test_links_are_independent_of_probe_share_and_block_size(
    spark, monkeypatch, large_data_plans, probe_share, block_rows, width, percent
):
    monkeypatch.setattr(incidence, "PROBE_SHARE", probe_share)
    rows = [*generate_near_duplicates(block_rows), *EDGE_CASE_ROWS]
    result_df = link_documents(
        create_documents_df(spark, rows), SimilarityConfig(width, percent, block_rows)
    )
    assert sort_rows(result_df.collect()) == brute_force_links(rows, width, percent)


def test_handles_similarity_threshold_casing_and_short_and_long_texts(spark):
    words = generate_text(1, 15).split()
    long_text = generate_text(2, 150_000)
    rows = [
        (1, " ".join(words[:12])),
        (2, " ".join(words[:14])),
        (3, " ".join(words[3:])),
    ]
    rows += [
        (4, "Two  Words"),
        (5, "two\nwords"),
        (6, "É"),
        (7, "é"),
        (8, long_text),
        (9, long_text[900:]),
    ]
    actual = (
        link_documents(create_documents_df(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert dict(actual) == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 8}


def test_keeps_one_row_per_component(spark):
    rows = [
        *generate_near_duplicates(5),
        (900, generate_text(9)),
        (900, generate_text(9)),
        (901, None),
        (902, None),
    ]
    docs = create_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs, SimilarityConfig(block_rows=8))
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        {row[2] for row in brute_force_links(rows)}
    )
    assert_preserves_columns(deduped_df)


def test_deduplicating_large_component_scales_linearly(spark, monkeypatch, tiles):
    # Disable common shingles so that no template collapses the component into a single row.
    monkeypatch.setattr(incidence, "PROBE_SHARE", 0.0)
    rows = [(doc_id, f"{generate_text(0, 60)} {doc_id}") for doc_id in range(3000)]
    deduped_df = drop_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(block_rows=32)
    )
    assert [row.doc_id for row in deduped_df.collect()] == [0]
    assert sum(df.count() for df in tiles) < 3 * len(rows)


def test_counts_links_between_templated_texts_without_pairwise_comparison(
    spark, monkeypatch, tiles
):
    monkeypatch.setattr(incidence, "PROBE_SHARE", 0.2)
    words = generate_text(0, 60).split()

    def fill_template(value, *positions):
        return " ".join(
            f"n{value}" if i in positions else word for i, word in enumerate(words)
        )

    texts = [fill_template(doc_id, (0, 10, 30)[doc_id % 3]) for doc_id in range(1200)]
    # Add a duplicate, a longer text, and two texts that each link to one text via its unique word.
    texts += [
        texts[7],
        f"{fill_template('x', 0)} more",
        fill_template(1, 10, 50),
        fill_template(2, 30, 50),
    ]
    rows = list(enumerate(texts))
    result_df = link_documents(
        create_documents_df(spark, rows), SimilarityConfig(block_rows=32)
    )
    assert sort_rows(result_df.collect()) == brute_force_links(rows)
    assert sum(df.count() for df in tiles) < 50


def test_sample_matches_reference(spark, sample_dir, sample_documents):
    assert sort_rows(
        near_duplicate_groups(spark, sample_dir).collect()
    ) == brute_force_links(sample_documents)


def test_handles_empty_input(spark):
    assert link_documents(create_documents_df(spark, [])).collect() == []
