"""Small synthetic corpora and test helpers."""

import random

from pyspark.sql.functions import lit

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "start",
    "end",
    "ranges",
    "size",
    "host",
    "counts",
    "first",
    "a.b",
]

# Null, empty and whitespace-only texts, a duplicate row, a duplicate ID, null IDs and min/max IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "The same row twice. " + "It has more than five words, größer als 🙂."),
    (9004, "The same row twice. " + "It has more than five words, größer als 🙂."),
    (9005, "one id"),
    (9005, "two texts"),
    (None, "no id at all\x00"),
    (None, None),
    (2**63 - 1, "\xa0K İ\u212a\u2003x\x1c"),
    (-(2**63), "x"),
]


def generate_text(seed, num_words=100, words_per_sentence=8):
    """Generate sentences of random words. Different seeds share no word sequences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghé", k=rng.randint(3, 8))) for _ in range(num_words)
    ]
    sentences = (
        words[i : i + words_per_sentence]
        for i in range(0, num_words, words_per_sentence)
    )
    return " ".join(" ".join(sentence) + "." for sentence in sentences)


def create_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) rows and add ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(partitions)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def sort_rows(rows):
    """Return the rows as tuples, sorted by a null-safe key."""
    return sorted(map(tuple, rows), key=repr)


def assert_preserves_columns(df):
    """Assert that all ``CONFLICTING_COLUMNS`` are present and unchanged."""
    extra_values = (
        df.select([f"`{name}`" for name in CONFLICTING_COLUMNS]).distinct().collect()
    )
    assert sort_rows(extra_values) == [("extra",) * len(CONFLICTING_COLUMNS)]
