"""License notice detection with an exact set-similarity join, using built-in Spark functions.

Texts are split into overlapping blocks of words. A block matches a template if it contains enough
of the template's distinct words, so rewrapped, reordered and slightly reworded notices are found.
The candidate filters follow Xiao et al., "Efficient similarity joins for near duplicate detection",
2008, and produce no false negatives.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    nvl,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from vouchermart.llm.corpus import store, text_or_empty
from vouchermart.llm.expressions import bind, array_length, split_words

# Word delimiters, applied after lowercasing A-Z: all non-alphanumeric ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

# Phrases matched as consecutive words, mapped to their license labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Pairs of license label and standard notice text.
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
    ),
    (
        "cc-by",
        "Licensed under a Creative Commons Attribution 4.0 International License",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the "
        "terms of the GNU General Public License",
    ),
    ("gpl", "Licensed under the GNU General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    percent: int = 90,
    stride: int = 32,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and sorted, comma-separated license ``labels``.

    ``n_base`` counts the matches of ``PHRASES``, ``first_word`` and ``last_word`` are the start
    positions of the first and last match, and ``base_labels`` lists their labels. ``labels`` also
    includes templates with at least ``percent`` percent of their words in a single block. Blocks
    start every ``stride`` words and are twice that long, so any notice of up to ``stride`` words
    fits within one. For longer templates, such as a full license text, the stride is doubled until
    they fit. ``score`` is the highest containment among matches, or 1 for a phrase match. With no
    match, as for null or empty text, the labels are empty and the score is 0.

    The templates are broadcast, and one count per vocabulary word is collected to the driver.
    """
    tokenized_templates = [(label, _tokenize(notice)) for label, notice in templates]
    if not tokenized_templates or not all(words for _, words in tokenized_templates):
        raise ValueError("there must be templates, and each must have a word")
    if not 0 < percent <= 100 or stride < 1:
        raise ValueError("percent must be from 1 to 100, and stride positive")
    vocabulary = set().union(
        *(words for _, words in tokenized_templates), *map(str.split, PHRASES)
    )
    tokenized_docs = _scan(docs, sorted(vocabulary))
    token_order = _sort_by_frequency(tokenized_docs, vocabulary)
    match_dfs = []
    for group_stride, word_sets in _group_templates_by_stride(
        tokenized_templates, stride
    ).items():
        index = _build_prefix_index(docs.sparkSession, word_sets, token_order, percent)
        match_dfs.append(
            _match_templates(
                _build_token_blocks(tokenized_docs, token_order, group_stride), index
            )
        )
    matches = (
        reduce(lambda acc, df: acc.union(df), match_dfs)
        .groupBy("row")
        .agg(
            collect_set("label").alias("found"),
            F.max("containment").alias("containment"),
        )
    )
    phrase_matches = tokenized_docs.select(
        "row",
        "doc_id",
        array_length("words").alias("n_words"),
        _find_phrases(col("words")).alias("base"),
    )
    return phrase_matches.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        array_length("base").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        _join_labels(col("base.label")).alias("base_labels"),
        _join_labels(concat("base.label", coalesce("found", array()))).alias("labels"),
        when(size("base") > 0, 1.0)
        .otherwise(nvl("containment", lit(0.0)))
        .alias("score"),
    )


def _tokenize(text: str) -> list[str]:
    lowercased = text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return [word for word in re.split(SEPARATORS, lowercased) if word]


def _group_templates_by_stride(
    tokenized_templates: list[tuple[str, list[str]]], stride: int
) -> dict[int, list[tuple[str, set[str]]]]:
    """Group template labels and word sets by stride, doubling it until each template fits."""
    groups = defaultdict(list)
    for label, words in tokenized_templates:
        doublings = ((len(words) - 1) // stride).bit_length()
        groups[stride << doublings].append((label, set(words)))
    return groups


def _scan(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Tokenize the texts into ``words`` in one pass, with null for out-of-vocabulary words."""
    words = split_words(
        translate(text_or_empty(), ascii_uppercase, ascii_lowercase), SEPARATORS
    )
    masked_words = transform(words, lambda word: when(word.isin(vocabulary), word))
    row_id = monotonically_increasing_id()
    return store(
        docs.select(row_id.alias("row"), "doc_id", masked_words.alias("words"))
    )


def _sort_by_frequency(tokenized_docs: DataFrame, vocabulary: set[str]) -> list[str]:
    words = tokenized_docs.select(explode("words").alias("word")).filter(
        col("word").isNotNull()
    )
    counts = dict(words.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_index(
    spark: SparkSession,
    word_sets: list[tuple[str, set[str]]],
    token_order: list[str],
    percent: int,
) -> DataFrame:
    """Index templates by each ``token`` in their rarest-first prefix. A match must contain one."""
    templates = [
        struct(
            lit(label).alias("label"),
            split(
                lit(" ".join(word for word in token_order if word in words)), " "
            ).alias("wanted"),
            lit(-(-percent * len(words) // 100)).alias("needed"),
        )
        for label, words in word_sets
    ]
    prefix = F.slice("wanted", 1, size("wanted") - col("needed") + 1)
    return (
        spark.range(1, numPartitions=1)
        .select(inline(array(*templates)))
        .select("*", explode(prefix).alias("token"))
    )


def _build_token_blocks(
    tokenized_docs: DataFrame, token_order: list[str], stride: int
) -> DataFrame:
    """Return the distinct in-vocabulary ``tokens`` of each block, rarest first."""
    starts = sequence(lit(1), greatest(size("words") - stride, lit(1)), lit(stride))
    vocabulary = split(lit(" ".join(token_order)), " ")
    tokens = transform(
        starts,
        lambda start: array_intersect(vocabulary, F.slice("words", start, 2 * stride)),
    )
    return tokenized_docs.select("row", explode(tokens).alias("tokens"))


def _match_templates(blocks: DataFrame, index: DataFrame) -> DataFrame:
    """Return the block-template matches that meet the threshold, with their ``containment``."""
    length_filter = size("tokens") >= col("needed")
    # All other shared tokens follow the rarest one, so the remaining length bounds the overlap.
    positional_filter = size("tokens") - col("place") >= col("needed")
    overlap = size(array_intersect("wanted", "tokens"))
    return (
        blocks.select("row", "tokens", posexplode("tokens").alias("place", "token"))
        .join(broadcast(index), "token")
        .filter(length_filter & positional_filter & (overlap >= col("needed")))
        .select("row", "label", (overlap / size("wanted")).alias("containment"))
    )


def _find_phrases(words: Column) -> Column:
    """Return the ``start`` position and ``label`` of every phrase occurrence."""

    def find_occurrences(words: Column, phrase: list[str], label: str) -> Column:
        def match_at(token: Column, pos: Column) -> Column:
            conditions = (
                get(words, pos + i) == word for i, word in enumerate(phrase[1:], 1)
            )
            occurrence = struct(pos.alias("start"), lit(label).alias("label"))
            return when(
                reduce(and_, conditions, token.eqNullSafe(phrase[0])), occurrence
            )

        has_first_word = array_contains(words, phrase[0])
        return when(
            has_first_word, array_compact(transform(words, match_at))
        ).otherwise(array())

    return bind(
        words,
        lambda bound: concat(
            *(find_occurrences(bound, key.split(), PHRASES[key]) for key in PHRASES)
        ),
    )


def _join_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
