"""Detect personal data (PII) by bootstrapping from known formats to unknown ones.

Addresses, card and phone numbers and credentials are matched by format and used as seeds. The
context of each identifier-like word links it to a few lexical patterns, and confidence propagates
over that bipartite graph: a pattern is trusted if most of its instances are, and the instances of a
trusted pattern become trusted in turn. For example, "reach me at _" can be learned from e-mail
addresses and then detect a chat handle. See Agichtein and Gravano, "Snowball", 2000.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from vouchermart.llm.corpus import (
    join_to_documents,
    document_key,
    store,
    unpack_row,
    text_or_empty,
)
from vouchermart.llm.mentions import BASE_KINDS, Mention, find_mentions
from vouchermart.llm.tasks import explode_texts, make_row_udf
from vouchermart.llm.wordings import with_occurrences
from vouchermart.operators.joins import skew_join

KINDS = (*BASE_KINDS, "secret", "identifier")


@dataclass(frozen=True)
class BootstrapConfig:
    """Parameters that control confidence propagation from the seeds.

    A pattern's confidence is the total score of its distinct instances divided by their count plus
    one, which discounts a single chance match. A pattern that reaches ``min_confidence`` propagates
    ``damping`` times its confidence to its instances. ``hops`` caps the number of iterations to
    limit semantic drift.

    If most identifier-like words are personal data, even "the _" has high confidence. A pattern
    must therefore also match such a word in at least ``min_selectivity`` of its corpus occurrences.
    """

    min_confidence: float = 0.7
    damping: float = 0.95
    hops: int = 3
    min_selectivity: float = 0.2

    def trusted_instances(
        self, mentions_df: DataFrame, texts_df: DataFrame
    ) -> DataFrame:
        """Return each seed or discovered ``instance`` with its ``score``."""
        pattern = explode("patterns").alias("pattern")
        edges_df = store(
            mentions_df.select("instance", pattern)
            .groupBy("instance", "pattern")
            .count()
        )
        seeds_df = (
            mentions_df.filter(col("kind").isNotNull()).select("instance").distinct()
        )
        scores_df = seeds_df.withColumn("score", lit(1.0))
        for _ in range(self.hops):
            updates_df = store(self._offers(edges_df, scores_df))
            accepted_df = (
                updates_df
                if updates_df.isEmpty()
                else store(self._selective(updates_df, texts_df))
            )
            if accepted_df.isEmpty():
                break
            combined_df = scores_df.union(accepted_df.select("instance", "offer"))
            scores_df = store(
                combined_df.groupBy("instance").agg(F.max("score").alias("score"))
            )
        return scores_df

    def _offers(self, edges_df: DataFrame, scores_df: DataFrame) -> DataFrame:
        """Return the edges where a confident pattern proposes a higher score, as ``offer``."""
        scored_edges_df = skew_join(edges_df, scores_df, "instance", "left").fillna(
            0, "score"
        )
        confidence = F.round(F.sum("score") / (count("*") + 1), 9)
        confident_patterns_df = (
            scored_edges_df.groupBy("pattern")
            .agg(confidence.alias("confidence"), F.sum("count").alias("framed"))
            .filter(col("confidence") >= self.min_confidence)
        )
        return (
            skew_join(scored_edges_df, confident_patterns_df, "pattern")
            .withColumn("offer", self.damping * col("confidence"))
            .filter("offer > score")
            .select("pattern", "framed", "instance", "offer")
        )

    def _selective(self, updates_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        patterns_df = with_occurrences(
            updates_df.select("pattern", "framed").distinct(), texts_df
        )
        selective_df = patterns_df.filter(
            col("framed") >= self.min_selectivity * col("occurrences")
        )
        return skew_join(updates_df, selective_df, "pattern", "left_semi")


def find_personal_data(
    docs_df: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add a ``spans`` column with the personal data in each text, sorted by start offset.

    Each span has a ``start`` and an exclusive ``end`` in code points, a ``kind`` from ``KINDS`` and
    a ``score``, which is 1 for known formats. Spans of different kinds may overlap. A null or empty
    text has no spans. Duplicate values and rows don't increase a pattern's confidence.
    """
    return unpack_row(_with_spans(docs_df, config), spans=coalesce("spans", array()))


def redact_personal_data(
    docs_df: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each ``find_personal_data`` span with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans share one placeholder. All other text and null texts are left unchanged.
    """
    text_to_redact = when(col("spans").isNotNull(), col("row.text"))
    redacted = make_row_udf(_redact, "string")(text_to_redact, "spans")
    return unpack_row(_with_spans(docs_df, config), text=coalesce(redacted, "row.text"))


def _with_spans(docs_df: DataFrame, config: BootstrapConfig) -> DataFrame:
    texts_df = docs_df.select(
        document_key().alias("doc"), text_or_empty().alias("text")
    )
    mentions_df = store(
        explode_texts(
            texts_df,
            lambda text: list(zip(*find_mentions(text))) or [()] * len(Mention._fields),
            "kind string, start int, end int, instance long, patterns array<string>",
        )
    )
    span = struct(
        "start", "end", coalesce("kind", lit("identifier")).alias("kind"), "score"
    )
    spans = (
        skew_join(
            mentions_df, config.trusted_instances(mentions_df, texts_df), "instance"
        )
        .groupBy("doc")
        .agg(sort_array(collect_set(span)).alias("spans"))
    )
    return join_to_documents(docs_df, spans)


def _redact(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, offset = [], 0
    for span in spans:
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]])
