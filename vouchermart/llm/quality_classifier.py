"""Train a factorisation machine on document quality labels and use it to score a corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    log2,
    pmod,
    rint,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from vouchermart.llm.corpus import store, text_or_empty
from vouchermart.llm.factorization_machine import FactorizationMachine, SparseRows
from vouchermart.llm.quality_features import NUM_FEATURE_SLOTS, document_features
from vouchermart.llm.tasks import slice_batches


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the factorisation machine.

    At most ``max_examples`` labelled documents, sampled by a hash of their id, are partitioned
    across ``shards`` tasks. In each of ``mixes`` rounds, every task runs ``steps`` steps of
    gradient descent from the current weights, and the resulting weights are averaged.
    """

    max_examples: int = 40_000
    rank: int = 8
    shards: int = 8
    mixes: int = 3
    steps: int = 150
    batch_rows: int = 32
    rate: float = 0.4
    decay: float = 1e-3


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model and the metadata columns it uses in addition to ``text``."""

    machine: FactorizationMachine
    metadata: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        metadata: Sequence[str] = (),
        config: TrainingConfig = TrainingConfig(),
    ) -> QualityClassifier:
        """Train on ``labels_df``, which has a ``doc_id`` and a ``label`` of 0 or 1.

        Invalid and null labels, and labels with no matching document, are ignored. Multiple labels
        for an id are averaged, and documents are deduplicated by id. With no training examples,
        every score is 0.5. The result is independent of the input partitioning.
        """
        examples_df = _build_training_examples(docs_df, labels_df, metadata, config)
        model = FactorizationMachine.untrained(NUM_FEATURE_SLOTS, config.rank)
        # Limit the shard count, since shards with too few examples would train poorly.
        num_shards = min(config.shards, -(-examples_df.count() // 1000))
        if not num_shards:
            return cls(FactorizationMachine(np.zeros_like(model.weights)), metadata)
        sharded_df = examples_df.repartitionById(
            num_shards, pmod("draw", lit(num_shards)).cast("int")
        )
        for round_idx in range(config.mixes):
            model = _train_and_average(sharded_df, model, config, round_idx)
        return cls(model, metadata)

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score`` (probability of label 1), without a shuffle.

        A null text is scored as an empty string, and null metadata is treated as its own category.
        """
        weights_bc = docs_df.sparkSession.sparkContext.broadcast(self.machine.weights)

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = FactorizationMachine(weights_bc.value)
            for batch in slice_batches(batches):
                scores = model.probabilities(SparseRows.of(document_features(batch)))
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        return _prepare_inputs(docs_df, self.metadata).mapInArrow(
            score_batches, "doc_id long, score double"
        )


def _prepare_inputs(docs_df: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Select the id, text and hashed metadata. Numeric columns are binned on a log2 scale."""

    def hash_column(name: str) -> Column:
        is_numeric = isinstance(docs_df.schema[name].dataType, NumericType)
        return xxhash64(lit(name), rint(log2(name)) if is_numeric else col(name))

    return docs_df.select(
        col("doc_id").cast("long"),
        text_or_empty().cast("binary").alias("text"),
        array(*map(hash_column, metadata)).cast("array<long>").alias("metadata"),
    )


def _build_training_examples(
    docs_df: DataFrame,
    labels_df: DataFrame,
    metadata: Sequence[str],
    config: TrainingConfig,
) -> DataFrame:
    sampled_labels_df = (
        labels_df.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs_df.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(config.max_examples)
    )
    labelled_df = (
        _prepare_inputs(docs_df, metadata)
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("draw", "label")
        .agg(F.min(struct("text", "metadata")).alias("document"))
        .select("draw", "label", "document.*")
    )

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            slots, values = zip(*document_features(batch))
            passthrough = {name: batch[name] for name in ("draw", "label")}
            yield pa.record_batch(
                passthrough | {"slots": pa.array(slots), "values": pa.array(values)}
            )

    schema = "draw long, label double, slots array<int>, values array<float>"
    return store(labelled_df.mapInArrow(featurize, schema))


def _train_and_average(
    examples_df: DataFrame,
    model: FactorizationMachine,
    config: TrainingConfig,
    round_idx: int,
) -> FactorizationMachine:
    """Run mini-batch SGD on each partition, starting from ``model``, and average the weights."""
    weights_bc = examples_df.sparkSession.sparkContext.broadcast(model.weights)

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            pairs = zip(batch["slots"], batch["values"])
            rows += [
                (slots.values.to_numpy(), values.values.to_numpy())
                for slots, values in pairs
            ]
            labels += batch["label"].to_pylist()
        if not rows:
            return
        local_model = FactorizationMachine(weights_bc.value)
        rng = np.random.default_rng(round_idx)
        for indices in rng.integers(len(rows), size=(config.steps, config.batch_rows)):
            minibatch = SparseRows.of([rows[i] for i in indices])
            targets = np.array([labels[i] for i in indices])
            local_model = local_model.step(
                minibatch, targets, config.rate / (1 + round_idx), config.decay
            )
        yield pa.record_batch({"weights": [local_model.weights.tobytes()]})

    results = (
        examples_df.sortWithinPartitions("draw")
        .mapInArrow(train_partition, "weights binary")
        .collect()
    )
    weights_bc.destroy()
    mean_weights = np.mean([np.frombuffer(row.weights) for row in results], axis=0)
    return FactorizationMachine(mean_weights.reshape(model.weights.shape))
