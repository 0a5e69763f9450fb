"""Prefix filtering on the document-by-shingle incidence matrix to find similarity candidates.

Each ``row`` is a distinct shingle set, identified by its 64-bit hash, and each column is a shingle.
With columns sorted by ascending frequency, two similar rows must share a column in their
*prefixes*: the first ``size - min_overlap + 1`` shingles of each. A column is represented by its
*leader*, the minimum row id in it, so rows with no prefix leader in common are never compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, length, lit, nvl2

from vouchermart.llm.hashing import run_starts, shingle_set, sorted_unique, word_hashes
from vouchermart.llm.tasks import slice_batches

Batches = Iterable[pa.RecordBatch]

# Column frequencies are counted in blocks: target text bytes per block, and minimum block count.
BLOCK_TEXT_BYTES = 8 << 20
MIN_BLOCKS = 128

# A shingle is common if it occurs at least PROBE_HITS times in a PROBE_SHARE sample of the
# documents. Only the MAX_COMMON_SHINGLES most frequent qualify.
PROBE_SHARE = 0.01
PROBE_HITS = 10
MAX_COMMON_SHINGLES = 1_000_000


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted shingle hashes of each text."""
    return [shingle_set(hashes, shingle_size) for hashes in word_hashes(texts)]


@dataclass(frozen=True)
class IncidenceLayout:
    """Column ordering and partitioning for a corpus's incidence matrix.

    The ``common`` shingles each get a leader and are ordered last without being counted, so
    widespread boilerplate cannot skew a column block. They are detected by sampling. Every ordering
    produces the same links, so the sample affects only performance.
    """

    words: int
    percent: int
    blocks: int
    common: Broadcast

    @classmethod
    def of(cls, texts: DataFrame, shingle_size: int, percent: int) -> IncidenceLayout:
        """Build the layout for ``texts``, collecting at most 16 bytes per common shingle."""
        total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
        common = (
            texts.select("text")
            .sample(PROBE_SHARE, seed=0)
            .mapInArrow(
                lambda batches: _iter_matrix_entries(batches, shingle_size),
                "shingle long, row long",
            )
            .groupBy("shingle")
            .agg(count("*").alias("hits"), F.min("row").alias("leader"))
            .filter(col("hits") >= PROBE_HITS)
            .orderBy(desc("hits"), "shingle")
            .limit(MAX_COMMON_SHINGLES)
            .toArrow()
        )
        shingles = common["shingle"].to_numpy().view(np.uint64)
        ranks = shingles.argsort()
        lookup = shingles[ranks], ranks, common["leader"].to_numpy()
        num_blocks = max(MIN_BLOCKS, total_bytes // BLOCK_TEXT_BYTES)
        return cls(
            shingle_size,
            percent,
            num_blocks,
            texts.sparkSession.sparkContext.broadcast(lookup),
        )

    def describe(self, texts: DataFrame) -> DataFrame:
        """Return each ``doc`` with its ``row`` id, shingle count (``size``) and prefix metadata.

        ``uncounted`` is the number of its shingles not counted in any column block, and
        ``common_leaders`` holds the leaders of the common shingles in its prefix. Rows share a
        ``template`` if they have the same size and common shingles, and those shingles alone meet
        the similarity threshold; otherwise it is null.
        """
        fields = "row long, size long, uncounted long, common_leaders array<long>, template long"
        return texts.mapInArrow(
            self._describe, f"{texts.select('doc').schema.toDDL()}, {fields}"
        )

    def prefix_leaders(self, texts: DataFrame, rows: DataFrame) -> DataFrame:
        """Pair each ``row``, as returned by ``describe``, with every ``leader`` in its prefix.

        A row with a template also gets a null leader if it shares a non-common shingle.
        """
        shared_counts = (
            texts.select("text")
            .mapInArrow(self._cells, "block int, columns array<int>, rows array<long>")
            .groupBy("block")
            .applyInArrow(
                _count_shared_columns,
                "row long, frequency long, leader long, shingles long",
            )
        )
        window = Window.partitionBy("row").orderBy(desc("frequency"), desc("leader"))
        running_total = F.sum("shingles").over(window) + col("uncounted")
        in_prefix = 100 * col("reached") >= self.percent * col("size")
        counted_leaders = (
            shared_counts.join(
                rows.select("row", "size", "uncounted", "template"), "row"
            )
            .withColumn("reached", running_total)
            .withColumn("leader", explode(array("leader", lit(None))))
            .filter(nvl2("leader", in_prefix, col("template").isNotNull()))
            .select("row", "leader")
        )
        return counted_leaders.union(
            rows.select("row", explode("common_leaders"))
        ).distinct()

    def _describe(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        leaders = self.common.value[2]
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], self.words)
            uncounted, common_leaders, templates = [], [], []
            for shingles in sets:
                columns, ranks = self._locate(shingles)
                min_overlap = -(-self.percent * len(shingles) // 100)
                uncounted.append(len(shingles) - len(sorted_unique(columns)))
                common_leaders.append(
                    sorted_unique(leaders[np.sort(ranks)[min_overlap - 1 :]])
                )
                templates.append(self._template(ranks, len(shingles)))
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "row": _hash_shingle_sets(sets),
                    "size": np.array(list(map(len, sets))),
                    "uncounted": np.array(uncounted),
                    "common_leaders": pa.array(common_leaders, pa.list_(pa.int64())),
                    "template": pa.array(templates, pa.int64()),
                }
            )

    def _template(self, ranks: np.ndarray, size: int) -> int | None:
        num_rare = size - len(ranks)
        if not num_rare or 100 * len(ranks) < self.percent * (size + num_rare):
            return None
        return int.from_bytes(
            xxhash.xxh3_64_digest(np.sort(ranks).tobytes(), num_rare), signed=True
        )

    def _cells(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each batch slice's matrix entries as one pair of arrays per column block."""
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], self.words)
            distinct_sets = dict(zip(_hash_shingle_sets(sets), sets))
            columns_by_row = [
                self._locate(shingles)[0] for shingles in distinct_sets.values()
            ]
            columns = np.concatenate(columns_by_row)
            rows = np.repeat(list(distinct_sets), list(map(len, columns_by_row)))
            indices = np.arange(len(columns), dtype=np.uint64)
            blocks, order = np.divmod(
                np.sort(columns >> 32 << 32 | indices).view(np.int64), 1 << 32
            )
            starts = run_starts(blocks)
            offsets = np.append(starts, len(order)).astype(np.int32)
            yield pa.record_batch(
                {
                    "block": blocks[starts].astype(np.int32),
                    "columns": pa.ListArray.from_arrays(
                        offsets, columns[order].astype(np.int32)
                    ),
                    "rows": pa.ListArray.from_arrays(offsets, rows[order]),
                }
            )

    def _locate(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return column ids for non-common shingles and frequency ranks for common ones.

        A column id is a block id plus 32 hash bits. Colliding shingles are counted as one, which
        can only lengthen a prefix.
        """
        common, ranks, _ = self.common.value
        if len(common):
            indices = np.minimum(common.searchsorted(shingles), len(common) - 1)
            is_common = common[indices] == shingles
            shingles = shingles[~is_common]
            ranks = ranks[indices[is_common]]
        return shingles % np.uint64(self.blocks << 32), ranks


def _hash_shingle_sets(sets: list[np.ndarray]) -> np.ndarray:
    return np.frombuffer(
        b"".join(xxhash.xxh3_64_digest(shingles.tobytes()) for shingles in sets), "<i8"
    )


def _iter_matrix_entries(
    batches: Batches, shingle_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sets = shingle_sets(batch["text"], shingle_size)
        rows = np.repeat(_hash_shingle_sets(sets), list(map(len, sets)))
        yield pa.record_batch(
            {"shingle": np.concatenate(sets).view(np.int64), "row": rows}
        )


def _count_shared_columns(cells: pa.Table) -> pa.Table:
    """Count one block's shared columns (frequency > 1), grouped by row, frequency and leader."""
    columns = cells["columns"].combine_chunks().flatten().to_numpy().astype(np.int64)
    keys = np.sort(columns << 32 | np.arange(len(columns)))
    is_repeat = keys[1:] >> 32 == keys[:-1] >> 32
    is_shared = np.append(is_repeat, False) | np.append(False, is_repeat)
    columns, indices = np.divmod(keys[is_shared], 1 << 32)
    rows = cells["rows"].combine_chunks().flatten().to_numpy()[indices]

    # Deduplicate entries so that identical texts are counted once.
    row_ids, rows = np.unique(rows, return_inverse=True)
    columns, rows = np.divmod(sorted_unique(columns << 32 | rows), 1 << 32)
    starts = run_starts(columns)
    counts = np.diff(starts, append=len(columns))
    frequency = np.repeat(counts, counts)
    leaders = np.repeat(row_ids[rows[starts]], counts)
    entries = pa.table(
        {"row": row_ids[rows], "frequency": frequency, "leader": leaders}
    )
    grouped = entries.filter(frequency > 1).group_by(
        entries.column_names, use_threads=False
    )
    return grouped.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "shingles"}
    )
