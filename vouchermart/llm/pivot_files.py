"""Inverted index for a single shard of a permutation index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vouchermart.llm.hashing import run_starts

# Initial number of candidates to rerank per requested neighbour.
INITIAL_CANDIDATES = 16

# Reranking stops once doubling the candidates replaces at most this fraction of the top k.
SETTLED_SHARE = 0.1


class PivotInvertedIndex:
    """Maps each pivot to a posting list of the rows that list it and its rank in each."""

    def __init__(self, shard: pa.Table) -> None:
        """Build the posting lists for ``shard``, which must be sorted by ``vec_id``."""
        self.ids = shard["vec_id"].to_numpy()
        self.vectors = as_matrix(shard["vector"])
        pivots = pc.list_flatten(shard["pivots"]).to_numpy()
        self.prefix = len(pivots) // len(self.ids)
        order = pivots.argsort(kind="stable")
        rows, ranks = np.divmod(order, self.prefix)
        starts = run_starts(pivots[order])
        postings = zip(
            np.split(rows, starts[1:]), np.split(ranks.astype(np.int16), starts[1:])
        )
        self.files = dict(zip(pivots[order[starts]].tolist(), postings))

    def footrule(self, pivots: np.ndarray) -> np.ndarray:
        """Compute Spearman's footrule distance from the ordered ``pivots`` to every row.

        The distance sums the rank differences over all pivots, with unlisted pivots ranked just
        after the last. This equals a constant minus a term for each shared pivot, so only the
        posting lists of the query's pivots are read.
        """
        distances = np.full(len(self.ids), self.prefix * (self.prefix + 1))
        postings = [
            (rank, *self.files[p])
            for rank, p in enumerate(pivots.tolist())
            if p in self.files
        ]
        if not postings:
            return distances
        query_ranks, rows, ranks = zip(*postings)
        max_ranks = np.maximum(
            np.concatenate(ranks),
            np.repeat(np.int16(query_ranks), list(map(len, rows))),
        )
        weighted_overlap = np.bincount(
            np.concatenate(rows), self.prefix - max_ranks, len(self.ids)
        )
        return distances - 2 * weighted_overlap.astype(np.int64)

    def search(
        self, query_id: int, vector: np.ndarray, pivots: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and inner products, reranking in footrule order until stable."""
        size = len(self.ids)
        candidates = np.sort(self.footrule(pivots) * size + np.arange(size)) % size
        candidates = candidates[self.ids[candidates] != query_id]
        top_k = candidates[:0]
        scores = np.empty(0)
        num_scored = 0
        while num_scored < len(candidates):
            batch = candidates[num_scored : max(2 * num_scored, INITIAL_CANDIDATES * k)]
            products = np.einsum("ij,j->i", self.vectors[batch], vector)
            eligible = products >= scores[-1] if num_scored else slice(None)
            rows = np.append(top_k, batch[eligible])
            scores = np.append(scores, products[eligible])
            order = np.lexsort((rows, -scores))[:k]
            num_replaced = np.count_nonzero(order >= len(top_k))
            top_k = rows[order]
            scores = scores[order]
            num_scored = num_scored + len(batch)
            if num_replaced <= SETTLED_SHARE * k:
                break
        return self.ids[top_k], scores

    def scan(
        self, query_id: int, vector: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact top ``k`` ids and inner products using a brute-force scan."""
        candidates = np.flatnonzero(self.ids != query_id)
        products = np.einsum("ij,j->i", self.vectors, vector)[candidates]
        top_k = np.argsort(-products, kind="stable")[:k]
        return self.ids[candidates[top_k]], products[top_k]


def nearest_pivots(vectors: pa.Array, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Return the indices of each vector's ``prefix`` nearest pivots, ordered by cosine distance."""
    neg_similarity = -normalize_rows(as_matrix(vectors, pivots.shape[1])) @ pivots.T
    nearest = neg_similarity.argpartition(prefix - 1, axis=1)[:, :prefix]
    order = np.take_along_axis(neg_similarity, nearest, axis=1).argsort(axis=1)
    return np.take_along_axis(nearest, order, axis=1).astype(np.int16)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: largest dimension)."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    return matrix[:, :width]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.hypot.reduce(matrix, axis=1, keepdims=True, initial=0)
    return matrix / np.where(norms > 0, norms, 1)
