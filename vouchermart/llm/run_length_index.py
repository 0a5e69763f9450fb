"""A run-length encoded Burrows-Wheeler transform (BWT) with suffix array samples at run boundaries.

See Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text searching in
BWT-runs bounded space", 2020.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from vouchermart.llm.hashing import run_starts

# Two ranks and a position must fit into one 64-bit sort key.
MAX_SYMBOLS = 1 << 21


class RunLengthIndex:
    """Run-length BWT index over one shard of texts.

    The suffix array is discarded after construction. The index keeps the BWT runs
    (``run_symbols`` and ``run_lengths``) and the suffix array samples at both ends of each run.
    More repetitive texts produce fewer runs per byte.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        lengths = np.array([len(text) + 1 for text in texts])
        if lengths.sum() > MAX_SYMBOLS - 256:
            raise ValueError(f"a shard holds less than {MAX_SYMBOLS} bytes")
        self.text_starts = np.cumsum(lengths) - lengths
        # Terminate each text with a unique sentinel so matches cannot cross text boundaries.
        self.symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(
            np.uint32
        )
        self.symbols[self.text_starts + lengths - 1] = 256 + np.arange(len(texts))

        suffix_array = _suffix_array(self.symbols)
        bwt = self.symbols[suffix_array - 1]
        run_offsets = run_starts(bwt)
        self.run_symbols = bwt[run_offsets]
        self.run_lengths = np.diff(run_offsets, append=len(bwt))
        self.first_samples = suffix_array[run_offsets]
        self.last_samples = suffix_array[run_offsets + self.run_lengths - 1]

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position.

        A suffix's longest match is one of its two neighbours in the suffix array. Inside a run,
        both share its preceding symbol, so the match length is that of the previous position minus
        one. Suffixes are therefore compared only at run boundaries, and each sample's match end is
        propagated to the following positions with a running maximum.
        """
        run_tails = self.last_samples[:-1]
        next_run_heads = self.first_samples[1:]
        lcp = self._common_lengths(run_tails, next_run_heads)
        positions = np.arange(len(self.symbols))
        match_ends = positions.copy()
        match_ends[run_tails] = run_tails + lcp
        match_ends[next_run_heads] = np.maximum(
            match_ends[next_run_heads], next_run_heads + lcp
        )
        return np.maximum.accumulate(match_ends) - positions

    def _common_lengths(
        self, left: np.ndarray, right: np.ndarray, step: int = 16
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of distinct positions."""
        windows = sliding_window_view(np.pad(self.symbols, (0, step)), step)
        lengths = np.zeros(len(left), np.int64)
        pending = np.arange(len(left))
        while len(pending):
            mismatches = windows[left] != windows[right]
            first_mismatch = mismatches.argmax(axis=1)
            is_match = (first_mismatch == 0) & ~mismatches[:, 0]
            lengths[pending] += np.where(is_match, step, first_mismatch)
            left = left[is_match] + step
            right = right[is_match] + step
            pending = pending[is_match]
        return lengths


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by generalized prefix doubling, packing as many ranks as fit a key."""
    size = len(symbols)
    position_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = symbols.astype(np.uint64)
    prefix_length = 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for shift in range(prefix_length, ranks_per_key * prefix_length, prefix_length):
            keys <<= np.uint64(rank_bits)
            keys[:-shift] |= ranks[shift:]
        keys = np.sort(keys << np.uint64(position_bits) | positions)
        suffix_array = (keys & np.uint64((1 << position_bits) - 1)).view(np.int64)
        keys >>= np.uint64(position_bits)
        is_new_rank = keys[1:] != keys[:-1]
        if is_new_rank.all():
            return suffix_array
        ranks[suffix_array[0]] = 0
        ranks[suffix_array[1:]] = np.cumsum(is_new_rank, dtype=np.uint64)
        prefix_length *= ranks_per_key
