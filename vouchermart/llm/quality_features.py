"""Extract word, structural and metadata features for the quality classifier."""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa

from vouchermart.llm.hashing import run_starts, shingle_set, word_hashes

NUM_FEATURE_SLOTS = 1 << 15

# Each structural feature in [0, 1] is interpolated between its two nearest evenly spaced knots.
NUM_KNOTS = 6

# Slot 0 is the bias, followed by structural features. Words and metadata are hashed into the rest.
FIRST_HASHED_SLOT = 128

# Byte classes whose relative frequency in the text is a structural feature.
_BYTE_CLASSES = [
    list(chars.encode())
    for chars in (
        string.ascii_uppercase,
        string.digits,
        ".,;:",
        "!?",
        "#*$%&|<>",
        " \t",
        "\n",
    )
]


def document_features(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each row's feature slots and values, given binary ``text`` and hashed ``metadata``."""
    rows = zip(batch["text"], word_hashes(batch["text"]), batch["metadata"])
    return [
        _extract_features(text.as_py(), words, metadata.values.to_numpy())
        for text, words, metadata in rows
    ]


def _extract_features(
    text: bytes, words: np.ndarray, metadata: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    word_slots = np.sort(_hashed_slots(words))
    starts = run_starts(word_slots)
    term_freqs = np.diff(starts, append=len(word_slots)) / max(1, len(words))

    scaled = np.clip(_structural_features(text, words, term_freqs), 0, 1 - 1e-9) * (
        NUM_KNOTS - 1
    )
    knots = 1 + NUM_KNOTS * np.arange(len(scaled)) + scaled.astype(np.int64)
    slots = [[0], knots, knots + 1, _hashed_slots(metadata), word_slots[starts]]
    values = [
        [1.0],
        1 - scaled % 1,
        scaled % 1,
        np.ones(len(metadata)),
        np.sqrt(term_freqs),
    ]
    return np.concatenate(slots).astype(np.int32), np.concatenate(values).astype(
        np.float32
    )


def _hashed_slots(hashes: np.ndarray) -> np.ndarray:
    return FIRST_HASHED_SLOT + (
        hashes % (NUM_FEATURE_SLOTS - FIRST_HASHED_SLOT)
    ).astype(np.int64)


def _structural_features(
    text: bytes, words: np.ndarray, term_freqs: np.ndarray
) -> list[float]:
    """Compute length, word/trigram/line diversity and byte class features, on a 0 to 1 scale."""
    lines = text.split(b"\n")
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        1, len(text)
    )
    return [
        math.log1p(len(words)) / 10,
        min(len(words), 60) / 60,
        len(term_freqs) / max(1, len(words)),
        term_freqs.max(initial=0),
        np.count_nonzero(words[1:] == words[:-1]) / max(1, len(words)),
        len(shingle_set(words, 3)) / max(1, len(words) - 2),
        len(set(lines)) / len(lines),
        *(math.sqrt(byte_freqs[byte_class].sum()) for byte_class in _BYTE_CLASSES),
    ]
