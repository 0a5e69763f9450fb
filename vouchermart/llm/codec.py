"""A serializable byte-level BPE tokenizer for use in Spark tasks."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Pre-tokenization pattern that byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine overflows its stack on very long runs of whitespace.
_LONG_BLANK = 100_000
_LONG_BLANK_RUN = re.compile(rf"(?<!\s)\s{{{_LONG_BLANK}}}")


class Codec:
    """Encodes and decodes exactly as the ``tokenizers`` library does with the same JSON file.

    The file is read on the driver and its vocabulary is broadcast. Merging uses tiktoken, which is
    five times as fast. Special tokens are not added, but are recognized when they appear in the
    text. ``path`` defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
        definition = file.read_text(encoding="utf-8")
        encoding = _encoding(json.loads(definition))
        lengths = [
            len(token)
            for token in encoding.decode_tokens_bytes(range(encoding.n_vocab))
        ]
        self.dtype = np.dtype("<u2" if encoding.n_vocab <= 1 << 16 else "<u4")
        self._encoding = spark.sparkContext.broadcast(encoding)
        self._lengths = spark.sparkContext.broadcast(np.array(lengths))
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, utf8: bytes) -> np.ndarray:
        """Encode text to token ids of ``dtype``, the narrowest little-endian type that fits."""
        text = utf8.decode()
        if len(text) >= _LONG_BLANK and _LONG_BLANK_RUN.search(text):
            tokenizer = Tokenizer.from_str(self._definition.value)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return np.array(
                tokenizer.encode(text, add_special_tokens=False).ids, self.dtype
            )
        return self._encoding.value.encode_to_numpy(text, allowed_special="all").astype(
            self.dtype
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens; invalid UTF-8 becomes U+FFFD."""
        return self._encoding.value.decode(ids.tolist())

    def byte_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the exclusive end offset of each token, in bytes."""
        return np.cumsum(self._lengths.value[ids])


def _encoding(definition: dict) -> tiktoken.Encoding:
    if not _is_plain_byte_level(definition):
        raise ValueError(
            "only plain byte-level BPE, with ids in merge order, is supported"
        )
    # The vocabulary stores visible Latin-1 bytes as is and maps the rest to U+0100 and above.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(remapped_bytes, 256))
    special_tokens = {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in definition["model"]["vocab"].items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or config["normalizer"]
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    options = ("single_word", "lstrip", "rstrip")
    return (
        merge_ids == sorted(set(merge_ids))
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[option] for token in config["added_tokens"] for option in options
        )
    )
