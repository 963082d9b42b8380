"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from watchmill.errors import ConfigurationError
from watchmill.llm.batches import build_list_array

# Larger slices contain more repeated words, so they benefit more from deduplication.
ENCODING_SLICE_BYTES = 1 << 21

_DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"
_MAX_CACHE_BYTES = 1 << 25
# Encoding objects are large, so use small batches that fit in the CPU cache.
_ENCODE_BATCH_SIZE = 256
_ID_LIST_TYPE = pa.list_(pa.uint32())
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_WHITESPACE_PREFIX_BYTES = bytes([0x80, 0x81, 0x9A, 0xC2])


def get_default_vocabulary() -> str:
    """Return the path of the default byte-level vocabulary under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(
            "Give the path of a vocabulary file or set TOKENIZER_DIR"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY_FILE)


class Encoder:
    """Encodes texts without adding special tokens. The vocabulary is serialized with each task.

    As in ``tokenizers``, a special token that appears literally in a text maps to that token's id.

    With a plain byte-level vocabulary, tokens never cross word boundaries. In that case each task
    encodes a word once and caches its ids, which is several times faster.
    """

    def __init__(self, vocabulary: str | None = None) -> None:
        self._definition = Path(vocabulary or get_default_vocabulary()).read_text(
            encoding="utf-8"
        )
        self._by_word = _preserves_word_boundaries(json.loads(self._definition))
        self._tokenizer: Tokenizer | None = None
        self._forget()

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._by_word:
            return self._tokenize(texts)
        words, bounds = _split_at_word_boundaries(texts)
        words = words.dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return build_list_array(ids.values, ids.offsets.to_numpy()[bounds])

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays(
            [self._ids, self._tokenize(misses.to_numpy(False).tolist())]
        )
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], _ID_LIST_TYPE
        )

    def _tokenize(self, texts: Sequence[str]) -> pa.ListArray:
        if self._tokenizer is None:
            # Disable tokenizer threading because Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        id_batches = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(id_batches)


def _preserves_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in config.get("added_tokens", [])
        )
    )


def _split_at_word_boundaries(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries; return the segments and each text's bounds.

    Splits occur before a space or newline that is not preceded by whitespace, and before a period
    or comma that follows a lowercase ASCII letter.
    """
    encoded = [text.encode() for text in texts]
    buffer = b"".join(encoded)
    text_starts = np.cumsum([0, *map(len, encoded)])
    padded = np.frombuffer(b"  " + buffer + b" ", np.uint8)
    second_prev = padded[:-2]
    prev = padded[1:-1]
    current = padded[2:]

    maybe_whitespace = (prev <= ord(" ")) | (
        (prev > 0x7F) & _matches_any_byte(second_prev, _WHITESPACE_PREFIX_BYTES)
    )
    is_boundary = _matches_any_byte(current, b" \n") & ~maybe_whitespace
    is_boundary |= (
        _matches_any_byte(current, b".,") & (prev >= ord("a")) & (prev <= ord("z"))
    )
    is_boundary[text_starts] = True
    starts = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(starts) - 1, *map(pa.py_buffer, (starts, buffer))
    )
    return segments, np.searchsorted(starts, text_starts)


def _matches_any_byte(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == byte for byte in byte_values])
