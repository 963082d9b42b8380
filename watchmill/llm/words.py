"""Vectorized word splitting, shingling and winnowing for batches of texts.

A word is a run of letters, digits and combining marks, compared in lowercase. Kana and CJK
ideographs are written without spaces, so each character is treated as a separate word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    transform,
    xxhash64,
)

# Inclusive code point ranges for kana and CJK ideographs.
_UNSPACED_SCRIPT_RANGES = (
    (0x3041, 0x3096),
    (0x30A1, 0x30FA),
    (0x3400, 0x4DBF),
    (0x4E00, 0x9FFF),
)

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, stored in flat arrays.

    ``points`` holds the lowercase code points of all texts, with 0 for non-word characters. Text
    ``i`` starts at ``origins[i]``, and its words have indices in ``[bounds[i], bounds[i + 1])``.
    """

    points: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def of(self, text_index: int) -> slice:
        return slice(self.bounds[text_index], self.bounds[text_index + 1])

    def characters(self, text_index: int, start: int, end: int) -> tuple[int, int]:
        """Return the code point range spanned by a text's words in ``[start, end)``."""
        offset = self.origins.item(text_index)
        word_slice = self.of(text_index)
        return (
            self.starts[word_slice].item(start) - offset,
            self.ends[word_slice].item(end - 1) - offset,
        )


def split_words(texts: Sequence[str]) -> WordBatch:
    """Split each text into words and hash them."""
    raw = np.frombuffer(
        "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    alphabet = np.flatnonzero(np.bincount(raw)).tolist()
    lowercase_table = np.zeros(alphabet[-1] + 1, np.uint32)
    is_unspaced = np.zeros(alphabet[-1] + 1, bool)
    for code_point in alphabet:
        if unicodedata.category(chr(code_point))[0] in "LNM":
            lowercase_table[code_point] = ord(chr(code_point).lower()[0])
            is_unspaced[code_point] = any(
                low <= code_point <= high for low, high in _UNSPACED_SCRIPT_RANGES
            )

    code_points = lowercase_table[raw]
    is_word_char = code_points != 0
    is_joinable = (
        is_word_char & ~is_unspaced[raw] if is_unspaced.any() else is_word_char
    )
    is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
    starts = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
    ends = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1
    text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    bounds = np.searchsorted(starts, text_offsets)
    return WordBatch(
        code_points,
        text_offsets,
        bounds,
        starts,
        ends,
        hash_ranges(code_points, starts, ends),
    )


def word_hashes(text: Column | str) -> Column:
    """Return an array of word hashes using built-in Spark functions. Null gives an empty array."""
    unspaced = "".join(
        f"{chr(low)}-{chr(high)}" for low, high in _UNSPACED_SCRIPT_RANGES
    )
    word_pattern = rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{unspaced}]]+|[{unspaced}]"
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(word_pattern), 0)
    return transform(words, lambda word: xxhash64(word))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def deterministic_random(*shape: int) -> np.ndarray:
    """Generate pseudorandom 64-bit values that are reproducible across machines and runs."""
    return mix64(
        np.arange(1, np.prod(shape) + 1, dtype=np.uint64) * _HASH_BASE
    ).reshape(shape)


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash ranges of ``values`` of any length using prefix sums of a polynomial rolling hash."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(_power_table(_HASH_BASE, len(values)) * values, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * _power_table(_HASH_BASE_INVERSE, len(prefix_sums))[starts]
    )


def _power_table(base: int, count: int) -> np.ndarray:
    low = np.cumprod(np.full(1024, base, np.uint64))
    high = low[-1] ** np.arange(count // len(low) + 1, dtype=np.uint64)
    return np.outer(high, low).ravel()[:count]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def hash_ngrams(words: WordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's n-grams of ``size`` words; return the hashes and per-text bounds.

    A text with fewer than ``size`` words yields a single n-gram containing all of them.
    """
    counts = np.maximum(np.diff(words.bounds) - size + 1, 1)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = np.minimum(starts + size, np.repeat(words.bounds[1:], counts))
    return hash_ranges(words.hashes, starts, ends), np.cumulative_sum(
        counts, include_initial=True
    )


def shingles(texts: Sequence[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and per-text bounds. A text with no words is hashed verbatim."""
    words = split_words(texts)
    hashes, bounds = hash_ngrams(words, size)
    for text_index in np.flatnonzero(np.diff(words.bounds) == 0):
        hashes[bounds[text_index]] = xxhash.xxh64_intdigest(texts[text_index].encode())
    return hashes, bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment boundaries ``bounds``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def winnow(hashes: np.ndarray, bounds: np.ndarray, window_size: int) -> np.ndarray:
    """Return the indices of hashes that are the minimum of a sliding window within their text.

    Texts that share ``window_size`` consecutive n-grams therefore share at least one fingerprint.
    """
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_min = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        np.minimum(window_min, hashes[offset : offset + num_windows], out=window_min)
    text_ids = segment_ids(bounds)
    within_text = text_ids[:num_windows] == text_ids[window_size - 1 :]
    selected = np.zeros(len(hashes), bool)
    for offset in range(window_size):
        selected[offset : offset + num_windows] |= within_text & (
            window_min == hashes[offset : offset + num_windows]
        )
    return np.flatnonzero(selected)
