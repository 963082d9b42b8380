"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once and assigned to one bin, which keeps its minimum hash (Li, Owen and
Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava, 2017). Only the lowest
bits of each bin are stored, and the similarity estimate corrects for random collisions (Li and
König, 2010).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    greatest,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    zip_with,
)

from watchmill.errors import ConfigurationError
from watchmill.llm.batches import build_list_array, make_text_udf
from watchmill.llm.words import deterministic_random, segment_ids, mix64, shingles

_WORD_BITS = 64
_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of ``bins * bits`` bits (128 bytes by default).

    Texts are not truncated, and texts with the same words have the same fingerprint. Null is
    treated as empty text. A text with fewer than ``shingle_words`` words is a single shingle, and a
    text with no words is similar only to itself. The methods return column expressions, so
    duplicate rows, extra columns and empty tables need no special handling.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16, 32) or self.bins * self.bits % _WORD_BITS:
            raise ConfigurationError(
                "Bins of 1 to 32 bits must fill whole 64-bit words"
            )
        if not 0 < self.bins <= 1 << 12 or self.shingle_words < 1:
            raise ConfigurationError(
                "Use 1 to 4,096 bins and at least one word per shingle"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of a text, packed into an array of 64-bit words."""

        def fingerprint_batch(texts: list[str]) -> pa.ListArray:
            packed = self._pack(self._densify(self._bin_minima(texts)))
            return build_list_array(
                packed.ravel().view(np.int64),
                np.arange(len(texts) + 1) * packed.shape[1],
            )

        return make_text_udf(fingerprint_batch, "array<bigint>")(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        low_bit_mask = np.uint64(
            sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))
        )

        def count_mismatched_bins(a: Column, b: Column) -> Column:
            shifted = [
                shiftrightunsigned(a.bitwiseXOR(b), shift) for shift in range(self.bits)
            ]
            mismatch_bits = reduce(lambda acc, x: acc.bitwiseOR(x), shifted)
            return bit_count(mismatch_bits.bitwiseAND(int(low_bit_mask.view(np.int64))))

        expected_random_mismatches = self.bins * (1 - 0.5**self.bits)
        return aggregate(
            zip_with(left, right, count_mismatched_bins),
            lit(0),
            lambda acc, x: acc + x,
            lambda mismatches: greatest(
                1 - mismatches / expected_random_mismatches, lit(0.0)
            ),
        )

    def _bin_minima(self, texts: Sequence[str]) -> np.ndarray:
        hashes, offsets = shingles(texts, self.shingle_words)
        bin_ids = (((hashes >> 32) * self.bins) >> 32).astype(np.intp)
        minima = np.full(len(texts) * self.bins, _EMPTY_BIN, np.uint64)
        np.minimum.at(minima, segment_ids(offsets) * self.bins + bin_ids, hashes >> 1)
        return minima.reshape(len(texts), self.bins)

    def _densify(self, minima: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its own random probe order.

        Probe orders are the same for all texts. ``probes[source, bin]`` encodes the attempt at
        which ``bin`` first probes ``source`` as ``attempt * bins + source``.
        """
        attempts = (deterministic_random(self.bins, self.bins) >> 45).astype(
            np.uint32
        ) + 1
        np.fill_diagonal(attempts, 0)
        probes = attempts * self.bins + np.arange(self.bins, dtype=np.uint32)[:, None]
        non_empty = minima != _EMPTY_BIN
        for row in np.flatnonzero(~non_empty.all(axis=1)):
            minima[row] = minima[row][probes[non_empty[row]].min(axis=0) % self.bins]
        return minima

    def _pack(self, minima: np.ndarray) -> np.ndarray:
        # Rehash per bin so that random collisions are independent across a bin's densified copies.
        low_bits = mix64(minima ^ deterministic_random(self.bins)) & (
            (1 << self.bits) - 1
        )
        shifts = np.arange(0, _WORD_BITS, self.bits, dtype=np.uint64)
        return (low_bits.reshape(len(minima), -1, len(shifts)) << shifts).sum(axis=2)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_words = transform(
        fingerprint, lambda word: lpad(F.hex(word), _WORD_BITS // 4, "0")
    )
    return lower(array_join(hex_words, ""))
