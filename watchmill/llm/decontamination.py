"""Detect benchmark contamination in training documents with spaced seeds, using native Spark.

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions, so it
tolerates substitutions that would break every n-gram (Burkhardt and Kärkkäinen, 2003). Benchmark
seeds are broadcast in blocks of bounded size. Documents are tokenized, probed and verified in the
scan stage, and only confirmed overlaps are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_count,
    bit_get,
    broadcast,
    col,
    collect_set,
    concat,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    md5,
    reverse,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from watchmill.errors import ConfigurationError
from watchmill.functions.expressions import pushdown_barrier
from watchmill.llm.jobs import document_key, to_keyed_rows, stored_result
from watchmill.llm.words import word_hashes
from watchmill.operators.ranking import with_running_totals
from watchmill.workspace import materialize

BLOCK_WORDS = 1_000_000


@dataclass(frozen=True)
class SpacedSeeds:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Positions past the end of either text count as mismatches, so by default 13 consecutive matching
    words are enough. The ``masks`` must be lossless: for any placement of the mismatches, at least
    one mask fits in the window with all its 1 positions on matching words.

    For an item shorter than the window, the window is the item itself. The same mismatch ratio is
    allowed, as long as the masks remain lossless at that length. An item shorter than every mask
    becomes a single seed of all its words and requires an exact match.
    """

    masks: tuple[str, ...] = ("1110111", "110100000111")
    window: int = 16
    substitutions: int = 3

    def __post_init__(self) -> None:
        if any(
            set(mask) - {"0", "1"} or mask[:1] + mask[-1:] != "11"
            for mask in self.masks
        ):
            raise ConfigurationError(
                "A mask consists of ones and zeros and has a one at each end"
            )
        if not 0 <= self.substitutions < self.window <= 32:
            raise ConfigurationError(
                "The window has up to 32 words, and more than may differ"
            )
        if not self._lossless(self.window, self.substitutions):
            raise ConfigurationError("These masks would miss some overlaps")

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))

    def equal_words_needed(self, item_words: int) -> int:
        """Return the number of matching words a window needs to overlap an item of this length."""
        size = min(item_words, self.window)
        allowed = range(size * self.substitutions // self.window + 1)
        return size - max(
            (count for count in allowed if self._lossless(size, count)), default=0
        )

    def _lossless(self, size: int, substitutions: int) -> bool:
        shifted = [
            int(mask, 2) << i
            for mask in self.masks
            for i in range(size - len(mask) + 1)
        ]
        mismatch_masks = map(
            sum, combinations([1 << pos for pos in range(size)], substitutions)
        )
        return all(
            any(not bits & mismatches for bits in shifted)
            for mismatches in mismatch_masks
        )


@stored_result
def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return one row per document and benchmark item whose ``text`` values overlap.

    Each row has ``doc_id``, ``item_id``, ``matched_words`` (the item's words matched across all of
    the pair's overlaps), ``item_words``, their ratio ``coverage``, and the document word range
    ``[start_word, end_word)`` that contains the matches. Case and punctuation are ignored.

    The corpus is scanned once per ``block_words`` benchmark words; a block exceeds that size by at
    most its last item. Texts are not truncated; null and empty texts never match. Duplicate rows
    count once, a null id is treated like any other id, and different texts that share an id get
    separate rows. Other columns are ignored. If either input is empty, the result is empty.
    """
    overlaps = _find_overlaps(documents, benchmark, seeds, block_words)
    return overlaps.select("doc.doc_id", *overlaps.drop("doc").columns)


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    overlaps = stored_result(_find_overlaps)(documents, benchmark, seeds, block_words)
    return (
        to_keyed_rows(documents)
        .join(overlaps.select("doc"), "doc", "left_anti")
        .select("row.*")
    )


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, block_words: int
) -> DataFrame:
    items = _assign_item_blocks(benchmark, seeds, block_words)
    short_size = when(col("item_words") < seeds.shortest_mask, col("item_words"))
    last_block, short_sizes = items.agg(F.max("block"), collect_set(short_size)).first()
    tokenized = documents.select(document_key(), _padded_words(seeds).alias("words"))
    probes = _explode_seeds(tokenized, seeds, {size: lit(True) for size in short_sizes})
    block_overlaps = [
        materialize(
            _verify_hits(
                _find_seed_hits(probes, items.filter(col("block") == block), seeds),
                seeds,
            )
        )
        for block in range((last_block or 0) + 1)
    ]
    return reduce(DataFrame.unionByName, block_overlaps)


def _padded_words(seeds: SpacedSeeds) -> Column:
    """Return the word hashes of ``text``, null-padded so a slice around any word is full length."""
    padding = array_repeat(lit(None).cast("bigint"), seeds.window - 1)
    return concat(padding, word_hashes("text"), padding)


def _assign_item_blocks(
    benchmark: DataFrame, seeds: SpacedSeeds, block_words: int
) -> DataFrame:
    """Assign a unique ``item`` number and a ``block`` to each item, dropping those with no words."""
    word_count = col("item_words")
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .select(
            "item_id", md5("text").alias("digest"), _padded_words(seeds).alias("words")
        )
        .withColumn("item_words", F.size("words") - 2 * (seeds.window - 1))
        .filter(word_count > 0)
    )
    numbered = with_running_totals(items, ["item_id", "digest"], {"item": word_count})
    block = floor((col("item") - word_count) / block_words).alias("block")
    return materialize(numbered.select("item", "item_id", "item_words", "words", block))


def _explode_seeds(
    df: DataFrame, seeds: SpacedSeeds, short_sizes: Mapping[int, Column]
) -> DataFrame:
    """Explode the padded ``words`` into one row per ``seed``, with its start offset in ``at``.

    ``short_sizes`` maps sizes below the shortest mask to a condition selecting the rows that also
    get contiguous seeds of that size.
    """
    pad_size, offset = seeds.window - 1, col("at")
    word_count = F.size("words") - 2 * pad_size

    def hash_seed(mask_id: int, mask: str) -> Column:
        positions = [pad_size + pos for pos, bit in enumerate(mask) if bit == "1"]
        seed_hash = xxhash64(
            lit(mask_id), *(get("words", offset + pos) for pos in positions)
        )
        return when(offset + len(mask) <= word_count, seed_hash)

    min_seed_size = min([seeds.shortest_mask, *short_sizes])
    offsets = sequence(lit(0), greatest(word_count - min_seed_size, lit(0)))
    all_seeds = array(
        *(hash_seed(mask_id, mask) for mask_id, mask in enumerate(seeds.masks)),
        *(
            when(cond, hash_seed(-size, "1" * size))
            for size, cond in short_sizes.items()
        ),
    )
    return df.withColumn("at", explode(offsets)).withColumn("seed", explode(all_seeds))


def _find_seed_hits(
    probes: DataFrame, items: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Join on ``seed`` and slice both texts to the words that can share a window with the hit."""
    short_sizes = {
        size: col("item_words") == size for size in range(1, seeds.shortest_mask)
    }
    index = _explode_seeds(items, seeds, short_sizes).select(
        "seed", "item", col("at").alias("item_at")
    )
    context_size = 2 * seeds.window - 1
    context = struct(
        F.slice("words", col("at") + 1, context_size).alias("around"),
        F.slice("whole_item", col("item_at") + 1, context_size).alias("item_around"),
    )
    # The inline generator keeps the slicing in codegen, which avoids copying the full text per hit.
    return (
        probes.join(broadcast(index), "seed")
        .join(broadcast(items.withColumnRenamed("words", "whole_item")), "item")
        .select(
            "doc",
            "item",
            "item_id",
            "item_words",
            "at",
            "item_at",
            inline(array(context)),
        )
    )


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep matched words in windows with enough matches, and aggregate per document-item pair."""
    pad_size = seeds.window - 1
    zero = lit(0).cast("bigint")
    matches = zip_with(
        "around", "item_around", lambda a, b: when(a == b, 1).otherwise(0)
    )
    match_bits = aggregate(reverse(matches), zero, lambda acc, bit: acc * 2 + bit)

    thresholds = lit(
        [seeds.equal_words_needed(size) for size in range(seeds.window + 1)]
    )
    min_matches = get(thresholds, least("item_words", lit(seeds.window)))
    window_masks = lit(
        [((1 << seeds.window) - 1) << shift for shift in range(seeds.window)]
    )

    def add_window(acc: Column, window_mask: Column) -> Column:
        window_bits = col("equal").bitwiseAND(window_mask)
        return acc.bitwiseOR(
            when(bit_count(window_bits) >= min_matches, window_bits).otherwise(0)
        )

    item_word_pos = (col("item_at") + col("place") - pad_size).alias("item_word")
    doc_word_pos = col("at") + col("place") - pad_size
    pair_keys = ["doc", "item", "item_id", "item_words"]
    return (
        hits.withColumn("equal", pushdown_barrier(match_bits))
        .withColumn(
            "confirmed", pushdown_barrier(aggregate(window_masks, zero, add_window))
        )
        .filter(col("confirmed") != 0)
        .withColumn("place", explode(sequence(lit(0), lit(2 * pad_size))))
        .filter(bit_get("confirmed", "place") == 1)
        .groupBy(*pair_keys, item_word_pos)
        .agg(F.min(doc_word_pos).alias("first"), F.max(doc_word_pos).alias("last"))
        .groupBy(*pair_keys)
        .agg(
            F.count("*").alias("matched_words"),
            (F.count("*") / col("item_words")).alias("coverage"),
            F.min("first").alias("start_word"),
            (F.max("last") + 1).alias("end_word"),
        )
        .drop("item")
    )
