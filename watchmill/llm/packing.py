"""Pack documents into training sequences using best-fit decreasing bin packing.

Best-fit decreasing depends only on lengths, and pieces of equal length are interchangeable. The
plan is therefore computed from the length histogram, whose size depends on the capacity rather than
the corpus size. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from watchmill.errors import ConfigurationError
from watchmill.llm.batches import make_text_udf
from watchmill.llm.jobs import create_integer_df
from watchmill.llm.tokens import ENCODING_SLICE_BYTES, Encoder
from watchmill.session import get_shuffle_partitions
from watchmill.workspace import materialize

SEQUENCE_TOKENS = 2048

_PIECES_SCHEMA = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
_BLOCKS_PER_TASK = 4


class SlotRange(NamedTuple):
    """Slot assignment for pieces of one length with ranks in ``[first_rank, end_rank)``.

    The pieces fill consecutive sequences starting at ``first_sequence``. Each sequence holds
    ``per_sequence`` contiguous pieces starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    documents_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    vocabulary: str | None = None,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize and pack documents into sequences; see the three steps below for details."""
    pieces_df = split_into_pieces(documents_df, capacity, vocabulary, eos_token_id)
    return assemble_sequences(place_pieces(pieces_df, capacity))


def split_into_pieces(
    documents_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    vocabulary: str | None = None,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id`` and split it only if it exceeds ``capacity``.

    The result has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Every piece except a document's first has exactly
    ``capacity`` tokens.

    A null or empty text yields one piece containing only ``eos_token_id``. Duplicate rows and rows
    with a null ``doc_id`` are processed like any others. Other columns are ignored.
    """
    if capacity < 1:
        raise ConfigurationError("A sequence must hold at least one token")
    encoder = Encoder(vocabulary)

    def split_token_ids(ids: np.ndarray) -> list[tuple]:
        ids_with_eos = np.append(ids, eos_token_id).astype("<u4")
        boundaries = [0, *reversed(range(len(ids_with_eos), 0, -capacity))]
        return [
            (piece, start, end - start, ids_with_eos[start:end].tobytes())
            for piece, (start, end) in enumerate(pairwise(boundaries))
        ]

    def encode_and_split(texts: list[str]) -> list[list[tuple]]:
        return [split_token_ids(ids.values.to_numpy()) for ids in encoder.encode(texts)]

    split_udf = make_text_udf(encode_and_split, _PIECES_SCHEMA, ENCODING_SLICE_BYTES)
    return documents_df.select("doc_id", inline(split_udf("text")))


def place_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign a ``sequence_id`` and contiguous ``offset`` to rows of ``length`` up to ``capacity``.

    Every row, including duplicates, gets its own slot and keeps its other columns; existing
    ``sequence_id`` and ``offset`` columns are replaced. Ties are broken by row contents, so retries
    are deterministic. Empty input returns no rows.
    """
    spark = pieces_df.sparkSession
    rows_df = materialize(
        pieces_df.drop("sequence_id", "offset").select(
            "length", struct("*").alias("row")
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ConfigurationError(f"Every piece must have 1 to {capacity} tokens")

    plan_df = create_integer_df(
        spark, SlotRange._fields, plan_slots(histogram, capacity)
    )
    return (
        _rank_within_length(rows_df, histogram)
        .join(broadcast(plan_df), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(placed_df: DataFrame) -> DataFrame:
    """Concatenate placed pieces into rows of ``sequence_id``, ``ids``, ``length`` and ``pieces``.

    ``pieces`` lists each piece's ``offset``, ``doc_id`` and ``piece`` for building attention masks.
    """
    contents = sort_array(collect_list(struct("offset", "doc_id", "piece", "ids")))
    packed_ids = aggregate(
        "contents", lit(b""), lambda acc, piece: concat(acc, piece["ids"])
    )
    return (
        placed_df.groupBy("sequence_id")
        .agg(contents.alias("contents"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            packed_ids.alias("ids"),
            "length",
            transform("contents", lambda piece: piece.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on a histogram of piece lengths.

    Consecutive sequences with the same layout are filled together as one group. Each length adds
    at most two groups, and filling a group more than halves its free space, so the plan has at most
    about ``2 * capacity * log2(capacity)`` entries.
    """
    plan: list[SlotRange] = []
    # Groups are (free space, first sequence, sequence count). Start with enough for the worst case.
    groups = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free, first_seq, num_seqs = groups.pop(bisect_left(groups, (length,)))
            per_seq = min(free // length, count - rank)
            filled = min(num_seqs, (count - rank) // per_seq)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + filled * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free,
                )
            )
            rank += filled * per_seq
            insort(groups, (free - per_seq * length, first_seq, filled))
            if filled < num_seqs:
                insort(groups, (free, first_seq + filled, num_seqs - filled))
    return plan


def _rank_within_length(rows_df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the rows of each length from 0, salting frequent lengths into blocks to avoid skew.

    Both broadcast tables have at most one row per length plus a few per shuffle partition.
    """
    spark = rows_df.sparkSession
    block_size = (
        sum(histogram.values()) // (_BLOCKS_PER_TASK * get_shuffle_partitions(spark))
        + 1
    )
    block_counts = [
        (length, count // block_size + 1) for length, count in histogram.items()
    ]
    salted_df = rows_df.join(
        broadcast(create_integer_df(spark, ["length", "blocks"], block_counts)),
        "length",
    )
    salted_df = salted_df.withColumn("block", pmod(xxhash64("row"), "blocks"))

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("block"))
    offsets_df = (
        salted_df.groupBy("length", "block")
        .count()
        .select("length", "block", (running_count - col("count")).alias("before"))
    )
    rank_in_block = row_number().over(
        Window.partitionBy("length", "block").orderBy("row")
    )
    return salted_df.join(broadcast(offsets_df), ["length", "block"]).select(
        "length", "row", (col("before") + rank_in_block - 1).alias("rank")
    )
