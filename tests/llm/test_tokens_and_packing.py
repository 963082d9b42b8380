"""Tests for token counts and sequence packing, using the tokenizer as the reference."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal, create_df
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_words,
    text,
    with_conflicting_columns,
)
from watchmill.errors import ConfigurationError
from watchmill.llm import queries
from watchmill.llm.packing import pack_documents, place_pieces
from watchmill.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from watchmill.llm.tokens import get_default_vocabulary

ROWS = [
    *((doc_id, text(generate_words(doc_id, doc_id % 23))) for doc_id in range(90)),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(get_default_vocabulary())
    return lambda value: tokenizer.encode(value or "", add_special_tokens=False).ids


def test_histogram_statistics_match_raw_token_lengths(spark, encode, as_if_large):
    lengths = sorted(len(encode(doc_text)) for _, doc_text in ROWS)
    histogram_df = compute_length_histogram(create_documents_df(spark, ROWS))

    def build_histogram_row(length, count):
        tail_lengths = [n for n in lengths if n >= length]
        cdf = sum(n <= length for n in lengths) / len(lengths)
        kept_tokens = sum(min(n, length) for n in lengths)
        return (
            length,
            count,
            len(tail_lengths),
            sum(tail_lengths),
            len(lengths),
            sum(lengths),
            cdf,
            kept_tokens,
        )

    def build_truncation_row(limit):
        kept_tokens = sum(min(n, limit) for n in lengths)
        return (
            limit,
            sum(n > limit for n in lengths),
            sum(lengths) - kept_tokens,
            kept_tokens,
        )

    assert_rows_equal(
        histogram_df,
        [build_histogram_row(*entry) for entry in Counter(lengths).items()],
    )
    limits = [*range(100), 2048, 10**9]
    assert_rows_equal(
        compute_truncation_totals(histogram_df, limits),
        map(build_truncation_row, limits),
    )
    assert_rows_equal(
        compute_length_quantiles(histogram_df, [0.0, 0.5, 0.9, 1.0]),
        [(0.0, 0), (0.5, lengths[49]), (0.9, lengths[89]), (1.0, lengths[99])],
    )


def test_packed_sequences_unpack_to_original_documents(spark, encode, as_if_large):
    actual = Counter()
    sequences = pack_documents(create_documents_df(spark, ROWS), capacity=64).collect()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == sequence.length <= 64
        chunks = np.split(ids, [piece.offset for piece in sequence.pieces[1:]])
        for (_, doc_id, piece_index), chunk in zip(sequence.pieces, chunks):
            actual[(doc_id, piece_index, *chunk.tolist())] += 1

    expected = Counter()
    for doc_id, doc_text in ROWS:
        ids = [*encode(doc_text), 0]
        ends = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        expected.update(
            (doc_id, i, *ids[max(end - 64, 0) : end]) for i, end in enumerate(ends)
        )
    assert actual == expected
    assert len(sequences) <= sum(sequence.length for sequence in sequences) / 64 + 3


def test_duplicate_pieces_get_distinct_slots(spark, as_if_large):
    pieces_df = with_conflicting_columns(
        create_df(spark, "size bigint", [(3,)] * 300 + [(4,)] * 150)
    )
    placed_df = place_pieces(
        pieces_df.withColumn("length", pieces_df.size), capacity=10
    )
    assert placed_df.filter("rank = 'rank' AND row = 'row'").count() == 450
    expected = [
        (sequence_id, offset, 4) for sequence_id in range(75) for offset in (0, 4)
    ]
    expected += [
        (sequence_id, offset, 3)
        for sequence_id in range(75, 175)
        for offset in (0, 3, 6)
    ]
    assert_rows_equal(placed_df.select("sequence_id", "offset", "length"), expected)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_place_pieces_rejects_invalid_lengths(spark, length):
    with pytest.raises(ConfigurationError):
        place_pieces(create_df(spark, "length bigint", [(5,), (length,)]), capacity=10)


def test_manifest_has_contiguous_offsets_and_matching_checksums(
    spark, encode, small_data
):
    documents = queries.read_table(spark, small_data, "documents").collect()
    ids_by_doc = {
        row.doc_id: np.array([*encode(row.text), 0], "<u4") for row in documents
    }
    sequence_lengths = defaultdict(int)
    for piece in queries.packed_pieces(spark, small_data).orderBy("offset").collect():
        piece_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(piece_ids.tobytes())
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert (
        sum(sequence_lengths.values()) == total_tokens
        and max(sequence_lengths.values()) == 2048
    )
    assert len(sequence_lengths) <= 1.02 * total_tokens / 2048 + 1
    assert queries.token_counts(
        spark, small_data
    ).first().total_tokens == total_tokens - len(ids_by_doc)


def test_empty_input_returns_no_rows(spark):
    assert compute_length_histogram(create_documents_df(spark, [])).collect() == []
    assert pack_documents(create_documents_df(spark, [])).collect() == []
