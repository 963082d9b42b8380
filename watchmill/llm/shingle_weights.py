"""Compute TF-IDF weights for every shingle in a corpus by shuffling packed binary messages.

Documents are hash-partitioned into chunks, and the shingle hash space is range-partitioned into the
same number of shards (the ``share`` column). Each chunk sends each shard one request with its
distinct shingles and their local document frequencies, and receives the global frequencies in the
same order. A shingle that occurs in every document is therefore sent only once per chunk. The
number of chunks and shards scales with the corpus, so their sizes stay bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from watchmill.functions.expressions import null_to_zero
from watchmill.llm.batches import release_memory, iter_text_slices
from watchmill.llm.words import segment_ids, shingles
from watchmill.session import get_shuffle_partitions

CHUNK_BYTES = 1 << 22

_ROW_OVERHEAD_BYTES = 64
# A shard holds about a million shingles, so the low 40 hash bits are enough to distinguish them.
_KEY_BYTES = 5
_SHARD_BITS = 28


class ShingleVector(NamedTuple):
    """A document's sorted distinct shingles with their TF-IDF weights and document frequencies."""

    shingles: np.ndarray
    weights: np.ndarray
    document_frequencies: np.ndarray


def map_shingle_vectors(
    texts_df: DataFrame,
    map_fn: Callable[[Iterable[ShingleVector]], Iterable[dict | None]],
    schema: str,
    shingle_size: int,
    smoothing: float,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Compute the TF-IDF shingle vector of each (``doc``, ``text``) row and apply ``map_fn``.

    ``map_fn`` receives the vectors of one chunk and yields, for each, either a dict matching the
    DDL string ``schema`` or ``None``. A weight is the shingle's count in the document times
    ``1 + ln((k + num_docs) / (k + document frequency))``, with ``k = 1 + smoothing * num_docs``.
    """
    size_bytes = F.sum(null_to_zero(octet_length("text")) + _ROW_OVERHEAD_BYTES)
    num_docs, total_bytes = texts_df.agg(count("*"), null_to_zero(size_bytes)).first()
    num_partitions = max(
        total_bytes // chunk_bytes + 1, get_shuffle_partitions(texts_df.sparkSession)
    )
    mapped_schema = StructType.fromDDL(schema)
    mapped_arrow_type = to_arrow_type(mapped_schema)

    def build_frequency_requests(chunk: pa.Table) -> pa.Table:
        index = _Chunk(chunk["text"], shingle_size)
        shard_ids = (
            (index.shingles >> (64 - _SHARD_BITS)) * num_partitions
        ) >> _SHARD_BITS
        shards, starts = np.unique(shard_ids.astype(np.int64), return_index=True)
        keys = (
            index.shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
        )
        return pa.table(
            {
                "share": shards,
                "sender": pa.repeat(chunk["chunk"][0], len(shards)),
                "keys": _pack_messages(keys, starts),
                "counts": _pack_messages(
                    np.bincount(index.entries).astype("<u4"), starts
                ),
            }
        )

    def map_chunk_vectors(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        index = _Chunk(chunk["text"], shingle_size)
        doc_freqs = _unpack_messages(responses.sort_by("share")["frequencies"], "<f4")
        vectors = index.vectors(doc_freqs, num_docs, smoothing)
        mapped = pa.array(list(map_fn(vectors)), mapped_arrow_type)
        del index
        release_memory()
        return pa.table({"doc": chunk["doc"], "described": mapped})

    # Both passes over the chunks reuse the same shuffle.
    chunk_id = pmod(xxhash64("doc"), lit(num_partitions)).alias("chunk")
    chunks = (
        texts_df.select(chunk_id, "doc", "text").repartition("chunk").groupBy("chunk")
    )
    responses_df = (
        chunks.applyInArrow(
            build_frequency_requests,
            "share bigint, sender bigint, keys binary, counts binary",
        )
        .groupBy("share")
        .applyInArrow(
            _answer_frequency_requests,
            "share bigint, sender bigint, frequencies binary",
        )
    )
    result_schema = StructType([texts_df.schema["doc"]]).add("described", mapped_schema)
    result_df = chunks.cogroup(responses_df.groupBy("sender")).applyInArrow(
        map_chunk_vectors, result_schema
    )
    return result_df.select("doc", "described.*")


class _Chunk:
    """A chunk's sparse document-term matrix; ``entries`` indexes into its distinct ``shingles``."""

    def __init__(self, texts: pa.ChunkedArray, shingle_size: int) -> None:
        hashes, bounds = zip(
            *(shingles(batch, shingle_size) for batch in iter_text_slices(texts))
        )
        sizes = np.concatenate([np.diff(batch_bounds) for batch_bounds in bounds])
        self.shingles, shingle_ids = np.unique(
            np.concatenate(hashes), return_inverse=True
        )
        doc_indices = segment_ids(np.cumulative_sum(sizes, include_initial=True))
        pair_keys, self._counts = np.unique(
            doc_indices << 32 | shingle_ids, return_counts=True
        )
        self.entries = pair_keys & 0xFFFFFFFF
        self._bounds = np.searchsorted(
            pair_keys, np.arange(len(sizes) + 1) << 32
        ).tolist()

    def vectors(
        self, doc_freqs: np.ndarray, num_docs: int, smoothing: float
    ) -> Iterator[ShingleVector]:
        pseudocount = 1 + smoothing * num_docs
        idf = 1 + np.log(
            (pseudocount + num_docs) / (pseudocount + doc_freqs.astype(float))
        )
        for start, end in pairwise(self._bounds):
            shingle_ids = self.entries[start:end]
            weights = (self._counts[start:end] * idf[shingle_ids]).astype(np.float32)
            yield ShingleVector(
                self.shingles[shingle_ids], weights, doc_freqs[shingle_ids]
            )


def _answer_frequency_requests(messages: pa.Table) -> pa.Table:
    counts = _unpack_messages(messages["counts"], "<u4")
    keys = np.zeros((len(counts), 8), np.uint8)
    keys[:, :_KEY_BYTES] = _unpack_messages(messages["keys"], "u1").reshape(
        -1, _KEY_BYTES
    )
    _, key_ids = np.unique(keys.view("<u8").ravel(), return_inverse=True)
    doc_freqs = np.bincount(key_ids, counts).astype("<f4")[key_ids]
    sizes = pc.binary_length(messages["keys"]).to_numpy() // _KEY_BYTES
    responses = _pack_messages(doc_freqs, np.cumsum(sizes) - sizes)
    return messages.select(["share", "sender"]).append_column("frequencies", responses)


def _pack_messages(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Serialize ``values`` into binary messages, one beginning at each index in ``starts``."""
    offsets = (np.append(starts, len(values)) * values[0].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _unpack_messages(messages: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(messages.to_numpy()), dtype)
