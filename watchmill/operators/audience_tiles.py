"""Compare a tile of keywords by their overlap in high-activity accounts within a single task."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIMILAR_PAIRS_SCHEMA = """keyword string, audience bigint, related_keyword string, related_audience bigint,
    shared_users bigint"""

_ACCOUNT_CHUNK_SIZE = 4096


def top_matches_in_tile(tile: pa.Table, top_k: int, min_shared: int) -> pa.Table:
    """Return only the ``top_k`` candidates per query keyword, ranked by Jaccard similarity.

    Rows with ``seeks`` set are queries; the rest are candidates. Overlap is measured on
    ``accounts``.
    """
    queries = tile.filter(tile["seeks"])
    candidates = tile.filter(pc.invert(tile["seeks"])).sort_by("keyword")
    overlap = _intersection_sizes(queries["accounts"], candidates["accounts"])
    union_sizes = (
        np.add.outer(queries["audience"].to_numpy(), candidates["audience"].to_numpy())
        - overlap
    )
    is_distinct_pair = np.not_equal.outer(
        queries["id"].to_numpy(), candidates["id"].to_numpy()
    )
    similarity = overlap / union_sizes * (is_distinct_pair & (overlap >= min_shared))

    selected = np.zeros(overlap.shape, bool)
    rows = np.arange(len(queries))
    for _ in range(min(top_k, len(candidates))):
        best = similarity.argmax(axis=1)
        selected[rows, best] |= similarity[rows, best] > 0
        similarity[rows, best] = 0
    query_indices, candidate_indices = np.nonzero(selected)
    return pa.table(
        {
            "keyword": queries["keyword"].take(query_indices),
            "audience": queries["audience"].take(query_indices),
            "related_keyword": candidates["keyword"].take(candidate_indices),
            "related_audience": candidates["audience"].take(candidate_indices),
            "shared_users": overlap[query_indices, candidate_indices],
        }
    )


def _intersection_sizes(*columns: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise intersection sizes of two set columns by multiplying indicator matrices."""
    row_indices = [pc.list_parent_indices(column).to_numpy() for column in columns]
    account_ids = [pc.list_flatten(column).to_numpy() for column in columns]
    common_accounts = np.intersect1d(*account_ids)
    overlap = np.zeros([len(column) for column in columns], np.int64)
    for start in range(0, len(common_accounts), _ACCOUNT_CHUNK_SIZE):
        chunk = common_accounts[start : start + _ACCOUNT_CHUNK_SIZE]
        matrices = [
            np.zeros((len(column), len(chunk)), np.float32) for column in columns
        ]
        for matrix, rows, accounts in zip(matrices, row_indices, account_ids):
            in_chunk = np.isin(accounts, chunk)
            matrix[rows[in_chunk], np.searchsorted(chunk, accounts[in_chunk])] = 1
        overlap += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlap
