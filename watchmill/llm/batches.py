"""Helpers for building Arrow UDFs that process text columns in slices of bounded size.

Creating one of these UDFs also limits the session's Arrow batches to a few megabytes, unless a size
is already configured. At Spark's default size, several copies of a batch of documents are held
outside the executor heap, and the Python workers do not release that memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SLICE_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless a size is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since a worker outlives its task and may sit idle."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_text_slices(
    column: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[list[str]]:
    """Split a column into lists of whole texts, each totalling about ``slice_bytes``.

    Nulls become empty strings, and invalid UTF-8 bytes become replacement characters.
    """
    encoded = column.cast(pa.large_binary()).fill_null(b"")
    slice_ids = (
        np.cumsum(pc.binary_length(encoded).to_numpy() + _ROW_OVERHEAD_BYTES)
        // slice_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(encoded)]):
        yield [text.decode(errors="replace") for text in encoded[start:end].to_pylist()]


def make_text_udf(
    func: Callable[[list[str]], Any], return_type: str, slice_bytes: int = _SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that maps a list of texts to one value per text."""
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch, slice_bytes):
                yield pa.array(func(texts), arrow_type)
        release_memory()

    return arrow_udf(apply_to_texts, return_type)


def make_row_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes one row's values as Arrow scalars.

    Scalars let the function read a long array without creating a Python object per element.
    """
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_rows(*columns: pa.Array) -> pa.Array:
        values = pa.array([func(*row) for row in zip(*columns)], arrow_type)
        release_memory()
        return values

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    return arrow_udf(apply_to_rows, return_type).asNondeterministic()


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array by slicing ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
