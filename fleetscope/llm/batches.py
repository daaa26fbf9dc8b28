"""Size-bounded text batching for Arrow UDFs, and related NumPy array helpers."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 1 << 20
_MAX_BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _MAX_BATCH_BYTES)


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def to_binary_or_empty(column: str) -> Column:
    """Cast a string or binary column to binary, replacing nulls with empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b""))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array | list], return_type: pa.DataType
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``func``, which takes about 1 MB of non-null strings and returns one value for each."""

    @arrow_udf(from_arrow_type(return_type))
    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[row_slice]), return_type)
            for row_slice in iter_text_slices(texts)
        ]
        return pa.chunked_array(chunks, return_type).combine_chunks()

    return apply


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES`` each, without splitting any string."""
    return iter_slices_by_size(np.diff(flatten_bytes(texts)[1]), SLICE_BYTES)


def iter_slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding each slice's last item, is within ``target_size``."""
    starts = find_run_starts((np.cumsum(sizes) - sizes) // target_size)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent item's index for each element of a flattened array, given the item sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)
