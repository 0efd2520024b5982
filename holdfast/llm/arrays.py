"""Conversions between Arrow columns and flat NumPy arrays inside a task.

Variable-length rows are stored as a flat array of values plus an *offsets* array with one more
entry than there are rows, such that row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Tasks process Arrow batches in slices of this many bytes of text, so that their memory usage
# depends only on the longest document.
SLICE_BYTES = 4 * 2**20
# Row-wise text functions do not aggregate across rows, so they can use smaller slices.
_COLUMN_SLICE_BYTES = SLICE_BYTES // 3

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

TextFunction = Callable[[pa.Array], pa.Array]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already sets a limit.

    Spark's default is 64 MB, and a task holds several off-heap copies of each batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(SLICE_BYTES * 7 // 8))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices totalling at most ``max_size``. An oversized row gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive texts totalling at most ``max_bytes``."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def split_batches_by_text_size(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"], max_bytes):
            yield batch[row_slice]


def apply_text_udf(
    function: TextFunction,
    text: Column,
    return_type: str,
    max_bytes: int = _COLUMN_SLICE_BYTES,
) -> Column:
    """Apply ``function`` to size-limited slices of ``text`` as an Arrow UDF."""
    configure_arrow_batch_size(SparkSession.active())

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_with_memory_release(batches):
            for row_slice in slice_texts(texts, max_bytes):
                yield function(texts[row_slice])

    return arrow_udf(compute, return_type)(text.cast("string"))


def _iter_with_memory_release(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield each batch, then release unused memory to the OS once it has been processed.

    Arrow's default allocator would retain that memory, and Python workers are reused across jobs.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        for batch in batches:
            yield batch
            default_pool.release_unused()
            system_pool.release_unused()
    finally:
        pa.set_memory_pool(default_pool)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the texts and their offsets. Nulls are treated as empty."""
    data, _ = texts_to_bytes(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def wrap_texts(texts: pa.Array, before: str = "", after: str = "") -> pa.Array:
    """Add a constant prefix and suffix to each text. Nulls are treated as empty."""
    before, after, separator = (
        pa.scalar(value, texts.type) for value in (before, after, "")
    )
    return pc.binary_join_element_wise(before, texts.fill_null(""), after, separator)


def concat_text_parts(
    parts: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Concatenate the parts selected by each row of ``indices`` into one text per row."""
    data, part_offsets = texts_to_bytes(parts.take(indices))
    return bytes_to_texts(data, part_offsets[offsets])


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values of a list column and their offsets. Nulls are treated as empty."""
    return lists.flatten(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
