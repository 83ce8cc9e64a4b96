"""Apply vectorised NumPy and Arrow functions to texts in size-bounded chunks."""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.frames import with_struct_fields

CHUNK_BYTES = 4 << 20
# Added to each row's text size, so that chunks of empty texts are bounded too.
ROW_OVERHEAD_BYTES = 128
# Spark config key for the maximum size of the Arrow batches sent to Python workers.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, object]


def iter_chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``limit`` bytes each. A single text is never split."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )
    for start, stop in pairwise(
        find_run_offsets(offsets_of(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the size of their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch["text"], limit)
    )


def with_batch_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *input_cols: Column,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to chunks of ``input_cols``.

    The first input column must be the text, which determines the chunk boundaries.
    """
    _configure_arrow_batch_size(df)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    @F.arrow_udf(return_type)
    def process_chunks(*arrays: pa.Array) -> pa.Array:
        results = (
            func(*(a[rows] for a in arrays))
            for rows in iter_chunk_slices(arrays[0], limit)
        )
        structs = pa.concat_arrays(
            [to_record_batch(r, arrow_schema).to_struct_array() for r in results]
        )
        release_freed_memory()
        return structs

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in a downstream filter.
    return with_struct_fields(df, process_chunks.asNondeterministic()(*input_cols))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches, producing any number of rows with ``schema``."""
    _configure_arrow_batch_size(df)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_freed_memory()
        yield from (to_record_batch(columns, arrow_schema) for columns in func(batches))
        release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Iterable[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Map each group to rows with ``schema``. The caller must keep group sizes bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(
            to_record_batch(func(pa.concat_batches(group.to_batches())), arrow_schema)
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Convert lists, NumPy arrays and Arrow arrays to a record batch with the given ``schema``."""
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema
    )


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for all pairs."""
    ends = sizes.cumsum()
    indices = (starts - ends + sizes).repeat(sizes)
    indices += np.arange(len(indices))
    return indices


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, and the value offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all strings, and their offsets."""
    code_points = np.frombuffer(
        str(byte_view(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return code_points, offsets_of(pc.utf8_length(texts).fill_null(0).to_numpy())


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of a numeric array into one binary value."""
    offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_blobs(blobs: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a numeric array and its offsets; the inverse of ``to_blobs``."""
    data, offsets = byte_view(blobs)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def uint64_window_view(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the sliding 8-byte windows as big-endian integers, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, ">u8", padded, strides=(1,))


def release_freed_memory() -> None:
    """Release freed memory to the OS, since the worker process is reused by later stages."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def _configure_arrow_batch_size(df: DataFrame) -> None:
    """Cap Arrow batches at two chunks to limit JVM and Python buffering, unless already set."""
    if df.sparkSession.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_BYTES_KEY, str(2 * CHUNK_BYTES))
