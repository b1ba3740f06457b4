"""Utilities for running NumPy code on text columns in size-bounded Arrow chunks.

Python workers share an executor's memory, so these functions limit the session's Arrow batch size to
``BATCH_BYTES`` unless it is already configured, and each task returns freed memory to the OS when it ends.
"""

from __future__ import annotations

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES, BATCH_BYTES = 1 << 20, 4 << 20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
ChunkTransform = Callable[[pa.Array], pa.Array]


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def chunk_udf(
    make_transform: Callable[[], ChunkTransform],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF whose transform is built by ``make_transform`` once per non-empty task.

    The transform receives whole values in chunks of about ``chunk_bytes`` and returns one result per value.
    Only the input column is sent to Python. The UDF is marked nondeterministic to prevent duplicate evaluation.
    """

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for column in columns:
            transform = transform or make_transform()
            for chunk in iter_chunk_slices(np.diff(get_offsets(column)), chunk_bytes):
                yield transform(column[chunk])
        _release_memory()

    _set_default_batch_limit(SparkSession.active())
    return F.arrow_udf(apply, return_type).asNondeterministic()


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a bounded batch size and release worker memory afterwards."""

    def apply(batches: Batches) -> Batches:
        yield from transform(batches)
        _release_memory()

    _set_default_batch_limit(df.sparkSession)
    return df.mapInArrow(apply, schema)


def _set_default_batch_limit(spark: SparkSession) -> None:
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, BATCH_BYTES)


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any columns with the same names."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: struct_df[temp_col][field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose row i holds ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array whose row i holds ``data[offsets[i]:offsets[i + 1]]``."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def get_offsets(column: pa.Array) -> np.ndarray:
    """Return the start offset of each row in a string, binary or list array, followed by the final end offset."""
    is_large = column.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(column.type)
    offsets = np.frombuffer(
        column.buffers()[1],
        np.int64 if is_large else np.int32,
        column.offset + len(column) + 1,
    )
    return offsets[column.offset :].astype(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts`` and the offsets of each text within it."""
    offsets = get_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose ``sizes``, excluding the last item, sum to less than ``limit``."""
    starts = np.flatnonzero(
        group_start_mask(sizes_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item ``sizes`` to cumulative offsets, from 0 to their total."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any of ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair into a single array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


class FragmentCache:
    """Cache of integer lists keyed by text fragment, to avoid recomputing frequent words.

    Entries are stored in Arrow arrays, and the cache is cleared once they exceed ``max_bytes``.
    """

    def __init__(self, max_bytes: int = 32 << 20):
        self._max_bytes = max_bytes
        self._clear()

    def lists(
        self, fragments: pa.BinaryArray, compute: ChunkTransform
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened lists for ``fragments`` and their offsets, calling ``compute`` on uncached strings."""
        if self._known.nbytes + self._lists.nbytes > self._max_bytes:
            self._clear()
        encoded = fragments.dictionary_encode()
        dict_indices = pc.index_in(self._known, encoded.dictionary)
        slots = np.full(len(encoded.dictionary), -1)
        slots[dict_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dict_indices.is_valid()
        ).to_numpy()
        if len(misses := encoded.dictionary.filter(slots < 0)):
            slots[slots < 0] = len(self._known) + np.arange(len(misses))
            updated_lists = pa.concat_arrays(
                [self._lists, compute(misses.cast(pa.string()))]
            )
            self._known, self._lists = (
                pa.concat_arrays([self._known, misses]),
                updated_lists,
            )
        results = self._lists.take(slots).take(encoded.indices)
        return results.flatten().to_numpy(), get_offsets(results)

    def _clear(self) -> None:
        self._known, self._lists = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )
