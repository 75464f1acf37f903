"""Arrow and NumPy helpers for processing batches within a task.

Ragged arrays are stored as flat values plus ``offsets``, which hold the start of each row and the end of the last row.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Process text in slices of about this size so that temporary arrays stay small and fit in the CPU cache.
SLICE_BYTES = 1 << 20

Made = TypeVar("Made")


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Made]
) -> Callable[[], Made]:
    """Return a getter that shares one lazily created object across a Python worker's tasks until it switches jobs."""
    # A worker deserializes a broadcast value once and evicts it when it runs a task that does not use it.
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Made:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array of non-null strings into slices of about ``target_bytes``. Individual strings are never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(np.diff(starts // target_bytes, prepend=-1)).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps a slice of non-null strings to one value per string."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in iter_slices(texts)]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def map_partition_rows(
    frame: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows, in order, through a generator. Rows are deserialized in small chunks."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                yield from zip(
                    *(column.to_pylist() for column in batch.slice(start, 1024).columns)
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, estimated_bytes = [], 0
        for row in func(iter_rows(batches)):
            rows.append(row)
            estimated_bytes += sum(
                len(value) if isinstance(value, (str, bytes)) else 32 for value in row
            )
            if estimated_bytes >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                rows, estimated_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return frame.mapInArrow(process_partition, spark_schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and within-row position of each element of a ragged array with the given row lengths."""
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    return row_idx, np.arange(len(row_idx)) - lengths_to_offsets(lengths)[row_idx]


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of non-null strings, along with their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return each sliding window of ``width`` bytes as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data) + 1, f"<u{width}", padded, strides=(1,))


def word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return each word's byte start and length, plus each text's word offset."""
    is_space = (data == 32) | (data - np.uint8(9) < 5)
    can_start = np.append(True, is_space)
    can_end = np.append(is_space, True)
    can_start[offsets] = can_end[offsets] = True
    starts = np.flatnonzero(can_start[:-1] & ~is_space)
    inclusive_ends = np.flatnonzero(can_end[1:] & ~is_space)
    return starts, inclusive_ends + 1 - starts, np.searchsorted(starts, offsets)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a pseudorandom permutation of 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each non-empty span. Hashes are deterministic across tasks."""
    chunk_counts = (lengths + 7) >> 3
    span_idx, chunk_idx = explode_indices(chunk_counts)
    remaining_bytes = lengths[span_idx] - 8 * chunk_idx
    unused_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
    values = byte_windows(data, 8)[starts[span_idx] + 8 * chunk_idx] << unused_bits
    values += remaining_bytes.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return np.add.reduceat(splitmix64(values), lengths_to_offsets(chunk_counts)[:-1])
