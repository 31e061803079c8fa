"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Added to each row's text size so that chunks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    if not isinstance(lengths, np.ndarray):
        lengths = np.fromiter(lengths, np.int64)
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose weights, excluding the last, sum to less than ``limit``."""
    starts = find_run_starts(lengths_to_offsets(weights)[:-1] // limit)
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)])]


def iter_text_chunks(batches: Batches, chunk_bytes: int) -> Batches:
    """Yield rows in order, in even chunks of up to ``chunk_bytes`` of ``text``; never split a row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + np.int64(
            _ROW_OVERHEAD_BYTES
        )
        target_bytes = sizes.sum() // (sizes.sum() // chunk_bytes + 1) + 1
        for row_slice in split_by_weight(sizes, target_bytes):
            yield batch[row_slice]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def iter_rows(batches: Batches) -> Iterator[dict[str, pa.Scalar]]:
    """Yield each row as a dict of zero-copy Arrow scalars. Best for a small number of large rows."""
    for batch in batches:
        for values in zip(*batch.columns):
            yield dict(zip(batch.schema.names, values))


def rows_to_batches(
    rows: Iterator[dict], schema: pa.Schema | None = None, size: int = 4096
) -> Batches:
    """Group an iterator of rows into record batches of up to ``size`` rows."""
    while batch_rows := list(islice(rows, size)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values into a binary array, with one element per pair of adjacent offsets."""
    byte_offsets = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(scalar: pa.BinaryScalar, dtype: type | str) -> np.ndarray:
    """Return a zero-copy NumPy view of a binary scalar."""
    return np.frombuffer(scalar.as_buffer(), dtype)


def concat_binary(
    array: pa.Array | pa.ChunkedArray, dtype: type | np.dtype
) -> np.ndarray:
    """Concatenate the elements of a binary array into one NumPy array."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    list_array = pa.ListArray.from_arrays([0, len(array)], array)
    return unpack_binary(
        pc.binary_join(list_array, pa.scalar(b"", array.type))[0], dtype
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset up to ``len(data) + 8``, zero-padded."""
    return np.ndarray(len(data) + 9, "<u8", data + bytes(16), strides=(1,))


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = keys ^ (keys >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed
