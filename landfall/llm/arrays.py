"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

import ctypes
import math
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.typing import DTypeLike

# A task's arrays take some dozen times the bytes of the text that it works on at once.
SLICE_BYTES = 2 << 20


def releasing_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """The same task, but at its end the memory that it has freed goes back to the system.

    Python workers outlive their tasks, and Arrow and the C library each keep what was freed. In a
    job of several operators, a worker would else carry the peaks of earlier ones into the next.
    """

    @wraps(task)
    def run(*arguments) -> Iterator:
        yield from task(*arguments)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            trim(0)

    return run


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in even slices of about `max_bytes` of `text` at most. No text is ever cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1)
        count = -(-ends[-1] // max_bytes)
        firsts = run_starts((ends - 1) * count // ends[-1])
        for first, last in zip(firsts, [*firsts[1:], batch.num_rows]):
            yield batch.slice(first, last - first)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets that bound each text. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for the rows of `values` between each two successive bounds."""
    width = values.itemsize * math.prod(values.shape[1:])
    buffers = (
        None,
        pa.py_buffer((bounds * width).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    )
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary_array(
    runs: pa.ChunkedArray, row_type: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of some `binary_runs`. Null is an empty run."""
    data, offsets = utf8_bytes(runs.combine_chunks())
    return np.frombuffer(data, row_type), offsets // np.dtype(row_type).itemsize


def utf8_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The strings between successive offsets into some bytes, without copying them."""
    buffers = pa.py_buffer(offsets.astype(np.int64, copy=False)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some successive pieces starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the one before it."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first position of each run of equal rows."""
    return np.flatnonzero(run_start_mask(*columns))


def mix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit integers with their bits well mixed, by the finalizer of SplitMix64."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def pack_columns(*columns: np.ndarray) -> bytes:
    """Equally long integer columns as compact bytes, for a shuffle to carry as one value.

    Bytes of equal significance are stored together, so small and sorted numbers cost little.
    """
    planes = [
        column.astype("<i8").view(np.uint8).reshape(-1, 8).T for column in columns
    ]
    return bytes([len(columns)]) + zstandard.compress(
        b"".join(map(np.ndarray.tobytes, planes)), 1
    )


def unpack_columns(data: bytes) -> np.ndarray:
    """The columns that were `packed`, as signed 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], 8, -1
    )
    return planes.transpose(0, 2, 1).copy().view("<i8")[:, :, 0]
