"""Process text batches in slices to limit memory use, as Spark batches hold thousands of rows."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at once. Chunking and analysis use many times this much memory.
TEXT_SLICE_BYTES = 1024 * 1024


class TextStep(NamedTuple):
    """An output column's name, SQL type and executor-side function to compute it from texts."""

    name: str
    kind: str
    make: Callable[[pa.Array], pa.Array]


def apply_steps(
    batches: Iterator[pa.Array], steps: Sequence[TextStep], rows_per_slice: int
) -> Iterator[pa.StructArray]:
    """Yield the steps' output for ``rows_per_slice`` texts at a time to limit peak memory."""
    column_names = [step.name for step in steps]
    for texts in batches:
        for start in range(0, len(texts), rows_per_slice):
            text_slice = texts.slice(start, rows_per_slice)
            yield pa.StructArray.from_arrays(
                [_apply_step(step, text_slice) for step in steps], column_names
            )


def release_memory() -> None:
    """Return freed memory to the OS. The allocators would otherwise retain it for later tasks.

    Arrow has its own memory pool. Spark batches, strings and NumPy arrays use the libc allocator.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def slice_by_bytes(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices, each at most ``TEXT_SLICE_BYTES`` plus one text."""
    byte_sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(byte_sizes, dtype=np.int64) - byte_sizes) // TEXT_SLICE_BYTES
    start = 0
    for end in [*(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]:
        yield texts.slice(start, end - start)
        release_memory()
        start = end


def _apply_step(step: TextStep, texts: pa.Array) -> pa.Array:
    column = step.make(texts)
    release_memory()
    return column
