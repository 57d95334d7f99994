"""Test that text extraction processes large file batches in slices to bound memory usage."""

import pyarrow as pa

from findling.functions.portions import TEXT_SLICE_BYTES
from findling.sources.extraction import _read_batch


def test_texts_are_yielded_in_slices():
    files = pa.array([b"a", None] * 200)
    slices = list(_read_batch(lambda data: ((data * 50_000, 1), None), files))
    assert max(array.nbytes for array in slices) < 2 * TEXT_SLICE_BYTES
    assert (
        pa.concat_arrays(slices).field("text").to_pylist() == ["a" * 50_000, None] * 200
    )
