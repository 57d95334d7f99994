"""Test that chunking processes large document batches in slices to bound memory usage."""

import pyarrow as pa

from findling.functions.portions import TEXT_SLICE_BYTES
from findling.operators.chunking import Chunking, chunk_texts


def test_chunks_are_yielded_in_slices():
    texts = [None, "", "Ein Satz. " * 3000] * 300
    slices = list(chunk_texts(pa.array(texts), Chunking()))
    assert max(array.nbytes for array in slices) < 3 * TEXT_SLICE_BYTES
    counts = pa.concat_arrays(slices).value_lengths().to_pylist()
    assert counts == [len(Chunking().spans(text)) for text in texts]
