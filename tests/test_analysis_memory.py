"""Test that text analysis tokenizes large batches in slices to bound memory usage."""

import pyarrow as pa

from findling.functions import analysis
from findling.functions.portions import TEXT_SLICE_BYTES
from findling.functions.text import tokenize


def test_texts_are_analysed_in_slices(monkeypatch):
    slice_sizes = []

    def tokenize_spy(texts):
        slice_sizes.append(texts.nbytes)
        return tokenize(texts)

    monkeypatch.setattr(analysis, "tokenize", tokenize_spy)
    texts = pa.array([f"x{i}{' ' * 800}Häuser" for i in range(5000)] + [None])
    analysed = analysis.analyse_texts(texts, frozenset()).to_pylist()
    assert max(slice_sizes) < 2 * TEXT_SLICE_BYTES
    assert list(map(dict, analysed)) == [
        {f"x{n}": [1], "haus": [2]} for n in range(5000)
    ] + [{}]
