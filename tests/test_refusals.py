"""Tests that texts rejected by a model are isolated with few, inexpensive calls."""

import numpy as np
import pyarrow as pa

from findling.functions.text import tokenize
from findling.operators.embedding import _call_with_bisection


def test_bisection_limits_retries_when_rejections_are_frequent():
    sent_texts = []

    def model(texts):
        sent_texts.extend(texts)
        if "refused" in texts:
            raise ValueError
        return np.ones((len(texts), 2))

    texts = ["refused" if i % 10 == 9 else "fine" for i in range(2048)]
    vectors = _call_with_bisection(model, texts, 2)
    assert np.isnan(vectors[:, 0]).tolist() == [text == "refused" for text in texts]
    assert len(sent_texts) < 5 * len(texts)


def test_small_and_large_batches_tokenize_identically():
    # Synthetic input: a sample of code points from across the Unicode range.
    sample_chars = "".join(
        chr(n) for n in [*range(300), *range(300, 0x110000, 997)] if n >> 11 != 27
    )
    texts = ["Straße_2 öl", None, "", sample_chars]

    def to_tuples(tokens):
        occurrences = zip(tokens.text, tokens.position, tokens.word, strict=True)
        return [
            (text_index, position, tokens.vocabulary[word_id])
            for text_index, position, word_id in occurrences
        ]

    assert to_tuples(tokenize(pa.array(texts))) == to_tuples(
        tokenize(pa.array([*texts, " " * 20_000]))
    )
