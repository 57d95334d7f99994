"""An indexed block of benchmark items, with exact overlap checks of text spans against them."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from findling.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    owners,
    slice_by_weight,
    concat_ranges,
    find_runs,
)
from findling.llm.words import split_normalized_words

# Maximum number of words per passage, which is also the width of the bitmasks below.
PASSAGE_WORDS = 32

# The stride is a third of the passage length, so any span of two thirds that length fits in one.
_OVERLAP_FACTOR = 3

# If an item has no answer, this many trailing words of its text are used as the answer.
_TRAILING_WORDS = 3


class BenchmarkItems:
    """Items encoded as term IDs from their own vocabulary and split into overlapping passages."""

    def __init__(self, table: pa.Table):
        self.ids = table["item_id"].combine_chunks()
        texts = split_normalized_words(table["text"])
        answers = split_normalized_words(table["answer"])
        hashes = np.concatenate([texts.hashes(), answers.hashes()])
        self.vocabulary, terms = np.unique(hashes, return_inverse=True)
        text_terms, answer_terms = np.split(terms, [len(texts.starts)])

        self.item_of, starts, self.lengths = _passages(texts.counts)
        self.terms = text_terms[concat_ranges(starts, self.lengths)]
        self.answers = [
            answer if len(answer) else text[-_TRAILING_WORDS:]
            for text, answer in zip(
                np.split(text_terms, lengths_to_offsets(texts.counts)[1:-1]),
                np.split(answer_terms, lengths_to_offsets(answers.counts)[1:-1]),
                strict=True,
            )
        ]

    @cached_property
    def _vocabulary_index(self) -> pd.Index:
        return pd.Index(self.vocabulary)

    @cached_property
    def _places(self) -> tuple[pd.Index, np.ndarray]:
        """An index of (passage, term) keys, and a bitmask of the term's positions for each key."""
        keys, key_indices = np.unique(
            self._key(owners(self.lengths), self.terms), return_inverse=True
        )
        masks = np.zeros(len(keys) + 1, np.uint32)
        np.bitwise_or.at(
            masks, key_indices, (1 << concat_ranges(0, self.lengths)).astype(np.uint32)
        )
        return pd.Index(keys), masks

    def _key(self, passages: np.ndarray, terms: np.ndarray) -> np.ndarray:
        return passages * (len(self.vocabulary) + 1) + terms + 1

    def terms_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's term ID (-1 if out of vocabulary) and each text's word count."""
        words = split_normalized_words(texts)
        return self._vocabulary_index.get_indexer(words.hashes()), words.counts

    def compare(self, passages: np.ndarray, spans: np.ndarray, weights: np.ndarray):
        """Compute two overlap metrics between each passage and the corresponding row of ``spans``.

        The first is the length of their longest common subsequence, by the bit-parallel method of
        Crochemore et al. (2001). The second is the fraction of the passage's term weight covered.
        """
        index, masks = self._places
        keys = self._key(passages, spans.T)
        match_masks = masks[index.get_indexer(keys.ravel())].reshape(keys.shape)
        unmatched = np.full(len(passages), 2**PASSAGE_WORDS - 1, np.uint32)
        for match_mask in match_masks:
            matched = unmatched & match_mask
            unmatched = (unmatched + matched) | (unmatched - matched)

        weight_matrix = np.zeros((len(self.lengths), PASSAGE_WORDS), np.float32)
        weight_matrix[owners(self.lengths), concat_ranges(0, self.lengths)] = weights[
            self.terms
        ]
        positions = np.arange(PASSAGE_WORDS, dtype=np.uint32)
        present = np.bitwise_or.reduce(match_masks, axis=0)[:, None] >> positions & 1
        coverage = (weight_matrix[passages] * present).sum(axis=1) / weight_matrix.sum(
            axis=1
        )[passages]
        return np.bitwise_count(~unmatched).astype(np.int64), coverage

    def is_answered(self, item_index: int, terms: np.ndarray) -> bool:
        """Return whether the item's answer appears verbatim in ``terms``."""
        answer = self.answers[item_index]
        if len(terms) < len(answer):
            return False
        return bool(
            (sliding_window_view(terms, len(answer)) == answer).all(axis=1).any()
        )


class NgramIndex:
    """An inverted index from word n-gram hashes to the selected passages that contain them."""

    def __init__(self, items: BenchmarkItems, passages: np.ndarray, ngram_size: int):
        counts = items.lengths[passages] - ngram_size + 1
        positions = concat_ranges(lengths_to_offsets(items.lengths)[passages], counts)
        hashes = _hash_ngrams(items.terms, ngram_size)[positions]
        order = np.argsort(hashes)
        self._width = ngram_size
        self._passages = passages.repeat(counts)[order]
        self._firsts, self._counts = find_runs(hashes[order])
        self._index = pd.Index(hashes[order][self._firsts])

    def within(
        self, terms: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all n-gram matches in batches, as start positions in ``terms`` and their passages."""
        ngram_indices = self._index.get_indexer(_hash_ngrams(terms, self._width))
        positions = np.flatnonzero(ngram_indices >= 0)
        starts = self._firsts[ngram_indices[positions]]
        counts = self._counts[ngram_indices[positions]]
        for batch_slice in slice_by_weight(counts, batch_size):
            passages = self._passages[
                concat_ranges(starts[batch_slice], counts[batch_slice])
            ]
            yield positions[batch_slice].repeat(counts[batch_slice]), passages


def _passages(word_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items evenly into overlapping passages and return each one's item, start and length."""
    num_parts = -(-word_counts // PASSAGE_WORDS)
    item_indices = owners(num_parts)
    part_indices = concat_ranges(0, num_parts)
    base_lengths, remainders = np.divmod(
        word_counts[item_indices], num_parts[item_indices]
    )
    lengths = base_lengths + (part_indices < remainders)
    num_shifts = np.where(
        part_indices + 1 < num_parts[item_indices], _OVERLAP_FACTOR, 1
    )
    source_parts = owners(num_shifts)
    starts = (
        lengths_to_offsets(lengths)[source_parts]
        + concat_ranges(0, num_shifts) * lengths[source_parts] // _OVERLAP_FACTOR
    )
    return item_indices[source_parts], starts, lengths[source_parts]


def _hash_ngrams(terms: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every sequence of ``ngram_size`` consecutive terms."""
    term_hashes = mix64(terms.astype(np.uint64))
    hashes = np.zeros(max(len(terms) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes *= GOLDEN_GAMMA
        hashes += term_hashes[offset : offset + len(hashes)]
    return hashes
