"""Vectorized word splitting and hashing for text batches, without per-word Python objects."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from findling.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffer,
    sliding_uint64,
    mix64,
    concat_ranges,
    sum_runs,
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets and lengths of the words in ``data``, with the word count of each text."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        windows = sliding_uint64(self.data)
        prefixes = windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes = mix64(prefixes + self.lengths.view(np.uint64) * GOLDEN_GAMMA)

        long_words = np.flatnonzero(self.lengths > 8)
        num_extra_blocks = (self.lengths[long_words] - 1) // 8
        block_offsets = 8 * concat_ranges(1, num_extra_blocks)
        block_sizes = np.minimum(
            np.repeat(self.lengths[long_words], num_extra_blocks) - block_offsets, 8
        )
        blocks = (
            windows[
                np.repeat(self.starts[long_words], num_extra_blocks) + block_offsets
            ]
            & _LOW_BYTE_MASKS[block_sizes]
        )
        blocks = mix64(mix64(blocks) + block_offsets.view(np.uint64))
        hashes[long_words] = mix64(
            hashes[long_words] + sum_runs(blocks, num_extra_blocks)
        )
        return hashes


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts), b"\n")
    return _build_word_spans(data, offsets, (data != 32) & (data - np.uint8(9) > 4))


def split_normalized_words(texts: pa.Array) -> WordSpans:
    """Split into lowercase words without punctuation, so quoting and line wraps have no effect."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts), b"\n")
    is_word_byte = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    # In UTF-8, Latin-1 symbols start with C2, and typographic spaces and punctuation with E2 80.
    symbols = np.flatnonzero(data == 0xC2)
    punct = np.flatnonzero(data == 0xE2)
    punct = punct[data[punct + 1] == 0x80]
    is_word_byte[
        np.concatenate([symbols, symbols + 1, punct, punct + 1, punct + 2])
    ] = False
    return _build_word_spans(data, offsets, is_word_byte)


def _build_word_spans(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
) -> WordSpans:
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[::2].copy()
    counts = np.diff(np.searchsorted(starts, offsets))
    return WordSpans(data, offsets, starts, boundaries[1::2] - starts, counts)
