"""Tokenization, blank checks, hashing and length validation."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from findling.settings import MAX_LENGTHS

# A token is a maximal run of Unicode letters and numbers.
TOKEN_CHARACTERS = r"\p{L}\p{N}"

# Characters treated as whitespace in blank checks and at sentence boundaries.
WHITE_SPACE = " \t\r\n"

# Arrow recompiles the regex on every call, which takes longer than splitting a batch this small.
_SMALL_BATCH_BYTES = 16 * 1024

# Translation table that caches Arrow's classification of each code point seen so far. Token
# characters map to themselves and all others map to a space.
_SEPARATOR_TRANSLATION: dict[int, int] = {}


def is_blank(column: str) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return F.expr(rf"NOT coalesce({column} RLIKE r'[^ \t\r\n]', false)")


def sha256(column: str) -> Column:
    """Return the lowercase hex SHA-256 digest of binary data or UTF-8 encoded text."""
    return F.sha2(column, 256)


def too_long(*columns: str) -> Column:
    """Return true if any of the chunk columns exceeds the store's length limit. Never null."""
    exceeds_limit = " OR ".join(
        f"length({name}) > {MAX_LENGTHS[name]}" for name in columns
    )
    return F.expr(f"coalesce({exceeds_limit}, false)")


class Tokens(NamedTuple):
    """All tokens in a batch of texts, in order of appearance."""

    vocabulary: list[str]
    word: np.ndarray
    text: np.ndarray
    position: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Split a batch of texts into tokens.

    Each token has an index into the batch's lowercased vocabulary, the row index of its text and
    its 1-based position in that text. This lets callers process a repeated word once per batch.
    """
    if texts.nbytes <= _SMALL_BATCH_BYTES:
        return enumerate_tokens(_split_small_batch(texts.fill_null("").to_pylist()))
    return enumerate_tokens(pc.split_pattern_regex(texts, f"[^{TOKEN_CHARACTERS}]+"))


def enumerate_tokens(token_lists: pa.ListArray) -> Tokens:
    """Build ``Tokens`` from texts that are already split, skipping empty tokens."""
    non_empty_mask = pc.not_equal(token_lists.flatten(), "")
    encoded = token_lists.flatten().filter(non_empty_mask).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(non_empty_mask).to_numpy()
    text_offsets = np.searchsorted(text_indices, np.arange(len(token_lists)))
    return Tokens(
        vocabulary=[
            word.lower() for word in encoded.dictionary.to_numpy(zero_copy_only=False)
        ],
        word=encoded.indices.to_numpy(),
        text=text_indices,
        position=np.arange(len(text_indices)) - text_offsets[text_indices] + 1,
    )


def _split_small_batch(texts: list[str]) -> pa.ListArray:
    if uncached_chars := [
        char for char in set("".join(texts)) if ord(char) not in _SEPARATOR_TRANSLATION
    ]:
        token_char_mask = pc.match_substring_regex(
            uncached_chars, f"[{TOKEN_CHARACTERS}]"
        ).to_pylist()
        for char, is_token_char in zip(uncached_chars, token_char_mask, strict=True):
            _SEPARATOR_TRANSLATION[ord(char)] = ord(char if is_token_char else " ")
    return pc.split_pattern(
        pa.array(
            [text.translate(_SEPARATOR_TRANSLATION) for text in texts], pa.string()
        ),
        " ",
    )
