"""Batch tokenization from a published vocabulary file, encoding each distinct word once."""

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from findling.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    sum_runs,
)

# The pattern byte-level BPE uses to split text before applying merges.
_PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table for the UTF-8 lead bytes of whitespace characters.
_WHITESPACE_BYTES = [
    chr(codepoint).encode() for codepoint in range(0x3001) if chr(codepoint).isspace()
]
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [space[0] for space in _WHITESPACE_BYTES]
)

# The tiktoken fast path only takes short words made of long-established Unicode characters, so
# that both libraries classify the characters the same way.
_PLAIN_WORD_PATTERN = r"^ [!-~\x{a1}-\x{4ff}][\x00-\x{4ff}\x{2010}-\x{2027}]*$"
_TRAILING_SPACE_PATTERN = r"[\x00-\x20\x{85}\x{a0}]$"
_PLAIN_WORD_BYTES = 256


class Encoder:
    """Produces the same token ids as ``tokenizers`` with ``add_special_tokens=False``.

    Byte-level BPE always starts a new token at a word's leading space. Texts are therefore split
    there, and the distinct words are encoded by ``tiktoken`` with the same vocabulary, which is
    several times faster. Unusual words, texts with added tokens and other tokenizer types fall
    back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._added = "|".join(
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self._quick = None
        if ranks := _extract_merge_ranks(config):
            self._quick = tiktoken.Encoding(
                "words",
                pat_str=_PRE_TOKENIZER_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._quick is None:
            return self._encode_each(texts)
        words, words_per_text = _split_at_spaces(
            texts, whole=self._has_added_token(texts)
        )
        dict_encoded = words.dictionary_encode()
        ids, starts, counts = self._encode_words(
            dict_encoded.dictionary.cast(pa.string())
        )
        word_indices = dict_encoded.indices.to_numpy()
        counts = counts[word_indices]
        return ids[concat_ranges(starts[word_indices], counts)], sum_runs(
            counts, words_per_text
        )

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each word's start offset and token count."""
        sizes = pc.binary_length(words).to_numpy()
        is_plain = _matches_regex(words, _PLAIN_WORD_PATTERN) & ~_matches_regex(
            words, _TRAILING_SPACE_PATTERN
        )
        is_plain &= (sizes <= _PLAIN_WORD_BYTES) & ~self._has_added_token(words)

        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, is_plain.sum()], words.filter(is_plain)), ""
        )
        fast_ids = self._quick.encode_to_numpy(joined[0].as_py(), disallowed_special=())
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[fast_ids]),
            lengths_to_offsets(sizes[is_plain]),
        )
        fallback_ids, fallback_counts = self._encode_each(words.filter(~is_plain))

        starts, counts = np.empty((2, len(words)), np.int64)
        starts[is_plain], counts[is_plain] = offsets[:-1], np.diff(offsets)
        starts[~is_plain], counts[~is_plain] = (
            len(fast_ids) + lengths_to_offsets(fallback_counts)[:-1],
            fallback_counts,
        )
        return np.concatenate([fast_ids, fallback_ids]), starts, counts

    def _has_added_token(self, texts: pa.Array) -> np.ndarray:
        return (
            _matches_regex(texts, self._added)
            if self._added
            else np.zeros(len(texts), bool)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        counts = np.array([len(enc) for enc in encodings], np.int64)
        return (
            np.fromiter(chain.from_iterable(enc.ids for enc in encodings), np.uint32),
            counts,
        )


def _matches_regex(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, pattern))


def _split_at_spaces(texts: pa.Array, whole: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each word's leading space, except for those flagged in ``whole``.

    Returns the pieces and the number of pieces per text.
    """
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]] = True
    is_boundary[concat_ranges(offsets[:-1][whole], np.diff(offsets)[whole])] = False
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, else ``None``."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            " " in t["content"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        )
    ):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if (np.diff([model["vocab"][token] for token in merged_tokens]) <= 0).any():
        return None
    # The vocabulary stores printable bytes as is and maps the rest to code points from U+0100 up.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(enumerate(sorted(set(range(0x100)) - set(printable)), 0x100))
    tokens = [*map(chr, [*printable, *byte_decoder]), *merged_tokens]
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
