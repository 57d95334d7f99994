"""SQL LIKE pattern matching.

'%' matches zero or more characters, '_' matches exactly one, and a backslash escapes the next
character. A pattern must match the entire text. With ``ignore_case``, both are lowercased first.

Patterns run on Arrow's linear-time regex engine. Spark's LIKE backtracks, so a pattern with a dozen
wildcards could stall a task on a long run of the same character.
"""

import re

import pyarrow as pa
import pyarrow.compute as pc

_LIKE_TOKEN = re.compile(r"\\?.", re.DOTALL)
_LITERAL_RUN = re.compile(r"(?:[^%_\\]|\\.)+", re.DOTALL)

# A lone backslash can only occur at the end of a pattern. Such a pattern never matches.
_LIKE_TOKEN_TO_REGEX = {"%": ".*", "_": ".", "\\": r"[^\s\S]"}


def matches_like_pattern(pattern: str, texts: pa.Array) -> pa.BooleanArray:
    """Return a boolean mask of the texts that match a case-sensitive LIKE pattern."""
    tokens = _LIKE_TOKEN.findall(pattern)
    body = "".join(
        _LIKE_TOKEN_TO_REGEX.get(token) or rf"\x{{{ord(token[-1]):x}}}"
        for token in tokens
    )
    regex = rf"\A{body}\z".removeprefix(r"\A.*").removesuffix(r".*\z")
    return pc.match_substring_regex(texts, f"(?s){regex}")


def lower_case(texts: pa.Array) -> pa.Array:
    """Lowercase with full Unicode case mapping. Arrow's kernel maps each character in isolation."""
    return pa.array([text and text.lower() for text in texts.to_pylist()], texts.type)


def required_trigrams(pattern: str) -> list[str]:
    """Return trigrams that every matching text contains once lowercased, in either case mode.

    Trigrams with a Greek sigma are excluded, because its lowercase form depends on surrounding
    characters that the pattern may not include.
    """
    literals = [
        "".join(token[-1] for token in _LIKE_TOKEN.findall(literal)).lower()
        for literal in _LITERAL_RUN.findall(pattern)
    ]
    trigrams = dict.fromkeys(
        literal[i : i + 3] for literal in literals for i in range(len(literal) - 2)
    )
    return [
        trigram for trigram in trigrams if "σ" not in trigram and "ς" not in trigram
    ]
