"""Tokenizer that keeps emails, URLs, paths, version numbers and hyphenated words intact."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"[\p{L}\p{N}]++"
_WORD_END = r"(?![\p{L}\p{N}])"
_NAME = r"[\p{L}\p{N}_]++"
_DOTTED_NAME = rf"{_NAME}(?:[.-]{_NAME})*+"
_DOMAIN_LABEL = "[A-Za-z0-9]++(?:-[A-Za-z0-9]++)*+"
_HOST = rf"(?:{_DOMAIN_LABEL}\.(?=[A-Za-z0-9]))++[A-Za-z]{{2,}}+{_WORD_END}(?::\d++)?"
_PROTOCOL = "[A-Za-z]++://"

# Token patterns, in priority order. At each position in the text, the first match is used.
_EMAIL_ADDRESS = rf"{_NAME}(?:[.+-]{_NAME})*+@{_HOST}"
_URL = rf'({_HOST})(/[^\s<>"]*[^\s<>".,;:!?)\]])'
_PATH = rf"(?:~|\.\.?|{_DOTTED_NAME})?(?:/\.?{_DOTTED_NAME})++"
_FILE_OR_VERSION = rf"{_WORD}(?:-{_WORD})*+\.{_DOTTED_NAME}"
_HYPHENATED = rf"{_WORD}(?:-{_WORD})++"

# Fast path: most words are not followed by anything that could form a compound token.
_STANDALONE_WORD = rf"{_WORD}(?![-.+_@:/]\S)"

_TOKEN_PATTERNS = (_EMAIL_ADDRESS, _URL, _PATH, _FILE_OR_VERSION, _HYPHENATED, _WORD)
_TOKEN = f"(?:{_PROTOCOL})?({'|'.join((_STANDALONE_WORD, *_TOKEN_PATTERNS))})"


def tokenize_compounds(column: str) -> Column:
    """Split text into tokens, in order of appearance.

    A hyphenated word is followed by its parts. A URL is stripped of its protocol and followed by
    its host and path. This lets a search match either the full token or its parts.
    """
    url_pattern = f"r'^{_URL}$'"
    return F.expr(
        f"""flatten(transform(regexp_extract_all({column}, r'{_TOKEN}', 1), token -> CASE
            WHEN contains(token, '-') AND token RLIKE r'^{_HYPHENATED}$'
                THEN array_prepend(split(token, '-'), token)
            WHEN contains(token, '/') AND token RLIKE {url_pattern}
                THEN array(token, regexp_extract(token, {url_pattern}, 1),
                           regexp_extract(token, {url_pattern}, 2))
            ELSE array(token)
        END))"""
    )
