"""German stop words and the classic Snowball German stemmer (Porter, 2001).

The stemmer operates on reversed words, so suffixes come first and each Snowball region check
becomes a regex lookahead. A single substitution can then stem an entire vocabulary.
"""

import re
from functools import cache

from pyspark.ml.feature import StopWordsRemover

_VOWEL = "[aeiouyäöü]"
_CONSONANT = "[^ aeiouyäöü]"
_SEMIVOWEL = re.compile(f"({_VOWEL})([uy])(?={_VOWEL})")
_CHAR_REPLACEMENTS = {"U": "u", "Y": "y", "ä": "a", "ö": "o", "ü": "u"}

# A suffix is in region R1 if it is preceded by at least three letters, including a vowel followed
# by a consonant. It is in region R2 if it is preceded by two such pairs.
_CONSONANT_VOWEL_PAIR = f"{_VOWEL}*+{_CONSONANT}++{_VOWEL}"
_REGION_1 = f"(?=[^ ]{{3}})(?={_CONSONANT_VOWEL_PAIR})"
_REGION_2 = f"(?={_CONSONANT_VOWEL_PAIR}{_CONSONANT_VOWEL_PAIR})"


def _suffix_pattern(region: str, *suffixes: str, after: str = "") -> str:
    """Build a regex for the suffixes in a region. ``after`` matches the reversed preceding text."""
    return f"(?:{'|'.join(suffix[::-1] for suffix in suffixes)})(?={after}){region}"


def _optional_group(*alternatives: str) -> str:
    return f"(?:{'|'.join(alternatives)})?"


_CASE_STEP = _optional_group(
    _suffix_pattern(_REGION_1, "em", "ern", "er"),
    _suffix_pattern(_REGION_1, "e", "en", "es")
    + _optional_group(_suffix_pattern("", "s", after="nis"[::-1])),
    _suffix_pattern(_REGION_1, "s", after="[bdfghklmnrt]"),
)
_DEGREE_STEP = _optional_group(
    _suffix_pattern(_REGION_1, "en", "er", "est"),
    _suffix_pattern(_REGION_1, "st", after="[bdfghklmnt][^ ]{3}"),
)
_DERIVATION_STEP = _optional_group(
    _suffix_pattern(_REGION_2, "end", "ung")
    + _optional_group(_suffix_pattern(_REGION_2, "ig", after="[^e]")),
    _suffix_pattern(_REGION_2, "ig", "ik", "isch", after="[^e]"),
    _suffix_pattern(_REGION_2, "lich", "heit")
    + _optional_group(_suffix_pattern(_REGION_1, "er", "en")),
    _suffix_pattern(_REGION_2, "keit")
    + _optional_group(_suffix_pattern(_REGION_2, "lich", "ig")),
)
_SUFFIX_REGEX = re.compile(f" {_CASE_STEP}{_DEGREE_STEP}{_DERIVATION_STEP}")


@cache
def stop_words() -> frozenset[str]:
    """Load the Snowball German stop words bundled with Spark. Requires an active SparkSession."""
    return frozenset(StopWordsRemover.loadDefaultStopWords("german"))


def stem_words(words: list[str]) -> list[str]:
    """Stem lowercase words, e.g. häuser -> haus and ergebnisse -> ergebnis."""
    text = " ".join([*words, ""]).replace("ß", "ss")
    # Uppercase u and y between vowels to mark them as consonants.
    text = _SEMIVOWEL.sub(lambda match: match[1] + match[2].upper(), text)
    text = _SUFFIX_REGEX.sub(" ", text[::-1])[::-1]
    for char, replacement in _CHAR_REPLACEMENTS.items():
        text = text.replace(char, replacement)
    return text.split(" ")[:-1]
