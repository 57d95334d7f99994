"""German text analysis: extract lexemes and their token positions.

Spark has no stemmer, so these functions use Arrow UDFs. They tokenize and group with Arrow and
NumPy kernels and stem only the distinct words in each batch, without a shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from findling import schemas
from findling.functions.compounds import tokenize_compounds
from findling.functions.german import stem_words, stop_words
from findling.functions.portions import TextStep, slice_by_bytes
from findling.functions.text import Tokens, enumerate_tokens, tokenize


def analyse_texts(texts: pa.Array, ignored: frozenset[str]) -> pa.MapArray:
    """Executor-side implementation of ``analyse_text``. ``ignored`` holds the stop words."""
    results = []
    for text_slice in slice_by_bytes(texts):
        tokens = tokenize(text_slice)
        lexemes = pa.array(_lexemes(tokens.vocabulary, ignored), pa.string())
        results.append(_group_positions_by_lexeme(tokens, lexemes, len(text_slice)))
    return pa.concat_arrays(results)


def build_analysis_step() -> TextStep:
    """Build a step that adds ``analyse_text`` output as ``content_tsv`` to an existing text UDF."""
    analyse = partial(analyse_texts, ignored=stop_words())
    return TextStep("content_tsv", schemas.ANALYSED_TEXT, analyse)


def build_analyser_udf():
    """Build the UDF used by ``analyse_text``, which can also be registered with Spark SQL."""
    ignored = stop_words()

    @F.arrow_udf(schemas.ANALYSED_TEXT)
    def analyse(texts: pa.Array) -> pa.Array:
        return analyse_texts(texts, ignored)

    return analyse


def analyse_text(column: str) -> Column:
    """Map each lexeme to its sorted token positions. Dropped stop words still take a position."""
    return build_analyser_udf()(column)


def analyse_compound_text(column: str) -> Column:
    """Analyse text like ``analyse_text``, using ``tokenize_compounds`` as the tokenizer.

    Only alphabetic words, including hyphenated ones, are stemmed. Addresses, paths, numbers and
    codes are only lowercased, since their suffixes are not inflections.
    """
    ignored = stop_words()

    @F.arrow_udf(schemas.ANALYSED_TEXT)
    def analyse_compounds(token_lists: pa.Array) -> pa.Array:
        tokens = enumerate_tokens(token_lists)
        stemmed = zip(
            tokens.vocabulary, _lexemes(tokens.vocabulary, ignored), strict=True
        )
        lexemes = [
            stem if token.replace("-", "").isalpha() else token
            for token, stem in stemmed
        ]
        return _group_positions_by_lexeme(
            tokens, pa.array(lexemes, pa.string()), len(token_lists)
        )

    return analyse_compounds(tokenize_compounds(column))


def extract_query_terms(column: str) -> Column:
    """Return the sorted distinct lexemes of a text, or an empty array for null text."""
    return F.sort_array(F.map_keys(analyse_text(column)))


def to_lexeme(column: Column | str) -> Column:
    """Return the stem of a single lowercase word, or null for a stop word."""
    ignored = stop_words()

    @F.arrow_udf("string")
    def stem_batch(words: pa.Array) -> pa.Array:
        return pa.array(_lexemes(words.to_pylist(), ignored), pa.string())

    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on its result.
    return stem_batch.asNondeterministic()(column)


def _lexemes(words: list[str], ignored: frozenset[str]) -> list[str | None]:
    stemmed = zip(words, stem_words(words), strict=True)
    return [None if word in ignored else stem for word, stem in stemmed]


def _group_positions_by_lexeme(
    tokens: Tokens, vocab_lexemes: pa.Array, texts: int
) -> pa.MapArray:
    lexemes = vocab_lexemes.dictionary_encode()
    lexeme_ids = lexemes.indices.fill_null(-1).to_numpy()[tokens.word]

    # A stable sort by text and lexeme keeps the positions of each map entry in ascending order.
    group_keys = tokens.text * len(lexemes.dictionary) + lexeme_ids
    valid_indices = np.flatnonzero(lexeme_ids >= 0)
    sorted_indices = valid_indices[np.argsort(group_keys[valid_indices], kind="stable")]
    group_starts = np.flatnonzero(np.diff(group_keys[sorted_indices], prepend=-1))
    first_indices = sorted_indices[group_starts]

    positions = pa.ListArray.from_arrays(
        pa.array(np.append(group_starts, len(sorted_indices)), pa.int32()),
        pa.array(tokens.position[sorted_indices], pa.int32()),
    )
    map_offsets = np.searchsorted(tokens.text[first_indices], np.arange(texts + 1))
    return pa.MapArray.from_arrays(
        pa.array(map_offsets, pa.int32()),
        lexemes.dictionary.take(lexeme_ids[first_indices]),
        positions,
    )
