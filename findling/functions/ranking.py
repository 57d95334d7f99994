"""Scoring formulas as SQL expressions, shared by the DataFrame searches and the SQL functions.

The text rank also has an executor-side NumPy implementation for scoring many queries in bulk.
"""

import numpy as np

from findling.functions.vectors import round_scores
from findling.settings import RRF_RANK_CONSTANT, MISSING_RANK, SCORE_DECIMALS

# The weight of one occurrence, the limit of the sum of 1/j², and the maximum token distance
# at which a pair of terms contributes to the proximity score.
_OCCURRENCE_WEIGHT = 0.1
_SERIES_LIMIT = 1.64493406685
_MAX_DISTANCE = 100


def contains_all_terms_sql(lexeme_map: str, terms: str) -> str:
    """Build a SQL predicate that checks analysed text for all terms. False if there are no terms.

    Most queries have one or two terms, which two map lookups can check without building a set.
    The result is non-nullable, so Spark does not add a null check that would re-analyse the text.
    """
    return f"""coalesce(
        map_contains_key({lexeme_map}, try_element_at({terms}, 1))
        AND map_contains_key({lexeme_map}, try_element_at({terms}, -1))
        AND (size({terms}) <= 2 OR size(array_except({terms}, map_keys({lexeme_map}))) = 0),
        false)"""


def text_rank_sql(lexeme_map: str, terms: str) -> str:
    """Build a SQL expression for the relevance score of analysed text containing all the terms.

    Single-term queries are scored by term frequency with diminishing returns. Multi-term queries
    are scored by the proximity of each pair of occurrences of different terms. No corpus statistics
    are used, so a chunk's score does not change when other chunks are inserted or deleted.
    """
    frequency_score = f"""
        aggregate(sequence(1, size({lexeme_map}[{terms}[0]])), 0D,
                  (total, j) -> total + {_OCCURRENCE_WEIGHT}D / j / j) / {_SERIES_LIMIT}D"""
    sorted_occurrences = f"""
        sort_array(flatten(transform({terms}, (lexeme, term) ->
            transform({lexeme_map}[lexeme], spot -> named_struct('spot', spot, 'term', term)))))"""
    distance = "(there.spot - line[i].spot)"
    pair_weight = f"{_OCCURRENCE_WEIGHT}D * sqrt(1 / (1.005D + 0.05D * exp({distance} / 1.5D - 2)))"
    # Limit the lookahead to _MAX_DISTANCE so the cost stays linear for very long texts.
    proximity_score = f"""
        transform(array({sorted_occurrences}), line ->
            1 - aggregate(sequence(0, size(line) - 1), 1D, (so_far, i) ->
                aggregate(slice(line, i + 2, {_MAX_DISTANCE}), so_far, (rest, there) ->
                    if(there.term != line[i].term AND {distance} <= {_MAX_DISTANCE},
                       rest * (1 - {pair_weight}), rest))))[0]"""
    return f"round(if(size({terms}) = 1, {frequency_score}, {proximity_score}), {SCORE_DECIMALS})"


def term_frequency_ranks(term_frequencies: np.ndarray) -> np.ndarray:
    """Compute ``text_rank_sql`` scores for single-term matches from their term frequencies."""
    j = np.arange(1, term_frequencies.max(initial=0) + 1)
    return round_scores(np.cumsum(_OCCURRENCE_WEIGHT / j / j) / _SERIES_LIMIT)[
        term_frequencies - 1
    ]


def proximity_ranks(
    match_ids: np.ndarray, term_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute multi-term ``text_rank_sql`` scores from token positions. Match IDs are 0-based."""
    distances = np.arange(_MAX_DISTANCE + 1)
    weights = _OCCURRENCE_WEIGHT * np.sqrt(
        1 / (1.005 + 0.05 * np.exp(distances / 1.5 - 2))
    )
    sort_keys = (match_ids << 32) + positions
    order = np.argsort(sort_keys, kind="stable")
    sort_keys = sort_keys[order]
    match_ids = match_ids[order]
    term_ids = term_ids[order]
    complements = np.ones(match_ids.max(initial=-1) + 1)
    indices = np.arange(len(sort_keys))
    offset = 1
    while len(indices := indices[indices + offset < len(sort_keys)]):
        indices = indices[
            sort_keys[indices + offset] - sort_keys[indices] <= _MAX_DISTANCE
        ]
        pairs = indices[term_ids[indices + offset] != term_ids[indices]]
        np.multiply.at(
            complements,
            match_ids[pairs],
            1 - weights[sort_keys[pairs + offset] - sort_keys[pairs]],
        )
        offset += 1
    return round_scores(1 - complements)


def rrf_score_sql(weight: str, vector_rank: str, text_rank: str) -> str:
    """Build SQL for weighted reciprocal rank fusion (Cormack, Clarke and Büttcher, 2009)."""
    vector_score = (
        f"{weight} / ({RRF_RANK_CONSTANT}D + coalesce({vector_rank}, {MISSING_RANK}))"
    )
    text_score = f"(1 - {weight}) / ({RRF_RANK_CONSTANT}D + coalesce({text_rank}, {MISSING_RANK}))"
    return f"round({vector_score} + {text_score}, {SCORE_DECIMALS})"
