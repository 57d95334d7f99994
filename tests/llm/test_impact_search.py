"""Tests comparing exact top-k search with brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from findling.llm.impact_search import (
    ImpactIndex,
    quantise_embeddings,
    top_k_inner_products,
)
from tests.helpers import LARGE_DATA_CONFIG, frame, settings_of
from tests.llm import brute_force

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, vector string, score string"


def embeddings(spark, pairs):
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in pairs]
    return frame(spark, EMBEDDINGS_SCHEMA, rows).repartition(3)


@pytest.mark.parametrize("spread", [1, 300, 10**7])
def test_shard_search_terminates_early_with_exact_results(spread):
    rng = np.random.default_rng(spread)
    vectors = (rng.standard_t(3, (3000, 12)) * spread).astype(np.int64)
    index = ImpactIndex(np.arange(3000), vectors)
    for query_id in range(40):
        ids, scores = index.improve(
            np.zeros((2, 0), np.int64), query_id, vectors[query_id], 10
        )
        ranked = sorted(
            (-score, row) for row, score in enumerate(vectors @ vectors[query_id])
        )
        expected = [hit for hit in ranked if hit[1] != query_id][:10]
        assert list(zip(-scores, ids, strict=True)) == expected
    assert 0 < index.postings_read < 0.8 * 40 * np.count_nonzero(vectors)


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONFIG])
def test_top_k_matches_brute_force_with_ties_and_invalid_vectors(spark, settings):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(500, 8)).astype(np.float32).tolist() + [[3.0] * 8] * 40
    vectors += [
        None,
        [],
        [0.0] * 8,
        [9.0],
        [1.0] * 11,
        [1.0, None],
        [math.nan],
        [-math.inf],
    ]
    vectors_by_id = dict(enumerate(vectors, -100))
    query_ids = [-100, 0, 7, 420, *range(439, 448)]
    with settings_of(spark, settings):
        quantised_df = quantise_embeddings(embeddings(spark, vectors_by_id.items()))
        actual = top_k_inner_products(
            quantised_df, quantised_df.filter(quantised_df.vec_id.isin(query_ids))
        ).collect()
    assert sorted(actual) == brute_force.top_k_dot_products(vectors_by_id, query_ids)


def test_handles_duplicate_ids_extreme_values_and_few_candidates(spark):
    pairs = [
        (1, [1.0]),
        (1, [1.0]),
        (2, [-2.0]),
        (2, [-1.0]),
        (None, [5.0]),
        (3, [1e30]),
    ]
    quantised_df = quantise_embeddings(embeddings(spark, pairs))
    actual = sorted(top_k_inner_products(quantised_df, quantised_df).collect())
    assert actual == [(1, 1, 2, -(2**20)), (2, 1, 1, -(2**20))]


def test_handles_empty_input(spark):
    empty_df = quantise_embeddings(embeddings(spark, []))
    assert top_k_inner_products(empty_df, empty_df).count() == 0
