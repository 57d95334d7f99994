"""Tests for batched searches, which share index scans and emit only their top-k text matches."""

import random

import pyarrow as pa
import pytest

from findling import schemas
from findling.queries.workspace import create_store
from findling.search import intersections
from findling.search.fulltext import fulltext_hits, with_terms
from findling.search.requests import prepare_requests
from tests.helpers import frame, get_query_plan, settings_of

# Vocabulary for the synthetic test texts.
WORDS = ["Haus", "Häuser", "Tor", "Drucker", "Toner", "Netz", "Ventil", "und"]


@pytest.fixture(scope="module")
def indexed(spark):
    rng = random.Random(0)

    def generate_text(words, max_words):
        return " ".join(rng.choices(words, k=rng.randint(0, max_words)))

    rows = [
        {
            "id": i,
            "request_id": i,
            "content": generate_text(WORDS + ["der"] * 60, 250),
            "search_text": generate_text([*WORDS, "Unbekannt"], 4) or None,
            "result_limit": rng.choice([None, 0, 1, 3, 500]),
            **dict.fromkeys(
                ["category", "filter_category"], rng.choice([None, "a", "b"])
            ),
            **dict.fromkeys(
                ["source_type", "filter_source_type"], rng.choice(["md", "txt"])
            ),
            **dict.fromkeys(
                ["embedding", "query_embedding"], [rng.random(), rng.random()]
            ),
        }
        for i in range(200)
    ]
    chunks_df = frame(spark, schemas.DOCUMENT_CHUNKS, rows)
    store = create_store(spark)
    with settings_of(spark, {"spark.findling.dimension": "2"}):
        store.postings.build(chunks_df)
        store.vectors.build(chunks_df)
        yield store, chunks_df, frame(spark, schemas.SEARCH_REQUESTS, rows[:60])


def test_top_k_text_matches_are_selected_within_task(indexed, monkeypatch):
    store, chunks_df, requests_df = indexed
    batch = prepare_requests(requests_df, needs_vector=False)
    hits_df = store.postings.hits(batch)
    expected = sorted(fulltext_hits(chunks_df, batch).collect())
    assert "collect_list" not in get_query_plan(
        hits_df
    ) and "anchor" not in get_query_plan(hits_df)
    assert expected and sorted(hits_df.collect()) == expected

    for limit_name in (
        "_POSTINGS_PER_BLOCK",
        "_POSITIONS_PER_STEP",
        "_MOST_UNCUT_MATCHES",
    ):
        monkeypatch.setattr(intersections, limit_name, 100)
    searches = with_terms(batch, "result_limit", "filter_category").frame.toArrow()
    postings = store.postings.postings().toArrow().sort_by("id").to_batches(7)
    actual = pa.Table.from_batches(
        intersections.best_matches(searches, iter(postings))
    ).to_pylist()
    ranked = sorted((hit["request_id"], hit["id"], hit["text_rank"]) for hit in actual)
    assert ranked == [(hit.request_id, hit.id, hit.text_rank) for hit in expected]
