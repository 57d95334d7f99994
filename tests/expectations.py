"""Expected results for each built-in job: brute-force rows, or property checks if output varies."""

import math
from collections import Counter

import numpy as np
import pytest
from tests.brute_force import ingestion as slow_ingestion
from tests.brute_force import reports as slow_reports
from tests.brute_force import rules
from tests.brute_force import search as slow_search
from tests.brute_force.data import group_rows, read_logged_searches, stored, values
from tests.brute_force.search import corpus, option, requests
from tests.helpers import assert_same_rows, frame

_BRUTE_FORCE = vars(slow_ingestion) | vars(slow_reports) | vars(slow_search)

_PROPERTY_CHECKS = {}


def _register_property_check(*names):
    def register(check):
        _PROPERTY_CHECKS.update(dict.fromkeys(names, check))
        return check

    return register


@_register_property_check("ingest_files", "ingest_payloads", "chunk_append")
def _assert_ids_are_new(rows, data_dir):
    assert len(values(rows, "id") - values(stored(data_dir), "id")) == len(rows)


@_register_property_check("pdf_extract")
def _assert_each_pdf_has_text_or_error(rows, data_dir):
    assert_same_rows(rows, slow_ingestion.pdf_extract(data_dir), ["file_path"])
    assert all(
        row["ok"] == (not row["error"]) == (row["text"] is not None) for row in rows
    )


@_register_property_check("text_analyze_compound_tokens")
def _assert_standalone_words_match_default_analysis(rows, data_dir):
    by_chunk = group_rows(rows, "id")
    for chunk in stored(data_dir):
        lexeme_rows = by_chunk.get(chunk["id"], [])
        standalone_words = " ".join(
            word for word in chunk["content"].split() if word.isalpha()
        )
        assert rules.analyse(standalone_words).keys() <= values(lexeme_rows, "lexeme")
        positions = [position for row in lexeme_rows for position in row["positions"]]
        assert len(set(positions)) == len(positions)


@_register_property_check("approx_store_profile")
def _assert_estimates_are_close(rows, data_dir):
    by_type = group_rows(stored(data_dir), "source_type")
    assert sorted(row["source_type"] for row in rows) == sorted(by_type)
    for row in rows:
        chunks = by_type[row["source_type"]]
        words = {word for chunk in chunks for word in rules.words(chunk["content"])}
        assert row["chunk_count"] == len(chunks)
        assert row["approx_files"] == pytest.approx(
            len(values(chunks, "file_hash")), 0.05, 2
        )
        assert row["approx_words"] == pytest.approx(len(words), 0.05, 2)
        lengths = [len(chunk["content"]) for chunk in chunks]
        for column, q in (("p10_length", 0.1), ("median_length", 0.5)):
            low, high = np.quantile(
                lengths, [q - 0.01, q + 0.01], method="inverted_cdf"
            )
            assert low <= row[column] <= high


def _assert_each_row_matches_an_input(rows, batch_rows, input_rows):
    assert_same_rows(rows, batch_rows, ["content_hash", "content"])
    inputs_by_hash = group_rows(input_rows, "content_hash")
    for row in rows:
        assert any(
            row.items() <= source.items()
            for source in inputs_by_hash[row["content_hash"]]
        )


def _split_into_chunks(documents):
    readable = [document for document in documents if document["status"] != "failed"]
    return [
        document | chunk
        for document in readable
        for chunk in rules.cut(document["text"])
    ]


@_register_property_check("stream_files")
def _assert_file_stream_matches_batch(rows, data_dir):
    input_rows = _split_into_chunks(
        slow_ingestion.classify_inbox_files(data_dir, known=())
    )
    _assert_each_row_matches_an_input(
        rows, slow_ingestion.ingest_files(data_dir), input_rows
    )


@_register_property_check("stream_payloads")
def _assert_payload_stream_matches_batch(rows, data_dir):
    input_rows = _split_into_chunks(slow_ingestion.posted(data_dir))
    _assert_each_row_matches_an_input(
        rows, slow_ingestion.ingest_payloads(data_dir), input_rows
    )


@_register_property_check("stream_chunk_inserts")
def _assert_insert_stream_matches_batch(rows, data_dir):
    input_rows = slow_ingestion.get_valid_inserts(data_dir)
    _assert_each_row_matches_an_input(
        rows, slow_ingestion.chunk_append(data_dir), input_rows
    )


def _assert_recall(rows, exact_rows, key_columns, min_recall):
    expected = group_rows(exact_rows, *key_columns)
    actual = group_rows(rows, *key_columns)
    assert len(actual) == len(rows)
    assert len(expected.keys() & actual.keys()) >= min_recall * len(expected)


def _assert_valid_hits(rows, chunks, searches, id_column="request_id"):
    """Assert that each hit passes its request's filters and has the correct similarity and rank."""
    key = chunks.tie_break
    index_by_key = {chunk[key]: index for index, chunk in enumerate(chunks.embedded)}
    requests_by_id = group_rows(searches, id_column)
    for request_id, hits in group_rows(rows, id_column).items():
        [request] = requests_by_id[request_id]
        cosines = chunks.cosines(request["query_embedding"])
        ranked_hits = slow_search.rank_hits(request, hits, "similarity", key)
        assert_same_rows(hits, ranked_hits, [key, "hit_rank"])
        for hit in hits:
            index = index_by_key[hit[key]]
            assert hit["similarity"] == pytest.approx(cosines[index], abs=1e-9)
            assert hit["similarity"] >= option(request, "min_similarity")
            assert slow_search.passes(
                request, chunks.embedded[index], "category", "source_type"
            )


def _assert_vector_calls_are_answered(rows, data_dir, similarity_column):
    chunks = corpus(data_dir)
    by_kind = group_rows(rows, "search_kind")
    semantic = [
        row | {"similarity": row[similarity_column]}
        for row in by_kind.get("semantic", [])
    ]
    searches = read_logged_searches(data_dir, "semantic")
    _assert_valid_hits(semantic, chunks, searches, "search_id")
    _assert_recall(
        semantic,
        slow_search.answers(chunks.semantic, searches),
        ("search_id", "id"),
        0.85,
    )

    hybrid = by_kind.get("hybrid", [])
    searches = read_logged_searches(data_dir, "hybrid")
    exact_rows = slow_search.answers(chunks.hybrid, searches)
    _assert_recall(hybrid, exact_rows, ("search_id", "id"), 0.8)
    _assert_recall(hybrid, exact_rows, ("search_id", "id", "combined_score"), 0.5)
    searches_by_id = group_rows(searches, "search_id")
    for search_id, hits in group_rows(hybrid, "search_id").items():
        ranked_hits = slow_search.rank_hits(
            searches_by_id[search_id][0], hits, "combined_score"
        )
        assert_same_rows(hits, ranked_hits, ["id", "hit_rank"])
    columns = ("id", "content", "source_file")
    assert (
        group_rows(rows, *columns).keys()
        <= group_rows(stored(data_dir), *columns).keys()
    )


@_register_property_check("sql_indexed_calls")
def _assert_calls_are_answered_by_kind(rows, data_dir):
    _assert_vector_calls_are_answered(rows, data_dir, "similarity")
    fulltext = [
        row | {"text_rank": row["rank"]}
        for row in rows
        if row["search_kind"] == "fulltext"
    ]
    columns = ["search_id", "hit_rank", "id", "text_rank"]
    assert_same_rows(fulltext, slow_search.stream_search_calls(data_dir), columns)


@_register_property_check("stream_hybrid_calls")
def _assert_streamed_vector_calls_are_answered_once(rows, data_dir):
    assert values(rows, "search_kind") <= {"semantic", "hybrid"}
    _assert_vector_calls_are_answered(rows, data_dir, "vector_similarity")


@_register_property_check("learned_reranking")
def _assert_reranking_is_no_worse_than_fusion(rows, data_dir):
    grades = slow_search.get_latest_grades(data_dir)
    expected = [
        row | {"grade": grades.get(row["request_id"], {}).get(row["id"])}
        for row in slow_search.hybrid_candidates(data_dir)
    ]
    assert_same_rows(rows, expected, ["request_id", "id", "grade", "combined_score"])
    for request_id, candidates in group_rows(rows, "request_id").items():
        ranked = sorted(candidates, key=lambda row: (-row["probability"], row["id"]))
        assert [row["new_rank"] for row in ranked] == list(
            range(1, len(candidates) + 1)
        )
        assert values(candidates, "held_out") == {request_id % 4 == 0}
        assert 0 <= ranked[-1]["probability"] <= ranked[0]["probability"] <= 1

    positives = [row for row in rows if row["held_out"] and row["grade"] == 2]
    negatives = [row for row in rows if row["held_out"] and row["grade"] in (0, 1)]

    def compute_auc(column):
        margins = np.subtract.outer(
            [r[column] for r in positives], [r[column] for r in negatives]
        )
        return (np.sign(margins).mean() + 1) / 2

    if min(len(positives), len(negatives)) >= 100:
        assert compute_auc("probability") >= compute_auc("combined_score") - 0.03


def _assert_labels_are_learned(predictions, data_dir, get_labels, k):
    """Assert that predictions on held-out files are on par with a nearest-centroid baseline."""
    chunks = corpus(data_dir)
    by_label, test_set, expected_ids = {}, [], set()
    for chunk, vector in zip(
        chunks.embedded, _l2_normalize(chunks.matrix), strict=True
    ):
        labels = get_labels(chunk) - {None}
        held_out = (chunk["file_hash"] or "x")[0] in "0123"
        if held_out or not labels:
            expected_ids.add(chunk["id"])
        if held_out and labels:
            test_set.append((chunk["id"], vector, labels))
        for label in () if held_out else labels:
            by_label.setdefault(label, []).append(vector)
    assert predictions.keys() == expected_ids
    assert all(
        len(p & by_label.keys()) == min(k, len(by_label)) for p in predictions.values()
    )
    if test_set:
        names = list(by_label)
        centroids = _l2_normalize([np.mean(v, axis=0) for v in by_label.values()])
        correct = Counter()
        for chunk_id, vector, labels in test_set:
            correct["model"] += len(labels & predictions[chunk_id])
            correct["means"] += len(
                labels & {names[i] for i in np.argsort(-centroids @ vector)[:k]}
            )
        assert correct["model"] >= correct["means"] - 0.05 * k * len(test_set)


@_register_property_check("category_prediction")
def _assert_categories_are_learned(rows, data_dir):
    predictions = {row["id"]: {row["predicted_category"]} for row in rows}
    assert len(predictions) == len(rows) and all(
        0 <= row["confidence"] <= 1 for row in rows
    )
    _assert_labels_are_learned(
        predictions, data_dir, lambda chunk: {chunk["category"]}, 1
    )


@_register_property_check("tag_suggestion")
def _assert_tags_are_learned(rows, data_dir):
    by_chunk = group_rows(
        sorted(rows, key=lambda row: (-row["score"], row["tag"])), "id"
    )
    for suggestions in by_chunk.values():
        assert [row["suggestion_rank"] for row in suggestions] == [1, 2, 3][
            : len(suggestions)
        ]
    predictions = {
        chunk_id: values(suggestions, "tag")
        for chunk_id, suggestions in by_chunk.items()
    }
    _assert_labels_are_learned(
        predictions, data_dir, lambda chunk: set(chunk["tags"] or ()), 3
    )


def _l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
