"""Compare the predefined queries with brute-force and SQL references on generated data."""

import re
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from findling.llm import queries, queries_sql
from tests.brute_force.data import table
from tests.llm import brute_force


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def texts(data_dir):
    return {row["doc_id"]: row["text"] for row in table(data_dir, "documents")}


@pytest.fixture
def run(spark, data_dir):
    return lambda query: sorted(query(spark, data_dir).collect())


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLASSES),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
    ],
    ids=["near_duplicate_classes", "nearest_vectors"],
)
def test_query_matches_reference_sql(run, data_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert run(query) == sorted(connection.sql(sql).fetchall())


def test_benchmark_leaks(run, data_dir, texts):
    def normalize(text):
        return f" {' '.join(re.findall(r'\w+', text.lower()))} "

    items = [normalize(row["text"]) for row in table(data_dir, "benchmark")]
    expected = [
        any(item in text for item in items) for text in map(normalize, texts.values())
    ]
    actual = {row.doc_id: row.contaminated for row in run(queries.benchmark_leaks)}
    assert actual == dict(zip(texts, expected, strict=True)) and any(expected)


def test_secret_spans(run, texts):
    doc_spans = [
        brute_force.find_base_secrets(text, whole_match=True) for text in texts.values()
    ]
    expected = [
        (
            doc_id,
            *map(spans.count, ("assign", "access", "hex")),
            brute_force.sha256(spans),
        )
        for doc_id, spans in zip(texts, doc_spans, strict=True)
    ]
    assert [row[:5] for row in run(queries.secret_spans)] == sorted(expected)


def test_language_scores(run, texts):
    rows = run(queries.language_scores)
    training = [
        text
        for doc_id, text in texts.items()
        if brute_force.assign_fold(doc_id, 7) != 2
    ]
    expected = brute_force.unigram_scores(
        [texts[doc_id] for doc_id in sorted(texts)], training
    )
    for row, expected_scores in zip(rows, expected, strict=True):
        assert row.held_out == (brute_force.assign_fold(row.doc_id, 7) == 2)
        assert row[2:6] == pytest.approx(expected_scores)
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 2.6


def test_toxicity_scores(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = {row["doc_id"]: row["toxic"] for row in table(data_dir, "labels")}
    rows = queries.compute_toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (brute_force.assign_fold(row.doc_id, 3) == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    pairs = [
        (r.predicted, labels[r.doc_id])
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert 2 * pairs.count((1, 1)) / np.sum(pairs) >= 0.9


def test_packed_pieces(run, texts):
    tokenizer = Tokenizer.from_file(queries.resolve_vocabulary_path())
    expected = []
    for doc_id in sorted(texts):
        ids = np.array(
            [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = {
            start: ids[start : start + 1024] for start in range(0, len(ids), 1024)
        }
        expected += [
            (doc_id, start, len(p), zlib.crc32(p), len(ids))
            for start, p in pieces.items()
        ]
    rows = run(queries.packed_pieces)
    sequence_lengths = {}
    assert [row[:5] for row in rows] == expected
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    assert (
        max(sequence_lengths.values()) <= 1024
        and np.mean(list(sequence_lengths.values())) > 1010
    )


def test_repeated_passages(run, texts):
    expected = brute_force.remove_repeated_substrings(texts).items()
    digests = [
        (doc_id, *counts, brute_force.sha256(text))
        for doc_id, (*counts, text) in expected
    ]
    assert run(queries.repeated_passages) == digests


def test_page_texts(run, data_dir):
    pages = table(data_dir, "pages")
    articles = [brute_force.article_element_text(page["html"]) for page in pages]
    expected = [
        (p["page_id"], p["url"], a, len(a))
        for p, a in zip(pages, articles, strict=True)
    ]
    assert run(queries.page_texts) == sorted(expected)
