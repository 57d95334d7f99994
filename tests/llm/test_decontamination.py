"""Tests for benchmark leak detection. All items and documents are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from findling.llm.benchmark_items import BenchmarkItems
from findling.llm.decontamination import LeakSearchOptions, find_leaks
from findling.llm.latent import (
    right_singular_vectors,
    sparse_transpose_matmul,
    sparse_matmul,
)
from tests.helpers import frame
from tests.llm import brute_force
from tests.llm.samples import (
    assert_extra_columns_preserved,
    documents,
    edited,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id bigint, text string, answer string"
BENCHMARK_ITEMS = {
    item_id: generate_text(10_000 + item_id, 15 + item_id % 60, 20_000)
    for item_id in range(400)
}


def benchmark(spark, items):
    return frame(
        spark,
        BENCHMARK_SCHEMA,
        [{"item_id": n, "text": text} for n, text in items.items()],
    )


def around(seed, passage):
    return f"{generate_text(seed, seed % 97, 20_000)} {passage} {generate_text(seed + 5000, seed % 41, 20_000)}"


def get_leaked_item_ids(rows):
    return {row.doc_id: [leak.item_id for leak in row.leaks] for row in rows}


def test_sparse_matmul_matches_dense():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 2000, 33, 1, 0])
    indices = rng.integers(0, 9, lengths.sum())
    matrix = rng.normal(size=(10, 4))
    sparse_rows = np.split(indices, lengths.cumsum()[:-1])
    dense = np.array([np.bincount(row, minlength=10) for row in sparse_rows])
    product = sparse_matmul(matrix, indices, lengths)
    assert product == pytest.approx(dense @ matrix)
    assert sparse_transpose_matmul(product, indices, lengths, 10) == pytest.approx(
        dense.T @ product
    )


def test_sketch_recovers_leading_singular_vectors():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 40)) * 0.5 ** np.arange(40)
    projection = np.linalg.qr(rng.normal(size=(40, 12)))[0]
    actual = right_singular_vectors(projection, matrix.T @ matrix @ projection, 3)
    assert np.abs(np.linalg.svd(matrix)[2][:3] @ actual) == pytest.approx(
        np.eye(3), abs=1e-3
    )


def test_lcs_lengths_match_brute_force():
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcde", k=length)) for length in (1, 7, 31, 32)]
    items = BenchmarkItems(
        pa.table({"item_id": range(4), "text": texts, "answer": [""] * 4})
    )
    candidates = [rng.choices("abcdexyz", k=50) for _ in range(80)]
    terms, _ = items.terms_of(pa.array(map(" ".join, candidates)))
    actual, _ = items.compare(np.arange(80) % 4, terms.reshape(80, 50), np.ones(5))
    expected = list(
        map(brute_force.common_subsequence, map(str.split, texts * 20), candidates)
    )
    assert actual.tolist() == expected


@pytest.mark.parametrize(
    "search", [LeakSearchOptions(), LeakSearchOptions(block_bytes=70_000)]
)
def test_detects_copies_and_paraphrases_but_not_short_quotes(spark, search):
    copies = {
        n: around(n, BENCHMARK_ITEMS[n].upper().replace(" ", ",\n", 5))
        for n in range(200)
    }
    paraphrases = {
        n: around(n, edited(BENCHMARK_ITEMS[n], 6, n)) for n in range(200, 400)
    }
    short_quotes = {
        400 + n: around(n, " ".join(BENCHMARK_ITEMS[n].split()[-6:]))
        for n in range(200)
    }
    docs_df = documents(spark, copies | paraphrases | short_quotes)
    leaks = get_leaked_item_ids(
        find_leaks(docs_df, benchmark(spark, BENCHMARK_ITEMS), search).collect()
    )
    assert all(leaks[n] == [n] for n in copies) and not any(
        leaks[n] for n in short_quotes
    )
    assert sum(leaks[n] == [n] for n in paraphrases) >= 0.97 * len(paraphrases)


@pytest.mark.parametrize(("words", "shortest"), [(59, 20), (128, 21)])
def test_detects_long_quote_at_any_item_offset(spark, words, shortest):
    item = generate_text(77_000, words, 20_000).split()
    spans = [
        (i, i + size) for size in range(shortest, 38) for i in range(words - size + 1)
    ]
    texts = {
        n: around(n, " ".join(item[start:end])) for n, (start, end) in enumerate(spans)
    }
    items_df = benchmark(spark, BENCHMARK_ITEMS | {400: " ".join(item)})
    leaks = get_leaked_item_ids(find_leaks(documents(spark, texts), items_df).collect())
    assert [span for n, span in enumerate(spans) if leaks[n] != [400]] == []


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = " ".join(f"q{i}" for i in range(24))
    items_df = frame(
        spark,
        BENCHMARK_SCHEMA,
        [{"item_id": 1, "text": question, "answer": "Forty two"}],
    )
    paraphrase = edited(question, 2)
    texts = [
        f"{paraphrase}? {generate_text(1, 50)} It is forty-two.",
        f"{paraphrase} two forty",
        generate_text(2, 20_000),
    ]
    actual = (
        find_leaks(documents(spark, list(enumerate(texts))), items_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.leaks for row in actual] == [[(1, 0.5, True)], [], []]


def test_detects_loose_paraphrases_with_large_benchmark(spark):
    questions = [generate_text(30_000 + n, 32, 20_000) for n in range(3000)]
    rows = [
        {"item_id": n, "text": text, "answer": f"a{n}"}
        for n, text in enumerate(questions)
    ]
    texts = {}
    for n, question in enumerate(questions[:200]):
        words = generate_text(n, 96, 20_000).split()
        words[40:72:2] = question.split()[::2]
        texts[n] = " ".join([*words, f"a{n}"])
    leaks = get_leaked_item_ids(
        find_leaks(
            documents(spark, texts), frame(spark, BENCHMARK_SCHEMA, rows)
        ).collect()
    )
    assert sum(n in leaks[n] for n in texts) >= 0.99 * len(texts)


def test_handles_edge_case_documents_and_items(spark):
    items = [{"item_id": 1, "text": BENCHMARK_ITEMS[1]}] * 2 + [
        {"item_id": 2},
        {"text": BENCHMARK_ITEMS[2]},
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, BENCHMARK_ITEMS[1]),
        (3, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[2]),
    ]
    rows.append((5, f"{generate_text(0, 300_000)} {BENCHMARK_ITEMS[1]}"))
    docs_df = documents(spark, rows).selectExpr("*", "0 AS leaks")
    actual = find_leaks(docs_df, frame(spark, BENCHMARK_SCHEMA, items)).collect()
    assert (
        get_leaked_item_ids(actual) == {1: [], 2: [], 3: [1], None: [None], 5: [1]}
        and len(actual) == 6
    )
    assert_extra_columns_preserved(actual)


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_leaks(documents(spark, []), benchmark(spark, {1: "a b"})).count() == 0
    for items in ({}, {1: "?!"}):
        assert (
            find_leaks(documents(spark, {1: "a"}), benchmark(spark, items))
            .first()
            .leaks
            == []
        )
