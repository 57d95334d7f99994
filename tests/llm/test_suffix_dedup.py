"""Compare suffix sorting and substring deduplication with brute-force references."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from findling.llm.suffix_dedup import remove_duplicate_substrings
from findling.llm.suffix_sort import compute_lcp_array, sort_suffixes
from tests.helpers import LARGE_DATA_CONFIG, settings_of
from tests.llm import brute_force
from tests.llm.samples import documents, edited, generate_text


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.sampled_from(b"\0ab\xff"), st.booleans()), min_size=1),
    st.integers(1, 6),
)
def test_suffix_and_lcp_arrays_match_brute_force(pairs, depth):
    text = bytes(byte for byte, _ in pairs)
    mask = np.array([flag for _, flag in pairs])
    mask[max(0, len(text) - depth + 1) :] = False
    data = np.frombuffer(text, np.uint8)
    suffix_array = sort_suffixes(data, mask, depth)
    windows = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(np.flatnonzero(mask)) and windows == sorted(
        windows
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *windows], windows)
    ]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


def collect_results(df):
    return [
        (
            row.doc_id,
            row.n_bytes,
            sum(e - s for s, e in row.removed),
            len(row.removed),
            row.kept,
        )
        for row in df.orderBy("doc_id").collect()
    ]


def assert_matches_brute_force(spark, texts, min_length=100, **options):
    expected = brute_force.remove_repeated_substrings(texts, min_length)
    actual = collect_results(
        remove_duplicate_substrings(documents(spark, texts), min_length, **options)
    )
    assert actual == [(doc_id, *row) for doc_id, row in expected.items()]


def test_deduplicates_copies_shared_passages_and_periodic_texts(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 30_000)
    texts = [
        None,
        "",
        "short",
        passage,
        passage,
        long_text,
        edited(long_text, 40),
        long_text[:90] + long_text,
    ]
    texts += [
        passage.encode()[:size].decode(errors="ignore") for size in (99, 100, 101)
    ]
    texts += [
        passage[:70],
        passage[70:140],
        "a" * 100,
        "b" * 101,
        "c" * 70_000,
        "ü" * 200 + "ö",
    ]
    texts += [
        (generate_text(n, 40)[:n] * 60)[:size]
        for n in (3, 20, 67)
        for size in (120, 190)
    ]
    texts += [
        f"{generate_text(n, n)} {passage} {generate_text(-n, 30)} {passage[:200]}"
        for n in range(3, 20)
    ]
    assert_matches_brute_force(
        spark, dict(zip([-(2**63), 2**63 - 1, *range(-9, 99)], reversed(texts)))
    )


@pytest.mark.parametrize("length", [5, 12])
def test_splitting_hot_anchors_preserves_results(spark, length):
    rng = random.Random(length)
    alphabet = "abcde" if length == 5 else "ab"
    texts = {n: "".join(rng.choices(alphabet, k=rng.randrange(90))) for n in range(60)}
    with settings_of(spark, LARGE_DATA_CONFIG if length == 5 else {}):
        assert_matches_brute_force(spark, texts, length, hot_anchor_windows=8)


def test_duplicate_and_null_ids(spark):
    text = generate_text(1, 40)
    size = len(text.encode())
    rows = [(None, text), (1, text), (1, text), (2, text), (2, "")]
    actual = collect_results(remove_duplicate_substrings(documents(spark, rows)))
    unchanged = (size, 0, 0, text.encode())
    assert actual == [(None, *unchanged), (1, *unchanged), (2, size, size, 1, b"")]


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
