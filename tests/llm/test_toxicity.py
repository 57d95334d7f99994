"""Tests for toxicity scoring. Made-up words stand in for real insults."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from findling.llm.segments import ExtremeValueDistribution, maximal_segments
from findling.llm.toxicity import score_toxicity, train_toxicity
from tests.helpers import frame
from tests.llm.samples import assert_extra_columns_preserved, documents, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int, text string"
INSULTS = ["grub", "snarf", "blort", "zonk"]


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for _ in range(rng.randint(1, 4)):
        words[rng.randrange(80)] = rng.choice(INSULTS)
    return " ".join(words)


def sample(ids):
    return {
        doc_id: generate_text(doc_id, 80) if doc_id % 5 else generate_toxic_text(doc_id)
        for doc_id in ids
    }


@pytest.fixture(scope="module")
def model(spark):
    texts = sample(range(600)) | {600: None, 601: ""}
    labels = [
        {"doc_id": n, "toxic": int(n % 5 == 0) ^ (n % 97 == 0)} for n in range(700)
    ]
    labels += [{"doc_id": 1}, {"toxic": 1}, *labels[:20]]
    return train_toxicity(documents(spark, texts), frame(spark, LABELS_SCHEMA, labels))


def find_maximal_segments(scores, start, end):
    """Find the shortest highest-scoring segment by brute force, then recurse on both sides."""
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[slice(*s)]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    segment = (a, b - 1, sum(scores[a:b]))
    return [
        *find_maximal_segments(scores, start, a),
        segment,
        *find_maximal_segments(scores, b, end),
    ]


@given(st.lists(st.lists(st.integers(-5, 5), max_size=16), max_size=4))
def test_maximal_segments_match_brute_force(sequences):
    scores = sum(sequences, [])
    lengths = [len(sequence) for sequence in sequences]
    actual = maximal_segments(np.array(scores, np.int64), np.array(lengths, np.int64))
    expected = [
        (sequence_index, *segment)
        for sequence_index, end in enumerate(np.cumsum(lengths, dtype=int))
        for segment in find_maximal_segments(scores, end - lengths[sequence_index], end)
    ]
    assert (
        list(
            zip(actual.owners, actual.firsts, actual.lasts, actual.scores, strict=True)
        )
        == expected
    )


def test_extreme_value_fit_is_robust_to_outliers():
    rng = np.random.default_rng(0)
    lengths = rng.integers(50, 5000, 5000)
    max_scores = np.maximum((rng.gumbel(size=5000) + np.log(0.01 * lengths)) / 2, 0)
    max_scores[:25] = 500
    distribution = ExtremeValueDistribution.fit(max_scores, lengths)
    assert (distribution.rate, distribution.scale) == pytest.approx((2, 0.01), rel=0.2)


def test_classifies_unseen_documents(spark, model):
    scored = score_toxicity(
        documents(spark, sample(range(1000, 1400))), model
    ).collect()
    assert sum((row.toxicity >= 0.7) == (row.doc_id % 5 == 0) for row in scored) >= 392
    assert_extra_columns_preserved(scored)


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    clean_text = generate_text(7, 300_000)
    rows = [
        (1, f"{clean_text} “Grub, SNARF zonk!” blort. w1é"),
        (2, clean_text),
        (None, None),
    ]
    rows += [(4, "")] * 2
    scored = score_toxicity(documents(spark, rows), model).orderBy("doc_id").collect()
    assert [row.toxicity >= 0.7 for row in scored] == [False, True, False, False, False]
    assert 0 < scored[0].toxicity == scored[3].toxicity == scored[4].toxicity
    [passage] = scored[1].toxic_passages
    passage_bytes = scored[1].text.encode()[passage.start : passage.end]
    assert passage_bytes.decode() == "Grub, SNARF zonk!” blort"


def test_empty_documents_and_labels(spark):
    empty_model = train_toxicity(documents(spark, []), frame(spark, LABELS_SCHEMA, []))
    assert score_toxicity(documents(spark, []), empty_model).count() == 0
    assert (
        score_toxicity(documents(spark, {1: "grub"}), empty_model).first().toxicity
        < 0.01
    )
