"""Tests for language model scoring: exact unigram scores, mixer normalization and training."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from findling.llm.context_mixing import (
    CONTEXT_BYTES,
    ContextMixer,
    TrainingStats,
    extract_byte_windows,
)
from findling.llm.lm_scoring import score_texts, train_language_model
from findling.llm.words import split_on_whitespace
from tests.helpers import LARGE_DATA_CONFIG, get_query_plan, settings_of, stages_of
from tests.llm import brute_force
from tests.llm.samples import documents, generate_text

TRAINING_TEXTS = [generate_text(seed, 150) for seed in range(150)] + [
    None,
    "",
    "Twice É",
    "Twice É",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, list(enumerate(TRAINING_TEXTS))), table_slots=2**18
    )


def test_byte_windows_encode_words_and_end_marker():
    windows, sizes = extract_byte_windows(
        split_on_whitespace(pa.array([" A\t\tbÉ\n", None, "c"]))
    )
    window_bytes = [
        int(window).to_bytes(CONTEXT_BYTES + 1, "little") for window in windows
    ]
    assert bytes(window[-1] for window in window_bytes) == "a bÉ \n\nc \n".encode()
    assert (
        sizes.tolist() == [7, 1, 3] and window_bytes[8] == b"\n" * CONTEXT_BYTES + b"c"
    )


@pytest.mark.parametrize("context", [b" w1 w12", b"\n" * 7, b"\0\xffnever"])
def test_next_byte_probabilities_sum_to_one(model, context):
    suffix = context[-CONTEXT_BYTES:]
    windows = [int.from_bytes(suffix + bytes([byte]), "little") for byte in range(256)]
    assert np.exp2(
        -model.mixer.costs(np.array(windows, np.uint64))
    ).sum() == pytest.approx(1, 1e-4)


def test_mixer_training_reduces_cross_entropy_on_unseen_text(model):
    windows, _ = extract_byte_windows(
        split_on_whitespace(pa.array([generate_text(-1000, 3000)]))
    )
    empty_stats = TrainingStats(np.zeros(TrainingStats.SIZE))
    baseline = ContextMixer(
        model.mixer.table, empty_stats.weights(), empty_stats.corrections()
    )
    assert model.mixer.costs(windows).mean() < baseline.costs(windows).mean()


@pytest.mark.parametrize(("settings", "common"), [({}, 10**6), (LARGE_DATA_CONFIG, 20)])
def test_scores_edge_case_rows(spark, model, settings, common):
    unseen = generate_text(999, 200)
    scrambled = "".join(random.Random(0).sample(unseen, len(unseen)))
    texts = [
        unseen,
        unseen,
        scrambled,
        None,
        "",
        "TWICE\x0bé É",
        generate_text(5, 100_000),
        "q" * 50_000,
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, "")]
    with settings_of(spark, settings):
        actual = score_texts(documents(spark, rows), model, common).collect()
    actual.sort(key=lambda row: math.inf if row.doc_id is None else row.doc_id)
    expected = brute_force.unigram_scores([text for _, text in rows], TRAINING_TEXTS)
    for row, expected_row in zip(actual, expected, strict=True):
        assert (
            row.n_tokens,
            row.n_known,
            model.tokens,
            row.base_score,
        ) == pytest.approx(expected_row)
        assert -math.inf < row.score < 0
    assert actual[0].score == pytest.approx(actual[1].score)
    assert actual[0].bits_per_byte < 2 and actual[2].bits_per_byte > 5


def test_model_is_independent_of_partitioning(spark, model):
    single_partition_model = train_language_model(
        documents(spark, list(enumerate(TRAINING_TEXTS)), 1), table_slots=2**18
    )
    assert np.array_equal(single_partition_model.mixer.table, model.mixer.table)
    assert single_partition_model.mixer.weights == pytest.approx(model.mixer.weights)


def test_scores_are_independent_of_broadcast_table_size(spark):
    train_df = documents(spark, list(enumerate(TRAINING_TEXTS)))
    docs_df = documents(
        spark,
        list(
            enumerate([generate_text(999, 200), TRAINING_TEXTS[0], "never seen", None])
        ),
    )

    def compute_scores(table_slots):
        scored_df = score_texts(docs_df, train_language_model(train_df, table_slots))
        return {row.doc_id: row.score for row in scored_df.collect()}

    assert compute_scores(2**10) == pytest.approx(compute_scores(2**22))


def test_rare_words_are_shuffled_once(spark):
    words = [[f"x{100 * doc_id + i}" for i in range(100)] for doc_id in range(200)]
    docs_df = documents(spark, list(enumerate(map(" ".join, words))))
    model = train_language_model(docs_df)
    with settings_of(spark, {"spark.findling.broadcastBytes": "0"}), stages_of(
        spark
    ) as stages:
        scored_rows = score_texts(docs_df, model, common_tokens=1).collect()
    assert {row.n_known for row in scored_rows} == {101}
    # The join shuffles two rows per word: one for its occurrence and one for its count.
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2.5 * 200 * 100


def test_rare_word_shuffle_projects_token_column_first(spark, model):
    with settings_of(spark, {"spark.findling.broadcastBytes": "0"}):
        plan = get_query_plan(
            score_texts(documents(spark, {1: "a"}), model, common_tokens=1)
        )
    assert re.search(r"Project \[token#\d+L, row#\d+L, .* AS salt#", plan)


def test_handles_empty_input(spark):
    empty_model = train_language_model(documents(spark, []), table_slots=16)
    assert score_texts(documents(spark, []), empty_model).count() == 0
    [row] = score_texts(documents(spark, {1: "a"}), empty_model).collect()
    assert (row.n_known, row.base_score, row.bits_per_byte) == (0, 0, pytest.approx(8))
