"""Toxic passage detection using maximal-scoring segments of word log-odds."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling.llm import arrays
from findling.llm.frames import (
    most_frequent_filter,
    sanitize_text,
    with_derived_columns,
)
from findling.llm.scratch import ScratchTables
from findling.llm.segments import ExtremeValueDistribution, Segments, maximal_segments
from findling.llm.words import WordSpans, split_normalized_words
from findling.operators.joins import lookup_join

# Limits on the number of labelled training documents and of words in the broadcast lexicon.
MAX_EXAMPLES = 200_000
MAX_WORDS = 2**20

# E-value threshold for a passage: the expected number of chance hits in clean text of equal length.
SIGNIFICANCE = 0.05

# Dirichlet prior pseudocount per word, split between the classes in proportion to their totals.
_PRIOR_COUNT = 2.0

# A word's log-odds are reduced by this many standard errors to down-weight rare words, and then
# by the drift so that the cumulative score of clean text decreases.
_UNCERTAINTY_PENALTY = 2.0
_DRIFT = 1.5
_SCORE_SCALE = 1024


@dataclass(frozen=True)
class Lexicon:
    """Per-word document frequencies in clean and toxic examples, with totals for each class."""

    hashes: np.ndarray
    uses: np.ndarray
    totals: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    @cached_property
    def _scores(self) -> np.ndarray:
        """Word scores with one clean count held out, one toxic count held out, and full counts."""
        counts = (
            np.vstack([self.uses, [0, 0]]) - np.array([[1, 0], [0, 1], [0, 0]])[:, None]
        )
        class_priors = (self.totals + 1) / (self.totals + 1).sum()
        posterior = np.maximum(counts, 0) + _PRIOR_COUNT * class_priors
        log_clean, log_toxic = np.moveaxis(np.log(posterior / class_priors), -1, 0)
        lower_bound = (
            log_toxic
            - log_clean
            - _UNCERTAINTY_PENALTY / np.sqrt(posterior[..., 1] + 1)
        )
        return np.rint(_SCORE_SCALE * (np.maximum(lower_bound, 0) - _DRIFT)).astype(
            np.int64
        )

    def segments(self, words: WordSpans, labels: np.ndarray | None = None) -> Segments:
        """Return each text's maximal segments, with leave-one-out scores if ``labels`` is given."""
        held_out_class = -1 if labels is None else np.repeat(labels, words.counts)
        scores = self._scores[
            held_out_class, self._index.get_indexer(words.hashes().view(np.int64))
        ]
        segments = maximal_segments(scores, words.counts)
        return Segments(
            segments.owners,
            segments.firsts,
            segments.lasts,
            segments.scores / _SCORE_SCALE,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of segment scores, and a probability calibration curve."""

    lexicon: Lexicon
    by_chance: ExtremeValueDistribution
    curve: tuple[np.ndarray, np.ndarray]

    def examine(self, texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        segments = self.lexicon.segments(words)
        e_values = np.exp(
            -self.by_chance.surprise(segments.scores, words.counts[segments.owners])
        )
        significant = e_values <= SIGNIFICANCE
        text_starts = words.text_offsets[segments.owners[significant]]
        last_words = segments.lasts[significant]
        passages = arrays.to_struct_array(
            start=words.starts[segments.firsts[significant]] - text_starts,
            end=words.starts[last_words] + words.lengths[last_words] - text_starts,
            log_odds=segments.scores[significant],
            expected=e_values[significant],
        )
        counts = np.bincount(segments.owners[significant], minlength=len(texts))
        return arrays.to_struct_array(
            toxicity=np.interp(
                _compute_evidence(segments, words.counts, self.by_chance), *self.curve
            ),
            toxic_passages=arrays.to_list_array(passages, counts),
        )


def train_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on the ``documents`` whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Samples at most ``max_examples`` labelled ids, taking those with the lowest hashes. Identical
    texts are deduplicated into one example, which is toxic if any of its labels is. Null ids and
    labels are ignored. Calibration uses leave-one-out scores. Without toxic examples, every text
    scores near zero.
    """
    with ScratchTables() as scratch:
        examples = scratch.keep(
            _sample_training_examples(documents, labels, max_examples, scratch)
        )
        lexicon = _build_lexicon(examples, scratch)
        broadcast_lexicon = documents.sparkSession.sparkContext.broadcast(lexicon)

        def score_leave_one_out(
            null_dist: ExtremeValueDistribution,
        ) -> list[np.ndarray]:
            def score_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in arrays.split_text_batches(batches):
                    words = split_normalized_words(batch["text"])
                    segments = broadcast_lexicon.value.segments(
                        words, batch["toxic"].to_numpy()
                    )
                    max_scores = _max_segment_scores(segments, len(batch))
                    evidence = _compute_evidence(segments, words.counts, null_dist)
                    yield pa.record_batch(
                        [evidence, max_scores, words.counts, batch["toxic"]], names
                    )

            names = ["evidence", "best", "words", "toxic"]
            schema = "evidence double, best double, words long, toxic int"
            scored = examples.mapInArrow(score_batches, schema)
            sorted_table = scored.toArrow().sort_by(
                [(name, "ascending") for name in names]
            )
            return [column.to_numpy() for column in sorted_table.columns]

        _, max_scores, word_counts, toxic = score_leave_one_out(
            ExtremeValueDistribution()
        )
        null_dist = ExtremeValueDistribution.fit(
            max_scores[toxic == 0], word_counts[toxic == 0]
        )
        evidence, _, _, toxic = score_leave_one_out(null_dist)
    return ToxicityModel(lexicon, null_dist, _fit_isotonic_regression(evidence, toxic))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that ``text`` is toxic, and ``toxic_passages``.

    Each word is scored by its toxic-versus-clean log-odds. A linear scan finds every
    maximal-scoring segment of the full text, and extreme-value statistics give its E-value
    (``expected``): the number of such segments expected in clean text of the same length.
    Significant segments become passages, with ``start`` and ``end`` as byte offsets into the
    lowercased text. The probability is calibrated from the segments' summed surprisal.

    Null or empty text gets no passages and the minimum probability. Scores depend only on the
    text, so duplicate rows score the same. Existing columns with either name are overwritten and
    all others are preserved. No shuffle is required.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    passage_schema = "start long, end long, log_odds double, expected double"
    return with_derived_columns(
        documents,
        sanitize_text(),
        lambda texts: broadcast_model.value.examine(texts),
        f"toxicity double, toxic_passages array<struct<{passage_schema}>>",
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, limit: int, scratch: ScratchTables
) -> DataFrame:
    doc_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
        .where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = scratch.measure(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    labelled = lookup_join(texts, sampled_labels, "doc_id", salt_by="text")
    return labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _build_lexicon(examples: DataFrame, scratch: ScratchTables) -> Lexicon:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches, 4 * arrays.SLICE_BYTES):
            words = split_normalized_words(batch["text"])
            hashes = words.hashes()
            order = arrays.stable_argsort(hashes)
            hashes = hashes[order]
            doc_indices = arrays.owners(words.counts)[order]
            first_in_doc = arrays.run_start_mask(hashes) | arrays.run_start_mask(
                doc_indices
            )
            starts, doc_freqs = arrays.find_runs(hashes[first_in_doc])
            labels = (
                batch["toxic"].to_numpy().astype(np.int64)[doc_indices[first_in_doc]]
            )
            yield pa.record_batch(
                [
                    hashes[first_in_doc][starts].view(np.int64),
                    doc_freqs,
                    arrays.sum_runs(labels, doc_freqs),
                ],
                ["word", "count", "toxic"],
            )

    partial_counts = examples.mapInArrow(
        count_doc_freqs, "word long, count long, toxic long"
    )
    counts = scratch.measure(
        partial_counts.groupBy("word").agg(
            F.sum("count").alias("count"), F.sum("toxic").alias("toxic")
        ),
        clean="coalesce(sum(count - toxic), 0)",
        toxic="coalesce(sum(toxic), 0)",
    )
    candidates = counts.frame.where("toxic > 0")
    top_words = candidates.where(most_frequent_filter(candidates, MAX_WORDS)).toArrow()
    doc_freqs = top_words["count"].to_numpy()
    toxic_freqs = top_words["toxic"].to_numpy()
    totals = np.array([counts.metrics["clean"], counts.metrics["toxic"]])
    return Lexicon(
        top_words["word"].to_numpy(),
        np.column_stack([doc_freqs - toxic_freqs, toxic_freqs]),
        totals,
    )


def _max_segment_scores(segments: Segments, num_texts: int) -> np.ndarray:
    max_scores = np.zeros(num_texts)
    np.maximum.at(max_scores, segments.owners, segments.scores)
    return max_scores


def _compute_evidence(
    segments: Segments, lengths: np.ndarray, null_dist: ExtremeValueDistribution
) -> np.ndarray:
    """Sum the negative log p-values of each text's segments. Insignificant ones add very little."""
    neg_log_e_values = null_dist.surprise(segments.scores, lengths[segments.owners])
    neg_log_p_values = -np.log(-np.expm1(-np.exp(-np.minimum(neg_log_e_values, 500))))
    return np.bincount(segments.owners, neg_log_p_values, len(lengths)).astype(
        np.float64
    )


def _fit_isotonic_regression(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the toxic rate as an increasing function of evidence by pooling adjacent violators."""
    values, inverse = np.unique(np.append(0, evidence), return_inverse=True)
    positive_counts = np.bincount(inverse, np.append(0, labels))
    sizes = np.bincount(inverse)
    pools: list[list[float]] = []
    for value, positives, size in zip(
        values.tolist(), positive_counts.tolist(), sizes.tolist(), strict=True
    ):
        pool_min = value
        while pools and pools[-1][2] * size >= positives * pools[-1][3]:
            pool_min, _, prev_positives, prev_size = pools.pop()
            positives = positives + prev_positives
            size = size + prev_size
        pools.append([pool_min, value, positives, size])
    pool_stats = np.array(pools)
    knots, first_indices = np.unique(pool_stats[:, :2].ravel(), return_index=True)
    toxic_rates = np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)[first_indices]
    # A small slope preserves the ranking within a pool. Probabilities never reach exactly 0 or 1.
    return knots, 0.001 + 0.99 * toxic_rates + 0.008 * knots / (knots + 10)
