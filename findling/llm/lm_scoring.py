"""Score texts with a context-mixing model and a unigram model, both trained on a corpus."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling.llm import arrays, context_mixing
from findling.llm.context_counts import ContextCounts, count_contexts
from findling.llm.context_mixing import (
    ContextMixer,
    TrainingStats,
    extract_byte_windows,
)
from findling.llm.frames import (
    select_id_and_text,
    most_frequent_filter,
    sum_across_partitions,
)
from findling.llm.scratch import stored
from findling.llm.words import WordSpans, split_on_whitespace
from findling.operators.joins import lookup_join
from findling.operators.sizing import SizedFrame, measure

# Maximum number of predictor counts to broadcast. The rest are looked up with a join.
TABLE_SLOTS = 2**22

# Maximum number of token counts to broadcast. The rest are looked up with a join.
COMMON_TOKENS = 2**19

_END_TOKEN = 0
_KEYS_IN_MEMORY = 2_000_000
_SLICE_BYTES = 2 * 1024 * 1024
_TEXT_BITS = 64 - context_mixing.WINDOW_BITS


@dataclass(frozen=True)
class LanguageModel:
    """A context mixer, and the ``count`` of every training ``token`` (a 64-bit hash of a word).

    The mixer's table holds only the common contexts; ``contexts`` holds all of them.
    """

    mixer: ContextMixer
    contexts: ContextCounts
    token_counts: DataFrame
    tokens: int
    distinct_tokens: int


def train_language_model(
    documents: DataFrame, table_slots: int = TABLE_SLOTS
) -> LanguageModel:
    """Train on every byte of ``text``. Nulls are treated as empty, and duplicate rows all count.

    A single pass counts the corpus's tokens and byte windows. Per-context counts are derived from
    the distinct windows, weighted by frequency, and at most ``table_slots`` of them are broadcast.
    The windows are then hash-partitioned into shards that each train the mixer and the correction
    map online. Their statistics are merged, so the model is independent of both input partitioning
    and ``table_slots``. With empty input, every bit has a probability of 0.5.
    """
    counts = measure(
        _count_tokens_and_windows(select_id_and_text(documents)),
        stored,
        tokens="sum(if(is_token, count, 0))",
        distinct_tokens="count_if(is_token)",
    )
    windows = counts.frame.where("NOT is_token").select("key", "count")
    distinct_tokens = counts.metrics["distinct_tokens"]
    distinct_windows = counts.rows - distinct_tokens
    contexts = count_contexts(windows, distinct_windows, table_slots)
    return LanguageModel(
        _train_mixer(windows, distinct_windows, contexts),
        contexts,
        counts.frame.where("is_token").selectExpr("key AS token", "count"),
        counts.metrics["tokens"] or 0,
        distinct_tokens,
    )


def score_texts(
    documents: DataFrame, model: LanguageModel, common_tokens: int = COMMON_TOKENS
) -> DataFrame:
    """Score each full text, tokenized as its words (A-Z lowercased) followed by one end token.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (unigram
    log10 probability with add-one smoothing), ``score`` (context-mixing log10 probability) and the
    latter as ``bits_per_byte``. Scoring does not update the model, so texts are scored independently.

    A null or empty text is scored as just the end token. Each input row produces one output row,
    even with a null or duplicate id. Other columns are ignored.
    """
    is_common = most_frequent_filter(model.token_counts, common_tokens)
    common_counts = model.token_counts.where(is_common).toArrow()
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.mixer, common_counts)
    )
    has_all_contexts = model.contexts.rare is None

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, common_counts = broadcast_model.value
        vocab = pd.Index(common_counts["token"].to_numpy())
        log_counts = np.append(np.log10(common_counts["count"].to_numpy() + 1), 0)
        for batch in arrays.split_text_batches(batches, _SLICE_BYTES):
            words = split_on_whitespace(batch["text"])
            tokens = _hash_tokens(words).view(np.int64)
            counts = words.counts + 1
            vocab_indices = vocab.get_indexer(tokens)
            known_counts = arrays.sum_runs(
                (vocab_indices >= 0).astype(np.int64), counts
            )
            bits, sizes, rare_windows = _compute_text_bits(
                mixer, words, has_all_contexts
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": counts,
                    "known": known_counts,
                    "log_counts": arrays.sum_runs(log_counts[vocab_indices], counts),
                    "others": arrays.to_list_array(
                        tokens[vocab_indices < 0], counts - known_counts
                    ),
                    "bits": bits,
                    "bytes": sizes,
                    "rare_windows": rare_windows,
                }
            )

    schema = (
        "doc_id long, n_tokens long, known long, log_counts double, others array<long>,"
        " bits double, bytes long, rare_windows array<long>"
    )
    scored = select_id_and_text(documents).mapInArrow(score_batches, schema)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()))
    rare_token_stats = _aggregate_rare_tokens(
        scored, measure(model.token_counts.where(~is_common), stored)
    )
    if not has_all_contexts:
        scored = scored.join(
            _sum_rare_window_bits(scored, model).hint("merge"), "row", "left"
        )
        scored = scored.withColumn("bits", F.expr("bits + coalesce(rare_bits, 0)"))
    log_total = math.log10(model.tokens + model.distinct_tokens + 1)
    return scored.join(rare_token_stats.hint("merge"), "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "known + coalesce(rare_known, 0) AS n_known",
        f"log_counts + coalesce(rare_log_counts, 0) - n_tokens * {log_total!r}d AS base_score",
        "-bits * log10(2d) AS score",
        "bits / bytes AS bits_per_byte",
    )


def _hash_tokens(words: WordSpans) -> np.ndarray:
    return np.insert(
        words.hashes(), arrays.lengths_to_offsets(words.counts)[1:], _END_TOKEN
    )


def _count_tokens_and_windows(texts: DataFrame) -> DataFrame:
    """Count each token and byte window, with map-side aggregation before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = {True: [], False: []}
        for batch in arrays.split_text_batches(batches, _SLICE_BYTES):
            words = split_on_whitespace(batch["text"])
            for is_token, keys in (
                (True, _hash_tokens(words)),
                (False, extract_byte_windows(words)[0]),
            ):
                keys.sort()
                starts, counts = arrays.find_runs(keys)
                buffers[is_token].append((keys[starts], counts))
                if sum(len(keys) for keys, _ in buffers[is_token]) > _KEYS_IN_MEMORY:
                    yield _merge_counts(is_token, buffers[is_token])
                    buffers[is_token] = []
        yield from (
            _merge_counts(is_token, parts)
            for is_token, parts in buffers.items()
            if parts
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "is_token boolean, key long, count long"
    )
    return (
        partial_counts.repartition("key")
        .groupBy("is_token", "key")
        .agg(F.sum("count").alias("count"))
    )


def _merge_counts(
    is_token: bool, partial_counts: list[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    order = np.argsort(keys, kind="stable")
    starts, lengths = arrays.find_runs(keys[order])
    return pa.record_batch(
        {
            "is_token": np.full(len(starts), is_token),
            "key": keys[order[starts]].view(np.int64),
            "count": arrays.sum_runs(counts[order], lengths),
        }
    )


def _train_mixer(
    windows: DataFrame, distinct_windows: int, contexts: ContextCounts
) -> ContextMixer:
    def train_shard(table: np.ndarray, shard: pa.Table) -> pa.Table:
        keys = shard["key"].to_numpy().view(np.uint64)
        order = np.argsort(arrays.mix64(keys))
        counts = shard["count"].to_numpy()
        stats = context_mixing.train_online(table, keys[order], counts[order])
        return pa.table({"numbers": [stats.numbers.tobytes()]})

    def merge_stats(total: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for batch in batches:
            total += sum(
                np.frombuffer(serialized.as_buffer()) for serialized in batch["numbers"]
            )

    shard_stats = contexts.by_share(
        windows, distinct_windows, train_shard, "numbers binary"
    )
    stats = TrainingStats(
        sum_across_partitions(shard_stats, (TrainingStats.SIZE,), merge_stats)
    )
    return ContextMixer(contexts.common, stats.weights(), stats.corrections())


def _compute_text_bits(
    mixer: ContextMixer, words: WordSpans, has_all_contexts: bool
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's cost in bits, size in bytes, and windows not covered by the mixer's table.

    Uncovered windows are excluded from the cost. Windows are deduplicated by sorting, so each is
    evaluated at most once.
    """
    windows, sizes = extract_byte_windows(words)
    windows <<= _TEXT_BITS
    windows |= np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    windows.sort()
    text_ids = (windows & np.uint64((1 << _TEXT_BITS) - 1)).view(np.int64)
    windows >>= _TEXT_BITS
    starts, counts = arrays.find_runs(windows)
    is_covered = (
        np.ones(len(starts), bool)
        if has_all_contexts
        else mixer.predictors.cover(windows[starts])
    )
    costs = np.zeros(len(starts))
    costs[is_covered] = mixer.costs(windows[starts[is_covered]])
    rare_indices = arrays.concat_ranges(starts[~is_covered], counts[~is_covered])
    rare_indices = rare_indices[np.argsort(text_ids[rare_indices], kind="stable")]
    rare_per_text = np.bincount(text_ids[rare_indices], minlength=len(sizes))
    rare_windows = arrays.to_list_array(
        windows[rare_indices].view(np.int64), rare_per_text
    )
    return (
        np.bincount(text_ids, np.repeat(costs, counts), len(sizes)),
        sizes,
        rare_windows,
    )


def _sum_rare_window_bits(scored: DataFrame, model: LanguageModel) -> DataFrame:
    weights = model.mixer.weights
    corrections = model.mixer.corrections

    def score_shard(table: np.ndarray, shard: pa.Table) -> pa.Table:
        mixer = ContextMixer(table, weights, corrections)
        keys = shard["key"].to_numpy()
        return pa.table({"key": keys, "cost": mixer.costs(keys.view(np.uint64))})

    occurrences = scored.selectExpr("explode(rare_windows) AS key", "row")
    windows = measure(occurrences.select("key").distinct(), stored)
    costs = model.contexts.by_share(
        windows.frame, windows.rows, score_shard, "key long, cost double"
    )
    return (
        lookup_join(
            occurrences, measure(costs, stored), "key", salt_by="row", in_buckets=True
        )
        .groupBy("row")
        .agg(F.sum("cost").alias("rare_bits"))
    )


def _aggregate_rare_tokens(scored: DataFrame, rare_counts: SizedFrame) -> DataFrame:
    # Putting the token column first improves shuffle compression.
    occurrences = scored.selectExpr("explode(others) AS token", "row")
    return (
        lookup_join(occurrences, rare_counts, "token", salt_by="row", in_buckets=True)
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
        )
    )
