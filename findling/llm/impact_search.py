"""Exact score-at-a-time top-k inner product search on an impact-ordered index (Anh and Moffat)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling.llm import arrays
from findling.llm.frames import deduplicate_by_id
from findling.llm.scratch import stored
from findling.operators.blocks import score_blocks
from findling.operators.shaping import top_n_per_group
from findling.operators.sizing import measure

# Number of quantised impact levels per sign.
_IMPACT_LEVELS = 32
_POSTINGS_PER_SHARD = 1_000_000

# Fractions of a query's segments after which to attempt early termination, and the number of
# candidates per requested hit at which to stop pruning and rescore.
_EARLY_STOP_CHECKPOINTS = (0.8, 0.88, 0.92, 0.96, 1.0)
_RESCORED_PER_HIT = 16

_MIN_SCORE = np.iinfo(np.int64).min


def quantise_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantising ``embedding`` values to ``floor(scale * x)``.

    A row is dropped if its id or vector is null, a component is null or not finite, or its norm is
    so large that an inner product could overflow 64 bits. The remaining rows are deduplicated by
    id, keeping the greatest vector.
    """
    scaled_expr = f"transform(embedding, x -> {scale} * double(x))"
    # This also rejects null and NaN: nulls propagate, and Spark orders NaN above every number.
    is_valid = f"aggregate({scaled_expr}, 0d, (total, x) -> total + x * x) < {2.0**61}"
    return deduplicate_by_id(
        embeddings.filter(f"vec_id IS NOT NULL AND {is_valid}").selectExpr(
            "bigint(vec_id) AS vec_id",
            f"transform({scaled_expr}, x -> floor(x)) AS vector",
        )
    )


def top_k_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Find the ``k`` vectors with the highest inner product for each query.

    Both inputs must come from ``quantise_embeddings``. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``. Ties go to the smaller id, and a query never matches its own id. If
    there are fewer than ``k`` candidates, all are returned. Shorter vectors are zero-padded. The
    result is empty if either input is empty.

    Each task indexes its vectors one shard at a time and emits only its top hits. Queries are
    broadcast if their measured size is small enough, and otherwise joined to the vectors in tiles.
    """

    def search_block(
        query_table: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        query_ids = query_table["vec_id"].to_numpy()
        query_vectors = _to_matrix(query_table["vector"].combine_chunks())
        top_hits = [np.zeros((2, 0), np.int64)] * len(query_ids)
        for shard in _iter_shards(batches):
            index = ImpactIndex(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]))
            top_hits = [
                index.improve(*args, k)
                for args in zip(top_hits, query_ids, query_vectors, strict=True)
            ]
        if hit_counts := [hits.shape[1] for hits in top_hits]:
            ids, scores = np.concatenate(top_hits, axis=1)
            yield pa.record_batch(
                {
                    "query_id": np.repeat(query_ids, hit_counts),
                    "vec_id": ids,
                    "score": scores,
                }
            )

    measured_queries = measure(queries.select("vec_id", "vector"), stored)
    hits = score_blocks(
        vectors.select("vec_id", "vector"),
        measured_queries,
        search_block,
        "query_id long, vec_id long, score long",
    )
    ranked = top_n_per_group(
        hits, "query_id", [F.desc("score"), "vec_id"], k, rank="rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class ImpactIndex:
    """An inverted index of one shard, with postings segmented by dimension and quantised impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.postings_read = 0
        self._error = int(np.abs(vectors).max(initial=0)) // (2 * _IMPACT_LEVELS - 1)
        step = 2 * self._error + 1
        levels = (vectors.T + self._error) // step
        dimensions, rows = np.nonzero(levels)
        levels = levels[dimensions, rows]
        order = np.lexsort((levels.astype(np.int16), dimensions))
        self._starts, self._lengths = arrays.find_runs(
            dimensions[order] * 8 * _IMPACT_LEVELS + levels[order]
        )
        self._rows = rows[order]
        self._dimensions = dimensions[order[self._starts]]
        self._impacts = step * levels[order[self._starts]]

    def improve(
        self, top_hits: np.ndarray, query_id: int, query: np.ndarray, k: int
    ) -> np.ndarray:
        """Merge this shard into the running top ``k``, returning an id row and a score row."""
        num_dims = self.vectors.shape[1]
        query = np.pad(query[:num_dims], (0, max(0, num_dims - len(query))))
        threshold = top_hits[1, -1] if top_hits.shape[1] == k else _MIN_SCORE
        candidates = self._possible_members(
            query, np.flatnonzero(self.ids != query_id), threshold, k
        )
        hits = np.concatenate(
            [top_hits, [self.ids[candidates], self.vectors[candidates] @ query]], axis=1
        )
        return hits[:, np.lexsort((hits[0], -hits[1]))[:k]]

    def _possible_members(
        self, query: np.ndarray, candidates: np.ndarray, threshold: int, k: int
    ) -> np.ndarray:
        """Accumulate segment scores in descending impact order until few candidates remain.

        Per dimension, a partial score is off by at most the rounding error plus the highest unread
        impact. A row is pruned only if its resulting upper bound is below ``k`` exact scores.
        """
        contributions = (query[self._dimensions] * self._impacts).astype(np.float64)
        order = np.argsort(-np.abs(contributions))[: np.count_nonzero(contributions)]
        rounding_error = (
            np.abs(query).sum() * float(self._error)
            + np.abs(contributions).sum() * 2.0**-40
        )
        partial_scores = np.zeros(len(self.ids))
        num_read = 0
        for fraction in _EARLY_STOP_CHECKPOINTS:
            if len(candidates) <= (_RESCORED_PER_HIT * k if num_read else k):
                break
            segments = order[num_read : int(fraction * len(order))]
            rows = self._rows[
                arrays.concat_ranges(self._starts[segments], self._lengths[segments])
            ]
            partial_scores += np.bincount(
                rows,
                np.repeat(contributions[segments], self._lengths[segments]),
                len(partial_scores),
            )
            num_read += len(segments)
            self.postings_read += len(rows)

            max_unread = np.zeros(len(query))
            np.maximum.at(
                max_unread,
                self._dimensions[order[num_read:]],
                contributions[order[num_read:]],
            )
            top_candidates = candidates[
                np.argpartition(partial_scores[candidates], -k)[-k:]
            ]
            threshold = max(threshold, (self.vectors[top_candidates] @ query).min())
            candidates = candidates[
                partial_scores[candidates] + max_unread.sum() + rounding_error
                >= threshold
            ]
        return candidates


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        num_dims = max(1, batch["vector"].value_lengths().to_numpy().max(initial=0))
        rows_per_shard = max(1, _POSTINGS_PER_SHARD // num_dims)
        for start in range(0, len(batch), rows_per_shard):
            yield batch.slice(start, rows_per_shard)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[arrays.owners(lengths), arrays.concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix
