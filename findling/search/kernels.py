"""Per-task vector search kernels that score a block of requests against batches of chunks."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from findling.functions.vectors import (
    VECTORS_PER_BATCH,
    cosines,
    paired_cosines,
    squared_norms,
    extract_usable_vectors,
)
from findling.operators.blocks import slice_batches

# Matrix multiplication tile sizes, chosen so that the operands and result fit in the CPU cache.
_REQUESTS_PER_MATMUL = 512
_CHUNKS_PER_MATMUL = 1024

# Ties pass a request's score threshold, so duplicate vectors would accumulate without pruning.
_MAX_BUFFERED_HITS = 500_000

# Top scores tracked per request. Requests with a higher limit get their threshold from pruning.
_MAX_TRACKED_SCORES = 128

# Upper bound on the float32 rounding error of a cosine similarity, per dimension.
_ERROR_PER_DIMENSION = 2.0**-23

# Approximate cost of scoring a pair individually, relative to within a matrix multiplication.
_PAIRWISE_COST_FACTOR = 16

_EQUALITY_FILTERS = {"filter_category": "category", "filter_source_type": "source_type"}


class _ScoreMatrix(NamedTuple):
    """Cosine similarities between requests and chunks, with ``-inf`` for filtered-out pairs."""

    requests: np.ndarray
    chunks: np.ndarray
    values: np.ndarray


class _Vectors:
    """Original vectors with their squared norms and L2-normalised float32 copies."""

    def __init__(self, exact: np.ndarray):
        self.exact = exact
        self.squares = np.empty(len(exact))
        self.rough = np.empty(exact.shape, np.float32)
        for start in range(0, len(exact), VECTORS_PER_BATCH):
            batch_slice = slice(start, start + VECTORS_PER_BATCH)
            vectors_f64 = exact[batch_slice].astype(np.float64)
            self.squares[batch_slice] = squared_norms(vectors_f64)
            vectors_f64 *= 1 / np.sqrt(self.squares[batch_slice, None])
            self.rough[batch_slice] = vectors_f64


class RequestBlock:
    """Requests with usable vectors, prepared for scoring. Hits include the chunks' ``columns``."""

    def __init__(self, requests: pa.Table, dimension: int, columns: Sequence[str]):
        usable, self._vectors = extract_usable_vectors(
            requests["query_embedding"], dimension
        )
        self._requests = (
            requests.drop_columns("query_embedding").take(usable).combine_chunks()
        )
        self._lists = None
        if "lists" in requests.column_names:
            self._lists = _group_requests_by_list(self._requests["lists"])
            self._requests = self._requests.drop_columns("lists")
        self._dimension = dimension
        self._columns = list(columns)
        self._limits = self._requests["result_limit"].to_numpy()
        self._floors = self._requests["min_similarity"].to_numpy().copy()

    def best_per(
        self, group: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top hit per request and ``group`` column value for each slice of chunks.

        ``matching_chunks`` counts the matches for that request and group within the slice.
        """
        for batch in slice_batches(batches, _CHUNKS_PER_MATMUL):
            for scores in self._score(batch):
                keys = {"request": "ascending", group: "ascending"}
                order = keys | {
                    "similarity": "descending",
                    self._columns[0]: "ascending",
                }
                hits = self._hits(batch, scores).sort_by(list(order.items()))
                indexed = hits.select(list(keys)).append_column(
                    "place", [np.arange(len(hits))]
                )
                stats = indexed.group_by(list(keys)).aggregate(
                    [("place", "min"), ([], "count_all")]
                )
                top_hits = hits.take(stats["place_min"])
                yield from self._named(
                    top_hits.append_column("matching_chunks", stats["count_all"])
                )

    def nearest(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each request's top-k hits across all batches. The first of ``columns`` breaks ties.

        A float32 pass prunes pairs that miss the threshold by more than its error bound. The rest
        are rescored exactly, so the result is the same as scoring every pair in float64.
        """
        query_vectors = _Vectors(self._vectors)
        buffer = []
        num_unpruned = 0
        num_tracked = min(self._limits.max(initial=1), _MAX_TRACKED_SCORES)
        top_scores = np.full((len(self._limits), num_tracked), -np.inf, np.float32)
        for batch in slice_batches(batches, _CHUNKS_PER_MATMUL):
            for requests, chunks, vectors, metadata in self._meetings_in(batch):
                chunk_vectors = _Vectors(vectors)
                for request_batch in _iter_request_batches(requests):
                    approx_scores = (
                        query_vectors.rough[request_batch] @ chunk_vectors.rough.T
                    )
                    _apply_filters(
                        approx_scores, self._requests.take(request_batch), metadata
                    )
                    row, chunk = self._contenders(
                        request_batch, approx_scores, top_scores
                    )
                    request = request_batch[row]
                    scores = _compute_exact_cosines(
                        query_vectors, request, chunk_vectors, chunk
                    )
                    mask = scores >= self._floors[request]
                    hit_chunks = chunks[chunk[mask]]
                    buffer.append(
                        self._table(batch, request[mask], hit_chunks, scores[mask])
                    )
                    num_unpruned += len(buffer[-1])
                    if num_unpruned > _MAX_BUFFERED_HITS:
                        buffer, num_unpruned = [self._cut(buffer)], 0
        if buffer:
            yield from self._named(self._cut(buffer))

    def _score(self, batch: pa.RecordBatch) -> Iterator[_ScoreMatrix]:
        for requests, chunks, vectors, metadata in self._meetings_in(batch):
            chunk_vectors = vectors.astype(np.float64)
            for request_batch in _iter_request_batches(requests):
                scores = cosines(
                    self._vectors[request_batch].astype(np.float64), chunk_vectors
                )
                _apply_filters(scores, self._requests.take(request_batch), metadata)
                yield _ScoreMatrix(request_batch, chunks, scores)

    def _meetings_in(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.RecordBatch]]:
        """Yield request indices with the indices, vectors and metadata of the chunks to score."""
        usable, vectors = extract_usable_vectors(batch["embedding"], self._dimension)
        metadata = batch.drop_columns(["embedding"])
        for requests, chunks in self._meetings(metadata.take(usable)):
            yield requests, usable[chunks], vectors[chunks], metadata.take(
                usable[chunks]
            )

    def _meetings(
        self, chunks: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield request and chunk indices to score: per probed list if specified, otherwise all."""
        if self._lists is None:
            yield np.arange(len(self._requests)), np.arange(len(chunks))
            return
        chunk_list_ids = chunks["list_id"].to_numpy()
        for list_id in self._lists.keys() & set(chunk_list_ids):
            yield self._lists[list_id], np.flatnonzero(chunk_list_ids == list_id)

    def _contenders(
        self, requests: np.ndarray, scores: np.ndarray, top_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, column) indices of candidate hits in the approximate ``scores``.

        Updates ``top_scores`` and prunes scores below the running k-th best minus the error bound.
        """
        error = _ERROR_PER_DIMENSION * (self._dimension + 2)
        rows = np.flatnonzero(
            scores.max(axis=1, initial=-np.inf) >= self._floors[requests] - error
        )
        requests = requests[rows]
        scores = scores[rows]
        num_tracked = top_scores.shape[1]
        merged_scores = np.hstack([top_scores[requests], scores])
        merged_scores.partition(-num_tracked, axis=1)
        top_scores[requests] = np.sort(merged_scores[:, -num_tracked:], axis=1)
        tracked = requests[
            (self._limits[requests] > 0) & (self._limits[requests] <= num_tracked)
        ]
        kth_best = top_scores[tracked, -self._limits[tracked]].astype(np.float64)
        self._floors[tracked] = np.maximum(self._floors[tracked], kth_best - error)
        thresholds = (np.maximum(self._floors[requests], -1.0) - error).astype(
            np.float32
        )
        row, chunk = np.divmod(
            np.flatnonzero(scores >= thresholds[:, None]), max(scores.shape[1], 1)
        )
        return rows[row], chunk

    def _hits(self, batch: pa.RecordBatch, scores: _ScoreMatrix) -> pa.Table:
        thresholds = np.maximum(self._floors[scores.requests], -1.0)
        row, chunk = np.nonzero(scores.values >= thresholds[:, None])
        hit_scores = scores.values[row, chunk]
        return self._table(
            batch, scores.requests[row], scores.chunks[chunk], hit_scores
        )

    def _table(
        self,
        batch: pa.RecordBatch,
        requests: np.ndarray,
        chunks: np.ndarray,
        scores: np.ndarray,
    ) -> pa.Table:
        return (
            pa.Table.from_batches([batch.select(self._columns).take(chunks)])
            .append_column("similarity", pa.array(scores))
            .append_column("request", pa.array(requests))
        )

    def _cut(self, hits: list[pa.Table]) -> pa.Table:
        order = {
            "request": "ascending",
            "similarity": "descending",
            self._columns[0]: "ascending",
        }
        ranked = pa.concat_tables(hits).sort_by(list(order.items()))
        request = ranked["request"].to_numpy()
        rank = np.arange(len(request)) - np.searchsorted(request, request)
        is_kth = rank == self._limits[request] - 1
        self._floors[request[is_kth]] = ranked["similarity"].to_numpy()[is_kth]
        return ranked.filter(rank < self._limits[request])

    def _named(self, hits: pa.Table) -> list[pa.RecordBatch]:
        for name in ("request_id", "result_limit"):
            hits = hits.append_column(name, self._requests[name].take(hits["request"]))
        return hits.drop_columns("request").to_batches()


def _iter_request_batches(requests: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(requests), _REQUESTS_PER_MATMUL):
        yield requests[start : start + _REQUESTS_PER_MATMUL]


def _compute_exact_cosines(
    query_vectors: _Vectors,
    requests: np.ndarray,
    chunk_vectors: _Vectors,
    chunks: np.ndarray,
) -> np.ndarray:
    """Compute rounded cosine similarities pair by pair, or with a matmul for many pairs."""
    distinct, row = np.unique(requests, return_inverse=True)
    if len(requests) * _PAIRWISE_COST_FACTOR > len(distinct) * len(chunk_vectors.exact):
        left = query_vectors.exact[distinct].astype(np.float64)
        right = chunk_vectors.exact.astype(np.float64)
        return cosines(left, right)[row, chunks]
    scores = np.empty(len(requests))
    sq_norms = query_vectors.squares[requests] * chunk_vectors.squares[chunks]
    for start in range(0, len(scores), VECTORS_PER_BATCH):
        batch_slice = slice(start, start + VECTORS_PER_BATCH)
        left = query_vectors.exact[requests[batch_slice]]
        right = chunk_vectors.exact[chunks[batch_slice]]
        scores[batch_slice] = paired_cosines(left, right, sq_norms[batch_slice])
    return scores


def _group_requests_by_list(lists: pa.ChunkedArray) -> dict[int, np.ndarray]:
    probed_lists = pc.list_flatten(lists).to_numpy()
    order = np.argsort(probed_lists, kind="stable")
    list_ids, starts = np.unique(probed_lists[order], return_index=True)
    request_groups = np.split(pc.list_parent_indices(lists).to_numpy()[order], starts)[
        1:
    ]
    return dict(zip(list_ids, request_groups, strict=True))


def _apply_filters(
    scores: np.ndarray, requests: pa.Table, chunks: pa.RecordBatch
) -> None:
    for option, column in _EQUALITY_FILTERS.items():
        if column in chunks.column_names and requests[option].null_count < len(
            requests
        ):
            values = pc.unique(requests[option]).drop_null()
            filter_codes = (
                pc.index_in(requests[option], values).fill_null(-1).to_numpy()[:, None]
            )
            chunk_codes = pc.index_in(chunks[column], values).fill_null(-1).to_numpy()
            scores[(filter_codes >= 0) & (filter_codes != chunk_codes)] = -np.inf
    if "gone_at" in chunks.column_names:
        as_of = requests["as_of"].to_numpy()[:, None]
        # A null (unbounded) endpoint becomes NaT, for which both comparisons below are false.
        stored_at, gone_at = (
            np.asarray(chunks[bound]) for bound in ("stored_at", "gone_at")
        )
        scores[(as_of < stored_at) | (as_of >= gone_at)] = -np.inf
    if "tags" in chunks.column_names and requests["filter_tags"].null_count < len(
        requests
    ):
        for row, request in enumerate(
            requests.select(["filter_tags", "match_all"]).to_pylist()
        ):
            if request["filter_tags"] is not None:
                filter_tags = set(request["filter_tags"]) - {None}
                min_count = max(len(filter_tags), 1) if request["match_all"] else 1
                scores[
                    row, _count_matching_tags(chunks["tags"], filter_tags) < min_count
                ] = -np.inf


def _count_matching_tags(tags: pa.ListArray, filter_tags: set[str]) -> np.ndarray:
    """Count how many of ``filter_tags`` each chunk has."""
    counts = np.zeros(len(tags), int)
    for tag in filter_tags:
        tagged_chunks = pc.list_parent_indices(tags).filter(
            pc.equal(tags.flatten(), tag)
        )
        counts[np.unique(tagged_chunks)] += 1
    return counts
