"""Defaults, validation and batching for search requests."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from findling import schemas, settings
from findling.functions.vectors import is_usable
from findling.operators.joins import lookup_join, push_down_key_filter
from findling.operators.shaping import (
    conform_to_schema,
    first_per_group,
    top_n_per_group,
)
from findling.operators.sizing import SizedFrame, materialize, measure

_log = logging.getLogger(__name__)

# Chunk columns that every search returns with each hit.
HIT_COLUMNS = ("content", "source_file", "source_type", "category", "tags")

_DEFAULTS = {
    "result_limit": settings.DEFAULT_RESULT_LIMIT,
    "min_similarity": settings.DEFAULT_MIN_SIMILARITY,
    "vector_weight": settings.DEFAULT_VECTOR_WEIGHT,
}

# Vector searches can also filter on tags, matching any or all of them. Point-in-time searches
# specify their timestamp in as_of.
_REQUEST_COLUMNS = f"{schemas.SEARCH_REQUESTS}, filter_tags array<string>, match_all boolean, as_of timestamp_ntz"
_PUSHDOWN_COLUMNS = ("category", "source_type")
_FILTERABLE_COLUMNS = (*_PUSHDOWN_COLUMNS, "tags")


@dataclass(frozen=True)
class SearchBatch(SizedFrame):
    """A batch of valid requests with defaults applied.

    ``max_limit`` is the largest result limit in the batch. ``filtered_columns`` lists the chunk
    columns that at least one request filters on; the others can be pruned. ``shared_filters`` maps
    each column that every request filters on to its common value, or None if the values differ.
    """

    max_limit: int
    filtered_columns: tuple[str, ...] = ()
    shared_filters: dict[str, str | None] = field(default_factory=dict)

    def within_reach(self, chunks: DataFrame) -> DataFrame:
        """Apply the shared filters, which Spark then pushes down to the scan."""
        for column, value in self.shared_filters.items():
            if value is None:
                filter_keys = self.select(f"filter_{column}")
                column_bytes = {column: filter_keys.column_bytes[f"filter_{column}"]}
                chunks = push_down_key_filter(
                    chunks,
                    filter_keys.derive(filter_keys.frame.toDF(column), **column_bytes),
                )
            else:
                chunks = chunks.filter(F.col(column) == value)
        return chunks

    def best(
        self, scored: DataFrame, score_column: str, tie_break: str = "id"
    ) -> DataFrame:
        """Return the top ``result_limit`` rows per request by score, with their ``hit_rank``."""
        order_by = [F.desc(score_column), tie_break]
        ranked = top_n_per_group(
            scored, "request_id", order_by, "result_limit", self.max_limit
        )
        return ranked.drop("result_limit")

    def for_candidates(self) -> Self:
        """Adapt the batch for candidate retrieval by either retriever of a hybrid search."""
        factor = settings.CANDIDATES_PER_HIT
        max_int = 2**31 - 1
        candidate_requests = self.frame.withColumns(
            {
                "result_limit": F.expr(
                    f"int(least(result_limit * {factor}L, {max_int}))"
                ),
                "min_similarity": F.lit(-1.0),
            }
        )
        return replace(
            self,
            frame=candidate_requests,
            max_limit=min(self.max_limit * factor, max_int),
            filtered_columns=tuple(
                name for name in self.filtered_columns if name == "category"
            ),
            shared_filters={
                k: v for k, v in self.shared_filters.items() if k == "category"
            },
        )

    def together_with(self, other: Self) -> Self:
        """Union two batches, preserving each request's filters. Request ids must not overlap."""
        return replace(
            self,
            frame=self._without_idle_filters().union(other._without_idle_filters()),
            rows=self.rows + other.rows,
            column_bytes={
                k: v + other.column_bytes[k] for k, v in self.column_bytes.items()
            },
            max_limit=max(self.max_limit, other.max_limit),
            filtered_columns=tuple(
                dict.fromkeys(self.filtered_columns + other.filtered_columns)
            ),
            shared_filters=dict(
                self.shared_filters.items() & other.shared_filters.items()
            ),
        )

    def _without_idle_filters(self) -> DataFrame:
        unused_filters = [
            f"filter_{name}"
            for name in _FILTERABLE_COLUMNS
            if name not in self.filtered_columns
        ]
        return conform_to_schema(self.frame.drop(*unused_filters), _REQUEST_COLUMNS)


def create_single_request(
    spark: SparkSession,
    search_text: str | None = None,
    query_embedding: Sequence[float] | None = None,
    result_limit: int | None = None,
    min_similarity: float | None = None,
    vector_weight: float | None = None,
    filter_category: str | None = None,
    filter_source_type: str | None = None,
) -> DataFrame:
    """Create a DataFrame containing a single search request."""
    request = {
        "request_id": 1,
        "search_text": search_text,
        "query_embedding": query_embedding,
        "result_limit": result_limit,
        "min_similarity": min_similarity,
        "vector_weight": vector_weight,
        "filter_category": filter_category,
        "filter_source_type": filter_source_type,
    }
    non_null_columns = {
        name: [value] for name, value in request.items() if value is not None
    }
    return conform_to_schema(
        spark.createDataFrame(pa.table(non_null_columns)), schemas.SEARCH_REQUESTS
    )


def prepare_requests(requests: DataFrame, needs_vector: bool = True) -> SearchBatch:
    """Apply defaults to null or missing options and drop invalid requests with a warning."""
    defaulted = with_defaults(requests)
    validated = defaulted.withColumn(
        "problem", _rejection_reason(requests.sparkSession, needs_vector)
    )
    sized = measure(
        validated if needs_vector else validated.drop("query_embedding"),
        max_limit="max(result_limit)",
        rejected="count(problem)",
        **{column: f"count(filter_{column})" for column in _FILTERABLE_COLUMNS},
        **{
            f"shared_{column}": _constant_value_sql(f"filter_{column}")
            for column in _PUSHDOWN_COLUMNS
        },
    )
    if sized.metrics["rejected"]:
        _log.warning(
            "%d of %d searches have an unusable vector or a negative limit and get no hits; "
            "rejected_requests() lists them.",
            sized.metrics["rejected"],
            sized.rows,
        )
    return SearchBatch(
        frame=sized.frame.filter("problem IS NULL AND result_limit > 0").drop(
            "problem"
        ),
        rows=sized.rows,
        column_bytes=sized.column_bytes,
        metrics=sized.metrics,
        max_limit=max(sized.metrics["max_limit"] or 1, 1),
        filtered_columns=tuple(
            column for column in _FILTERABLE_COLUMNS if sized.metrics[column]
        ),
        shared_filters={
            column: sized.metrics[f"shared_{column}"]
            for column in _PUSHDOWN_COLUMNS
            if sized.metrics[column] == sized.rows > 0
        },
    )


def rejected_requests(requests: DataFrame, needs_vector: bool = True) -> DataFrame:
    """Return the ``request_id`` and ``problem`` of each request that fails validation."""
    reason = _rejection_reason(requests.sparkSession, needs_vector).alias("problem")
    return (
        with_defaults(requests)
        .select("request_id", reason)
        .filter("problem IS NOT NULL")
    )


def answer_distinct_requests(
    requests: DataFrame, search_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate requests by their arguments, run ``search_fn`` and join the hits back to each.

    Popular searches recur in logs, so this avoids most of the work. Duplicate rows count once.
    """
    argument_columns = [name for name in requests.columns if name != "request_id"]
    hashed_requests = materialize(
        requests.withColumn(
            "signature", F.sha2(F.to_json(F.struct(*argument_columns)), 256)
        )
    )
    deduplicated = measure(
        first_per_group(hashed_requests, ["signature"], ["request_id"])
    )
    hits = search_fn(deduplicated.frame.drop("signature"))
    hits_by_signature = hits.join(
        deduplicated.select("request_id", "signature").for_join(), "request_id"
    )
    return lookup_join(
        hashed_requests.select("request_id", "signature").distinct(),
        hits_by_signature.drop("request_id"),
        "signature",
        salt_by="request_id",
    ).drop("signature")


def with_chunk_columns(hits: DataFrame, chunks: DataFrame, *columns: str) -> DataFrame:
    """Join chunk columns to the final hits on ``id``, so ranking shuffles only ids and scores."""
    sized_hits = measure(hits)
    filtered_chunks = push_down_key_filter(
        chunks.select("id", *columns), sized_hits.select("id")
    )
    return filtered_chunks.join(sized_hits.for_join(), "id")


def with_defaults(requests: DataFrame) -> DataFrame:
    """Conform requests to the full schema and apply defaults to null or missing options."""
    return conform_to_schema(requests, _REQUEST_COLUMNS).withColumns(
        {
            name: F.expr(f"coalesce({name}, {value})")
            for name, value in _DEFAULTS.items()
        }
    )


def _constant_value_sql(column: str) -> str:
    return f"if(min({column}) = max({column}), min({column}), NULL)"


def _rejection_reason(spark: SparkSession, needs_vector: bool) -> Column:
    reason = F.when(F.expr("result_limit < 0"), "negative limit")
    if not needs_vector:
        return reason
    return reason.when(
        ~is_usable("query_embedding", settings.dimension(spark)), "unusable vector"
    )
