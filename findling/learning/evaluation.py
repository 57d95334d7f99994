"""Search evaluation against human relevance judgments, and hybrid search weight tuning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from findling import settings
from findling.operators.joins import filter_existing_rows, lookup_join
from findling.operators.sizing import SizedFrame, materialize, measure
from findling.search.fulltext import fulltext_hits
from findling.search.hybrid import fuse, hybrid_candidates, merge_candidates
from findling.search.requests import prepare_requests, with_defaults
from findling.search.semantic import semantic_hits

_WEIGHT_GRID_SQL = "explode(sequence(0, 100, 10)) AS weight_percent"
_DEFAULT_WEIGHT_PERCENT = round(100 * settings.DEFAULT_VECTOR_WEIGHT)
_NDCG_SQL = "sum(grade / log2(hit_rank + 1) / ideal_gain)"


def get_latest_grades(labels: DataFrame) -> DataFrame:
    """Return the latest valid ``grade`` (0, 1 or 2) for each ``request_id`` and chunk ``id``."""
    return (
        labels.filter("grade IN (0, 1, 2)")
        .groupBy("request_id", F.col("chunk_id").alias("id"))
        .agg(F.expr("max_by(grade, struct(judged_at, label_id)) AS grade"))
    )


def build_quality_report(
    chunks: DataFrame, requests: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute hits, relevant hits, NDCG and reciprocal rank per judged request and search kind."""
    relevant_grades = _get_relevant_grades(chunks, labels)
    judged = _get_judged_requests(requests, relevant_grades)
    vector_batch = prepare_requests(judged.frame)
    text_batch = prepare_requests(judged.frame, needs_vector=False)

    # The full-text hits are the top third of the text candidates, so one search covers both.
    text_candidates = materialize(fulltext_hits(chunks, text_batch.for_candidates()))
    vector_candidates = semantic_hits(chunks, vector_batch.for_candidates())
    hits_by_kind = {
        "semantic": semantic_hits(chunks, vector_batch),
        "fulltext": text_candidates,
        "hybrid": fuse(
            merge_candidates(vector_candidates, text_candidates, vector_batch)
        ),
    }
    semantic, fulltext, hybrid = (
        hits.selectExpr("request_id", f"'{kind}' AS search_kind", "id", "hit_rank")
        for kind, hits in hits_by_kind.items()
    )
    metrics = (
        semantic.union(fulltext)
        .union(hybrid)
        .join(
            judged.select("request_id", "result_limit", "ideal_gain").for_join(),
            "request_id",
        )
        .filter("hit_rank <= result_limit")
        .join(relevant_grades.for_join(), ["request_id", "id"], "left")
        .groupBy("request_id", "search_kind")
        .agg(
            F.expr("count(*) AS hit_count"),
            F.expr("count(grade) AS relevant_hits"),
            F.expr(f"{_NDCG_SQL} AS ndcg"),
            F.expr("1 / min(hit_rank) FILTER (WHERE grade > 0) AS reciprocal_rank"),
        )
    )
    search_kinds = F.explode(F.lit(list(hits_by_kind))).alias("search_kind")
    request_kind_pairs = judged.frame.select("request_id", search_kinds)
    return request_kind_pairs.join(
        metrics, ["request_id", "search_kind"], "left"
    ).fillna(0)


def sweep_weights(chunks: DataFrame, requests: DataFrame) -> DataFrame:
    """For each vector weight, count hits by retriever and hits shared with the default weight."""
    candidates = hybrid_candidates(chunks, prepare_requests(requests))
    hit_window = Window.partitionBy("request_id", "id")
    counts = (
        _rank_hits_per_weight(candidates)
        .withColumn(
            "is_kept",
            F.expr(f"max(weight_percent = {_DEFAULT_WEIGHT_PERCENT})").over(hit_window),
        )
        .groupBy("weight_percent")
        .agg(
            F.expr("count(*) AS hit_count"),
            F.expr("count(vector_place, text_place) AS both_sides"),
            F.expr("count_if(text_place IS NULL) AS vector_only"),
            F.expr("count_if(vector_place IS NULL) AS text_only"),
            F.expr("count_if(is_kept) AS kept_hits"),
        )
    )
    return (
        _build_weight_grid(chunks.sparkSession)
        .join(counts, "weight_percent", "left")
        .fillna(0)
    )


def tune_weight(chunks: DataFrame, requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute mean hybrid NDCG per vector weight and flag the best; ties favour the default."""
    relevant_grades = _get_relevant_grades(chunks, labels)
    judged = _get_judged_requests(requests, relevant_grades)
    ndcg_totals = (
        _rank_hits_per_weight(hybrid_candidates(chunks, prepare_requests(judged.frame)))
        .join(relevant_grades.for_join(), ["request_id", "id"])
        .join(judged.select("request_id", "ideal_gain").for_join(), "request_id")
        .groupBy("weight_percent")
        .agg(F.expr(f"{_NDCG_SQL} AS total"))
    )
    mean_sql = f"round(try_divide(coalesce(total, 0), {judged.rows}), {settings.SCORE_DECIMALS})"
    order_sql = f"mean_ndcg DESC, abs(weight_percent - {_DEFAULT_WEIGHT_PERCENT}), weight_percent"
    return (
        _build_weight_grid(chunks.sparkSession)
        .join(ndcg_totals, "weight_percent", "left")
        .selectExpr(
            "weight_percent",
            f"{judged.rows}L AS request_count",
            f"{mean_sql} AS mean_ndcg",
        )
        .selectExpr("*", f"row_number() OVER (ORDER BY {order_sql}) = 1 AS is_chosen")
    )


def _build_weight_grid(spark: SparkSession) -> DataFrame:
    return spark.sql(f"SELECT {_WEIGHT_GRID_SQL}")


def _rank_hits_per_weight(candidates: DataFrame) -> DataFrame:
    """Rank candidates at each weight. They are weight-independent, so retrieval runs only once."""
    weighted = candidates.selectExpr("*", _WEIGHT_GRID_SQL).withColumn(
        "vector_weight", F.expr("weight_percent / 100")
    )
    return fuse(weighted).filter("is_returned")


def _get_relevant_grades(chunks: DataFrame, labels: DataFrame) -> SizedFrame:
    """Return the positive grades of chunks that still exist."""
    existing_ids = filter_existing_rows(
        labels.selectExpr("chunk_id AS id").distinct(), chunks, "id"
    )
    positive_grades = get_latest_grades(labels).filter("grade > 0")
    return measure(
        lookup_join(positive_grades, existing_ids, "id", "semi", salt_by="request_id")
    )


def _get_judged_requests(
    requests: DataFrame, relevant_grades: SizedFrame
) -> SizedFrame:
    """Return the requests that have a relevant chunk, with their ideal DCG as ``ideal_gain``.

    The ideal DCG is derived from two counts per request, which avoids sorting the grades.
    """
    counts = relevant_grades.frame.groupBy("request_id").agg(
        F.expr("count(*) AS useful"), F.expr("count_if(grade = 2) AS very_useful")
    )
    idcg_sql = """aggregate(sequence(1L, least(result_limit, useful)), 0D, (gain, place) ->
                         gain + if(place <= very_useful, 2, 1) / log2(place + 1))"""
    valid_requests = with_defaults(requests).filter("result_limit > 0")
    return measure(
        valid_requests.join(counts, "request_id").withColumn(
            "ideal_gain", F.expr(idcg_sql)
        )
    )
