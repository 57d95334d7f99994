"""Search evaluation and model training on relevance labels, categories and tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findling.learning import evaluation
from findling.learning.labelling import LabelModel, is_held_out
from findling.learning.reranking import Reranker
from findling.operators.sizing import materialize
from findling.queries.workspace import read_chunks_and_requests, create_warehouse
from findling.search.hybrid import fuse, hybrid_candidates
from findling.search.requests import prepare_requests, with_chunk_columns
from findling.sources.tables import read_table


def search_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three search methods against human relevance labels, per request."""
    labels = read_table(spark, data_dir, "relevance_labels")
    return evaluation.build_quality_report(
        *read_chunks_and_requests(spark, data_dir), labels
    )


def hybrid_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the vector weight affects the mix of vector and full-text hits in hybrid search."""
    return evaluation.sweep_weights(*read_chunks_and_requests(spark, data_dir))


def fusion_weight_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the hybrid search vector weight against human relevance labels."""
    labels = read_table(spark, data_dir, "relevance_labels")
    return evaluation.tune_weight(*read_chunks_and_requests(spark, data_dir), labels)


def learned_reranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a reranker, then rerank all candidates. Every fourth request is held out."""
    chunks, requests = read_chunks_and_requests(spark, data_dir)
    grades = evaluation.get_latest_grades(
        read_table(spark, data_dir, "relevance_labels")
    )
    fused = fuse(hybrid_candidates(chunks, prepare_requests(requests)))
    graded = fused.join(grades, ["request_id", "id"], "left")
    candidates = materialize(with_chunk_columns(graded, chunks, "content")).selectExpr(
        "*", "request_id % 4 = 0 AS held_out"
    )
    warehouse = create_warehouse(spark)
    Reranker.train(candidates.filter("grade IS NOT NULL AND NOT held_out")).save(
        warehouse
    )
    reranked = Reranker.load(warehouse).rerank(candidates)
    return reranked.select(
        "request_id",
        "id",
        "combined_score",
        "grade",
        "held_out",
        "probability",
        "new_rank",
    )


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a category model, then apply it to uncategorised and held-out chunks."""
    chunks = read_table(spark, data_dir, "document_chunks").withColumn(
        "held_out", is_held_out()
    )
    model = LabelModel(create_warehouse(spark), "category_model")
    model.train(chunks.filter("NOT held_out"), F.array("category"))
    inference_chunks = chunks.filter("held_out OR category IS NULL")
    return (
        model.predict(inference_chunks)
        .join(inference_chunks.select("id", "held_out", "category"), "id")
        .selectExpr(
            "id", "held_out", "category", "label AS predicted_category", "confidence"
        )
    )


def tag_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a tag model, then suggest three tags for untagged and held-out chunks."""
    chunks = read_table(spark, data_dir, "document_chunks").withColumn(
        "held_out", is_held_out()
    )
    model = LabelModel(create_warehouse(spark), "tag_model")
    model.train(chunks.filter("NOT held_out"), F.col("tags"))
    inference_chunks = chunks.filter("held_out OR array_max(tags) IS NULL")
    return (
        model.suggest(inference_chunks)
        .join(inference_chunks.select("id", "held_out"), "id")
        .selectExpr("id", "suggestion_rank", "held_out", "label AS tag", "score")
    )
