"""Tests that held-out labels do not leak into training and saved models work when reloaded."""

import pytest
from pyspark.sql import functions as F

from findling.learning.labelling import LabelModel
from findling.learning.reranking import Reranker
from findling.queries.learning import (
    category_prediction,
    learned_reranking,
    tag_suggestion,
)
from findling.sources.tables import read_table
from findling.storage.warehouse import Warehouse
from tests.helpers import assert_same_rows, collect_rows
from tests.odd_tables import build_edge_case_tables, write_tables


def other_categories_and_tags(tables):
    for chunk in tables["document_chunks"]:
        if (chunk["file_hash"] or "x")[0] in "0123":
            chunk.update(category="anders", tags=["anders"])


def other_grades(tables):
    for label in tables["relevance_labels"]:
        if label["request_id"] % 4 == 0:
            label["grade"] = 0 if label["grade"] == 2 else 2


@pytest.mark.parametrize(
    ("run", "relabel", "columns"),
    [
        (
            category_prediction,
            other_categories_and_tags,
            ["predicted_category", "confidence"],
        ),
        (
            tag_suggestion,
            other_categories_and_tags,
            ["suggestion_rank", "tag", "score"],
        ),
        (learned_reranking, other_grades, ["request_id", "new_rank", "probability"]),
    ],
)
def test_held_out_labels_do_not_affect_predictions(
    spark, odd_dir, tmp_path, run, relabel, columns
):
    tables = build_edge_case_tables()
    relabel(tables)
    before = collect_rows(run(spark, odd_dir))
    after = collect_rows(run(spark, write_tables(tmp_path, tables)))
    assert any(row["held_out"] for row in before)
    assert_same_rows(after, before, ["id", *columns])


def test_saved_label_model_classifies_unseen_files(spark, odd_dir, tmp_path):
    chunks = read_table(spark, odd_dir, "document_chunks").filter(
        "category != 'Druck '"
    )
    is_unseen = F.col("source_path").isin(
        [f"pending/{seed}.md" for seed in range(8, 12)]
    )
    model = LabelModel(Warehouse(spark, tmp_path), "model")
    model.train(chunks.filter(~is_unseen), F.array("category"))

    predictions = LabelModel(Warehouse(spark, tmp_path), "model").predict(
        chunks.filter(is_unseen)
    )
    rows = predictions.join(chunks, "id").collect()
    assert len({row.label for row in rows}) == 4
    assert all(row.label == row.category for row in rows)


def test_reranker_learns_signal_missing_from_fusion_score(spark):
    candidates = spark.range(400).selectExpr(
        "id DIV 10 AS request_id",
        "id",
        "'Text' AS content",
        "id % 10 + 1 AS vector_place",
        "if(id % 10 > 6, 1, NULL) AS text_place",
        "0.9D - id % 10 / 20 AS vector_similarity",
        "if(id % 10 > 6, 0.1D, 0D) AS text_rank",
        "1 / (61 + id % 10) AS combined_score",
        "if(id % 10 > 6, 2, id % 2) AS grade",
    )
    reranked = Reranker.train(candidates.filter("id < 300")).rerank(
        candidates.filter("id >= 300")
    )
    assert all((row.new_rank <= 3) == (row.grade == 2) for row in reranked.collect())
    single_class_reranked = Reranker.train(candidates.filter("grade < 2")).rerank(
        candidates
    )
    assert single_class_reranked.select("probability").distinct().count() == 1
