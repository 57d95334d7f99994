"""Category and tag suggestions for unlabelled chunks, so that search filters can match them."""

from collections.abc import Iterator
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findling import settings
from findling.functions.vectors import (
    VECTORS_PER_BATCH,
    is_usable,
    iter_dot_products,
    normalize_rows,
    unpack_vectors,
    extract_usable_vectors,
)
from findling.operators.blocks import slice_batches, score_blocks
from findling.operators.centroids import SUM_COLUMNS, VectorSums, compute_centroids
from findling.operators.shaping import conform_to_schema, top_n_per_group
from findling.operators.sizing import measure
from findling.storage.warehouse import Table, Warehouse

# Inverse softmax temperature: how tightly a label's chunks are assumed to cluster around its
# centroid. Raising the cosine similarity by 1/_CONCENTRATION makes a label e times as likely.
_CONCENTRATION = 50.0


class LabelModel:
    """A nearest-centroid classifier over embeddings, persisted as a warehouse table.

    A label's score is the cosine similarity to its centroid plus a scaled log-frequency prior.
    Training is a single pass that shuffles only sums, and the labels need not fit in one task.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self._warehouse = warehouse
        self._table = Table(
            name, "label string, centre binary, members bigint", key=("label",)
        )
        self._dimension = settings.dimension(warehouse.spark)

    def train(self, chunks: DataFrame, labels: Column) -> Self:
        """Fit the model on an array of labels per chunk, overwriting any saved model."""
        dimension = self._dimension

        def sum_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = VectorSums()
            for batch in slice_batches(batches, VECTORS_PER_BATCH):
                usable_rows, vectors = extract_usable_vectors(
                    batch["embedding"], dimension
                )
                row_labels, unit_vectors = batch["labels"].take(
                    usable_rows
                ), normalize_rows(vectors)
                row_indices = pc.list_parent_indices(row_labels).to_pylist()
                yield from sums.add(
                    row_labels.flatten().to_pylist(),
                    (unit_vectors[i] for i in row_indices),
                )
            yield from sums.flush()

        partial_sums = (
            chunks.select(
                "embedding", F.array_distinct(F.array_compact(labels)).alias("labels")
            )
            .filter("size(labels) > 0")
            .mapInArrow(sum_by_label, f"group string, {SUM_COLUMNS}")
        )
        centroids = compute_centroids(partial_sums).withColumnRenamed("group", "label")
        self._warehouse.replace(self._table, centroids)
        return self

    def suggest(self, chunks: DataFrame, top_n: int = 3) -> DataFrame:
        """Return the ``top_n`` highest-scoring labels for each chunk with a usable embedding.

        The columns are ``id``, ``label``, ``score`` and ``suggestion_rank``.
        """
        scored = self._best_of_blocks(chunks, top_n).drop("all_odds")
        return top_n_per_group(
            scored, "id", [F.desc("score"), "label"], top_n, rank="suggestion_rank"
        )

    def predict(self, chunks: DataFrame) -> DataFrame:
        """Return the top ``label`` per chunk ``id``, with its softmax probability as ``confidence``.

        ``label`` and ``confidence`` are null if there was no training data.
        """
        if not self._warehouse.has_files(self._table):
            usable_ids = chunks.filter(is_usable("embedding", self._dimension)).select(
                "id"
            )
            return conform_to_schema(
                usable_ids, "id bigint, label string, confidence double"
            )
        best_odds_sql = f"exp({_CONCENTRATION}D * max(score))"
        return (
            self._best_of_blocks(chunks, 1)
            .groupBy("id")
            .agg(
                F.expr("min_by(label, struct(-score, label)) AS label"),
                F.expr(f"least({best_odds_sql} / sum(all_odds), 1D) AS confidence"),
            )
        )

    def _best_of_blocks(self, chunks: DataFrame, top_n: int) -> DataFrame:
        """Return the top labels and softmax denominator (``all_odds``) per chunk and label block."""
        dimension = self._dimension

        def select_top_labels(
            label_block: pa.Table, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            label_block = label_block.sort_by("label")
            centroids = normalize_rows(unpack_vectors(label_block["centre"], dimension))
            log_prior = np.log(label_block["members"].to_numpy()) / _CONCENTRATION
            for batch in slice_batches(batches, VECTORS_PER_BATCH):
                usable_rows, vectors = extract_usable_vectors(
                    batch["embedding"], dimension
                )
                for rows, similarities in iter_dot_products(
                    normalize_rows(vectors), centroids
                ):
                    scores = np.round(similarities + log_prior, settings.SCORE_DECIMALS)
                    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :top_n]
                    exp_sums = np.exp(_CONCENTRATION * scores).sum(axis=1)
                    yield pa.record_batch(
                        {
                            "id": batch["id"].take(
                                usable_rows[rows].repeat(top_indices.shape[1])
                            ),
                            "label": label_block["label"]
                            .combine_chunks()
                            .take(top_indices.ravel()),
                            "score": np.take_along_axis(
                                scores, top_indices, axis=1
                            ).ravel(),
                            "all_odds": exp_sums.repeat(top_indices.shape[1]),
                        }
                    )

        return score_blocks(
            chunks.select("id", "embedding"),
            measure(self._warehouse.read(self._table)),
            select_top_labels,
            "id bigint, label string, score double, all_odds double",
        )


def is_held_out() -> Column:
    """Flag a 25% holdout set, split by file because chunks of the same file overlap."""
    return F.expr("coalesce(left(file_hash, 1) IN ('0', '1', '2', '3'), false)")
