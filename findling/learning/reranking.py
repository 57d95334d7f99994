"""A learned reranker as an alternative to the fixed fusion formula."""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from findling.operators.sizing import measure
from findling.settings import MISSING_RANK
from findling.storage.warehouse import Warehouse

_FEATURES = {
    "vector_similarity": "vector_similarity",
    "vector_place": f"ln(coalesce(vector_place, {MISSING_RANK}))",
    "on_vector_side": "vector_place IS NOT NULL",
    "text_rank": "text_rank",
    "text_place": f"ln(coalesce(text_place, {MISSING_RANK}))",
    "on_text_side": "text_place IS NOT NULL",
    "combined_score": "combined_score",
    "content_length": "log1p(length(content))",
}


@dataclass(frozen=True)
class Reranker:
    """A logistic regression that predicts whether a hybrid candidate is highly relevant (grade 2).

    Candidates are the rows returned by ``fuse``, together with their ``content``.
    """

    weights: dict[str, float]
    intercept: float

    @classmethod
    def train(cls, candidates: DataFrame) -> Self:
        """Fit on candidates with a ``grade``. Weights are zero unless both classes are present."""
        features_sql = ", ".join(f"double({sql})" for sql in _FEATURES.values())
        examples = measure(
            candidates.selectExpr(
                f"array({features_sql}) AS features", "double(grade = 2) AS label"
            ),
            positives="sum(label)",
        )
        if examples.metrics["positives"] in (None, 0, examples.rows):
            return cls(dict.fromkeys(_FEATURES, 0.0), 0.0)
        model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(
            examples.frame.withColumn("features", array_to_vector("features"))
        )
        weights = dict(
            zip(_FEATURES, model.coefficients.toArray().tolist(), strict=True)
        )
        return cls(weights, model.intercept)

    @classmethod
    def load(cls, warehouse: Warehouse) -> Self:
        return cls(**warehouse.note("reranker"))

    def save(self, warehouse: Warehouse) -> None:
        warehouse.set_note("reranker", asdict(self))

    def rerank(self, candidates: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` and the resulting ``new_rank`` within each request."""
        weighted_sum_sql = " + ".join(
            f"{weight!r}D * double({_FEATURES[name]})"
            for name, weight in self.weights.items()
        )
        rank_window = Window.partitionBy("request_id").orderBy(
            F.desc("probability"), "id"
        )
        return candidates.withColumn(
            "probability",
            F.expr(f"1 / (1 + exp(-({self.intercept!r}D + {weighted_sum_sql})))"),
        ).withColumn("new_rank", F.row_number().over(rank_window))
