"""Embed chunks and queries with a pluggable, throttled model."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling import settings
from findling.functions.analysis import build_analysis_step
from findling.functions.portions import TextStep, apply_steps
from findling.functions.vectors import to_list_array
from findling.models.hashing import HashingModel
from findling.operators.analysis import with_analysed_text

Model = Callable[[list[str]], ArrayLike]

# If the model refuses even this text, the fault is in the model rather than the input.
_CANARY_TEXT = f"{settings.DOCUMENT_PREFIX}Text"

# Vectors are returned to Spark in slices of this many texts, or of batch_size if that is larger.
_TEXTS_PER_SLICE = 2048


@dataclass(frozen=True)
class Embedder:
    """An embedding model with batch size and concurrency limits.

    ``model`` takes a list of texts and returns one vector for each; the default is
    ``HashingModel``. Each call receives at most ``batch_size`` texts, and at most ``concurrency``
    tasks call the model at once. A vector with the wrong dimension or non-finite values fails the
    job before anything is committed.

    A model refuses a text by raising any exception except ``OSError``, which signals an outage. It
    does not have to identify which text in the batch was refused.
    """

    model: Model | None = None
    batch_size: int = 2048
    concurrency: int | None = None

    def __post_init__(self):
        if self.batch_size < 1 or (
            self.concurrency is not None and self.concurrency < 1
        ):
            raise ValueError("batch_size and concurrency must be at least 1")

    def embed_chunks(
        self, chunks: DataFrame, allow_refusals: bool = False, analyse: bool = False
    ) -> DataFrame:
        """Compute ``embedding`` from ``content``. Only the model input gets the document prefix.

        A refused text fails the job, or gets a null vector if ``allow_refusals`` is set.
        ``analyse`` also applies ``with_analysed_text``, without a second Python worker per task.
        """
        call_model = _call_with_bisection if allow_refusals else _call_and_validate
        if analyse and self.concurrency:
            chunks = with_analysed_text(chunks)
        extra_steps = (
            [build_analysis_step()]
            if analyse and "content_tsv" not in chunks.columns
            else []
        )
        embedded = self._embed(
            chunks,
            "content",
            settings.DOCUMENT_PREFIX,
            "embedding",
            call_model,
            extra_steps,
        )
        return embedded.drop("has_embedding")

    def embed_queries(self, requests: DataFrame) -> DataFrame:
        """Compute ``query_embedding`` from ``search_text``. Null text gives a null vector."""
        prefix = settings.QUERY_PREFIX
        return self._embed(
            requests, "search_text", prefix, "query_embedding", _call_and_validate
        )

    def _embed(
        self,
        df: DataFrame,
        input_column: str,
        prefix: str,
        output_column: str,
        call_model: Callable,
        extra_steps: Sequence[TextStep] = (),
    ) -> DataFrame:
        dimension = settings.dimension(df.sparkSession)
        model = self.model or HashingModel(dimension)
        batch_size = self.batch_size

        def embed_batch(texts: list[str]) -> np.ndarray:
            return call_model(model, texts, dimension)

        def embed_texts(texts: pa.Array) -> pa.Array:
            return _embed_column(texts, prefix, embed_batch, batch_size, dimension)

        steps = [*extra_steps, TextStep(output_column, "array<float>", embed_texts)]

        @F.arrow_udf(
            f"struct<{', '.join(f'{step.name}: {step.kind}' for step in steps)}>"
        )
        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return apply_steps(batches, steps, max(batch_size, _TEXTS_PER_SLICE))

        # Nondeterministic, so Spark does not call the model again for a filter on the result.
        udf_result = embed.asNondeterministic()(input_column)
        columns = {step.name: F.col("_embedded")[step.name] for step in steps}
        # Shuffle before and after the UDF so upstream and downstream stages keep full parallelism.
        throttled = df.repartition(self.concurrency) if self.concurrency else df
        embedded = (
            throttled.withColumn("_embedded", udf_result)
            .withColumns(columns)
            .drop("_embedded")
        )
        return embedded.hint("rebalance") if self.concurrency else embedded


def with_has_embedding(chunks: DataFrame) -> DataFrame:
    """Add ``has_embedding``. Stores persist this flag so reports can skip reading the vectors."""
    if "has_embedding" in chunks.columns:
        return chunks
    return chunks.withColumn("has_embedding", F.isnotnull("embedding"))


def _embed_column(
    column: pa.Array, prefix: str, embed_batch: Model, batch_size: int, dimension: int
) -> pa.Array:
    """Embed each distinct text once. Vectors are copied only for duplicates, nulls or refusals."""
    encoded = column.dictionary_encode()
    texts = [prefix + text for text in encoded.dictionary.to_pylist()]
    if 0 < len(texts) <= batch_size:
        vectors = embed_batch(texts)
    else:
        vectors = np.empty((len(texts), dimension), np.float32)
        for start in range(0, len(texts), batch_size):
            batch = slice(start, start + batch_size)
            vectors[batch] = embed_batch(texts[batch])
    is_refused = np.isnan(vectors[:, 0])
    if len(vectors) == len(column) and not is_refused.any():
        return to_list_array(vectors)
    vector_indices = pa.array(np.arange(len(vectors)), mask=is_refused)
    return to_list_array(vectors).take(vector_indices.take(encoded.indices))


def _call_and_validate(model: Model, texts: list[str], dimension: int) -> np.ndarray:
    return _validate_vectors(model(texts), len(texts), dimension)


def _call_with_bisection(model: Model, texts: list[str], dimension: int) -> np.ndarray:
    """Call the model, bisecting failed batches to isolate refused texts, which get NaN vectors.

    A range longer than the mean distance between refusals so far is split without a model call.
    """
    vectors = np.empty((len(texts), dimension), np.float32)
    pending_ranges = [(0, len(texts))]
    refusal_count = 0
    while pending_ranges:
        start, end = pending_ranges.pop()
        should_call = (end - start - 1) * refusal_count <= start
        response = _try_call_model(model, texts[start:end]) if should_call else None
        if response is not None and end - start == len(texts):
            return _validate_vectors(response, len(texts), dimension)
        if response is not None:
            vectors[start:end] = _validate_vectors(response, end - start, dimension)
        elif end - start == 1:
            _call_and_validate(model, [_CANARY_TEXT], dimension)
            vectors[start] = np.nan
            refusal_count += 1
        else:
            middle = (start + end) // 2
            pending_ranges += [(middle, end), (start, middle)]
    return vectors


def _try_call_model(model: Model, texts: list[str]) -> ArrayLike | None:
    try:
        return model(texts)
    except OSError:
        raise
    except Exception:
        return None


def _validate_vectors(
    vectors: ArrayLike, expected_count: int, dimension: int
) -> np.ndarray:
    if len(vectors) == expected_count and all(
        np.shape(vector) == (dimension,) for vector in vectors
    ):
        matrix = np.asarray(vectors, np.float32)
        if np.isfinite(matrix).all():
            return matrix
    raise ValueError(f"The model must return {dimension} finite numbers for each text.")
