"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling.llm import arrays
from findling.llm.benchmark_items import PASSAGE_WORDS, BenchmarkItems, NgramIndex
from findling.llm.frames import (
    sum_across_partitions,
    sanitize_text,
    with_derived_columns,
)
from findling.llm.latent import (
    right_singular_vectors,
    sparse_transpose_matmul,
    sparse_matmul,
    normalize_rows,
)

# Texts are split into windows. A passage spans two windows, so passages overlap by half.
_WINDOW_WORDS = PASSAGE_WORDS // 2

# Words of context on each side of a candidate passage, for the overlap and answer checks.
_MARGIN = 24
_ANSWER_MARGIN = 256
_STRIDE_WORDS = 4

# Above this many passages per dimension, a latent space can no longer distinguish them.
_PASSAGES_PER_DIMENSION = 8

_EXTRA_PROBES = 8
_COSINES_PER_BATCH = 2_000_000
_VERIFICATION_BATCH_SIZE = 2048

_LEAK_ARROW_TYPE = pa.struct(
    {"item_id": pa.int64(), "overlap": pa.float64(), "answered": pa.bool_()}
)
_LEAKS_SQL_TYPE = "array<struct<item_id: bigint, overlap: double, answered: boolean>>"


@dataclass(frozen=True)
class LeakSearchOptions:
    """Latent space size and thresholds for candidate retrieval and leak verification.

    A leak contains at least ``min_overlap`` of a benchmark passage's words, in order and within
    about 1.5 times its length. If the item's answer appears nearby, ``min_answered_overlap`` is
    enough. In both cases it must match ``min_words`` words (or all words of a shorter item) and
    ``min_weight`` of the passage's TF-IDF weight, which excludes matches on common words alone.

    ``min_cosine`` applies to full-length benchmark passages and is scaled down for shorter ones.
    ``block_bytes`` of benchmark text are searched at a time, which bounds the broadcast size.
    Each block uses as many latent spaces of ``rank`` dimensions as its passages require.
    """

    rank: int = 128
    min_cosine: float = 0.55
    min_overlap: float = 0.65
    min_answered_overlap: float = 0.45
    min_words: int = 12
    min_weight: float = 0.25
    block_bytes: int = 2 * 1024 * 1024
    seed: int = 0


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    options: LeakSearchOptions = LeakSearchOptions(),
) -> DataFrame:
    """Add a ``leaks`` column listing the ``benchmark`` items found anywhere in each ``text``.

    The benchmark has ``item_id``, ``text`` and optionally ``answer``. Texts and items are split
    into overlapping passages and weighted by TF-IDF over the benchmark vocabulary. For each latent
    space, one pass over the documents counts the passages per word and another sketches the matrix
    for a randomised SVD. A final pass projects every passage, selects those that are similar to an
    item by cosine or share ``min_words`` consecutive words with it, verifies them by longest common
    subsequence and checks for the answer. Document text is never shuffled.

    Each leak has the ``item_id``, the best ``overlap`` among the item's passages and an
    ``answered`` flag; leaks are sorted by id. Matching ignores case, punctuation and line breaks.
    Null or empty texts and items never match, items are deduplicated, and a null ``item_id`` is
    reported as null. All rows and other columns are kept; an existing ``leaks`` column is replaced.
    """
    texts = documents.select(sanitize_text().alias("text"))
    leaks_df = documents.select(
        F.struct("*").alias("row"), F.array().cast(_LEAKS_SQL_TYPE).alias("leaks")
    )
    for block in _iter_item_blocks(benchmark, options.block_bytes):
        if indexes := [
            fit_index(texts, items, options)
            for items in _iter_item_groups(block, options.rank)
        ]:
            leaks_df = _append_leaks(leaks_df, indexes)
    row = F.col("row").withField("leaks", F.sort_array("leaks"))
    return leaks_df.select(row.alias("row")).select("row.*")


@dataclass(frozen=True)
class _TermWindows:
    """A batch of texts, split into windows of terms from the benchmark vocabulary."""

    all_terms: np.ndarray
    text_offsets: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, items: BenchmarkItems, window_size: int):
        all_terms, term_counts = items.terms_of(texts)
        window_counts = -(-term_counts // window_size)
        offsets = arrays.lengths_to_offsets(term_counts)
        text_indices = arrays.owners(window_counts)
        starts = offsets[text_indices] + window_size * arrays.concat_ranges(
            0, window_counts
        )
        known_positions = np.flatnonzero(all_terms >= 0)
        lengths = np.diff(
            np.searchsorted(known_positions, np.append(starts, len(all_terms)))
        )
        return cls(
            all_terms,
            offsets,
            text_indices,
            starts,
            all_terms[known_positions],
            lengths,
        )


@dataclass(frozen=True)
class LatentIndex:
    """A group of benchmark items with the IDF weights and latent projection of their vocabulary."""

    items: BenchmarkItems
    idf: np.ndarray
    projection: np.ndarray
    search: LeakSearchOptions

    @cached_property
    def _targets(self) -> np.ndarray:
        """Benchmark passage vectors, scaled so the dot product threshold for a candidate is 1."""
        vectors = normalize_rows(
            sparse_matmul(self.projection, self.items.terms, self.items.lengths)
        )
        thresholds = self.search.min_cosine * np.sqrt(
            self.items.lengths / PASSAGE_WORDS
        )
        return (vectors / thresholds[:, None]).T.astype(np.float32)

    @cached_property
    def _quotations(self) -> list[NgramIndex]:
        ngram_sizes = np.minimum(self.items.lengths, max(self.search.min_words, 1))
        return [
            NgramIndex(self.items, np.flatnonzero(ngram_sizes == size), size)
            for size in np.unique(ngram_sizes)
        ]

    def examine(self, texts: pa.Array) -> list[list[tuple[int | None, float, bool]]]:
        windows = _TermWindows.of(texts, self.items, _WINDOW_WORDS)
        best_leaks: list[dict[int, tuple[float, bool]]] = [{} for _ in texts]
        for candidates, passages in chain(
            self._candidates(windows), self._quoting(windows)
        ):
            for text_idx, item, *leak in self._leaks(windows, candidates, passages):
                best_leaks[text_idx][item] = max(
                    tuple(leak), best_leaks[text_idx].get(item, ())
                )
        ids = self.items.ids.to_pylist()
        return [
            [(ids[item], *leak) for item, leak in text_leaks.items()]
            for text_leaks in best_leaks
        ]

    def _candidates(
        self, windows: _TermWindows
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield cosine-similar pairs of text passage (by first window) and benchmark passage."""
        vectors = sparse_matmul(self.projection, windows.terms, windows.lengths)
        vectors[:-1] += vectors[1:] * (windows.text[:-1] == windows.text[1:])[:, None]
        num_passages = self._targets.shape[1]
        batch_size = max(1, _COSINES_PER_BATCH // num_passages)
        for offset in range(0, len(vectors), batch_size):
            matches = np.flatnonzero(
                normalize_rows(vectors[offset : offset + batch_size]) @ self._targets
                >= 1
            )
            for start in range(0, len(matches), _VERIFICATION_BATCH_SIZE):
                candidates, passages = np.divmod(
                    matches[start : start + _VERIFICATION_BATCH_SIZE], num_passages
                )
                yield offset + candidates, passages

    def _quoting(
        self, windows: _TermWindows
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs sharing an n-gram, which cosine search can miss due to surrounding text."""
        num_passages = len(self.items.lengths)
        for ngram_index in self._quotations:
            for positions, passages in ngram_index.within(
                windows.all_terms, _VERIFICATION_BATCH_SIZE
            ):
                candidates = np.searchsorted(windows.starts, positions, "right") - 1
                yield np.divmod(
                    np.unique(candidates * num_passages + passages), num_passages
                )

    def _leaks(
        self, windows: _TermWindows, candidates: np.ndarray, passages: np.ndarray
    ) -> Iterator[tuple[int, int, float, bool]]:
        """Verify candidates and yield (text index, item index, overlap, answered) for each leak."""
        options = self.search
        text_indices = windows.text[candidates]
        starts = windows.starts[candidates]
        text_starts = windows.text_offsets[text_indices]
        text_ends = windows.text_offsets[text_indices + 1]
        positions = starts[:, None] + np.arange(-_MARGIN, PASSAGE_WORDS + _MARGIN)
        in_bounds = (positions >= text_starts[:, None]) & (
            positions < text_ends[:, None]
        )
        spans = np.where(in_bounds, windows.all_terms.take(positions, mode="clip"), -1)
        lengths = self.items.lengths[passages]
        min_words = np.minimum(lengths, options.min_words)
        min_lcs = np.maximum(options.min_answered_overlap * lengths, min_words)
        lcs_lengths, weight = self.items.compare(passages, spans, self.idf)
        shortlist = np.flatnonzero(
            (lcs_lengths >= min_lcs) & (weight >= options.min_weight)
        )
        lcs_lengths[shortlist] = self._common_nearby(
            passages[shortlist], spans[shortlist]
        )
        for i in shortlist[lcs_lengths[shortlist] >= min_lcs[shortlist]]:
            item = self.items.item_of[passages[i]]
            overlap = lcs_lengths[i] / lengths[i]
            low = starts[i] - _ANSWER_MARGIN
            high = starts[i] + PASSAGE_WORDS + _ANSWER_MARGIN
            context_terms = windows.all_terms[
                max(low, text_starts[i]) : min(high, text_ends[i])
            ]
            answered = self.items.is_answered(item, context_terms)
            if answered or overlap >= options.min_overlap:
                yield text_indices[i], item, overlap, answered

    def _common_nearby(self, passages: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Return the longest common subsequence length within any sliding window of each span."""
        positions = np.arange(spans.shape[1])
        window_offsets = positions - positions[::_STRIDE_WORDS, None]
        widths = 3 * self.items.lengths[passages] // 2 + _STRIDE_WORDS
        in_window = (window_offsets >= 0) & (window_offsets < widths[:, None, None])
        windows = np.where(in_window, spans[:, None], -1).reshape(-1, len(positions))
        lcs_lengths, _ = self.items.compare(
            passages.repeat(len(window_offsets)), windows, self.idf
        )
        return lcs_lengths.reshape(-1, len(window_offsets)).max(axis=1)


def fit_index(
    texts: DataFrame, items: BenchmarkItems, options: LeakSearchOptions
) -> LatentIndex:
    """Compute IDF weights from the corpus and fit a latent space to corpus and benchmark passages.

    Benchmark rows are upweighted to count as much as the corpus, which would otherwise dominate
    the directions that distinguish items. The probes are random linear combinations of those rows.
    """
    idf, num_passages = _compute_idf(texts, items)
    num_probes = min(options.rank + _EXTRA_PROBES, len(idf))
    rng = np.random.default_rng(options.seed)
    coefficients = rng.standard_normal((len(items.lengths), num_probes))
    probes = idf[:, None] * sparse_transpose_matmul(
        coefficients, items.terms, items.lengths, len(idf)
    )
    probes = np.linalg.qr(probes + rng.standard_normal(probes.shape))[0].astype(
        np.float32
    )
    broadcast_inputs = texts.sparkSession.sparkContext.broadcast((items, idf, probes))

    def accumulate_sketch(
        sketch: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        items, idf, probes = broadcast_inputs.value
        for batch in arrays.split_text_batches(batches):
            windows = _TermWindows.of(batch["text"], items, PASSAGE_WORDS)
            sketch += _gram_product(windows.terms, windows.lengths, idf, probes)

    benchmark_weight = max(num_passages, 1) / len(items.lengths)
    sketch = sum_across_partitions(texts, probes.shape, accumulate_sketch)
    sketch += benchmark_weight * _gram_product(items.terms, items.lengths, idf, probes)
    basis = right_singular_vectors(probes, sketch, options.rank)
    return LatentIndex(items, idf, (idf[:, None] * basis).astype(np.float32), options)


def _iter_item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    answer = sanitize_text("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("long"),
        sanitize_text().alias("text"),
        answer.alias("answer"),
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat("text", "answer")) + 8)).first()[0] or 0
    )
    num_blocks = -(-total_bytes // block_bytes)
    for block_id in range(num_blocks):
        table = items.filter(
            F.pmod(F.xxhash64("*"), F.lit(num_blocks)) == block_id
        ).toArrow()
        yield table.sort_by([(name, "ascending") for name in table.column_names])


def _iter_item_groups(block: pa.Table, rank: int) -> Iterator[BenchmarkItems]:
    """Split the block's items into groups that each fit in one latent space."""
    passage_counts = np.bincount(BenchmarkItems(block).item_of, minlength=len(block))
    for group in arrays.slice_by_weight(passage_counts, _PASSAGES_PER_DIMENSION * rank):
        if passage_counts[group].any():
            yield BenchmarkItems(block[group])


def _compute_idf(texts: DataFrame, items: BenchmarkItems) -> tuple[np.ndarray, int]:
    """Return the IDF of each benchmark term over the corpus passages, and the passage count."""
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items)

    def accumulate_counts(
        counts: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for batch in arrays.split_text_batches(batches):
            windows = _TermWindows.of(
                batch["text"], broadcast_items.value, PASSAGE_WORDS
            )
            postings = np.sort(windows.terms << 32 | arrays.owners(windows.lengths))
            counts += np.bincount(
                postings[arrays.run_start_mask(postings)] >> 32, minlength=len(counts)
            )
            counts[-1] += len(windows.lengths)

    counts = sum_across_partitions(
        texts, (len(items.vocabulary) + 1,), accumulate_counts
    )
    return np.log((counts[-1] + 2) / (counts[:-1] + 1)).astype(np.float32), int(
        counts[-1]
    )


def _gram_product(
    terms: np.ndarray, lengths: np.ndarray, idf: np.ndarray, probes: np.ndarray
):
    """Return ``A.T @ A @ probes``, where A holds the passages' roughly unit-norm TF-IDF rows."""
    projected = sparse_matmul(idf[:, None] * probes, terms, lengths)
    projected /= np.maximum(arrays.sum_runs(np.square(idf)[terms], lengths), 1e-12)[
        :, None
    ]
    return idf[:, None] * sparse_transpose_matmul(projected, terms, lengths, len(idf))


def _append_leaks(leaks_df: DataFrame, indexes: list[LatentIndex]) -> DataFrame:
    broadcast_indexes = leaks_df.sparkSession.sparkContext.broadcast(indexes)

    def detect_leaks(texts: pa.Array) -> pa.Array:
        leaks_by_text = zip(
            *(index.examine(texts) for index in broadcast_indexes.value), strict=True
        )
        leaks = [list(chain.from_iterable(text_leaks)) for text_leaks in leaks_by_text]
        return arrays.to_struct_array(found=pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE)))

    result_df = with_derived_columns(
        leaks_df, sanitize_text("row.text"), detect_leaks, f"found {_LEAKS_SQL_TYPE}"
    )
    return result_df.select("row", F.concat("leaks", "found").alias("leaks"))
