"""Search chunks by LIKE pattern, e.g. for error codes and config keys."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from findling.functions.patterns import matches_like_pattern, lower_case
from findling.operators.blocks import score_blocks
from findling.operators.joins import push_down_key_filter
from findling.operators.shaping import get_ddl_schema
from findling.operators.sizing import SizedFrame, measure, spread


def pattern_search(chunks: DataFrame, patterns: DataFrame, *columns: str) -> DataFrame:
    """Return ``pattern_id``, ``id`` and ``columns`` for each matching (pattern, chunk) pair.

    Performs one full scan. ``TrigramIndex`` returns the same rows from a small candidate set.
    """
    return scan_for_patterns(chunks, measure(normalize_patterns(patterns)), *columns)


def normalize_patterns(patterns: DataFrame) -> DataFrame:
    """Drop null patterns and default a null ``ignore_case`` to false."""
    return patterns.filter("like_pattern IS NOT NULL").selectExpr(
        "bigint(pattern_id) AS pattern_id",
        "like_pattern",
        "ignore_case IS TRUE AS ignore_case",
    )


def scan_for_patterns(
    chunks: DataFrame, patterns: SizedFrame, *columns: str
) -> DataFrame:
    """Like ``pattern_search``, but take the measured output of ``normalize_patterns``."""

    def match_patterns(
        block: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pattern_rows = block.to_pylist()
        for batch in batches:
            lowercase_content = lower_case(batch["content"])
            for pattern in pattern_rows:
                if pattern["ignore_case"]:
                    mask = matches_like_pattern(
                        pattern["like_pattern"].lower(), lowercase_content
                    )
                else:
                    mask = matches_like_pattern(
                        pattern["like_pattern"], batch["content"]
                    )
                matches = batch.select(["id", *columns]).filter(mask)
                pattern_ids = pa.repeat(pattern["pattern_id"], len(matches))
                yield matches.add_column(0, "pattern_id", pattern_ids)

    texts = spread(chunks.select(*dict.fromkeys(["id", "content", *columns])))
    return score_blocks(texts, patterns, match_patterns, _match_schema(chunks, columns))


def verify_candidates(
    chunks: DataFrame, candidates: SizedFrame, patterns: SizedFrame, *columns: str
) -> DataFrame:
    """Like ``scan_for_patterns``, but check only the candidate (``pattern_id``, ``id``) pairs."""

    def filter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by("pattern_id")
            _, starts, counts = np.unique(
                sorted_batch["pattern_id"], return_index=True, return_counts=True
            )
            for pairs in map(sorted_batch.slice, starts, counts):
                pattern = pairs["like_pattern"][0].as_py()
                texts = pairs["content"]
                if pairs["ignore_case"][0].as_py():
                    pattern = pattern.lower()
                    texts = lower_case(texts)
                yield pairs.select(["pattern_id", "id", *columns]).filter(
                    matches_like_pattern(pattern, texts)
                )

    texts = chunks.select(*dict.fromkeys(["id", "content", *columns]))
    return (
        push_down_key_filter(texts, candidates.select("id"))
        .join(candidates.for_join(), "id")
        .join(
            patterns.select("pattern_id", "like_pattern", "ignore_case").for_join(),
            "pattern_id",
        )
        .mapInArrow(filter_matches, _match_schema(chunks, columns))
    )


def _match_schema(chunks: DataFrame, columns: tuple[str, ...]) -> str:
    return f"pattern_id bigint, {get_ddl_schema(chunks, ['id', *columns])}"
