"""Inverted index from lexemes to chunks and positions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling.functions.analysis import analyse_texts
from findling.functions.german import stop_words
from findling.indexes.base import TermIndex, define_term_table
from findling.operators.blocks import score_with_broadcast
from findling.operators.joins import lookup_join
from findling.operators.sizing import SizedFrame, materialize, measure
from findling.search.fulltext import (
    fulltext_hits,
    needs_term_counts,
    find_text_matches,
    with_terms,
)
from findling.search.intersections import TEXT_HIT, best_matches
from findling.search.requests import SearchBatch

_ROW_SCHEMA = "lexeme string, postings array<struct<id: bigint, category: string, positions: array<int>>>"


class PostingsIndex(TermIndex):
    """Stores one posting per lexeme and chunk, with the fields needed to match, filter and rank."""

    table = define_term_table("lexeme_postings", _ROW_SCHEMA)
    term = "lexeme"

    def postings(self) -> DataFrame:
        """Return the ``lexeme``, ``id``, ``category`` and ``positions`` of every posting."""
        return self._unnested(self.warehouse.read(self.table))

    def lookup(self, lexemes_df: DataFrame) -> DataFrame:
        """Return the postings for the given ``lexeme`` values."""
        index_df, lookup_keys = self._rows_for(lexemes_df.select("lexeme"))
        return self._unnested(
            lookup_join(index_df, lookup_keys, "lexeme", "semi", salt_by="postings")
        )

    def matches(self, requests: DataFrame) -> DataFrame:
        """Return all matches for each ``search_text``, with the number of term ``occurrences``."""
        sized_requests = measure(
            requests.select("request_id", "search_text", "filter_category")
        )
        queries = with_terms(sized_requests, "filter_category")
        return find_text_matches(self._texts_for(queries), queries).selectExpr(
            "request_id",
            "id",
            "aggregate(terms, 0, (total, term) -> total + size(content_tsv[term])) AS occurrences",
        )

    def hits(self, batch: SearchBatch) -> DataFrame:
        """Return the same rows as ``fulltext_hits`` over the indexed chunks.

        Queries that fit in a broadcast are scored against postings repartitioned by chunk id.
        """
        queries = with_terms(batch, "result_limit", "filter_category")
        if not queries.fits_broadcast:
            return fulltext_hits(self._texts_for(queries), batch)
        postings_df = batch.within_reach(self._postings_for(queries))
        partitioned_df = postings_df.repartition("id").sortWithinPartitions("id")
        hits_df = score_with_broadcast(
            partitioned_df, queries.frame.toArrow(), best_matches, TEXT_HIT
        )
        return batch.best(hits_df, "text_rank")

    def _postings_for(self, queries: SizedFrame) -> DataFrame:
        lexemes_df = queries.frame.select(
            F.explode_outer("terms").alias("lexeme")
        ).dropna()
        return self.lookup(lexemes_df.distinct())

    def _texts_for(self, queries: SizedFrame) -> DataFrame:
        """Reconstruct each chunk's ``content_tsv``, restricted to the query terms."""
        texts_df = (
            self._postings_for(queries)
            .groupBy("id", "category")
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(lexeme, positions))) AS content_tsv"
                )
            )
        )
        return materialize(texts_df) if needs_term_counts(queries) else texts_df

    def _unnested(self, index_df: DataFrame) -> DataFrame:
        exploded_df = index_df.selectExpr(
            "lexeme", "explode_outer(postings) AS posting"
        )
        return self._without_removed(exploded_df.select("lexeme", "posting.*"))

    def _rows_of(self, chunks: DataFrame) -> DataFrame:
        stoplist = stop_words()
        is_analysed = "content_tsv" in chunks.columns
        text_col = "content_tsv" if is_analysed else "content"

        def build_index_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                analysed = (
                    batch[text_col]
                    if is_analysed
                    else analyse_texts(batch[text_col], stoplist)
                )
                yield _build_postings(batch, analysed)

        return chunks.select("id", "category", text_col).mapInArrow(
            build_index_rows, _ROW_SCHEMA
        )


def _build_postings(chunks: pa.RecordBatch, analysed: pa.MapArray) -> pa.RecordBatch:
    lexemes = analysed.keys.dictionary_encode()
    order = np.argsort(lexemes.indices.to_numpy(), kind="stable")
    chunk_indices = np.repeat(np.arange(len(chunks)), np.diff(analysed.offsets))[order]
    positions = analysed.items.take(order).cast(pa.list_(pa.int32()))
    postings = pa.StructArray.from_arrays(
        [
            chunks["id"].take(chunk_indices),
            chunks["category"].take(chunk_indices),
            positions,
        ],
        ["id", "category", "positions"],
    )
    end_offsets = np.cumsum(np.bincount(lexemes.indices.to_numpy()))
    posting_lists = pa.ListArray.from_arrays(
        pa.array(np.append(0, end_offsets), pa.int32()), postings
    )
    return pa.record_batch({"lexeme": lexemes.dictionary, "postings": posting_lists})
