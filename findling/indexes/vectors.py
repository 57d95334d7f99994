"""Inverted file (IVF) vector index, with embeddings clustered into lists by cosine similarity."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling import schemas, settings
from findling.functions.vectors import (
    VECTORS_PER_BATCH,
    build_packing_udf,
    pack_vectors,
    normalize_rows,
    unpack_vectors,
    extract_usable_vectors,
)
from findling.indexes.base import Index
from findling.indexes.clustering import (
    ASSIGNMENT_BATCH_SIZE,
    Clustering,
    ClusteringOptions,
    fit_clusters,
    direction_hashes,
    sample_distinct_directions,
    quantise_unit_vectors,
    build_centroid_lookup,
)
from findling.indexes.grouping import assign_list_groups
from findling.indexes.probing import (
    CALIBRATION_QUERIES,
    calibrate_probe_count,
    build_nearest_lists_udf,
)
from findling.operators.blocks import rows_per_tile, slice_batches, score_lists
from findling.operators.shaping import column_types, conform_to_schema, is_one_of
from findling.operators.sizing import SizedFrame, measure, spread
from findling.search.requests import SearchBatch
from findling.search.semantic import hit_schema, make_top_k_kernel
from findling.storage.warehouse import Table

# Small lists share a partition to avoid the small files problem. A list that is larger than one
# part is salted so that several tasks write it.
_VECTORS_PER_PARTITION = 16384
_VECTORS_PER_PART = 4096

# Default probe settings. Queries lie further from the centroids than the chunks used for
# calibration, and filters leave fewer candidates per list.
_MIN_PROBES = 8
_QUERY_PROBE_FACTOR = 2
_FILTER_PROBE_FACTOR = 4
_CANDIDATES_PER_HIT = 8

_METADATA_SCHEMA = "id bigint, content_hash string, category string, source_type string, tags array<string>"
_ASSIGNMENT_SCHEMA = "embedding binary, list_id int, centre_similarity double"
_CENTROIDS_TABLE = Table(
    "vector_centres", "list_id int, centre binary", key=("list_id",)
)


def _define_lists_table(metadata_schema: str) -> Table:
    schema = f"{metadata_schema}, {_ASSIGNMENT_SCHEMA}, vector_hash bigint, shelf int"
    return Table(
        "vector_lists", schema, key=("id",), partition_by="shelf", sort_by=("list_id",)
    )


class VectorIndex(Index):
    """Stores valid embeddings losslessly in about sqrt(n) inverted lists (Jegou et al., 2011).

    A search scores only the lists with the nearest centroids. Scores are exact cosine similarities,
    and probing every list is equivalent to exact search. A refresh reuses the centroids, so the
    index should be rebuilt once the store has grown severalfold.
    """

    details = _METADATA_SCHEMA
    table = _define_lists_table(details)

    def build(
        self,
        chunks: DataFrame,
        lists: int | None = None,
        effort: ClusteringOptions = ClusteringOptions(),
    ) -> None:
        """Rebuild the index with ``lists`` lists, by default the square root of the vector count.

        The centroids are broadcast, so the build fails if they exceed
        ``spark.findling.centreBytes``. The defaults allow for 68 billion vectors.
        """
        packed_df = self._packed(spread(chunks))
        vectors = measure(packed_df, directions="approx_count_distinct(direction)")
        num_lists = max(
            1, min(lists or math.ceil(math.sqrt(vectors.rows)), vectors.rows)
        )
        if 4 * settings.dimension(self.spark) * num_lists > settings.max_centroid_bytes(
            self.spark
        ):
            raise ValueError(
                f"{num_lists} lists need a higher spark.findling.centreBytes."
            )
        layout = {
            "shelves": max(1, min(num_lists, vectors.rows // _VECTORS_PER_PARTITION)),
            "per_list": max(1, vectors.rows // num_lists),
            "probes": 1,
        }
        with self.warehouse.transaction():
            self.warehouse.clear(self.table)
            self.warehouse.clear(_CENTROIDS_TABLE)
            self.warehouse.set_note(self.table.name, layout)
            if vectors.rows:
                self._fill(vectors, num_lists, effort)

    def add(self, chunks: DataFrame) -> None:
        centroids = self.centres()
        if len(centroids):
            self._write_lists(self._packed(chunks), Clustering.around(centroids))
        else:
            self.build(chunks)

    def remove(self, ids: DataFrame) -> None:
        self.warehouse.remove(self.table, ids)

    def probes_for_neighbors(self) -> int:
        """Return the probe count that gave 95% recall of a chunk's neighbours at build time."""
        return self._layout()["probes"]

    def centres(self) -> np.ndarray:
        """Collect each list's mean unit vector, by ``list_id``. Their size is checked on build."""
        self._layout()
        packed_centroids = (
            self.warehouse.read(_CENTROIDS_TABLE).toArrow().sort_by("list_id")["centre"]
        )
        return unpack_vectors(packed_centroids, settings.dimension(self.spark))

    def members(self, list_ids: list[int] | None = None) -> DataFrame:
        """Read the entries of the given lists (default all), pruning other partitions and pages."""
        index_df = self.warehouse.read(self.table)
        if list_ids is not None:
            num_partitions = self._layout()["shelves"]
            index_df = index_df.filter(
                is_one_of("shelf", {n % num_partitions for n in list_ids})
            )
            index_df = index_df.filter(is_one_of("list_id", list_ids))
        return index_df.drop("shelf")

    def probe(self, batch: SearchBatch, num_probes: int | None = None) -> SearchBatch:
        """Add a ``lists`` column with the ids of the ``num_probes`` nearest lists, nearest first.

        The default is based on the calibration and increases with result limits and filters.
        ``query_embedding`` is returned packed because it is about to be replicated to those lists.
        """
        centroids = self.centres()
        probes_sql, max_probes = (
            self._default_probes(batch)
            if num_probes is None
            else (num_probes, num_probes)
        )
        probe_count = F.expr(f"least({probes_sql}, {len(centroids)})")
        lists = build_nearest_lists_udf(self.spark, centroids)(
            "query_embedding", probe_count
        )
        lists_bytes = (24 + 4 * min(max_probes, len(centroids))) * batch.rows
        new_columns = {"lists": lists}
        if dict(batch.frame.dtypes)["query_embedding"] != "binary":
            new_columns["query_embedding"] = build_packing_udf(centroids.shape[1])(
                "query_embedding"
            )
        return batch.derive(batch.frame.withColumns(new_columns), lists=lists_bytes)

    def hits(
        self, batch: SearchBatch, num_probes: int | None = None, tie_break: str = "id"
    ) -> DataFrame:
        """Return ``semantic_hits`` restricted to the probed lists. More probes improve recall."""
        columns = list(dict.fromkeys([tie_break, "id"]))

        def read_candidates(list_ids: list[int] | None) -> DataFrame:
            scoring_columns = ("embedding", "list_id", *self._filtered_columns(batch))
            return batch.within_reach(self.members(list_ids)).select(
                *columns, *scoring_columns
            )

        kernel = make_top_k_kernel(settings.dimension(self.spark), columns)
        schema = hit_schema(self.members(), columns)
        hits_df = score_lists(
            read_candidates,
            self.groups_sql,
            self.probe(batch, num_probes),
            kernel,
            schema,
        )
        return batch.best(hits_df, "similarity", tie_break)

    def groups_sql(self) -> str:
        """Return SQL for an array of group ids by list. Groups are nearby lists that fit a tile."""
        centroids = self.centres()
        counts = self.members().groupBy("list_id").count().toArrow()
        sizes = np.zeros(len(centroids), np.int64)
        sizes[counts["list_id"].to_numpy()] = counts["count"].to_numpy()
        rows_per_core = sizes.sum() // self.spark.sparkContext.defaultParallelism
        group_ids = assign_list_groups(
            centroids, sizes, min(rows_per_tile(self.spark), rows_per_core)
        )
        return f"CAST(split('{','.join(map(str, group_ids)) or 0}', ',') AS array<int>)"

    def default_probes_sql(self, limit: str, filters: Sequence[str]) -> str:
        """Return SQL for a query's default probe count, given SQL for its limit and filters."""
        base_probes, lists_per_hit = self._default_effort()
        is_filtered = " OR ".join(
            ["false", *(f"{value} IS NOT NULL" for value in filters)]
        )
        factor = f"if({is_filtered}, {_FILTER_PROBE_FACTOR}, 1)"
        return f"greatest({base_probes}, ceil({limit} * {lists_per_hit}D)) * {factor}"

    def _filtered_columns(self, batch: SearchBatch) -> tuple[str, ...]:
        return batch.filtered_columns

    def _default_probes(self, batch: SearchBatch) -> tuple[str, int]:
        """Return SQL for each request's probe count, and an upper bound on that count."""
        base_probes, lists_per_hit = self._default_effort()
        filters = [f"filter_{name}" for name in batch.filtered_columns]
        max_probes = (
            max(base_probes, math.ceil(batch.max_limit * lists_per_hit))
            * _FILTER_PROBE_FACTOR
        )
        return self.default_probes_sql("result_limit", filters), max_probes

    def _default_effort(self) -> tuple[int, float]:
        layout = self._layout()
        base_probes = max(_MIN_PROBES, _QUERY_PROBE_FACTOR * layout["probes"])
        return base_probes, _CANDIDATES_PER_HIT / layout["per_list"]

    def _fill(
        self, vectors: SizedFrame, num_lists: int, effort: ClusteringOptions
    ) -> None:
        sample = sample_distinct_directions(vectors, num_lists + CALIBRATION_QUERIES)
        clustering = fit_clusters(vectors, sample[:num_lists], effort)
        centroids = {
            "list_id": range(len(clustering.centres)),
            "centre": pack_vectors(clustering.centres),
        }
        self.warehouse.append(
            _CENTROIDS_TABLE,
            self.spark.createDataFrame(pa.table(centroids)).coalesce(1),
        )
        self._write_lists(vectors.frame, clustering)
        num_probes = calibrate_probe_count(
            self.members(), clustering.centres, sample[-CALIBRATION_QUERIES:]
        )
        self.warehouse.set_note(
            self.table.name, self._layout() | {"probes": num_probes}
        )

    def _packed(self, chunks: DataFrame) -> DataFrame:
        dimension = settings.dimension(self.spark)

        def pack_embeddings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, VECTORS_PER_BATCH):
                valid_indices, vectors = extract_usable_vectors(
                    batch["embedding"], dimension
                )
                yield (
                    batch.drop_columns(["embedding"])
                    .take(valid_indices)
                    .append_column("embedding", pack_vectors(vectors))
                    .append_column("direction", pa.array(direction_hashes(vectors)))
                )

        return conform_to_schema(
            chunks, f"{self.details}, embedding array<float>"
        ).mapInArrow(
            pack_embeddings, f"{self.details}, embedding binary, direction bigint"
        )

    def _write_lists(self, vectors_df: DataFrame, clustering: Clustering) -> None:
        part_counts = np.ceil(
            clustering.sizes / max(_VECTORS_PER_PART, self._layout()["per_list"])
        )
        broadcast = self.spark.sparkContext.broadcast(
            (
                build_centroid_lookup(clustering.pivots),
                normalize_rows(clustering.centres),
                part_counts.astype(np.int32),
            )
        )

        def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pivot_lookup, centroids, parts_per_list = broadcast.value
            for batch in slice_batches(batches, ASSIGNMENT_BATCH_SIZE):
                unit_vectors = normalize_rows(
                    unpack_vectors(batch["embedding"], centroids.shape[1])
                )
                list_ids, _ = pivot_lookup.nearest(quantise_unit_vectors(unit_vectors))
                similarities = np.einsum("ij,ij->i", unit_vectors, centroids[list_ids])
                yield (
                    batch.append_column("list_id", pa.array(list_ids, pa.int32()))
                    .append_column("centre_similarity", pa.array(similarities))
                    .append_column("parts", pa.array(parts_per_list[list_ids]))
                )

        sorted_df = (
            vectors_df.drop("direction")
            .mapInArrow(
                assign_lists, f"{self.details}, {_ASSIGNMENT_SCHEMA}, parts int"
            )
            .selectExpr("*", f"list_id % {self._layout()['shelves']} AS shelf")
            .selectExpr("*", "pmod(xxhash64(id), parts) AS part")
            .withColumn("vector_hash", F.xxhash64("embedding"))
            .hint("rebalance", "list_id", "part")
            .sortWithinPartitions("shelf", "list_id")
        )
        self.warehouse.append(self.table, sorted_df)


class HistoryVectorIndex(VectorIndex):
    """Point-in-time index over a ``chunk_history``. Requests search the chunks valid at ``as_of``.

    It uses the same table names as the regular vector index, so it needs a separate warehouse.
    """

    details = f"{_METADATA_SCHEMA}, {schemas.VALIDITY_COLUMNS}"
    table = _define_lists_table(details)

    def _filtered_columns(self, batch: SearchBatch) -> tuple[str, ...]:
        return (*batch.filtered_columns, *column_types(schemas.VALIDITY_COLUMNS))
