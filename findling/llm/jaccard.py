"""An exact Jaccard self-join on word n-grams, as a blocked sparse matrix product."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling.llm import arrays
from findling.llm.frames import select_id_and_text, deduplicate_by_id
from findling.llm.overlaps import (
    SparseBlock,
    find_similar_pairs,
    find_min_reachable_ids,
)
from findling.llm.repeats import find_duplicate_entries
from findling.llm.scratch import ScratchTables, stored
from findling.llm.words import split_on_whitespace
from findling.operators.components import connected_components
from findling.operators.joins import lookup_join

# Approximate maximum number of rows and of nonzero entries per block.
BLOCK_ROWS = 1024
_BLOCK_ENTRIES = 500_000

# A column in at most this many rows yields few candidate pairs, regardless of its sort position.
_RARE_COLUMN_ROWS = 8


def cluster_by_jaccard(
    documents: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 75,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link and cluster documents with a Jaccard similarity of at least ``threshold_pct`` percent.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its connected component) and ``n_links``. A document's shingle set holds the distinct n-grams
    of ``shingle_size`` words in its full text, with A-Z lowercased; a shorter text is a single
    shingle. Shingles are identified by 63-bit hashes.

    Given the document-shingle incidence matrix A, the intersection sizes are A times its transpose.
    The product is pruned without missing any links:

    1. Identical sets are deduplicated into one row.
    2. Columns with a single entry are dropped, followed by rows with too few remaining entries to
       reach the minimum overlap for their size.
    3. Prefix filtering: two linked rows must share one of their rarest columns. Rows are blocked
       by prefix, and only blocks that share a prefix column and have compatible set sizes are
       multiplied, in tiles of bounded size.
    4. Large groups of near-duplicates are fully linked by a distance bound, avoiding a self-join.
    5. Each tile emits link counts and a spanning forest, so pairs are never materialized as rows.

    A text that is null or has no words has no shingles and no links. Rows are deduplicated by id,
    keeping the maximum text. A row with a null id has no links and a null component. Other columns
    are ignored, and empty input produces empty output.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("The similarity must be between 1 and 100 percent.")
    texts = deduplicate_by_id(select_id_and_text(documents))
    with ScratchTables() as scratch:
        fingerprints = scratch.keep(_fingerprint_shingle_sets(texts, shingle_size))
        members = scratch.measure(
            _group_identical_sets(fingerprints, scratch), entries="sum(size / copies)"
        )
        duplicates = scratch.measure(
            members.frame.filter("doc_id != set_id").select("doc_id")
        )
        representatives = texts.filter("doc_id IS NOT NULL").join(
            duplicates.for_join(), "doc_id", "anti"
        )

        def extract_entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            shingles, sizes = compute_shingle_sets(batch["text"], shingle_size)
            return shingles, np.repeat(batch["doc_id"].to_numpy(), sizes)

        expected_entries = int(members.metrics["entries"] or 0)
        shared_entries = find_duplicate_entries(
            representatives, extract_entries, ["doc_id"], expected_entries
        )
        rows = scratch.keep(
            _filter_candidate_rows(shared_entries, members.frame, threshold_pct)
        )
        prefixes = _with_cliques(
            _build_prefixes(rows, scratch), rows, threshold_pct, block_rows, scratch
        )
        assignments = scratch.keep(_assign_blocks(prefixes, block_rows, scratch))
        tile_links = _compute_tile_links(rows, assignments, threshold_pct)
        links = scratch.keep(
            tile_links.union(_build_clique_links(assignments, scratch))
        )
        components = scratch.measure(_assign_components(links, scratch))
        joined = lookup_join(
            members.frame, components, "set_id", "left", salt_by="doc_id"
        )
        return stored(
            joined.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(component_id, set_id) AS component_id",
                "coalesce(links, 0) + copies - 1 AS n_links",
            )
        )


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated in order, and the count per text."""
    words = split_on_whitespace(texts)
    counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
    )
    # Zero-pad each text so that the shingle of a short text does not run into the next one.
    starts = arrays.lengths_to_offsets(words.counts + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[arrays.concat_ranges(starts[:-1], words.counts)] = words.hashes()
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= arrays.GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    shingles = arrays.mix64(rolling_hashes[arrays.concat_ranges(starts[:-1], counts)])

    order = arrays.stable_argsort(shingles)
    text_ids = arrays.owners(counts)
    duplicates = order[
        ~(
            arrays.run_start_mask(shingles[order])
            | arrays.run_start_mask(text_ids[order])
        )
    ]
    return np.delete(shingles, duplicates), counts - np.bincount(
        text_ids[duplicates], minlength=len(counts)
    )


def _fingerprint_shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Compute the size and a 128-bit fingerprint of each document's shingle set."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            shingles, sizes = compute_shingle_sets(batch["text"], shingle_size)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "low": arrays.sum_runs(shingles, sizes).view(np.int64),
                    "high": arrays.sum_runs(arrays.mix64(shingles), sizes).view(
                        np.int64
                    ),
                }
            )

    return texts.mapInArrow(
        fingerprint_batches, "doc_id long, size long, low long, high long"
    )


def _group_identical_sets(fingerprints: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Label identical shingle sets with their minimum document id and their document count."""
    is_eligible = F.expr("doc_id IS NOT NULL AND size > 0")
    eligible = fingerprints.filter(is_eligible)
    sets = eligible.groupBy("low", "high").agg(
        F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
    )
    labeled = lookup_join(
        eligible, scratch.measure(sets), ["low", "high"], salt_by="doc_id"
    )
    singletons = fingerprints.filter(~is_eligible).selectExpr(
        "*", "doc_id AS set_id", "1L AS copies"
    )
    return labeled.unionByName(singletons).drop("low", "high")


def _filter_candidate_rows(
    shared_entries: DataFrame, members: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep rows with enough shared columns to reach the threshold, and add their prefix length."""
    rows = (
        shared_entries.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("fingerprint").alias("columns"))
    )
    return (
        rows.join(members.drop("set_id").hint("merge"), "doc_id")
        .withColumn(
            "prefix",
            F.expr(f"size(columns) - ({threshold_pct} * size + 99) DIV 100 + 1"),
        )
        .filter("prefix > 0")
    )


def _build_prefixes(rows: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Build each row's prefix, ordering rare columns by hash and then frequent columns by count.

    With this ordering, only frequent columns need a lookup. The blocking key ``leader`` is the
    minimum document id in the prefix's most frequent column, or the first prefix column if all are
    rare. Near-duplicates usually share a leader, as do rows with a very common prefix column.
    """
    entries = rows.selectExpr("doc_id", "explode(columns) AS column")
    column_stats = entries.groupBy("column").agg(
        F.count("*").alias("rows"), F.min("doc_id").alias("first_row")
    )
    frequent_columns = scratch.measure(
        column_stats.filter(F.col("rows") > _RARE_COLUMN_ROWS)
    )
    frequent_by_row = (
        lookup_join(entries, frequent_columns, "column", salt_by="doc_id")
        .groupBy("doc_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rows, first_row, column))) AS frequent"
            )
        )
    )
    return scratch.keep(
        rows.join(frequent_by_row.hint("merge"), "doc_id", "left")
        .withColumn("frequent", F.expr("coalesce(frequent, array())"))
        .withColumn(
            "rare", F.expr("sort_array(array_except(columns, frequent.column))")
        )
        .withColumn("commonest", F.expr("get(frequent, int(prefix) - size(rare) - 1)"))
        .selectExpr(
            "doc_id",
            "size",
            "copies",
            "size(columns) AS entries",
            "slice(concat(rare, frequent.column), 1, int(prefix)) AS prefix",
            "coalesce(commonest.first_row, get(rare, 0)) AS leader",
        )
    )


def _with_cliques(
    prefixes: DataFrame,
    rows: DataFrame,
    threshold_pct: int,
    block_rows: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Assign a ``clique`` id to rows that are near the centroid of an oversized leader group.

    The centroid is the set of columns present in a majority of the group's rows. Jaccard distance
    obeys the triangle inequality, so rows within half the allowed distance of it are all linked.
    """
    group_sizes = prefixes.groupBy("leader").agg(F.count("*").alias("crowd"))
    large_groups = scratch.measure(group_sizes.filter(F.col("crowd") > block_rows))
    if not large_groups.rows:
        return prefixes.withColumn("clique", F.lit(None).cast("long"))
    group_rows = lookup_join(
        prefixes.select("doc_id", "leader"), large_groups, "leader", salt_by="doc_id"
    )
    group_rows = scratch.keep(group_rows.join(rows.hint("merge"), "doc_id"))
    centroids = (
        group_rows.select("leader", "crowd", F.explode("columns").alias("column"))
        .groupBy("leader", "crowd", "column")
        .count()
        .filter("2 * count > crowd")
        .groupBy("leader")
        .agg(F.expr("sort_array(collect_list(column)) AS centre"))
    )
    clique_members = (
        lookup_join(group_rows, scratch.measure(centroids), "leader", salt_by="doc_id")
        .withColumn("overlap", F.expr("bigint(size(array_intersect(columns, centre)))"))
        .filter(
            f"200 * overlap >= {100 + threshold_pct} * (size + size(centre) - overlap)"
        )
        .select("doc_id", F.xxhash64("centre").alias("clique"))
    )
    return scratch.keep(prefixes.join(clique_members.hint("merge"), "doc_id", "left"))


def _build_clique_links(assignments: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Compute link counts and the minimum id within each clique, without multiplying tiles."""
    members = assignments.filter("clique IS NOT NULL").select(
        "doc_id", "clique", "copies"
    )
    cliques = members.groupBy("clique").agg(
        F.min("doc_id").alias("lowest"), F.sum("copies").alias("documents")
    )
    return lookup_join(
        members, scratch.measure(cliques), "clique", salt_by="doc_id"
    ).selectExpr("doc_id AS set_id", "lowest", "documents - copies AS links")


def _assign_blocks(
    prefixes: DataFrame, block_rows: int, scratch: ScratchTables
) -> DataFrame:
    """Hash each clique, and each leader's remaining rows, into blocks with ``fill`` of about 1."""

    def fill_ratio_sql(over: str = "") -> str:
        return f"greatest(count(*) {over} / {block_rows}, sum(entries) {over} / {_BLOCK_ENTRIES})"

    grouped = prefixes.withColumn("family", F.coalesce("clique", "leader"))
    block_counts = grouped.groupBy("family").agg(
        F.expr(f"ceil({fill_ratio_sql()}) AS parts")
    )
    large_groups = scratch.measure(block_counts.filter("parts > 1"))
    return (
        lookup_join(grouped, large_groups, "family", "left", salt_by="doc_id")
        .withColumn(
            "block",
            F.expr("xxhash64(family, pmod(xxhash64(doc_id), coalesce(parts, 1)))"),
        )
        .withColumn("fill", F.expr(fill_ratio_sql("OVER (PARTITION BY block)")))
        .select("doc_id", "size", "copies", "prefix", "clique", "block", "fill")
    )


def _find_candidate_block_pairs(
    assignments: DataFrame, threshold_pct: int
) -> DataFrame:
    """Find block pairs that may hold links not implied by a clique. ``host`` is the fuller one."""
    prefix_index = (
        assignments.selectExpr(
            "explode(prefix) AS column", "(fill, block) AS side", "clique", "size"
        )
        .groupBy("column", "side", "clique")
        .agg(
            F.count("*").alias("rows"),
            F.min("size").alias("least"),
            F.max("size").alias("most"),
        )
        .withColumn("last_clique", F.expr("max(clique) OVER (PARTITION BY column)"))
    )
    # A column's last clique can be left off the probe side, since all other blocks match against it.
    probe_side = prefix_index.filter("clique IS NULL OR clique < last_clique")
    join_condition = F.expr(
        "a.column = b.column AND (a.side != b.side OR a.rows > 1)"
        " AND (a.clique = b.clique) IS NOT TRUE"
        f" AND 100 * a.most >= {threshold_pct} * b.least AND 100 * b.most >= {threshold_pct} * a.least"
    )
    return (
        probe_side.alias("a")
        .join(prefix_index.alias("b").hint("merge"), join_condition)
        .selectExpr(
            "greatest(a.side, b.side).block AS host", "least(a.side, b.side) AS guest"
        )
        .distinct()
    )


def _assign_tiles(block_pairs: DataFrame) -> DataFrame:
    """Pack block pairs into tiles, returning one row per tile and ``block``.

    Small ``guest`` blocks share a tile so that their ``host`` is shuffled once for all of them.
    """
    preceding_fill = (
        "sum(guest.fill) OVER (PARTITION BY host ORDER BY guest) - guest.fill"
    )
    return (
        block_pairs.withColumn("turn", F.expr(f"floor({preceding_fill})"))
        .selectExpr(
            "host",
            "turn",
            "stack(2, host, false, guest.block, true) AS (block, is_guest)",
        )
        .groupBy("host", "turn", "block")
        .agg(F.max("is_guest").alias("is_guest"))
    )


def _compute_tile_links(
    rows: DataFrame, assignments: DataFrame, threshold_pct: int
) -> DataFrame:
    """Compute the linked document count and minimum reachable id of each linked row per tile."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        is_host = tile["block"].to_numpy() == tile["host"].to_numpy()
        is_guest = tile["is_guest"].to_numpy()
        left = tile.filter(is_host)
        right = tile.filter(is_guest)
        left_ids = left["doc_id"].to_numpy()
        right_ids = right["doc_id"].to_numpy()
        links = find_similar_pairs(
            _to_sparse_block(left), _to_sparse_block(right), threshold_pct
        )
        links &= left_ids[:, None] != right_ids
        # When a block is paired with itself, its links are already counted in both directions.
        reverse_counts = links.T @ left["copies"].to_numpy() * ~is_host[is_guest]
        output_columns = {
            "set_id": [left_ids, right_ids],
            "lowest": find_min_reachable_ids(links, left_ids, right_ids),
            "links": [links @ right["copies"].to_numpy(), reverse_counts],
        }
        has_links = np.concatenate([links.any(axis=1), links.any(axis=0)])
        return pa.table(
            {
                name: np.concatenate(sides)[has_links]
                for name, sides in output_columns.items()
            }
        )

    blocks = rows.drop("prefix").join(
        assignments.select("doc_id", "block").hint("merge"), "doc_id"
    )
    return (
        blocks.join(
            _assign_tiles(_find_candidate_block_pairs(assignments, threshold_pct)).hint(
                "merge"
            ),
            "block",
        )
        .groupBy("host", "turn")
        .applyInArrow(multiply_tile, "set_id long, lowest long, links long")
    )


def _to_sparse_block(rows: pa.Table) -> SparseBlock:
    columns = rows["columns"].combine_chunks()
    return SparseBlock(
        *map(np.asarray, (columns.flatten(), columns.value_lengths(), rows["size"]))
    )


def _assign_components(links: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return the connected component id and total link count of each set that has links."""
    edges = links.filter("set_id != lowest").selectExpr(
        "string(set_id) AS a", "string(lowest) AS b"
    )
    nodes = connected_components(edges).selectExpr(
        "bigint(node) AS set_id", "component"
    )
    component_ids = scratch.measure(
        nodes.groupBy("component").agg(F.min("set_id").alias("component_id"))
    )
    labeled = lookup_join(nodes, component_ids, "component", salt_by="set_id").drop(
        "component"
    )
    return labeled.join(
        links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id"
    )
