"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling.operators.joins import lookup_join
from findling.operators.sizing import SizedFrame, materialize_as_table, measure

# Number of nodes a task holds in memory before it flushes its union-find state.
_MAX_NODES_IN_MEMORY = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in an edge list of strings ``a`` and ``b``.

    Each level contracts the nodes connected within a task, then continues with the edges between
    the contracted components. The number of levels is logarithmic in the node count, regardless
    of the graph's diameter.
    """
    levels: list[SizedFrame] = []
    remaining = measure(edges.select("a", "b").distinct())
    while remaining.rows or not levels:
        mapping = measure(_merge_locally(remaining.frame, len(levels)))
        levels.append(mapping)
        relabeled = _relabel_nodes(
            _relabel_nodes(remaining.frame, "a", mapping, "b"), "b", mapping, "a"
        )
        cross_edges = relabeled.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        remaining = measure(cross_edges.distinct(), materialize_as_table)

    components = levels[-1]
    for mapping in reversed(levels[:-1]):
        components = measure(
            _relabel_nodes(mapping.frame, "component", components, "node")
        )
    return components.frame


def _relabel_nodes(
    df: DataFrame, column: str, mapping: SizedFrame, other_column: str
) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmapped nodes unchanged."""
    labels = mapping.derive(
        mapping.frame.selectExpr(f"node AS {column}", "component AS merged")
    )
    joined = lookup_join(df, labels, column, "left", salt_by=other_column)
    return joined.selectExpr(other_column, f"coalesce(merged, {column}) AS {column}")


def _merge_locally(edges: DataFrame, level: int) -> DataFrame:
    """Map nodes to components by running union-find within each partition.

    Rebalancing co-locates a node's edges and splits high-degree nodes across several tasks.
    """
    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        .hint("rebalance", "a")
        .sortWithinPartitions("a")
        .mapInArrow(
            lambda batches: _union_find(batches, level), "node string, component string"
        )
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )


def _union_find(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    """Label each component with the minimum hash of its nodes, seeding the hash with ``level``."""
    node_labels: dict[str, str] = {}
    parent: dict[str, str] = {}

    def find_root(node: str) -> str:
        if node not in node_labels:
            node_labels[node] = hashlib.blake2b(
                f"{level} {node}".encode(), digest_size=16
            ).hexdigest()
        label = node_labels[node]
        while label in parent:
            parent[label] = parent.get(parent[label], parent[label])
            label = parent[label]
        return label

    def flush() -> pa.RecordBatch:
        merged = pa.record_batch(
            {"node": list(node_labels), "component": list(map(find_root, node_labels))}
        )
        node_labels.clear()
        parent.clear()
        return merged

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            low, high = sorted((find_root(a), find_root(b)))
            if low != high:
                parent[high] = low
        if len(node_labels) > _MAX_NODES_IN_MEMORY:
            yield flush()
    if node_labels:
        yield flush()
