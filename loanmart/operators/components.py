"""Connected components by iterative graph contraction.

Each iteration points every node at the neighbour with the lowest hash, merges nodes with the same
representative, and keeps only the edges between different representatives. The graph is expected
to shrink by a constant factor each time, so even a very long chain takes a logarithmic number of
iterations, each cheaper than the last. See Bögeholz, Brand and Todor, "In-database connected
component analysis" (ICDE 2020).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from loanmart.runtime import materialize

# Pointer-jumping steps per iteration; each follows one more link in the chain of representatives.
_POINTER_JUMPS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the undirected edges ``(a, b)`` with its ``component``.

    A component's ID is the ID of one of its nodes. Every step is materialized to shared storage,
    which truncates lineage, tolerates executor loss and lets Spark choose join strategies from
    actual sizes. High-degree nodes are pre-aggregated, and AQE splits their skewed joins.
    """
    edges, mappings = materialize(edges), []
    for seed in count():
        representatives = _choose_representatives(edges, seed)
        mappings.append(representatives)
        contracted = _map_to_representatives(
            _map_to_representatives(edges, "a", representatives), "b", representatives
        ).filter("a != b")
        edges = contracted.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(edges.distinct())
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _map_to_representatives(mapping, "leader", components)
    return components.select("node", col("leader").alias("component"))


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def rank_key(node_col: str):
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("id")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(rank_key("a"), rank_key("b")).alias("best"),
    )
    parents = materialize(
        candidates.groupBy("node").agg(F.min("best")["id"].alias("leader"))
    )
    representatives = parents
    for _ in range(_POINTER_JUMPS):
        representatives = _map_to_representatives(representatives, "leader", parents)
    return materialize(representatives)


def _map_to_representatives(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative; unmapped nodes are unchanged."""
    lookup = representatives.select(
        col("node").alias(column), col("leader").alias("_next")
    )
    mapped = df.join(lookup, column, "left").withColumn(
        column, coalesce("_next", column)
    )
    return mapped.drop("_next")
