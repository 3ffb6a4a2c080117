"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.runtime import materialize, materialize_result


def connected_components(df: DataFrame, left: str, right: str) -> DataFrame:
    """Find the connected components of an edge list, with no limit on path length.

    Returns ``member``, ``group_id`` (the component's smallest member) and ``group_size`` for every vertex
    connected to another vertex. Edge direction, duplicates and nulls in ``df`` are ignored.

    Each iteration merges every vertex into the neighbour with the smallest hash and drops the resulting
    self-loops (randomised contraction; Boegeholz, Brand and Todor, ICDE 2020). The graph shrinks by a
    constant factor on average, so the number of iterations is logarithmic even for one long chain.
    High-degree vertices only appear in a ``min`` aggregate or in a skewed join that Spark can split.
    Iteration continues until no edges remain.
    """
    edges = df.select(F.col(left).alias("a"), F.col(right).alias("b"))
    members = materialize_result(
        df.sparkSession, "group-members", lambda: _contract_graph(edges)
    )
    components = members.groupBy("leader").agg(
        F.min("vertex").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(members, components, "leader").selectExpr(
        "vertex AS member", "group_id", "group_size"
    )


def _contract_graph(edges: DataFrame) -> DataFrame:
    """Map each connected ``vertex`` to its component's ``leader``."""
    edges = materialize(edges.filter("a != b"), "edges")
    leader_maps = []
    while not leader_maps or not edges.isEmpty():
        leader_maps.append(_choose_leaders(edges, seed=len(leader_maps)))
        edges = _deduplicate_edges(
            _map_to_leaders(
                _map_to_leaders(edges, "a", leader_maps[-1]), "b", leader_maps[-1]
            )
        )

    # Compose the mappings in reverse order, starting with the last (smallest) one.
    members = leader_maps.pop()
    while leader_maps:
        members = _map_to_leaders(leader_maps.pop(), "leader", members)
    return members


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops, and materialize to truncate lineage between iterations."""
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "edges",
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """For each ``vertex``, select the ``leader`` with the smallest hash among itself and its neighbours.

    The first iteration compares vertex ids instead, which immediately contracts all edges to a component's minimum.
    """
    a, b = (
        f"struct({f'xxhash64({seed}, {endpoint})' if seed else 0} AS hash, {endpoint} AS id)"
        for endpoint in "ab"
    )
    candidates = edges.selectExpr(
        f"least({a}, {b}) AS offer", "explode(array(a, b)) AS vertex"
    )
    return materialize(
        candidates.groupBy("vertex").agg(F.expr("min(offer).id AS leader")), "leaders"
    )


def _map_to_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each value in ``column`` with its leader, leaving unmatched values unchanged."""
    mapping = leaders.selectExpr(f"vertex AS {column}", "leader AS _next")
    return (
        df.join(mapping, column, "left")
        .withColumn(column, F.coalesce("_next", column))
        .drop("_next")
    )
