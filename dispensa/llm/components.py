"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensa.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) edges; a component's name is its smallest node.

    Each round every node moves to the neighbour of the lowest random priority and the
    graph is contracted, so the number of rounds grows with the logarithm of the longest
    chain.  A node with very many edges is only ever aggregated, never gathered.
    """
    edges = materialize(edges.where("a <> b").select("a", "b").distinct())
    places = materialize(edges.selectExpr("explode(array(a, b)) AS node").distinct().selectExpr("node", "node AS at"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        both = edges.union(edges.select("b", "a"))
        chosen = both.groupBy("a").agg(F.min(F.struct(F.xxhash64(F.lit(turn), "b").alias("rank"), "b")).alias("best"))
        own = F.struct(F.xxhash64(F.lit(turn), "a").alias("rank"), F.col("a").alias("b"))
        moves = materialize(chosen.select("a", F.least("best", own)["b"].alias("to")))
        places = materialize(places.join(moves, places["at"] == moves["a"], "left").select("node", F.coalesce("to", "at").alias("at")))
        left, right = moves.toDF("a", "new_a"), moves.toDF("b", "new_b")
        moved = edges.join(left, "a").join(right, "b").where("new_a <> new_b")
        edges = materialize(moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct())
    names = places.groupBy("at").agg(F.min("node").alias("component"))
    return places.join(names, "at").select("node", "component")
