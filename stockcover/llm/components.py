"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcover.llm.storage import stage


def _pointed(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    return edges.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has either larger neighbours only, or a single smaller one and no other."""
    ends = edges.select("u", F.lit(1).alias("down")).union(edges.select("v", F.lit(0)))
    nodes = ends.groupBy("u").agg(F.sum("down").alias("down"), F.count("*").alias("all"))
    return nodes.where("down > 0 and all > 1").agg(F.count("*")).first()[0] == 0


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, component_id)`` for every id that a link names: the smallest id reachable from it.

    Rounds of star contraction: each node's larger neighbours are pointed at the
    smallest node it knows, then its smaller neighbours are, until every
    component is a star around its smallest id.  Each round works on the links
    alone, with aggregates that combine before the shuffle and joins that can be
    split, so that a node with very many links fills no single task.
    """
    edges = stage(links.where(f"{a} <> {b}").select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    while not _are_stars(edges):
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = _pointed(both.where("v > u"), lowest).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = _pointed(large, lowest).union(lowest.select("u", F.col("m").alias("v")))
        edges = stage(small.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(edges.select("v", "v").distinct())
