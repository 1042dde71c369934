"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.work import written


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node ``u`` with the smallest id among itself and its neighbours, as ``low``."""
    return (edges.groupBy("u").agg(F.min("v").alias("low"))
            .select(F.col("u").alias("node"), F.least("u", "low").alias("low")))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node id reachable from each node: columns node and component.

    ``edges`` has long columns u and v, in either direction; nulls and loops are
    ignored.  Rounds alternate between hanging each node's larger neighbours on
    its smallest one and doing so with the smaller neighbours, which turns every
    component into a star around its smallest node in a number of rounds that
    grows with the logarithm of the graph's size.
    """
    edges = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges, before = written(edges.distinct(), "graph"), None
    while True:
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        larger = (both.join(_nearest(both), F.col("u") == F.col("node")).where("v > u")
                  .select(F.col("v").alias("u"), F.col("low").alias("v")))
        smaller = larger.distinct().join(_nearest(larger), F.col("u") == F.col("node"))
        edges = written(smaller.select("v", "low").where("v != low").toDF("u", "v")
                        .union(smaller.select("u", "low").toDF("u", "v")).distinct(), "graph")
        state = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
        if state == before:
            break
        before = state
    return edges.toDF("node", "component").union(
        edges.select("v", "v").distinct().toDF("node", "component"))
