"""Finding member records that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.names import normalized_name

def duplicate_member_candidates(members: DataFrame) -> DataFrame:
    """Pairs (a < b) with equal normalized names and equal enrollment dates.

    An equi-join on (normalized_name, enrolled_on); the pairs are the
    result itself, and adaptive execution splits a skewed key.
    """
    keyed = (members.where(F.col("enrolled_on").isNotNull())
             .select("member_id", "enrolled_on",
                     normalized_name(F.col("member_name")).alias("normalized_name"))
             .where(F.col("normalized_name").isNotNull()))
    a, b = keyed.alias("a"), keyed.alias("b")
    pairs = a.join(b, (F.col("a.normalized_name") == F.col("b.normalized_name"))
                   & (F.col("a.enrolled_on") == F.col("b.enrolled_on"))
                   & (F.col("a.member_id") < F.col("b.member_id")))
    return pairs.select(F.col("a.member_id").alias("member_id_a"),
                        F.col("b.member_id").alias("member_id_b"),
                        F.col("a.normalized_name").alias("normalized_name")).distinct()


def _link_edges(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Edges (member_id, root) joining members that share a name and an item.

    Instead of every pair within a (name, item) group, each member links to
    the group's smallest member_id: a star has the same connected component
    and only as many edges as members.
    """
    borrowed = loans.select("member_id", "item_id").distinct()
    names = (members.select("member_id",
                            normalized_name(F.col("member_name"), swap_comma=False).alias("nm"))
             .where(F.col("nm").isNotNull()))
    keyed = borrowed.join(names, "member_id")
    roots = keyed.groupBy("nm", "item_id").agg(F.min("member_id").alias("root"))
    return (keyed.join(roots, ["nm", "item_id"])
            .where(F.col("member_id") != F.col("root"))
            .select("member_id", "root").distinct())


def connected_components(edges: DataFrame, src: str = "member_id",
                         dst: str = "root") -> DataFrame:
    """(vertex, component) with component = smallest vertex of its component.

    Min-label propagation over the undirected edges, with a pointer-jumping
    step each round (a vertex takes its label's label), so long chains
    collapse in logarithmically many rounds.  Labels only ever decrease, so
    the rounds run until none changes.  Each round is checkpointed to the
    shared checkpoint folder to keep the plan short and the work safe from
    lost executors.
    """
    both = (edges.select(F.col(src).alias("v"), F.col(dst).alias("u"))
            .unionByName(edges.select(F.col(dst).alias("v"), F.col(src).alias("u")))
            .distinct().checkpoint())
    labels = (both.groupBy("v").agg(F.min("u").alias("m"))
              .select("v", F.least(F.col("m"), F.col("v")).alias("label")).checkpoint())
    while True:
        spread = (both.join(labels.withColumnRenamed("v", "u").withColumnRenamed("label", "ul"), "u")
                  .groupBy("v").agg(F.min("ul").alias("nl")))
        step = (labels.join(spread, "v", "left")
                .select("v", F.least("label", F.coalesce("nl", "label")).alias("label")))
        jump = (step.join(step.select(F.col("v").alias("label"), F.col("label").alias("ll")),
                          "label", "left")
                .select("v", F.least("label", F.coalesce("ll", "label")).alias("label"))
                .checkpoint())
        changed = (jump.join(labels.withColumnRenamed("label", "old"), "v")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jump
        if changed == 0:
            break
    return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))


def member_identity_clusters(members: DataFrame, loans: DataFrame) -> DataFrame:
    """member_id, cluster_id (smallest member_id of the identity), cluster_size."""
    comps = connected_components(_link_edges(members, loans))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comps.join(sizes, "component")
            .select(F.col("vertex").alias("member_id"), F.col("component").alias("cluster_id"),
                    F.col("cluster_size").cast("bigint")))
