"""Link analysis over the user-resource bookmark graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopulse.operators.components import connected_groups, core_numbers
from ecopulse.operators.graph import label_propagation, pagerank, symmetric_edges
from ecopulse.plans.content import resource_bookmarks
from ecopulse.sources.tables import Tables


def bookmark_pairs(t: Tables) -> DataFrame:
    """Distinct ``(user_id, resource_id)`` pairs of resource bookmarks on existing resources, any date."""
    res = t["resources"].select(F.col("id").alias("resource_id"))
    return (resource_bookmarks(t).where(F.col("user_id").isNotNull())
            .select("user_id", F.col("entity_id").alias("resource_id")).distinct()
            .join(res, "resource_id", "left_semi"))


def resource_influence_rank(t: Tables, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """PageRank of resources on the undirected user-resource bookmark graph.

    A heavy bookmarker spreads its rank over many resources, so each of its
    bookmarks weighs less than one from a selective user.
    """
    pairs = bookmark_pairs(t)
    ranks = pagerank(symmetric_edges(pairs, "user_id", "resource_id"), damping, tol)
    resources = (ranks.where(F.col("node").startswith("r:"))
                 .select(F.substring("node", 3, 40).cast("bigint").alias("resource_id"), "rank"))
    users = pairs.groupBy("resource_id").agg(F.count(F.lit(1)).alias("bookmarkers"))
    return resources.join(users, "resource_id").orderBy(F.desc("rank"), "resource_id")


def co_bookmark_communities(t: Tables) -> DataFrame:
    """Communities of users who bookmark the same resources, by label propagation.

    One row per bookmarking user: ``community_id`` (the label node's id),
    and the community's number of users and resources.
    """
    pairs = bookmark_pairs(t)
    labels = label_propagation(symmetric_edges(pairs, "user_id", "resource_id"))
    labels = labels.withColumn("community_id", F.xxhash64("label"))
    users = (labels.where(F.col("node").startswith("u:"))
             .select(F.substring("node", 3, 40).cast("bigint").alias("user_id"), "community_id"))
    sizes = labels.groupBy("community_id").agg(
        F.count_if(F.col("node").startswith("u:")).alias("community_users"),
        F.count_if(F.col("node").startswith("r:")).alias("community_resources"))
    return users.join(sizes, "community_id").select("user_id", "community_id", "community_users",
                                                     "community_resources").orderBy("user_id")


def bookmark_core_groups(t: Tables) -> DataFrame:
    """Tightly linked groups of resources that the same circle of users bookmarks.

    The k-core is what is left of the bookmark graph once every user and resource
    with fewer than k links to the rest has gone.  One row per bookmarked resource:
    the largest k whose core still holds it, and the group it is joined to there,
    named by its smallest resource id, with the group's resources and users.

    The groups of all cores are found together.  A link takes part once for every
    core that holds it.
    """
    edges = symmetric_edges(bookmark_pairs(t), "user_id", "resource_id")
    cores = core_numbers(edges)
    links = (edges.where(F.col("src").startswith("r:"))
             .join(cores.select(F.col("node").alias("src"), F.col("core").alias("_a")), "src")
             .join(cores.select(F.col("node").alias("dst"), F.col("core").alias("_b")), "dst")
             .select("src", "dst", F.explode(F.sequence(F.lit(1).cast("bigint"), F.least("_a", "_b"))).alias("k")))
    member = connected_groups(links.select(F.struct("k", "src").alias("src"), F.struct("k", F.col("dst").alias("src")).alias("dst")))
    member = member.select(F.col("node.k").alias("k"), F.col("node.src").alias("node"), "group").withColumn(
        "resource_id", F.when(F.col("node").startswith("r:"), F.substring("node", 3, 40).cast("bigint")))
    sizes = member.groupBy("group").agg(F.min("resource_id").alias("group_id"), F.count("resource_id").alias("group_resources"),
                                        F.count_if(F.col("resource_id").isNull()).alias("group_users"))
    own = member.join(cores.withColumnRenamed("core", "k"), ["node", "k"]).where(F.col("resource_id").isNotNull())
    return (own.join(sizes, "group").select("resource_id", F.col("k").alias("core"), "group_id", "group_resources", "group_users")
            .orderBy(F.desc("core"), "group_id", "resource_id"))
