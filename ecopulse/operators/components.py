"""Connected groups and core numbers of large graphs, as rounds of joins and aggregates.

Nodes may be of any type that Spark can order.  No step gathers the links of one
node: they are reduced to a minimum or to counts before the shuffle, and adaptive
execution splits the joins on nodes with very many links.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecopulse.operators.graph import cut_lineage
from ecopulse.session import use_shared_checkpoint_dir


def connected_groups(links: DataFrame) -> DataFrame:
    """``(node, group)`` of every node in ``links``; nodes share a group if a chain of links joins them.

    ``links`` holds pairs ``(src, dst)`` in any direction; repeats do no harm.  A
    group is named by one of its nodes.

    Each round orders the nodes at random and merges every node into the first of
    itself and its neighbours.  That removes a fixed share of the nodes on average,
    whatever the shape of the graph, so rounds grow with the logarithm of its size.
    """
    use_shared_checkpoint_dir(links.sparkSession)
    merged = []
    links = _distinct_links(links, "src", "dst")
    for turn in itertools.count():
        def place(node: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(node, F.lit(turn)).alias("place"), F.col(node).alias("node"))

        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        first = both.groupBy("src").agg(F.min(place("dst")).alias("_first"))
        into = cut_lineage(first.select(F.col("src").alias("node"), F.least("_first", place("src"))["node"].alias("into")))
        merged.append(into)
        links = _distinct_links(
            links.join(into.select(F.col("node").alias("src"), F.col("into").alias("_a")), "src")
            .join(into.select(F.col("node").alias("dst"), F.col("into").alias("_b")), "dst"), "_a", "_b")
        if links.isEmpty():
            break
    # From the last, smallest round back to the first, so each round's nodes are joined once.
    groups = merged.pop().withColumnRenamed("into", "group")
    while merged:
        groups = (merged.pop().join(groups.withColumnRenamed("node", "into"), "into", "left")
                  .select("node", F.coalesce("group", "into").alias("group")))
    return groups


def _distinct_links(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each link between two different nodes once; a node linked only with itself keeps no link."""
    return cut_lineage(links.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")).distinct())


def core_numbers(edges: DataFrame, block: int = 4) -> DataFrame:
    """``(node, core)``: the largest k for which the node is left when all with fewer than k links go, again and again.

    ``edges`` are distinct pairs ``(src, dst)`` in both directions.  A node's core
    number is the largest k such that k neighbours have a core number of k or more.
    Starting from the numbers of links, which are never too low, that rule is applied
    until nothing changes.  Every ``block`` rounds run as one job.
    """
    use_shared_checkpoint_dir(edges.sparkSession)
    edges = cut_lineage(edges.select("src", "dst"))
    cores = cut_lineage(edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("core")))
    total = None
    while True:
        before, total = total, cores.agg(F.sum("core")).first()[0]
        if total == before:  # numbers only fall, so an equal sum means equal numbers
            return cores
        for _ in range(block):
            levels = (edges.join(cores.withColumnRenamed("node", "dst"), "dst")
                      .groupBy(F.col("src").alias("node"), "core").agg(F.count(F.lit(1)).alias("_n")))
            at_least = F.sum("_n").over(Window.partitionBy("node").orderBy(F.desc("core")))
            cores = (levels.select("node", F.least("core", at_least).alias("core"))
                     .groupBy("node").agg(F.max("core").alias("core")))
        cores = cut_lineage(cores)
