"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopulse.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (bigint a, b); a component is named by its smallest node.

    In each round every node that has a smaller neighbour points to the
    smallest, pointers are shortened until all lead to a root, and the links are
    redrawn between roots.  Rounds go on until no link is left, about as many as
    the logarithm of the largest component.  No task holds a whole component.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high != low").distinct(), "links")
    found = None
    while not edges.isEmpty():
        roots = _roots(edges.groupBy("high").agg(F.min("low").alias("root")).withColumnRenamed("high", "node"))
        edges = stored(_led(_led(edges, "high", roots), "low", roots)
                       .select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).where("high != low").distinct(), "links")
        found = roots if found is None else stored(_led(found, "root", roots).unionByName(roots.join(found, "node", "left_anti")), "found")
    if found is None:
        return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    found = found.withColumnRenamed("root", "component")
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())


def _led(table: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """``table`` with the nodes of ``column`` replaced by their roots, where they have one."""
    to = roots.select(F.col("node").alias("from_node"), F.col("root").alias("to_root"))
    return (table.join(to, F.col(column) == F.col("from_node"), "left")
            .withColumn(column, F.coalesce("to_root", column)).drop("from_node", "to_root"))


def _roots(pointers: DataFrame) -> DataFrame:
    """Follow (node, root) pointers to smaller nodes until every one leads to a node without a pointer."""
    pointers = stored(pointers, "pointers")
    while not pointers.select(F.col("root").alias("node")).join(pointers.select("node"), "node", "left_semi").isEmpty():
        pointers = stored(_led(pointers, "root", pointers), "pointers")
    return pointers
