"""Data quality: table profiles and referential integrity of the raw platform tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopulse.sources.tables import NOT_NULL, TABLE_SCHEMAS, Tables
from ecopulse.plans.content import RESOURCE_TYPES

# The tables behind the period reports; the two event logs are read by few jobs and would double the cost.
PROFILED_TABLES = [name for name in TABLE_SCHEMAS if name not in ("page_views", "notification_events")]

# Every link child.column -> parent.id between the platform tables.
USER_LINKS = [("users_ecosystems", "user_id"), ("users_stakeholder_groups_profile", "user_id"),
              ("track_visitors", "user_id"), ("user_actions", "user_id"), ("resources", "created_by"),
              ("bookmarks", "user_id"), ("track_search_results", "created_by"), ("notification_user", "user_id")]
ECOSYSTEM_LINKS = [("users_ecosystems", "ecosystem_id"), ("user_actions", "ecosystem_id"),
                   ("resources_ecosystems", "ecosystem_id"), ("bookmarks", "ecosystem_id"),
                   ("track_search_results", "ecosystem_id")]


def _profile_table(df: DataFrame, table: str) -> DataFrame:
    """One row per column of ``table`` from a single aggregate pass, the whole-row distinct count included."""
    cols = df.columns
    # A struct of all columns is never NULL, so its distinct count is the number of distinct rows.
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_distinct(F.struct(*cols)).alias("_distinct_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}"), F.count_distinct(F.col(c)).alias(f"_d{i}")]
    stats = df.agg(*aggs)
    first = cols[0]
    if first in NOT_NULL.get(table, ()):
        stats = stats.withColumn("_n0", F.when(F.col("_n0") == 0, F.col("_n0")).otherwise(
            F.raise_error(F.lit(f"{table}.{first} is declared non-null but holds NULL"))))
    parts = ", ".join(f"'{c}', _n{i}, _d{i}, {i}" for i, c in enumerate(cols))
    stacked = stats.selectExpr("_rows", "_distinct_rows",
                              f"stack({len(cols)}, {parts}) as (column_name, null_values, distinct_values, _pos)")
    return stacked.select(
        F.lit(table).alias("table_name"), "column_name", F.col("_rows").alias("rows"),
        F.col("_distinct_rows").alias("distinct_rows"), "null_values", "distinct_values",
        F.when(F.col("_pos") == 0, F.col("_rows") - F.col("distinct_values")).alias("key_repeats"))


def data_quality_profile(t: Tables, tables: list[str] | None = None) -> DataFrame:
    """Rows, exact repeats and null and distinct counts of every column of every raw table.

    The job fails (``raise_error``) when a table's first column is declared
    non-null but holds NULL, so analyses never run on a broken extract.
    """
    frames = [_profile_table(t[name], name) for name in (tables or PROFILED_TABLES)]
    return reduce(DataFrame.unionByName, frames)


def _link_stats(child: DataFrame, key: str, parent_ids: DataFrame, link: str) -> DataFrame:
    """rows, null_keys, orphan_rows and orphan_keys of one link.

    Child rows are first counted per key (partial aggregation absorbs hot
    keys), so the parent lookup sees one row per distinct key.
    """
    keys = child.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent_ids.select(F.col("_k")).distinct().withColumn("_found", F.lit(True))
    j = keys.join(parents, "_k", "left")
    orphan = F.col("_k").isNotNull() & F.col("_found").isNull()
    return j.agg(
        F.lit(link).alias("link"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"))


def _links(t: Tables) -> list[tuple[str, DataFrame, str, DataFrame]]:
    """``(link name, child frame, key column, parent ids as _k)`` for every link."""
    users = t["users"].select(F.col("id").alias("_k"))
    eco = t["ecosystem"].select(F.col("id").alias("_k"))
    res = t["resources"].select(F.col("id").alias("_k"))
    out = [(f"{c}.{k}", t[c], k, users) for c, k in USER_LINKS]
    out += [(f"{c}.{k}", t[c], k, eco) for c, k in ECOSYSTEM_LINKS]
    out.append(("resources_ecosystems.resource_id", t["resources_ecosystems"], "resource_id", res))
    return out


def _bookmark_entities(t: Tables) -> DataFrame:
    """Bookmark rows with ``_found``: the entity exists in the table its type names."""
    b = t["bookmarks"]
    is_res = F.col("entity_type").isin(*RESOURCE_TYPES)
    keys = (b.groupBy(is_res.alias("_res"), F.col("entity_id").alias("_k")).agg(F.count(F.lit(1)).alias("_n")))
    parents = (t["resources"].select(F.lit(True).alias("_res"), F.col("id").alias("_k"))
               .unionByName(t["platform_entities"].select(F.lit(False).alias("_res"), F.col("id").alias("_k")))
               .distinct().withColumn("_found", F.lit(True)))
    return keys.join(parents, ["_res", "_k"], "left")


def referential_integrity_report(t: Tables, quarantine: str | None = None) -> DataFrame:
    """Dangling and missing foreign keys of every link between the platform tables.

    With ``quarantine`` set, the orphan rows of each link are also written to
    ``<quarantine>/<link>/`` as Parquet.
    """
    frames = [_link_stats(child, key, parent, name) for name, child, key, parent in _links(t)]
    ent = _bookmark_entities(t)
    orphan = F.col("_k").isNotNull() & F.col("_found").isNull()
    frames.append(ent.agg(
        F.lit("bookmarks.entity_id").alias("link"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_distinct(F.when(orphan, F.col("_k"))).alias("orphan_keys")))
    if quarantine:
        write_orphans(t, quarantine)
    return reduce(DataFrame.unionByName, frames).orderBy("link")


def write_orphans(t: Tables, folder: str) -> None:
    """Write the child rows whose key names no parent, one folder per link."""
    for name, child, key, parent in _links(t):
        ids = parent.select(F.col("_k").alias(key)).distinct()
        (child.where(F.col(key).isNotNull()).join(ids, key, "left_anti")
         .write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}"))
    b = t["bookmarks"]
    is_res = F.col("entity_type").isin(*RESOURCE_TYPES)
    parents = (t["resources"].select(F.lit(True).alias("_res"), F.col("id").alias("entity_id"))
               .unionByName(t["platform_entities"].select(F.lit(False).alias("_res"), F.col("id").alias("entity_id")))
               .distinct())
    (b.withColumn("_res", is_res).join(parents, ["_res", "entity_id"], "left_anti").drop("_res")
     .write.mode("overwrite").parquet(f"{folder.rstrip('/')}/bookmarks.entity_id"))
