"""Content: publishing, drafts, authors, bookmarks and year-to-date entity counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopulse.functions.metrics import flag_sum, pct
from ecopulse.functions.periods import (DEFAULT_AS_OF, DEFAULT_PERIOD, Period, between_instants, in_period,
                                        shift_years, ts_lit)
from ecopulse.operators.dimensions import ecosystems, live_user_ids
from ecopulse.operators.intervals import activity_flags
from ecopulse.operators.quantiles import discrete_percentiles
from ecopulse.operators.ranking import top_k_per_group
from ecopulse.sources.tables import Tables

RESOURCE_TYPES = ("resource", "resources")


def new_live_resources(t: Tables, period: Period) -> DataFrame:
    """Live resources created in the period by an existing live author."""
    r = t["resources"].where(F.col("deleted_at").isNull() & in_period("created_at", period))
    authors = live_user_ids(t).withColumnRenamed("user_id", "created_by")
    return r.join(authors, "created_by", "left_semi")


def publish_rate(t: Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """New live resources by live authors against those published, per ecosystem name.

    ``published`` counts joined bridge rows with a publication time, whenever
    it was set.
    """
    rows = (new_live_resources(t, period).select("id", "published_at")
            .join(t["resources_ecosystems"].select(F.col("resource_id").alias("id"), "ecosystem_id"), "id")
            .join(ecosystems(t), "ecosystem_id"))
    out = rows.groupBy("ecosystem").agg(
        F.count_distinct("id").alias("created"),
        flag_sum(F.col("published_at").isNotNull()).alias("published"),
    )
    return (out.withColumn("publish_rate_pct", pct("published", "created", 1))
            .orderBy(F.desc("created"), "ecosystem"))


def _ytd_counts(df: DataFrame, lo, hi, plo, phi, label: str, where=None):
    live_rows = F.col("deleted_at").isNull() if where is None else (F.col("deleted_at").isNull() & where)
    cur = F.when(live_rows, between_instants("created_at", lo, hi).cast("long"))
    prev = F.when(live_rows, between_instants("created_at", plo, phi).cast("long"))
    return F.sum(cur).alias(f"{label}_ytd"), F.sum(prev).alias(f"{label}_prev")


def entity_ytd(t: Tables, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Year-to-date live counts of users, events, resources, initiatives and organisations.

    The span is [1 January, as_of + 1 day) and the same span moved back one
    year (29 February becomes 28 February).  A count is NULL when the entity
    has no live row at all.  Each table is scanned once.
    """
    lo, hi = date(as_of.year, 1, 1), as_of + timedelta(days=1)
    plo, phi = shift_years(lo, -1), shift_years(hi, -1)
    users = t["users"].agg(*_ytd_counts(t["users"], lo, hi, plo, phi, "u"))
    resources = t["resources"].agg(*_ytd_counts(t["resources"], lo, hi, plo, phi, "r"))
    kinds = {"events": "event", "initiatives": "initiative", "organizations": "organization"}
    ent = t["platform_entities"]
    entities = ent.agg(*[c for label, kind in kinds.items()
                         for c in _ytd_counts(ent, lo, hi, plo, phi, label, F.col("entity_type") == kind)])
    def row(df: DataFrame, label: str, prefix: str) -> DataFrame:
        return df.select(F.lit(label).alias("entity"), F.col(f"{prefix}_ytd").cast("bigint").alias("ytd"),
                         F.col(f"{prefix}_prev").cast("bigint").alias("ytd_prev_year"))
    out = row(users, "users", "u")
    for label in kinds:
        out = out.unionByName(row(entities, label, label))
    return out.unionByName(row(resources, "resources", "r"))


def publish_latency_by_category(t: Tables, period: Period = Period.of("2025-10-01", "2026-02-28")) -> DataFrame:
    """Per category: live resources created in the period, published share and median wait in hours."""
    r = t["resources"].where(F.col("deleted_at").isNull() & in_period("created_at", period))
    hours = (F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("published_at")) / F.lit(3_600_000_000))
    stats = r.groupBy("category_id").agg(
        F.max("category_name").alias("category_name"),
        F.count(F.lit(1)).alias("created"),
        F.count("published_at").alias("published"),
    )
    waits = r.where(F.col("published_at").isNotNull()).withColumn("_h", hours)
    med = discrete_percentiles(waits, ["category_id"], "_h", {"p50_hours": 50})
    out = stats.join(med, stats["category_id"].eqNullSafe(med["category_id"]), "left").drop(med["category_id"])
    return (out.select("category_id", "category_name", "created", "published",
                       F.col("p50_hours").cast("double").alias("p50_hours"),
                       pct("published", "created", 1).alias("publish_pct"))
            .orderBy("category_id"))


def creator_leaderboard(t: Tables, period: Period = DEFAULT_PERIOD, k: int = 10) -> DataFrame:
    """The ``k`` live authors per ecosystem id who published most new live resources in the period."""
    r = (t["resources"].where(F.col("deleted_at").isNull() & in_period("created_at", period)
                              & F.col("published_at").isNotNull())
         .join(live_user_ids(t).withColumnRenamed("user_id", "created_by"), "created_by", "left_semi")
         .select("id", F.col("created_by").alias("author_id")))
    links = t["resources_ecosystems"].select(F.col("resource_id").alias("id"), "ecosystem_id").distinct()
    per_author = (r.join(links, "id").groupBy("ecosystem_id", "author_id")
                  .agg(F.count_distinct("id").alias("published")))
    ranked = top_k_per_group(per_author, ["ecosystem_id"], k, [F.desc("published"), F.asc("author_id")])
    return (ranked.select("ecosystem_id", F.col("rank").cast("int"), "author_id", "published")
            .orderBy("ecosystem_id", "rank"))


def stale_drafts(t: Tables, as_of: date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Live unpublished resources older than ``days`` before ``as_of``, per ecosystem id and category."""
    cutoff = as_of - timedelta(days=days)
    drafts = t["resources"].where(F.col("deleted_at").isNull() & F.col("published_at").isNull()
                                  & (F.col("created_at") < ts_lit(cutoff)))
    links = t["resources_ecosystems"].select(F.col("resource_id").alias("id"), "ecosystem_id").distinct()
    return (drafts.join(links, "id").groupBy("ecosystem_id", "category_id").agg(
        F.count_distinct("id").alias("drafts"),
        F.min("created_at").alias("oldest_created_at"),
        F.count_distinct("created_by").alias("authors"),
    ).orderBy("ecosystem_id", "category_id"))


def resource_bookmarks(t: Tables) -> DataFrame:
    """Bookmark rows that point at a resource (either spelling of the type)."""
    return t["bookmarks"].where(F.col("entity_type").isin(*RESOURCE_TYPES))


def resource_bookmark_uptake(t: Tables, period: Period = DEFAULT_PERIOD, days: int = 30) -> DataFrame:
    """Share of new live resources per category bookmarked within ``days`` of creation."""
    r = (t["resources"].where(F.col("deleted_at").isNull() & in_period("created_at", period))
         .select(F.col("id").alias("resource_id"), "created_at", "category_id", "published_at"))
    marks = (resource_bookmarks(t).where(between_instants("created_at", period.lo, period.hi + timedelta(days=days)))
             .select(F.col("entity_id").alias("resource_id"), "created_at"))
    flagged = activity_flags(r, marks, {"taken_up": (timedelta(0), timedelta(days=days))}, key="resource_id")
    out = flagged.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("created"),
        F.count("published_at").alias("published"),
        F.count_if("taken_up").alias("taken_up"),
    )
    return out.withColumn("uptake_pct", pct("taken_up", "created", 2)).orderBy("category_id")


def resource_lifecycle_funnel(t: Tables, period: Period = Period.of("2025-07-01", "2026-01-31")) -> DataFrame:
    """Monthly funnel of new live resources per category: created, published, bookmarked soon after.

    For resources created in each month of ``period``: how many were
    published at all and within 7 days of creation, and how many drew a
    resource bookmark within 7 and within 30 days of creation (bookmark time
    in ``[created_at, created_at + N days)``).  Bookmarks are joined once on
    the resource with both bands as the residual condition and reduced to
    one row per resource before the grouping.
    """
    r = (t["resources"].where(F.col("deleted_at").isNull() & in_period("created_at", period))
         .select(F.col("id").alias("resource_id"), "created_at", "category_id", "published_at"))
    marks = (resource_bookmarks(t).where(between_instants("created_at", period.lo, period.hi + timedelta(days=30)))
             .select(F.col("entity_id").alias("resource_id"), "created_at"))
    flagged = activity_flags(r, marks, {"bookmarked_7d": (timedelta(0), timedelta(days=7)),
                                        "bookmarked_30d": (timedelta(0), timedelta(days=30))}, key="resource_id")
    soon = (F.col("published_at") >= F.col("created_at")) & (
        F.col("published_at") < F.col("created_at") + F.expr("INTERVAL 7 DAYS"))
    out = flagged.groupBy(F.trunc("created_at", "month").alias("month"), "category_id").agg(
        F.count(F.lit(1)).alias("created"),
        F.count("published_at").alias("published"),
        F.count_if(soon).alias("published_7d"),
        F.count_if("bookmarked_7d").alias("bookmarked_7d"),
        F.count_if("bookmarked_30d").alias("bookmarked_30d"),
    )
    return (out.withColumn("publish_pct", pct("published", "created", 2))
            .withColumn("bookmarked_30d_pct", pct("bookmarked_30d", "created", 2))
            .orderBy("month", "category_id"))


def top_bookmarked_resources(t: Tables, period: Period = DEFAULT_PERIOD, k: int = 10) -> DataFrame:
    """The ``k`` most bookmarked resources of the period in each ecosystem, with distinct bookmarkers.

    Bookmarks are counted per ``(ecosystem, resource)`` first; the resource
    lookup and the ranking see one row per cell.
    """
    marks = (resource_bookmarks(t).where(in_period("created_at", period))
             .groupBy("ecosystem_id", F.col("entity_id").alias("resource_id"))
             .agg(F.count(F.lit(1)).alias("bookmarks"), F.count_distinct("user_id").alias("bookmarkers")))
    marks = marks.join(t["ecosystem"].select(F.col("id").alias("ecosystem_id")), "ecosystem_id",
                       "left_semi")
    res = t["resources"].select(F.col("id").alias("resource_id"), "category_name")
    cells = marks.join(res, "resource_id")
    ranked = top_k_per_group(cells, ["ecosystem_id"], k, [F.desc("bookmarks"), F.asc("resource_id")])
    return (ranked.select("ecosystem_id", F.col("rank").cast("int"), "resource_id", "category_name",
                          "bookmarks", "bookmarkers")
            .orderBy("ecosystem_id", "rank"))


def bookmark_entity_mix(t: Tables) -> DataFrame:
    """Bookmarks per month and kind of entity, with bookmarks of unknown entities counted apart."""
    b = t["bookmarks"].withColumn(
        "kind", F.when(F.col("entity_type").isin(*RESOURCE_TYPES), F.lit("resource")).otherwise(F.col("entity_type")))
    known = (t["resources"].select(F.lit("resource").alias("kind"), F.col("id").alias("entity_id"))
             .unionByName(t["platform_entities"].select(F.col("entity_type").alias("kind"),
                                                        F.col("id").alias("entity_id")))
             .withColumn("_known", F.lit(True)))
    cells = (b.groupBy(F.trunc("created_at", "month").alias("month"), "kind", "entity_id", "user_id")
             .agg(F.count(F.lit(1)).alias("n")))
    cells = cells.join(known, ["kind", "entity_id"], "left")
    return (cells.groupBy("month", "kind").agg(
        F.sum("n").alias("bookmarks"),
        F.count_distinct("user_id").alias("bookmarkers"),
        F.count_distinct("entity_id").alias("entities"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("n"))), F.lit(0)).alias("orphans"),
    ).orderBy("month", "kind"))
