"""Growth flags: unhealthy ecosystems and content demand the supply does not meet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopulse.functions.metrics import flag_sum, pct, ratio
from ecopulse.functions.periods import DEFAULT_PERIOD, Period, in_period
from ecopulse.operators.dimensions import categories, memberships, without_deleted_users
from ecopulse.operators.ranking import top_k
from ecopulse.plans.activation import activated_cohort
from ecopulse.plans.content import new_live_resources, resource_bookmarks
from ecopulse.sources.tables import Tables


def ecosystem_health_flags(t: Tables, period: Period = DEFAULT_PERIOD, min_verification: float = 60,
                           min_activation: float = 40, days: int = 7) -> DataFrame:
    """Ecosystems whose new users verify or activate too rarely.

    Both rates count bridge rows over distinct users (as in the signup and
    activation reports) and are compared with the thresholds after rounding.
    """
    flagged = activated_cohort(t, period, days, "verified_at").join(memberships(t), "user_id")
    out = flagged.groupBy("ecosystem").agg(
        F.count_distinct("user_id").alias("signups"),
        flag_sum(F.col("verified_at").isNotNull()).alias("_verified"),
        flag_sum(F.col("activated")).alias("_activated"),
    )
    out = out.select("ecosystem", "signups", pct("_verified", "signups", 2).alias("verification_pct"),
                     pct("_activated", "signups", 2).alias(f"activation_{days}d_pct"))
    keep = (F.col("verification_pct") < min_verification) | (F.col(f"activation_{days}d_pct") < min_activation)
    return out.where(keep).orderBy("verification_pct", "ecosystem")


def _supply(t: Tables, period: Period) -> DataFrame:
    """Distinct new live resources by live authors per ``(ecosystem_id, category_id)``."""
    links = t["resources_ecosystems"].select(F.col("resource_id").alias("id"), "ecosystem_id")
    return (new_live_resources(t, period).select("id", "category_id").join(links, "id")
            .groupBy("ecosystem_id", "category_id").agg(F.count_distinct("id").alias("resources_created")))


def _demand(t: Tables, period: Period) -> DataFrame:
    """Bookmarks of the period on any resource per ``(bookmark ecosystem_id, resource category_id)``.

    Bookmarks by known deleted users drop.  Rows are counted per
    ``(user, ecosystem, resource)`` before the user check and per
    ``(ecosystem, resource)`` before the resource lookup, so a popular
    resource reaches the join as one row per ecosystem.
    """
    marks = (resource_bookmarks(t).where(in_period("created_at", period))
             .groupBy("user_id", "ecosystem_id", "entity_id").agg(F.count(F.lit(1)).alias("n")))
    marks = (without_deleted_users(marks, t, "user_id")
             .groupBy("ecosystem_id", "entity_id").agg(F.sum("n").alias("n")))
    res = t["resources"].select(F.col("id").alias("entity_id"), "category_id")
    return (marks.join(res, "entity_id").groupBy("ecosystem_id", "category_id")
            .agg(F.sum("n").alias("bookmarks")))


def _named(df: DataFrame, t: Tables) -> DataFrame:
    eco = t["ecosystem"].select(F.col("id").alias("ecosystem_id"), F.col("name").alias("ecosystem"))
    return df.join(eco, "ecosystem_id").join(categories(t), "category_id", "left")


def content_demand_gap(t: Tables, period: Period = DEFAULT_PERIOD, min_bookmarks: int = 5,
                       limit: int = 200) -> DataFrame:
    """Ecosystem categories with many bookmarks per new resource.

    Demand is matched to supply on both ids, so categories without new
    resources (and NULL categories) never appear; see
    ``unmet_content_demand`` for those.
    """
    cells = (_supply(t, period).join(_demand(t, period), ["ecosystem_id", "category_id"])
             .where(F.col("bookmarks") >= min_bookmarks))
    out = _named(cells, t).withColumn("bookmarks_per_resource", ratio("bookmarks", "resources_created", 2))
    ranked = top_k(out, limit, F.desc("bookmarks_per_resource"), F.asc("ecosystem_id"), F.asc("category_id"))
    return ranked.select("ecosystem", "category", "resources_created", "bookmarks", "bookmarks_per_resource")


def unmet_content_demand(t: Tables, period: Period = DEFAULT_PERIOD, min_bookmarks: int = 5,
                         limit: int = 200) -> DataFrame:
    """Ecosystem categories with bookmark demand, including those with no new resources at all.

    Zero-supply cells have a NULL ratio and sort first, by bookmarks.
    """
    demand = _demand(t, period).where(F.col("category_id").isNotNull() & (F.col("bookmarks") >= min_bookmarks))
    cells = demand.join(_supply(t, period), ["ecosystem_id", "category_id"], "left")
    out = (_named(cells, t)
           .withColumn("resources_created", F.coalesce("resources_created", F.lit(0)).cast("bigint"))
           .withColumn("bookmarks_per_resource", ratio("bookmarks", "resources_created", 2)))
    order = [F.col("bookmarks_per_resource").isNotNull(),
             F.when(F.col("bookmarks_per_resource").isNull(), -F.col("bookmarks")),
             F.desc("bookmarks_per_resource"), F.asc("ecosystem_id"), F.asc("category_id")]
    ranked = top_k(out, limit, *order)
    return ranked.select("ecosystem", "category", "resources_created", "bookmarks", "bookmarks_per_resource")
