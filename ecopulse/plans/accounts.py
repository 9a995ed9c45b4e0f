"""Accounts: duplicate emails, deletions, verification latency and membership overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopulse.functions.metrics import exact_mean_scaled
from ecopulse.functions.periods import DEFAULT_PERIOD, Period
from ecopulse.functions.text import email_key, non_blank, strip_spaces
from ecopulse.operators.components import connected_groups
from ecopulse.operators.dimensions import cohort, live_user_ids
from ecopulse.operators.quantiles import discrete_percentiles
from ecopulse.sources.tables import Tables


def duplicate_account_emails(t: Tables) -> DataFrame:
    """Live accounts sharing one email once case and outer white space are ignored.

    The id list of one key is bounded by the accounts that share a single
    address, not by the size of the table.
    """
    u = t["users"].where(F.col("deleted_at").isNull()).withColumn("email_key", email_key("email"))
    out = u.groupBy("email_key").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sort_array(F.collect_list("id")).alias("user_ids"),
        F.min("created_at").alias("first_created_at"),
    )
    return out.where(F.col("accounts") >= 2).orderBy(F.desc("accounts"), "email_key")


def account_identity_map(t: Tables) -> DataFrame:
    """Accounts that belong to one person: ``person_id`` is the person's smallest account id.

    Accounts are linked if they share an email once case and outer spaces are
    ignored, or signed in from one browser; a chain of links makes one person.
    Deleted accounts count.  Every account is linked with the smallest id of its
    email and of its browsers, so a shared address costs one link per account.
    """
    ids = t["users"].select(F.col("id").alias("user_id"))
    emails = t["users"].where(non_blank("email")).select(F.lower(strip_spaces("email")).alias("shared"), F.col("id").alias("user_id"))
    browsers = (t["page_views"].where(F.col("visitor_id").isNotNull() & F.col("user_id").isNotNull())
                .select(F.col("visitor_id").alias("shared"), "user_id").distinct().join(ids, "user_id", "left_semi"))

    def linked(users: DataFrame) -> DataFrame:
        first = users.groupBy("shared").agg(F.min("user_id").alias("dst"), F.max("user_id").alias("_last")).where("dst < _last")
        return users.join(first, "shared").select(F.col("user_id").alias("src"), "dst")

    groups = connected_groups(linked(emails).unionByName(linked(browsers)))
    people = groups.groupBy("group").agg(F.min("node").alias("person_id"), F.count(F.lit(1)).alias("accounts"))
    found = groups.join(people, "group").select(F.col("node").alias("user_id"), "person_id", "accounts")
    return (ids.join(found, "user_id", "left")
            .select("user_id", F.coalesce("person_id", "user_id").alias("person_id"),
                    F.coalesce("accounts", F.lit(1).cast("bigint")).alias("accounts")).orderBy("user_id"))


def account_deletions_monthly(t: Tables) -> DataFrame:
    """Accounts deleted per month: verified share, how many ever acted and median lifetime in days."""
    deleted = (t["users"].where(F.col("deleted_at").isNotNull())
               .select(F.col("id").alias("user_id"), "verified_at",
                       F.trunc("deleted_at", "month").alias("month"),
                       F.timestamp_diff("DAY", F.col("created_at"), F.col("deleted_at")).alias("lifetime_days")))
    actors = (t["user_actions"].where(F.col("user_id").isNotNull()).select("user_id").distinct()
              .withColumn("_acted", F.lit(True)))
    rows = deleted.join(actors, "user_id", "left")
    stats = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("deleted"),
        F.count("verified_at").alias("verified"),
        F.count("_acted").alias("ever_acted"),
    )
    med = discrete_percentiles(rows, ["month"], "lifetime_days", {"p50_lifetime_days": 50},
                               max_values=None)
    return stats.join(med, "month", "left").orderBy("month")


def verification_latency(t: Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Median, 90th percentile and mean hours from signup to verification per ecosystem name."""
    c = cohort(t, period, "verified_at").where(F.col("verified_at").isNotNull())
    eco = t["ecosystem"].select(F.col("id").alias("ecosystem_id"), F.col("name").alias("ecosystem"))
    names = (t["users_ecosystems"].join(eco, "ecosystem_id")
             .select("user_id", "ecosystem").distinct())
    secs = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("verified_at"))
    rows = c.join(names, "user_id").withColumn("_us", secs)
    stats = rows.groupBy("ecosystem").agg(F.count(F.lit(1)).alias("verified_users"),
                                          exact_mean_scaled("_us", 3_600_000_000).alias("mean_hours"))
    q = discrete_percentiles(rows, ["ecosystem"], "_us", {"_p50": 50, "_p90": 90})
    out = stats.join(q, "ecosystem")
    return (out.select("ecosystem", "verified_users",
                       (F.col("_p50") / F.lit(3_600_000_000)).alias("p50_hours"),
                       (F.col("_p90") / F.lit(3_600_000_000)).alias("p90_hours"),
                       "mean_hours")
            .orderBy("ecosystem"))


def ecosystem_member_overlap(t: Tables) -> DataFrame:
    """Live members shared by each pair of ecosystem names, with the Jaccard index.

    Pairs are formed per user from that user's own (few) ecosystem names, so
    the work grows with memberships, never with members squared.
    """
    eco = t["ecosystem"].select(F.col("id").alias("ecosystem_id"), F.col("name").alias("ecosystem"))
    members = (t["users_ecosystems"].join(eco, "ecosystem_id")
               .join(live_user_ids(t), "user_id", "left_semi")
               .select("user_id", "ecosystem").distinct())
    sizes = members.groupBy("ecosystem").agg(F.count(F.lit(1)).alias("members"))
    a = members.select("user_id", F.col("ecosystem").alias("ecosystem_a"))
    b = members.select("user_id", F.col("ecosystem").alias("ecosystem_b"))
    shared = (a.join(b, "user_id").where(F.col("ecosystem_a") < F.col("ecosystem_b"))
              .groupBy("ecosystem_a", "ecosystem_b").agg(F.count(F.lit(1)).alias("shared")))
    sa = sizes.select(F.col("ecosystem").alias("ecosystem_a"), F.col("members").alias("members_a"))
    sb = sizes.select(F.col("ecosystem").alias("ecosystem_b"), F.col("members").alias("members_b"))
    out = shared.join(sa, "ecosystem_a").join(sb, "ecosystem_b")
    jac = F.col("shared") / (F.col("members_a") + F.col("members_b") - F.col("shared"))
    return (out.select("ecosystem_a", "ecosystem_b", "shared", "members_a", "members_b", jac.alias("jaccard"))
            .orderBy("ecosystem_a", "ecosystem_b"))
