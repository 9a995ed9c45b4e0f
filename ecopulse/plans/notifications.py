"""Notifications: reach per ecosystem and template, follow-through and weekly load."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecopulse.functions.metrics import pct, ratio
from ecopulse.functions.periods import DEFAULT_PERIOD, Period, between_instants, in_period, ts_lit, week_start
from ecopulse.operators.dimensions import live_user_ids, memberships
from ecopulse.operators.sessions import followed_within, preceding_count
from ecopulse.sources.tables import Tables


def notification_reach(t: Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Deliveries sent in the period and distinct recipients per recipient ecosystem and template.

    Deliveries to deleted users and of unknown notifications (NULL template)
    drop out.  A delivery counts once per membership row of its recipient;
    NULL, unknown and membership-less recipients form the NULL ecosystem.
    Deliveries are first counted per ``(recipient, template)``; deliveries
    without a recipient skip the user joins entirely.
    """
    d = (t["notification_user"].where(in_period("sent_at", period) & F.col("template").isNotNull())
         .groupBy("user_id", "template").agg(F.count(F.lit(1)).alias("n")))
    users = t["users"].select(F.col("id").alias("user_id"), F.col("deleted_at"), F.lit(True).alias("_known"))
    known = (d.where(F.col("user_id").isNotNull()).join(users, "user_id", "left")
             .where(F.col("deleted_at").isNull()))
    matched = (known.where(F.col("_known").isNotNull()).join(memberships(t, "left"), "user_id", "left")
               .select("user_id", "template", "n", "ecosystem"))
    unmatched = (known.where(F.col("_known").isNull())
                 .select("user_id", "template", "n", F.lit(None).cast("string").alias("ecosystem")))
    anonymous = (d.where(F.col("user_id").isNull())
                 .select("user_id", "template", "n", F.lit(None).cast("string").alias("ecosystem")))
    rows = matched.unionByName(unmatched).unionByName(anonymous)
    return (rows.groupBy("ecosystem", F.col("template").alias("notification_type"))
            .agg(F.sum("n").alias("total_sent"), F.count_distinct("user_id").alias("unique_recipients"))
            .orderBy(F.asc_nulls_first("ecosystem"), F.desc("total_sent"), "notification_type"))


def notification_followthrough(t: Tables, period: Period = DEFAULT_PERIOD,
                               within: timedelta = timedelta(hours=24)) -> DataFrame:
    """Share of deliveries to live users followed by an action of the recipient within ``within``."""
    d = (t["notification_user"].where(in_period("sent_at", period) & F.col("template").isNotNull())
         .join(live_user_ids(t), "user_id", "left_semi").select("id", "user_id", "template", "sent_at"))
    lo, hi = period.widen(after=within)
    actions = (t["user_actions"].where(between_instants("created_at", lo, hi) & F.col("user_id").isNotNull())
               .select("user_id", "created_at"))
    flagged = followed_within(d, actions, "user_id", "sent_at", "created_at", timedelta(0), within,
                              bucket=max(within, timedelta(days=1)))
    out = flagged.groupBy("template").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("user_id").alias("recipients"),
        F.count_if("followed").alias("followed"),
    )
    return out.withColumn("followthrough_pct", pct("followed", "deliveries", 2)).orderBy("template")


def template_fatigue(t: Tables, period: Period = DEFAULT_PERIOD, within: timedelta = timedelta(hours=24),
                     lookback: timedelta = timedelta(days=7), bands: tuple[int, ...] = (1, 3, 6, 11)) -> DataFrame:
    """Follow-through of deliveries by how many deliveries the recipient got in the ``lookback`` before.

    Deliveries are those of ``notification_followthrough`` (period, known
    template, live recipient) with the same follow-through rule.  ``load`` is
    the number of the recipient's deliveries (any template, the unknown
    included) sent in ``[sent_at - lookback, sent_at)``; rows are grouped by
    load band, the bands starting at 0 and at each value of ``bands``.  Both
    checks are range-frame windows over ``(recipient, time bucket)``
    partitions, so an over-messaged recipient never lands in one task whole.
    """
    d = (t["notification_user"].where(in_period("sent_at", period) & F.col("template").isNotNull())
         .join(live_user_ids(t), "user_id", "left_semi").select("id", "user_id", "template", "sent_at"))
    lo, hi = period.widen(before=lookback, after=within)
    earlier = (t["notification_user"].where(F.col("user_id").isNotNull() & between_instants("sent_at", lo, period.hi))
               .select("user_id", "sent_at"))
    loaded = preceding_count(d, earlier, "user_id", "sent_at", "sent_at", lookback,
                             bucket=max(lookback, timedelta(days=7)), name="load")
    actions = (t["user_actions"].where(between_instants("created_at", period.lo, hi) & F.col("user_id").isNotNull())
               .select("user_id", "created_at"))
    flagged = followed_within(loaded, actions, "user_id", "sent_at", "created_at", timedelta(0), within,
                              bucket=max(within, timedelta(days=1)))
    starts = (0,) + tuple(bands)
    band_lo = F.lit(0)
    for b in bands:
        band_lo = F.when(F.col("load") >= b, F.lit(b)).otherwise(band_lo)
    labels = {s: (f"{s}-{e - 1}" if e - 1 > s else f"{s}") for s, e in zip(starts, starts[1:])}
    labels[starts[-1]] = f"{starts[-1]}+"
    label = F.create_map(*[x for s, text in labels.items() for x in (F.lit(s), F.lit(text))])[band_lo]
    out = flagged.groupBy(band_lo.alias("load_from"), label.alias("prior_deliveries")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("user_id").alias("recipients"),
        F.count_if("followed").alias("followed"),
    )
    return (out.withColumn("followthrough_pct", pct("followed", "deliveries", 2)).orderBy("load_from")
            .drop("load_from"))


def notification_load(t: Tables, first_week: date = date(2025, 12, 1), last_week: date = date(2026, 3, 2),
                      heavy: int = 10) -> DataFrame:
    """Weekly deliveries per recipient id: total, recipients, maximum and heavy recipients."""
    first_week, last_week = week_start(first_week), week_start(last_week)
    d = t["notification_user"].where(F.col("user_id").isNotNull()
                                     & between_instants("sent_at", first_week, last_week + timedelta(days=7)))
    per_user = (d.groupBy(F.date_trunc("week", "sent_at").cast("date").alias("week"), "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    out = per_user.groupBy("week").agg(
        F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("recipients"),
        F.max("n").alias("max_per_recipient"), F.count_if(F.col("n") >= heavy).alias("heavy_recipients"))
    return (out.withColumn("mean_per_recipient", ratio("deliveries", "recipients", 2)).orderBy("week"))


def notification_open_curve(t: Tables, until: datetime = datetime(2026, 3, 10)) -> DataFrame:
    """Share of deliveries opened within each number of hours, per template (the Kaplan-Meier estimate).

    A delivery is opened at its first opening or click at or after sending; events
    dated earlier come from wrong clocks.  One that is still unopened at ``until``,
    where the log ends, counts for the hours up to then and no longer, so recent
    deliveries do not lower the share.  Deliveries to deleted accounts are left out.
    """
    deleted = t["users"].where(F.col("deleted_at").isNotNull()).select(F.col("id").alias("user_id"))
    sent = t["notification_user"].where((F.col("sent_at") < ts_lit(until)) & F.col("template").isNotNull()).join(deleted, "user_id", "left_anti")
    events = t["notification_events"].where(F.col("event_type").isin("opened", "clicked") & (F.col("occurred_at") < ts_lit(until)))
    opened = sent.select("id", "template", "sent_at").join(
        events.select("delivery_id", "occurred_at"), (F.col("id") == F.col("delivery_id")) & (F.col("occurred_at") >= F.col("sent_at")), "left")
    opened = opened.groupBy("id", "template", "sent_at").agg(F.min("occurred_at").alias("opened_at"))
    hours = F.timestamp_diff("HOUR", F.col("sent_at"), F.coalesce("opened_at", ts_lit(until)))
    by_hour = opened.groupBy("template", hours.alias("hour")).agg(F.count(F.lit(1)).alias("n"), F.count("opened_at").alias("opened"))
    at_risk = F.sum("n").over(Window.partitionBy("template").orderBy(F.desc("hour")))
    curve = by_hour.withColumn("at_risk", at_risk).where("opened > 0")
    unopened = F.product(1 - F.col("opened") / F.col("at_risk")).over(Window.partitionBy("template").orderBy("hour"))
    return curve.select("template", "hour", "at_risk", "opened", (1 - unopened).alias("opened_share")).orderBy("template", "hour")
