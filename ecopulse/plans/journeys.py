"""Journeys of visitors: which outside sites and which pages lead them to an account."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecopulse.functions.periods import DEFAULT_PERIOD, Period, in_period, live
from ecopulse.operators.sessions import gap_sessions, next_time
from ecopulse.sources.tables import Tables

VISIT_GAP = timedelta(minutes=30)
DIRECT, NONE = "(direct)", "(none)"


def referring_site(referrer: str | Column) -> Column:
    """Host of a referrer address in lower case; ``(direct)`` if it names none."""
    host = F.regexp_extract(referrer, "://([^/?#:]*)", 1)
    return F.lower(F.coalesce(F.when(host != "", host), F.lit(DIRECT)))


def visits(views: DataFrame) -> DataFrame:
    """visitor_id, start and source of every visit in a page-view log.

    A visit ends where more than 30 minutes pass without a view; its source is
    the site that led to its first view.  Re-delivered rows count once.
    """
    views = views.where(F.col("visitor_id").isNotNull()).select("id", "visitor_id", "referrer", "viewed_at").dropDuplicates(["id"])
    labelled = gap_sessions(views, "visitor_id", "viewed_at", VISIT_GAP, order=["id"])
    first = F.min(F.struct("viewed_at", "id", "referrer"))
    return (labelled.groupBy("visitor_id", F.col("session_start").alias("start")).agg(first.alias("first"))
            .select("visitor_id", "start", referring_site(F.col("first.referrer")).alias("source")))


def _accounts(t: Tables) -> DataFrame:
    """visitor_id, user_id and created_at of every visitor with a live account."""
    users = t["users"].where(live()).select(F.col("id").alias("user_id"), "created_at")
    return t["track_visitors"].select(F.col("id").alias("visitor_id"), "user_id").join(users, "user_id")


def signup_attribution(t: Tables, period: Period = DEFAULT_PERIOD, lookback: timedelta = timedelta(days=30)) -> DataFrame:
    """Credit the period's signups to the sites that led the person here in the ``lookback`` before.

    ``first_touch`` and ``last_touch`` give a signup to the site of its earliest
    and latest visit, ``shared_credit`` deals it out by number of visits.
    Signups without a visit stand under ``(none)``, so each column adds up to
    all signups.  Only the views of people who signed up are cut into visits.
    """
    signups = _accounts(t).where(in_period("created_at", period))
    views = t["page_views"].join(signups.select("visitor_id", "created_at"), "visitor_id").where(F.col("viewed_at") <= F.col("created_at"))
    touches = visits(views).join(signups, "visitor_id").where(F.col("start") >= F.col("created_at") - F.lit(lookback))
    per_site = touches.groupBy("user_id", "source").agg(
        F.count(F.lit(1)).alias("visits"), F.min(F.struct("start", "visitor_id")).alias("first"),
        F.max(F.struct("start", (-F.col("visitor_id")).alias("other"))).alias("last"))
    signup = Window.partitionBy("user_id")
    credited = per_site.select(
        "source", (F.col("first") == F.min("first").over(signup)).cast("bigint").alias("first_touch"),
        (F.col("last") == F.max("last").over(signup)).cast("bigint").alias("last_touch"),
        (F.col("visits") / F.sum("visits").over(signup)).alias("shared_credit"))
    columns = ["first_touch", "last_touch", "shared_credit"]
    sites = credited.groupBy("source").agg(*[F.sum(c).alias(c) for c in columns])
    every = t["users"].where(live() & in_period("created_at", period)).agg(F.count(F.lit(1)).alias("n"))
    missed = every.crossJoin(sites.agg(F.coalesce(F.sum("first_touch"), F.lit(0)).alias("seen"))).withColumn("n", F.col("n") - F.col("seen")).where("n > 0")
    return sites.unionByName(missed.select(F.lit(NONE).alias("source"), F.col("n").alias("first_touch"), F.col("n").alias("last_touch"),
                                           F.col("n").cast("double").alias("shared_credit"))).orderBy("source")


def site_paths(t: Tables) -> DataFrame:
    """visitor_id, start, source and signed_up of each visit up to the visitor's signup, if any.

    Visitors whose account is older than their first view are left out.
    """
    visitors = t["track_visitors"].select(F.col("id").alias("visitor_id")).join(
        _accounts(t).select("visitor_id", "created_at"), "visitor_id", "left")
    known = visits(t["page_views"].join(visitors.select("visitor_id"), "visitor_id", "left_semi")).join(visitors, "visitor_id")
    # a visitor with an account has no visit up to the signup exactly if the account is older than the first view
    return known.where(F.col("created_at").isNull() | (F.col("start") <= F.col("created_at"))).select(
        "visitor_id", "start", "source", F.col("created_at").isNotNull().alias("signed_up"))


def referrer_removal_effect(t: Tables) -> DataFrame:
    """Share of signups that would be lost without each outside site.

    The order in which visitors come through the sites is a Markov chain that
    ends in a signup or in nothing.  Without a site, all that would reach it
    end in nothing: the loss is the chance to pass the site times the chance
    to sign up from there.  Steps are counted on the cluster; a row per pair
    of sites that follow each other comes to the driver for the linear system,
    so its size depends on the number of sites, not of visits.
    """
    paths = site_paths(t)
    order = Window.partitionBy("visitor_id").orderBy("start")
    end = F.when(F.col("signed_up"), F.lit("signup")).otherwise(F.lit("lost"))
    # sources get a prefix, so that none can be taken for a start or an end
    site = F.concat(F.lit("/"), "source")
    steps = paths.select(F.coalesce(F.lag(site).over(order), F.lit("start")).alias("a"), site.alias("b"),
                         F.when(F.lead("source").over(order).isNull(), end).alias("end"))
    counted = steps.select("a", "b").unionByName(steps.where("end IS NOT NULL").select(F.col("b").alias("a"), F.col("end").alias("b"))).groupBy("a", "b").count()
    effects = removal_effects([tuple(r) for r in counted.collect()])
    found = t["page_views"].sparkSession.createDataFrame(effects, "source string, removal_effect double, share double")
    return paths.groupBy("source").agg(F.count_distinct("visitor_id").alias("visitors")).join(found, "source").select(
        "source", "visitors", "removal_effect", "share").orderBy("source")


def removal_effects(steps: list[tuple[str, str, int]]) -> list[tuple[str, float | None, float | None]]:
    """Site, loss of signups without it, and its share of all losses, from counted steps between ``start``, ``/site`` and the ends."""
    states = ["start", *sorted({a for a, _, _ in steps} - {"start"})]
    at = {state: i for i, state in enumerate(states)}
    moves, signup = np.zeros((len(states), len(states))), np.zeros(len(states))
    total = np.zeros(len(states))
    for a, b, n in steps:
        total[at[a]] += n
        if b in at:
            moves[at[a], at[b]] += n
        elif b == "signup":
            signup[at[a]] += n
    if not steps:
        return []
    stays = np.linalg.inv(np.eye(len(states)) - moves / total[:, None])
    chance = stays @ (signup / total)
    lost = (stays[0] / stays.diagonal() * chance)[1:]
    if chance[0] <= 0:
        return [(s[1:], None, None) for s in states[1:]]
    return [(s[1:], float(x / chance[0]), float(x / lost.sum())) for s, x in zip(states[1:], lost, strict=True)]


def resource_signup_paths(t: Tables, within: timedelta = timedelta(days=7)) -> DataFrame:
    """Per resource page: visitors who saw it, then the sign-up page, then had an account, then acted.

    The steps follow each other in this order, all ``within`` the given time of
    one view of the page.  Of each later step only the next instant matters,
    so no pair of events is built.
    """
    views = t["page_views"].where(F.col("visitor_id").isNotNull() & (F.col("path").startswith("/resources/") | (F.col("path") == "/signup")))
    views = next_time(views.select("visitor_id", "path", "viewed_at"), "visitor_id", "viewed_at", F.col("path") == "/signup", "signup_page_at")
    accounts = _accounts(t)
    actions = t["user_actions"].select("user_id", F.col("created_at").alias("acted_at")).join(accounts.select("user_id", "created_at").distinct(), "user_id")
    acted = actions.where(F.col("acted_at") >= F.col("created_at")).groupBy("user_id").agg(F.min("acted_at").alias("acted_at"))
    people = accounts.join(acted, "user_id", "left").select("visitor_id", "created_at", "acted_at")

    # most views lead nowhere; only the others need the visitor's account
    end = F.col("viewed_at") + F.lit(within)
    pages = views.where(F.col("path") != "/signup").groupBy("visitor_id", "path").agg(
        F.max(F.coalesce(F.col("signup_page_at") < end, F.lit(False))).alias("saw"),
        F.collect_set(F.when(F.col("signup_page_at") < end, F.struct("viewed_at", "signup_page_at"))).alias("views"))
    plain = pages.where(~F.col("saw")).select("path", *[F.lit(0).alias(c) for c in ("saw", "signed", "acted")])
    reached = pages.where("saw").join(people, "visitor_id", "left")

    def some(step: str) -> Column:
        """Some view was followed by the sign-up page, the account and then ``step`` in time."""
        return F.coalesce(F.exists("views", lambda v: (v["signup_page_at"] <= F.col("created_at")) & (F.col(step) < v["viewed_at"] + F.lit(within))), F.lit(False)).cast("int")

    steps = plain.unionByName(reached.select("path", F.lit(1).alias("saw"), some("created_at").alias("signed"), some("acted_at").alias("acted")))
    return steps.groupBy("path").agg(F.count(F.lit(1)).alias("visitors"), F.sum("saw").alias("saw_signup_page"), F.sum("signed").alias("signed_up"),
                                     F.sum("acted").alias("acted")).orderBy("path")
