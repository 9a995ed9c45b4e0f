"""How far the rates of an ecosystem may be off by chance: bootstrap ranges over its people."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopulse.functions.metrics import flag_sum, pct
from ecopulse.functions.periods import DEFAULT_PERIOD, Period, in_period
from ecopulse.operators.dimensions import ecosystems, memberships, without_deleted_users
from ecopulse.plans.activation import activated_cohort
from ecopulse.plans.content import new_live_resources
from ecopulse.sources.tables import Tables

DRAWS = 2000
CELLS_AT_ONCE = 4_000_000


def resampled_range(hits: np.ndarray, rows: np.ndarray, people: np.ndarray, seed: int = 0) -> tuple[float, float]:
    """2.5th and 97.5th percentile of the rate in percent when as many people are drawn anew with replacement.

    ``people[i]`` persons have ``rows[i]`` rows each, ``hits[i]`` of which count.  Persons
    with equal figures are drawn together, so the work depends on how many different
    figures there are, not on the number of people.
    """
    rng, share, rates = np.random.default_rng(seed), people / people.sum(), []
    step = max(1, CELLS_AT_ONCE // len(people))
    for done in range(0, DRAWS, step):
        drawn = rng.multinomial(people.sum(), share, size=min(step, DRAWS - done))
        rates.append(100 * (drawn @ hits) / (drawn @ rows))
    low, high = np.percentile(np.concatenate(rates), [2.5, 97.5])
    return float(low), float(high)


def _range_of_group(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["hits", "rows"])
    hits, rows, people = (group[c].to_numpy(dtype="int64") for c in ("hits", "rows", "people"))
    rate, ecosystem = group["rate"].iloc[0], group["ecosystem"].iloc[0]
    low, high = resampled_range(hits, rows, people, crc32(f"{rate} {ecosystem}".encode()))
    return pd.DataFrame({"rate": [rate], "ecosystem": [ecosystem], "persons": [people.sum()], "hits": [hits @ people], "rows": [rows @ people],
                         "measured": [group["measured"].any()], "low": [low], "high": [high]})


def _activation(t: Tables, period: Period) -> DataFrame:
    flagged = activated_cohort(t, period).join(memberships(t), "user_id")
    return (flagged.groupBy("ecosystem", "user_id").agg(flag_sum(F.col("activated")).alias("hits"))
            .select("ecosystem", "hits", F.lit(1).cast("bigint").alias("rows"), F.lit(1).cast("bigint").alias("people"), F.lit(True).alias("measured")))


def _failed_searches(t: Tables, period: Period) -> DataFrame:
    """A search without a known searcher is a person of its own; these are only counted, never grouped by person."""
    found = F.col("results_count")
    cells = t["track_search_results"].where(in_period("created_at", period)).groupBy("ecosystem_id", "created_by").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(found == 0).alias("hits"), (F.count(found) > 0).alias("measured"))
    cells = without_deleted_users(cells, t, "created_by").join(ecosystems(t), "ecosystem_id", "left")
    known = (cells.where(F.col("created_by").isNotNull()).groupBy("ecosystem", "created_by")
             .agg(F.sum("hits").alias("hits"), F.sum("rows").alias("rows"), F.bool_or("measured").alias("measured"))
             .select("ecosystem", "hits", "rows", F.lit(1).cast("bigint").alias("people"), "measured"))
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    anonymous = cells.where(F.col("created_by").isNull()).select("ecosystem", "measured", F.inline(F.array(
        F.struct(one.alias("hits"), one.alias("rows"), F.col("hits").alias("people")),
        F.struct(none.alias("hits"), one.alias("rows"), (F.col("rows") - F.col("hits")).alias("people")))))
    return known.unionByName(anonymous.where(F.col("people") > 0))


def _publishing(t: Tables, period: Period) -> DataFrame:
    links = t["resources_ecosystems"].select(F.col("resource_id").alias("id"), "ecosystem_id")
    rows = new_live_resources(t, period).select("id", "created_by", "published_at").join(links, "id").join(ecosystems(t), "ecosystem_id")
    return (rows.groupBy("ecosystem", "created_by")
            .agg(flag_sum(F.col("published_at").isNotNull()).alias("hits"), F.count_distinct("id").alias("rows"))
            .select("ecosystem", "hits", "rows", F.lit(1).cast("bigint").alias("people"), F.lit(True).alias("measured")))


def rate_error_ranges(t: Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Activation, failed-search and publish rate per ecosystem name with a 95% range.

    The rates are those of ``activation_rate``, ``search_quality`` and ``publish_rate``.
    People are drawn with all their rows, since the searches of one person are alike.
    Two ecosystems whose ranges overlap widely may differ by chance only.  A rate
    that is NULL has no range.
    """
    rates = {"activation": _activation, "failed_search": _failed_searches, "publishing": _publishing}
    figures = None
    for name, people_of in rates.items():
        people = people_of(t, period).withColumn("rate", F.lit(name))
        figures = people if figures is None else figures.unionByName(people)
    alike = figures.groupBy("rate", "ecosystem", "hits", "rows").agg(F.sum("people").alias("people"), F.bool_or("measured").alias("measured"))
    ranges = alike.groupBy("rate", "ecosystem").applyInPandas(
        _range_of_group, "rate string, ecosystem string, persons bigint, hits bigint, rows bigint, measured boolean, low double, high double")
    value = F.when(F.col("rate") == "publishing", pct("hits", "rows", 1)).otherwise(pct("hits", "rows", 2))
    return ranges.select("rate", "ecosystem", "persons", *[F.when(F.col("measured"), column).alias(name) for name, column in (
        ("pct", value), ("low", F.col("low")), ("high", F.col("high")))]).orderBy("rate", "ecosystem")
