"""Exact discrete percentiles by counting, not by collecting values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def discrete_percentiles(df: DataFrame, group: list[str], value: str, percents: dict[str, int],
                         bins: int = 4096, max_values: int | None = 1_000_000, max_rounds: int = 8) -> DataFrame:
    """For each group and ``name -> p``, the smallest value ``h`` with at least p% of values <= h.

    NULL values are ignored and the comparison ``100 * cumulative >= p * n``
    is exact integer arithmetic.  Values are first reduced to ``(group,
    value, count)``.  A group whose distinct values are few is then scanned
    in value order directly.  Otherwise its candidate range is narrowed by
    histogram rounds: the range is cut into ``bins`` equal bins, counts per
    bin (a bounded number of rows per group) locate the bin holding the
    wanted rank, and the next round looks only inside that bin.  Rounds stop
    once no candidate range holds more than ``max_values`` distinct values,
    so the final ordered pass never puts a large group's whole value domain
    into one task.  ``max_values=None`` skips the rounds (and the pass that
    counts distinct values) for values from a small fixed domain, such as
    whole days between two dates.  Returns ``group`` columns plus one column
    per name.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(*group, F.col(value).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c")))
    wanted = F.explode(F.array(*[F.struct(F.lit(n).alias("_name"), F.lit(p).alias("_p"))
                                 for n, p in percents.items()]))
    targets = (counts.groupBy(*group).agg(F.sum("_c").alias("_n"), F.min("_v").alias("_lo"),
                                          F.max("_v").alias("_hi"), F.count(F.lit(1)).alias("_d"))
               .select(*group, "_n", "_lo", "_hi", "_d", F.lit(0).cast("bigint").alias("_below"),
                       wanted.alias("_w"))
               .select(*group, "_w._name", "_w._p", "_n", "_lo", "_hi", "_d", "_below"))
    keys = [*group, "_name"]

    def in_range(t: DataFrame) -> DataFrame:
        # Group columns are renamed on the small side, and NULL group values
        # are a group like any other.
        t = t.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], "_name", "_p", "_n", "_lo", "_hi",
                     "_below")
        on = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)]
        return (counts.join(t, on).where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
                .select(*group, "_name", "_p", "_n", "_lo", "_hi", "_below", "_v", "_c"))

    for _ in range(max_rounds if max_values is not None else 0):
        biggest = targets.agg(F.max("_d")).first()[0]
        if biggest is None or biggest <= max_values:
            break
        rows = in_range(targets)
        width = (F.col("_hi") - F.col("_lo")).cast("double") + F.lit(1.0)
        b = F.floor((F.col("_v") - F.col("_lo")).cast("double") * F.lit(float(bins)) / width)
        per_bin = rows.groupBy(*keys, "_p", "_n", "_below", b.alias("_b")).agg(
            F.sum("_c").alias("_bc"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax"),
            F.count(F.lit(1)).alias("_bd"))
        running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        per_bin = per_bin.withColumn("_cum", F.sum("_bc").over(running))
        reached = F.col("_below") + F.col("_cum")
        chosen = (per_bin.where(reached * 100 >= F.col("_p") * F.col("_n"))
                  .groupBy(*keys, "_p", "_n", "_below")
                  .agg(F.min(F.struct("_b", "_bmin", "_bmax", "_bd", (F.col("_cum") - F.col("_bc")).alias("_prior")))
                       .alias("_t")))
        narrowed = chosen.select(*keys, "_p", "_n", F.col("_t._bmin").alias("_lo"), F.col("_t._bmax").alias("_hi"),
                                 F.col("_t._bd").alias("_d"), (F.col("_below") + F.col("_t._prior")).alias("_below"))
        # A few rows per group and percentile, kept so later rounds do not recompute earlier ones.
        narrowed = narrowed.persist()
        narrowed.count()
        targets = narrowed

    rows = in_range(targets)
    running = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = rows.withColumn("_cum", F.col("_below") + F.sum("_c").over(running))
    picked = (ranked.where(F.col("_cum") * 100 >= F.col("_p") * F.col("_n"))
              .groupBy(*keys).agg(F.min("_v").alias("_h")))
    out = picked.groupBy(*group).agg(*[F.max(F.when(F.col("_name") == n, F.col("_h"))).alias(n)
                                       for n in percents])
    return out
