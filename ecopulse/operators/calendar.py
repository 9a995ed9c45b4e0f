"""Dense calendars of days, weeks and months to report zeros where nothing happened.

Calendars are generated with ``sequence`` + ``explode`` on the dimension they
belong to, never with a cross join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecopulse.functions.periods import date_lit


def day_sequence(start: date, end: date) -> Column:
    return F.sequence(date_lit(start), date_lit(end), F.expr("INTERVAL 1 DAY"))


def week_sequence(start: date, end: date) -> Column:
    return F.sequence(date_lit(start), date_lit(end), F.expr("INTERVAL 7 DAY"))


def month_sequence(start: date, end: date) -> Column:
    return F.sequence(date_lit(start), date_lit(end), F.expr("INTERVAL 1 MONTH"))


def per_row(df: DataFrame, seq: Column, name: str) -> DataFrame:
    """Every row of ``df`` repeated once per element of ``seq`` (in column ``name``)."""
    return df.withColumn(name, F.explode(seq))


def single(spark: SparkSession, seq: Column, name: str) -> DataFrame:
    """A one-column frame holding the elements of ``seq``."""
    return spark.range(1).select(F.explode(seq).alias(name))
