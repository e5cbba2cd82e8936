"""Row filters and quality rules of the silver and gold layers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.timeutil import as_of_literal, shifted_literal

OK = "OK"
NEGATIVE_VALUE = "NEGATIVE_VALUE"
IMPLAUSIBLE_HIGH = "IMPLAUSIBLE_HIGH"
PM25_EXCEEDS_PM10 = "PM25_EXCEEDS_PM10"
SPIKE = "SPIKE"

# Plausible PM2.5 range in µg/m³, both ends kept.
PM25_MIN = 0.0
PM25_MAX = 1000.0


def quality_flag(pm2_5: Column | str = "pm2_5", pm10: Column | str = "pm10",
                 added_rules: Mapping[str, Column] | None = None) -> Column:
    """First matching rule: below 0, above 1000, above a non-null PM10, else OK.

    `added_rules` maps further flags to their conditions, tried in order after the built-in ones.
    """
    p = F.col(pm2_5) if isinstance(pm2_5, str) else pm2_5
    c = F.col(pm10) if isinstance(pm10, str) else pm10
    flag = (
        F.when(p < PM25_MIN, F.lit(NEGATIVE_VALUE))
        .when(p > PM25_MAX, F.lit(IMPLAUSIBLE_HIGH))
        .when(c.isNotNull() & (p > c), F.lit(PM25_EXCEEDS_PM10))
    )
    for name, condition in (added_rules or {}).items():
        flag = flag.when(condition, F.lit(name))
    return flag.otherwise(F.lit(OK))


def isolated_spike(factor: float = 3.0, col: str = "pm2_5") -> Column:
    """Whether a value is over `factor` times those of the hour before and the hour after.

    For silver rows: both neighbours must be there, exactly one hour away. The window holds one
    location's hours, whose number is bounded by the archive's time span.
    """
    series = Window.partitionBy("city_slug").orderBy("ts_utc")

    def above(neighbour, hours: int) -> Column:
        adjacent = neighbour("ts_utc").over(series) == F.col("ts_utc") + F.make_dt_interval(
            hours=F.lit(hours))
        return adjacent & (F.col(col) > F.lit(factor) * neighbour(col).over(series))

    return above(F.lag, -1) & above(F.lead, 1)


def drop_missing(df: DataFrame, col: str = "pm2_5") -> DataFrame:
    """Drop rows whose `col` is null; other pollutants may be null."""
    return df.where(F.col(col).isNotNull())


def drop_future(df: DataFrame, as_of: str | dt.datetime | None, col: str = "ts_utc") -> DataFrame:
    """Keep rows at or before as_of; a null time is dropped too."""
    return df.where(F.col(col) <= as_of_literal(as_of))


def plausible_range(df: DataFrame, col: str = "pm2_5", lo: float = PM25_MIN,
                    hi: float = PM25_MAX) -> DataFrame:
    """Keep lo <= col <= hi."""
    return df.where(F.col(col).between(lo, hi))


def ok_only(df: DataFrame) -> DataFrame:
    """Keep rows flagged OK; every gold table starts here."""
    return df.where(F.col("quality_flag") == OK)


def trailing_window(df: DataFrame, as_of: str | dt.datetime | None, days: float,
                    col: str = "ts_utc") -> DataFrame:
    """Keep col >= as_of - days: inclusive and not aligned to midnight."""
    return df.where(F.col(col) >= shifted_literal(as_of, days=-days))
