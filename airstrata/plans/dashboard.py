"""Datasets behind the static dashboard, computed from the gold tables.

The page shows the worst location as a headline, one card per location with a
seven-day sparkline and a freshness label, a trend chart with one series per location,
and the time of the newest reading. Each of those is a small DataFrame here, so the
page can stay a dumb renderer of precomputed JSON.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.numeric import round_half_away
from airstrata.functions.timeutil import as_of_literal, micros_between, reading_age, shifted_literal
from airstrata.operators.joins import broadcast_if_small
from airstrata.operators.ordering import with_position
from airstrata.plans.layers import GOLD_HOURLY_TREND_SQL, GOLD_LATEST_SQL, REPORT_AS_OF_SQL

UNKNOWN = "Unknown"

# Sparkline drawing box.
SPARK_WIDTH = 100
SPARK_HEIGHT = 30


def rank_order():
    """Worst air first: rounded index descending (nulls last), then slug."""
    return [F.col("naqi_pm25").desc_nulls_last(), F.col("city_slug").asc()]


def rank_cities(latest: DataFrame) -> DataFrame:
    """Latest readings ordered worst first, with their position from 1."""
    ranked = with_position(latest, rank_order())
    ranked = ranked.withColumn("position", F.col("position").cast("int"))
    return ranked.select("position", "city_slug", "city_name", "naqi_pm25", "category")


def worst_cities(latest: DataFrame, k: int = 1) -> DataFrame:
    """The k worst locations; a top-k that each task pre-trims before merging."""
    return latest.orderBy(*rank_order()).limit(k).select(
        "city_slug", "city_name", "naqi_pm25", "category"
    )


def last_update(latest: DataFrame) -> DataFrame:
    """Newest reading time across locations; no row when there are no readings."""
    return latest.agg(F.max("ts_utc").alias("last_ts")).where(F.col("last_ts").isNotNull())


def city_series(trend: DataFrame) -> DataFrame:
    """One time-ordered (ts_utc, naqi_pm25) series per location.

    A location's trend holds at most one row per hour of the window, so each
    collected series is bounded by the window length.
    """
    points = F.sort_array(F.collect_list(F.struct("ts_utc", "naqi_pm25")))
    return trend.groupBy("city_slug").agg(points.alias("series"))


def distinct_cities(trend: DataFrame) -> DataFrame:
    """Distinct trend locations labelled with the name of their earliest row, or the slug."""
    earliest = F.min(F.struct("ts_utc", "city_name"))
    out = trend.groupBy("city_slug").agg(earliest.alias("first"))
    return out.select("city_slug", F.coalesce("first.city_name", "city_slug").alias("label"))


def city_cards(latest: DataFrame, trend: DataFrame) -> DataFrame:
    """Each latest reading with its seven-day index series; stale locations get [].

    A left join, because a location whose newest OK reading is older than the window
    keeps its card.
    """
    series = city_series(trend).select(
        "city_slug", F.col("series").getField("naqi_pm25").alias("series")
    )
    cards = latest.select("city_slug", "city_name", "ts_utc", "naqi_pm25", "category")
    joined = cards.join(series, "city_slug", "left")
    empty = F.array().cast("array<double>")
    return joined.select(
        "city_slug", "city_name", "ts_utc", "naqi_pm25", "category",
        F.coalesce("series", empty).alias("series"),
    )


def with_colour(df: DataFrame, palette: DataFrame) -> DataFrame:
    """Add the category's display colour; an unmatched category gets Unknown's colour.

    The palette is a fixed list of categories, checked small before it is broadcast.
    """
    small = broadcast_if_small(palette.select("category", "colour"))
    exact = small.select(F.col("category").alias("__cat"), F.col("colour").alias("__colour"))
    fallback = small.where(F.col("category") == UNKNOWN).select(
        F.col("category").alias("__fallback"), F.col("colour").alias("__fallback_colour")
    )
    out = (
        df.withColumn("__fallback", F.lit(UNKNOWN))
        .join(exact, F.col("category") == F.col("__cat"), "left")
        .join(fallback, "__fallback", "left")
    )
    return out.select(*df.columns, F.coalesce("__colour", "__fallback_colour").alias("colour"))


def category_colour(latest: DataFrame, palette: DataFrame) -> DataFrame:
    """Each latest reading's category colour."""
    return with_colour(latest.select("city_slug", "category"), palette)


def sparkline_points(trend: DataFrame, width: int = SPARK_WIDTH,
                     height: int = SPARK_HEIGHT) -> DataFrame:
    """Min-max scaled sparkline coordinates of each location's series.

    x = i/(n-1)*width (null for a single point); y = height - (v-lo)/max(hi-lo, 1)*height;
    both rounded half away from zero to one decimal.
    """
    by_city = Window.partitionBy("city_slug")
    ordered = by_city.orderBy("ts_utc")
    v = F.col("naqi_pm25")
    i = F.row_number().over(ordered) - 1
    n = F.count(F.lit(1)).over(by_city)
    lo = F.min(v).over(by_city)
    hi = F.max(v).over(by_city)
    x = F.try_divide(i.cast("double"), (n - 1).cast("double")) * width
    y = height - (v - lo) / F.greatest(hi - lo, F.lit(1.0)) * height
    return trend.select(
        "city_slug", "ts_utc",
        round_half_away(x, 1).alias("x"),
        round_half_away(y, 1).alias("y"),
    )


def reading_ages(latest: DataFrame, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Freshness label of each location's latest reading relative to as_of."""
    return latest.select("city_slug", "ts_utc", reading_age("ts_utc", as_of).alias("age_label"))


def stale_cities(latest: DataFrame, as_of: str | dt.datetime | None = None,
                 days: float = 7) -> DataFrame:
    """Locations whose newest OK reading predates the trend window, so their card has
    no series; with whole hours elapsed, rounded down."""
    stale = latest.where(F.col("ts_utc") < shifted_literal(as_of, days=-days))
    hours = F.floor(micros_between("ts_utc", as_of_literal(as_of)) / 3_600_000_000.0)
    return stale.select("city_slug", "ts_utc", hours.cast("bigint").alias("hours_stale"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the archive tables stating the same datasets for the reporting
# instant 2026-12-28 12:00:00; tests compare the DataFrame results with them.

_LATEST = f"latest AS ({GOLD_LATEST_SQL})"
_TREND = f"trend AS ({GOLD_HOURLY_TREND_SQL})"

RANK_CITIES_SQL = f"""
WITH {_LATEST}
SELECT CAST(row_number() OVER (ORDER BY naqi_pm25 DESC NULLS LAST, city_slug) AS INTEGER)
           AS position,
       city_slug, city_name, naqi_pm25, category
FROM latest
"""

WORST_CITY_SQL = f"""
WITH {_LATEST}
SELECT city_slug, city_name, naqi_pm25, category FROM latest
ORDER BY naqi_pm25 DESC NULLS LAST, city_slug LIMIT 1
"""

LAST_UPDATE_SQL = f"""
WITH {_LATEST}
SELECT max(ts_utc) AS last_ts FROM latest HAVING max(ts_utc) IS NOT NULL
"""

CITY_SERIES_SQL = f"""
WITH {_TREND}
SELECT city_slug, list({{'ts_utc': ts_utc, 'naqi_pm25': naqi_pm25}} ORDER BY ts_utc) AS series
FROM trend GROUP BY city_slug
"""

DISTINCT_CITIES_SQL = f"""
WITH {_TREND}
SELECT city_slug, coalesce(first(city_name ORDER BY ts_utc), city_slug) AS label
FROM trend GROUP BY city_slug
"""

CITY_CARDS_SQL = f"""
WITH {_LATEST}, {_TREND},
series AS (SELECT city_slug, list(naqi_pm25 ORDER BY ts_utc) AS series FROM trend GROUP BY city_slug)
SELECT l.city_slug, l.city_name, l.ts_utc, l.naqi_pm25, l.category,
       coalesce(s.series, CAST([] AS DOUBLE[])) AS series
FROM latest l LEFT JOIN series s ON l.city_slug = s.city_slug
"""

CATEGORY_COLOUR_SQL = f"""
WITH {_LATEST}
SELECT l.city_slug, l.category,
       coalesce(p.colour, (SELECT colour FROM category_palette WHERE category = 'Unknown'))
           AS colour
FROM latest l LEFT JOIN category_palette p ON l.category = p.category
"""

SPARKLINE_POINTS_SQL = f"""
WITH {_TREND},
s AS (
    SELECT city_slug, ts_utc, naqi_pm25 AS v,
           row_number() OVER (PARTITION BY city_slug ORDER BY ts_utc) - 1 AS i,
           count(*) OVER (PARTITION BY city_slug) AS n,
           min(naqi_pm25) OVER (PARTITION BY city_slug) AS lo,
           max(naqi_pm25) OVER (PARTITION BY city_slug) AS hi
    FROM trend
)
SELECT city_slug, ts_utc,
       round(CASE WHEN n = 1 THEN NULL ELSE i / (n - 1) * 100 END, 1) AS x,
       round(30 - (v - lo) / greatest(hi - lo, 1) * 30, 1) AS y
FROM s
"""

READING_AGE_SQL = f"""
WITH {_LATEST},
a AS (SELECT city_slug, ts_utc,
             floor((epoch_us({REPORT_AS_OF_SQL}) - epoch_us(ts_utc)) / 60000000.0 + 0.5) AS m
      FROM latest),
b AS (SELECT *, floor(m / 60.0 + 0.5) AS h FROM a)
SELECT city_slug, ts_utc,
       CASE WHEN m < 1 THEN 'just now'
            WHEN m < 60 THEN CAST(CAST(m AS BIGINT) AS VARCHAR) || ' min ago'
            WHEN h < 24 THEN CAST(CAST(h AS BIGINT) AS VARCHAR) || ' hr ago'
            ELSE CAST(CAST(floor(h / 24.0 + 0.5) AS BIGINT) AS VARCHAR) || ' d ago' END
           AS age_label
FROM b
"""

STALE_CITIES_SQL = f"""
WITH {_LATEST}
SELECT city_slug, ts_utc,
       CAST(floor((epoch_us({REPORT_AS_OF_SQL}) - epoch_us(ts_utc)) / 3600000000.0) AS BIGINT)
           AS hours_stale
FROM latest WHERE ts_utc < {REPORT_AS_OF_SQL} - INTERVAL 7 DAY
"""
