"""Bronze, silver and gold layers.

bronze   one row per (snapshot, hour): typed readings with lineage, every version kept
silver   one row per (location, hour): newest version, cleaned and quality flagged
gold     latest OK reading per location, the 7-day hourly trend, the daily summary

Filter order in silver matters. Null PM2.5 and future hours go before the newest
version is chosen, so a newer null never hides an older value. The plausible range is
checked after, so a newest version outside [0, 1000] removes the hour even when older
versions were valid.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.naqi import naqi_category, naqi_pm25
from airstrata.functions.numeric import round_half_away, rounded_mean
from airstrata.functions.timeutil import parse_utc, utc_day
from airstrata.operators.dedupe import latest_per_key, latest_version
from airstrata.operators.flatten import explode_hourly, project_snapshot
from airstrata.operators.quality import (
    drop_future,
    drop_missing,
    ok_only,
    plausible_range,
    quality_flag,
    trailing_window,
)
from airstrata.schemas import (
    DAILY_SUMMARY_COLUMNS,
    ENVELOPE_FIELDS,
    GOLD_POLLUTANT_ORDER,
    HOURLY_TREND_COLUMNS,
    POLLUTANT_FIELDS,
    SILVER_COLUMNS,
)

VERSION_KEYS = ("city_slug", "ts_utc")
DAY = "day"
# Newest fetch wins; equal fetch times go to the greatest filename.
VERSION_ORDER = ("fetched_at_utc", "filename")
#: Tasks that gather the snapshots of one input split, and how many there are in all unless the
#: session asks for more: up to 200, Spark writes each task's share straight to disk.
TASKS_A_SPLIT, MOST_TASKS = 2, 200


def bronze(snapshots: DataFrame, pollutants: Mapping[str, str] = POLLUTANT_FIELDS) -> DataFrame:
    """Snapshots to typed hourly rows with lineage; no filtering, no deduplication.

    `pollutants` maps the payload's hourly fields to column names; added entries are carried on
    into silver and the latest readings.
    Malformed hour or fetch-time text fails the job rather than turning into nulls.
    The fetch time is parsed once per snapshot, before the rows are multiplied.
    """
    projected = project_snapshot(snapshots, pollutants).withColumn(
        "fetched_at_utc", parse_utc("fetched_at_utc", "fetch time")
    )
    keep = [*ENVELOPE_FIELDS, "fetched_at_utc", "source", "filename"]
    rows = explode_hourly(projected, ["ts_text", *pollutants.values()], keep)
    return rows.select(*ENVELOPE_FIELDS, parse_utc("ts_text", "hour").alias("ts_utc"),
                       *pollutants.values(), "fetched_at_utc", "source", "filename")


def bronze_by_day(snapshots: DataFrame,
                  pollutants: Mapping[str, str] = POLLUTANT_FIELDS) -> DataFrame:
    """The rows of bronze() that have a time, with their UTC `day`; a location's day is in one task.

    Snapshots move before they are multiplied into rows: the hours of a day side by side in arrays,
    with one envelope. Comparing the versions of an hour then takes no shuffle if `day` is a key too.

    The number of tasks is fixed beforehand: the session's shuffle partitions, or more for many input
    splits. Left to itself, Spark would merge tasks by the size of the arrays, which become up to 80
    times as many bytes once they are sorted as rows.
    """
    spark = snapshots.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                min(TASKS_A_SPLIT * snapshots.rdd.getNumPartitions(), MOST_TASKS))
    arrays = project_snapshot(snapshots, pollutants).withColumn(
        "fetched_at_utc", parse_utc("fetched_at_utc", "fetch time")).withColumn(
        "ts_utc", F.transform("ts_text", lambda text: parse_utc(text, "hour")))
    names = ["ts_utc", *pollutants.values()]
    keep = [*ENVELOPE_FIELDS, "fetched_at_utc", "source", "filename"]
    hours = arrays.select(*keep, F.arrays_zip(
        *[F.coalesce(name, F.array().cast(arrays.schema[name].dataType)).alias(name)
          for name in names]).alias("hours"))
    dated = hours.select("*", F.explode(F.array_distinct(
        F.transform("hours", lambda hour: utc_day(hour["ts_utc"])))).alias(DAY)).where(
        F.col(DAY).isNotNull())
    parts = dated.withColumn("hours", F.filter(
        "hours", lambda hour: utc_day(hour["ts_utc"]) == F.col(DAY)))
    moved = parts.select(*keep, DAY, *[F.col(f"hours.{name}").alias(name) for name in names])
    rows = explode_hourly(moved.repartition(tasks, "city_slug", DAY), names, [*keep, DAY])
    return rows.select(*ENVELOPE_FIELDS, *names, "fetched_at_utc", "source", "filename", DAY)


def version_keys(rows: DataFrame) -> list[str]:
    """What the versions of one hour share, with the day where rows have it."""
    return [*VERSION_KEYS, *[name for name in rows.columns if name == DAY]]


def newest_versions(bronze_rows: DataFrame) -> DataFrame:
    """Newest stored version of every (location, hour) with a time and a PM2.5 value.

    No time or range filter: this is the state incremental silver builds from, and an
    out-of-range newest version must keep hiding older ones.
    """
    candidates = drop_missing(bronze_rows.where(F.col("ts_utc").isNotNull()), "pm2_5")
    return latest_version(candidates, version_keys(candidates), VERSION_ORDER)


def silver_from_versions(versions: DataFrame, as_of: str | dt.datetime | None,
                         added_rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Silver rows from newest versions: hours up to as_of, PM2.5 in range, flagged."""
    kept = plausible_range(drop_future(versions, as_of)).drop("source", "filename", "day")
    return kept.withColumn("quality_flag", quality_flag(added_rules=added_rules))


def silver(bronze_rows: DataFrame, as_of: str | dt.datetime | None = None,
           added_rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Clean, deduplicate and flag: the newest version per (location, hour).

    `added_rules` maps further quality flags to conditions on silver rows. Rows so flagged stay
    in silver; gold tables take OK rows only.
    The as_of filter is on a grouping key, so Catalyst applies it before the shuffle.
    as_of None means now.
    """
    candidates = drop_future(drop_missing(bronze_rows), as_of).drop("source")
    versions = latest_version(candidates, version_keys(candidates), VERSION_ORDER)
    return silver_from_versions(versions, as_of, added_rules)


def with_index(df: DataFrame) -> DataFrame:
    """Add the unrounded PM2.5 index as `naqi`."""
    return df.withColumn("naqi", naqi_pm25("pm2_5"))


def gold_latest(silver_rows: DataFrame) -> DataFrame:
    """Newest OK reading per location however old: rounded pollutants, index, category."""
    latest = latest_per_key(ok_only(silver_rows).drop("quality_flag", "day"), "city_slug", "ts_utc")
    index = naqi_pm25("pm2_5")
    added = [c for c in latest.columns if c not in SILVER_COLUMNS]
    return latest.select(
        *ENVELOPE_FIELDS, "ts_utc",
        *[round_half_away(p, 1).alias(p) for p in (*GOLD_POLLUTANT_ORDER, *added)],
        round_half_away(index, 0).alias("naqi_pm25"),
        naqi_category(index).alias("category"),
    )


def hourly_trend(silver_rows: DataFrame, as_of: str | dt.datetime | None = None,
                 days: float = 7) -> DataFrame:
    """OK readings since as_of - days: rounded PM2.5, rounded index and its category."""
    recent = trailing_window(ok_only(silver_rows), as_of, days)
    index = naqi_pm25("pm2_5")
    return recent.select(
        "city_slug",
        "city_name",
        "ts_utc",
        round_half_away("pm2_5", 1).alias("pm2_5"),
        round_half_away(index, 0).alias("naqi_pm25"),
        naqi_category(index).alias("category"),
    ).select(*HOURLY_TREND_COLUMNS)


def daily_summary(silver_rows: DataFrame) -> DataFrame:
    """Per (location, name, UTC day) over OK readings: min, mean and max of the hourly
    index (the mean of indices, not the index of the mean), mean PM2.5, reading count.

    Means are exact; a renamed location splits a day into one row per name.
    """
    rows = with_index(ok_only(silver_rows)).withColumn("day", utc_day("ts_utc"))
    agg = rows.groupBy("city_slug", "city_name", "day").agg(
        round_half_away(F.min("naqi"), 0).alias("naqi_min"),
        rounded_mean("naqi", 0).alias("naqi_mean"),
        round_half_away(F.max("naqi"), 0).alias("naqi_max"),
        rounded_mean("pm2_5", 1).alias("pm2_5_mean"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    return agg.select(*DAILY_SUMMARY_COLUMNS)


# ---------------------------------------------------------------- reference SQL
# The same layers stated in DuckDB SQL over the archive tables (views named after the
# tables), for the reporting instant 2026-12-28 12:00:00. Tests compare the DataFrame
# results with them.

REPORT_AS_OF_SQL = "TIMESTAMP '2026-12-28 12:00:00'"


def naqi_sql(c: str) -> str:
    """The PM2.5 index as a SQL CASE expression over column expression c."""
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} <= 30 THEN {c} * 50.0 / 30 "
        f"WHEN {c} <= 60 THEN 50 + ({c} - 30) * 50.0 / 30 "
        f"WHEN {c} <= 90 THEN 100 + ({c} - 60) * 100.0 / 30 "
        f"WHEN {c} <= 120 THEN 200 + ({c} - 90) * 100.0 / 30 "
        f"WHEN {c} <= 250 THEN 300 + ({c} - 120) * 100.0 / 130 "
        f"ELSE 400 + LEAST({c} - 250, 250) * 100.0 / 130 END"
    )


def category_sql(i: str) -> str:
    """The index category as a SQL CASE expression over index expression i."""
    return (
        f"CASE WHEN {i} IS NULL THEN 'Unknown' WHEN {i} <= 50 THEN 'Good' "
        f"WHEN {i} <= 100 THEN 'Satisfactory' WHEN {i} <= 200 THEN 'Moderate' "
        f"WHEN {i} <= 300 THEN 'Poor' WHEN {i} <= 400 THEN 'Very Poor' ELSE 'Severe' END"
    )


def rounded_mean_sql(x: str, digits: int) -> str:
    """Mean of x (>= 0) as the double nearest to the exact mean, rounded half away from zero.

    Each value is split into whole numbers hi = floor(x * 2^30) and lo = the next 40 bits, so
    x * 2^70 = hi * 2^40 + lo exactly. The first quotient m is corrected by what it misses.
    """
    def parts(value: str) -> tuple[str, str]:
        hi = f"floor(({value}) * {2**30}.0)"
        return (f"CAST({hi} AS HUGEINT)",
                f"CAST(floor((({value}) * {2**30}.0 - {hi}) * {2**40}.0) AS HUGEINT)")

    hi, lo = parts(x)
    sums = f"[{{'t': SUM({hi}) * {2**40} + SUM({lo}), 'n': COUNT({x})}}]"
    unit = f"(s.n * {2.0**70:.0f}::DOUBLE)"
    first = f"(CAST(s.t AS DOUBLE) / {unit})"
    hi, lo = parts(first)
    missed = f"CAST(s.t - s.n * ({hi} * {2**40} + {lo}) AS DOUBLE)"
    mean = f"list_transform({sums}, lambda s: {first} + {missed} / {unit})[1]"
    return f"round({mean} * {10**digits}) / {10**digits}"


BRONZE_MEASUREMENTS_SQL = """
WITH sized AS (
    SELECT *, payload.hourly AS h,
           greatest(coalesce(len(payload.hourly.time), 0), coalesce(len(payload.hourly.pm2_5), 0),
                    coalesce(len(payload.hourly.pm10), 0),
                    coalesce(len(payload.hourly.carbon_monoxide), 0),
                    coalesce(len(payload.hourly.nitrogen_dioxide), 0),
                    coalesce(len(payload.hourly.sulphur_dioxide), 0),
                    coalesce(len(payload.hourly.ozone), 0)) AS n
    FROM air_snapshots
), positions AS (
    SELECT *, unnest(range(1, n + 1)) AS i FROM sized
)
SELECT city_slug, city_name, state, latitude, longitude,
       CAST(h.time[i] AS TIMESTAMP) AS ts_utc,
       h.pm2_5[i] AS pm2_5, h.pm10[i] AS pm10, h.carbon_monoxide[i] AS co,
       h.nitrogen_dioxide[i] AS no2, h.sulphur_dioxide[i] AS so2, h.ozone[i] AS o3,
       CAST(regexp_replace(fetched_at_utc, '[+-][0-9]{2}:[0-9]{2}$', '') AS TIMESTAMP)
           AS fetched_at_utc,
       source, filename
FROM positions
"""

NEWEST_VERSIONS_SQL = f"""
WITH bronze AS ({BRONZE_MEASUREMENTS_SQL}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city_slug, ts_utc
                                 ORDER BY fetched_at_utc DESC, filename DESC) AS rn
    FROM bronze WHERE ts_utc IS NOT NULL AND pm2_5 IS NOT NULL
)
SELECT city_slug, city_name, state, latitude, longitude, ts_utc, pm2_5, pm10, co, no2, so2, o3,
       fetched_at_utc, source, filename
FROM ranked WHERE rn = 1
"""

SILVER_MEASUREMENTS_SQL = f"""
WITH versions AS ({NEWEST_VERSIONS_SQL})
SELECT city_slug, city_name, state, latitude, longitude, ts_utc, pm2_5, pm10, co, no2, so2, o3,
       fetched_at_utc,
       CASE WHEN pm10 IS NOT NULL AND pm2_5 > pm10 THEN 'PM25_EXCEEDS_PM10' ELSE 'OK' END
           AS quality_flag
FROM versions
WHERE ts_utc <= {REPORT_AS_OF_SQL} AND pm2_5 >= 0 AND pm2_5 <= 1000
"""

SILVER_CTE = f"silver AS ({SILVER_MEASUREMENTS_SQL})"
OK_CTE = f"{SILVER_CTE}, ok AS (SELECT *, {naqi_sql('pm2_5')} AS naqi FROM silver WHERE quality_flag = 'OK')"

GOLD_LATEST_SQL = f"""
WITH {OK_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY city_slug ORDER BY ts_utc DESC) AS rn FROM ok)
SELECT city_slug, city_name, state, latitude, longitude, ts_utc,
       round(pm2_5, 1) AS pm2_5, round(pm10, 1) AS pm10, round(o3, 1) AS o3,
       round(no2, 1) AS no2, round(so2, 1) AS so2, round(co, 1) AS co,
       round(naqi, 0) AS naqi_pm25, {category_sql('naqi')} AS category
FROM ranked WHERE rn = 1
"""

GOLD_HOURLY_TREND_SQL = f"""
WITH {OK_CTE}
SELECT city_slug, city_name, ts_utc, round(pm2_5, 1) AS pm2_5, round(naqi, 0) AS naqi_pm25,
       {category_sql('naqi')} AS category
FROM ok WHERE ts_utc >= {REPORT_AS_OF_SQL} - INTERVAL 7 DAY
"""

GOLD_DAILY_SUMMARY_SQL = f"""
WITH {OK_CTE}
SELECT city_slug, city_name, CAST(ts_utc AS DATE) AS day,
       round(min(naqi), 0) AS naqi_min, {rounded_mean_sql('naqi', 0)} AS naqi_mean,
       round(max(naqi), 0) AS naqi_max, {rounded_mean_sql('pm2_5', 1)} AS pm2_5_mean,
       count(*) AS n_readings
FROM ok GROUP BY city_slug, city_name, CAST(ts_utc AS DATE)
"""
