"""Analyses over silver and bronze: trends, distributions, data quality and revisions.

Every analysis is a DataFrame -> DataFrame function. Aggregations rely on Spark's
map-side partial aggregation, so a location that holds a large share of the rows is
reduced inside each task before anything is shuffled. Windows are only partitioned by
location over silver, where one location has at most one row per hour of the archive's
span.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstrata.functions.naqi import naqi_category, naqi_pm25, register_naqi_functions
from airstrata.functions.numeric import exact_mean, round_half_away, rounded_mean
from airstrata.functions.timeutil import (
    as_of_datetime,
    as_of_literal,
    hours_between,
    micros_between,
    month_start,
    utc_day,
)
from airstrata.operators.dedupe import latest_version
from airstrata.operators.ordering import rank_within, with_position
from airstrata.operators.quality import (
    drop_future,
    drop_missing,
    ok_only,
    plausible_range,
    quality_flag,
    trailing_window,
)
from airstrata.operators.runs import island_id, previous
from airstrata.plans.layers import (
    BRONZE_MEASUREMENTS_SQL,
    NEWEST_VERSIONS_SQL,
    OK_CTE,
    REPORT_AS_OF_SQL,
    SILVER_CTE,
    VERSION_KEYS,
    VERSION_ORDER,
    category_sql,
    naqi_sql,
    version_keys,
    rounded_mean_sql,
)
from airstrata.schemas import POLLUTANTS

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def _mean_double(c: Column | str) -> Column:
    """Unrounded exact mean as a double."""
    return exact_mean(c).cast("double")


def _lit_ts(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


# ---------------------------------------------------------------- period and trend


def compare_periods(silver: DataFrame, start: str | dt.datetime, days: int = 7,
                    baseline_days: int = 14) -> DataFrame:
    """Mean PM2.5 of an event window [start, start+days) against the baseline window
    [start-baseline_days, start), per location, over OK rows."""
    s = as_of_datetime(start)
    event_end = _lit_ts(s + dt.timedelta(days=days))
    base_start = _lit_ts(s - dt.timedelta(days=baseline_days))
    begin = _lit_ts(s)
    ts = F.col("ts_utc")
    rows = ok_only(silver).where((ts >= base_start) & (ts < event_end))
    in_event = ts >= begin
    agg = rows.groupBy("city_slug").agg(
        _mean_double(F.when(in_event, F.col("pm2_5"))).alias("event_mean"),
        _mean_double(F.when(~in_event, F.col("pm2_5"))).alias("baseline_mean"),
    )
    diff = F.col("event_mean") - F.col("baseline_mean")
    return agg.select(
        "city_slug", "event_mean", "baseline_mean", diff.alias("diff"),
        (F.try_divide(diff, F.col("baseline_mean")) * 100).alias("pct_change"),
    )


def trailing_average(silver: DataFrame, as_of: str | dt.datetime | None,
                     days: int = 30) -> DataFrame:
    """Mean PM2.5 per stored city name over the last `days` days, every flag included."""
    recent = trailing_window(silver, as_of, days)
    means = recent.groupBy("city_name").agg(_mean_double("pm2_5").alias("avg_pm25"))
    order = [F.col("avg_pm25").desc_nulls_last(), F.col("city_name").asc()]
    return with_position(means, order).select(
        "city_name", "avg_pm25", F.col("position").cast("int").alias("position"))


def stability(silver: DataFrame) -> DataFrame:
    """Per year and location: sample standard deviation of PM2.5 over OK rows, ranked
    lowest first within the year (equal values share a rank)."""
    rows = ok_only(silver).withColumn("year", F.year("ts_utc"))
    agg = rows.groupBy("year", "city_slug").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.stddev_samp("pm2_5").alias("pm25_stddev"),
    )
    ranked = rank_within(agg, ["year"], "pm25_stddev", descending=False, name="stability_rank")
    return ranked.select("year", "city_slug", "n_readings", "pm25_stddev", "stability_rank")


def correlation(silver: DataFrame, a: str = "pm2_5", b: str = "o3") -> DataFrame:
    """Sample Pearson correlation of two pollutants per location over OK rows having both;
    null for fewer than two pairs or a constant series, never NaN."""
    rows = ok_only(silver).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    agg = rows.groupBy("city_slug").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.covar_samp(a, b).alias("cov"),
        F.stddev_samp(a).alias("sd_a"),
        F.stddev_samp(b).alias("sd_b"),
    )
    r = F.try_divide(F.col("cov"), F.col("sd_a") * F.col("sd_b"))
    clamped = F.when(r.isNull() | F.isnan(r), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    )
    return agg.select("city_slug", "n_pairs",
                      F.when(F.col("n_pairs") >= 2, clamped).alias("corr"))


def diurnal_profile(silver: DataFrame) -> DataFrame:
    """Mean PM2.5 by UTC hour of day per location, over OK rows."""
    rows = ok_only(silver).withColumn("hour_of_day", F.hour("ts_utc"))
    return rows.groupBy("city_slug", "hour_of_day").agg(
        F.count(F.lit(1)).alias("n_readings"), _mean_double("pm2_5").alias("pm2_5_mean")
    )


def rolling_mean_24h(silver: DataFrame) -> DataFrame:
    """Trailing 24-hour mean PM2.5 at every OK reading: rows in (t - 24h, t]."""
    rows = ok_only(silver).withColumn(
        "__us", micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "ts_utc")
    )
    w = Window.partitionBy("city_slug").orderBy("__us").rangeBetween(-(DAY_MICROS - 1), 0)
    return rows.select(
        "city_slug", "ts_utc",
        F.count(F.lit(1)).over(w).alias("n_window"),
        F.avg("pm2_5").over(w).alias("pm2_5_24h"),
    )


def naqi_24h(silver: DataFrame) -> DataFrame:
    """The PM2.5 index of the trailing 24-hour mean at every OK reading.

    The national index is defined on 24-hour averages, while the dashboard shows the
    index of each hourly value; this gives both views on one scale. n_window says how
    many hourly readings the mean rests on (missing hours shrink the window).
    """
    rolled = rolling_mean_24h(silver)
    index = naqi_pm25("pm2_5_24h")
    return rolled.select(
        "city_slug", "ts_utc", "n_window", "pm2_5_24h",
        index.alias("naqi_24h"), naqi_category(index).alias("category"),
    )


# ---------------------------------------------------------------- index rollups


def monthly_summary(silver: DataFrame) -> DataFrame:
    """Per location and month over OK rows: readings, mean PM2.5, mean and max index."""
    rows = ok_only(silver).select(
        "city_slug", "pm2_5", month_start("ts_utc").alias("month"), naqi_pm25("pm2_5").alias("naqi")
    )
    return rows.groupBy("city_slug", "month").agg(
        F.count(F.lit(1)).alias("n_readings"),
        rounded_mean("pm2_5", 1).alias("pm2_5_mean"),
        rounded_mean("naqi", 0).alias("naqi_mean"),
        round_half_away(F.max("naqi"), 0).alias("naqi_max"),
    )


def category_hours_monthly(silver: DataFrame) -> DataFrame:
    """Hours per index category, location and month, with their share of the month."""
    rows = ok_only(silver).select(
        "city_slug", month_start("ts_utc").alias("month"),
        naqi_category(naqi_pm25("pm2_5")).alias("category"),
    )
    counts = rows.groupBy("city_slug", "month", "category").agg(
        F.count(F.lit(1)).alias("n_hours")
    )
    total = F.sum("n_hours").over(Window.partitionBy("city_slug", "month"))
    return counts.withColumn("share", F.col("n_hours") / total)


def daily_rank(silver: DataFrame) -> DataFrame:
    """Locations ranked each UTC day by mean hourly index, worst first (ties share).

    The ranking compares exact means, so equal means share a rank on every run.
    """
    rows = ok_only(silver).select(
        "city_slug", utc_day("ts_utc").alias("day"), naqi_pm25("pm2_5").alias("naqi")
    )
    means = rows.groupBy("day", "city_slug").agg(
        exact_mean("naqi").alias("__mean"), rounded_mean("naqi", 0).alias("naqi_mean")
    )
    ranked = rank_within(means, ["day"], "__mean", descending=True, name="day_rank")
    return ranked.select("day", "city_slug", "naqi_mean", "day_rank")


def state_daily_summary(silver: DataFrame) -> DataFrame:
    """Per stored state name and UTC day: locations, readings, mean PM2.5, peak index."""
    rows = ok_only(silver).where(F.col("state").isNotNull()).select(
        "state", "city_slug", "pm2_5", utc_day("ts_utc").alias("day"),
        naqi_pm25("pm2_5").alias("naqi"),
    )
    return rows.groupBy("state", "day").agg(
        F.countDistinct("city_slug").alias("n_locations"),
        F.count(F.lit(1)).alias("n_readings"),
        rounded_mean("pm2_5", 1).alias("pm2_5_mean"),
        round_half_away(F.max("naqi"), 0).alias("naqi_max"),
    )


def pm25_pm10_ratio(silver: DataFrame) -> DataFrame:
    """Monthly mean of PM2.5 / PM10 per location over OK rows with PM10 above 0."""
    rows = ok_only(silver).where(F.col("pm10") > 0).select(
        "city_slug", month_start("ts_utc").alias("month"),
        (F.col("pm2_5") / F.col("pm10")).alias("ratio"),
    )
    return rows.groupBy("city_slug", "month").agg(
        F.count(F.lit(1)).alias("n_readings"), _mean_double("ratio").alias("mean_ratio")
    )


def pollutant_daily_stats(silver: DataFrame) -> DataFrame:
    """Daily min, mean and max of each pollutant per location, nulls ignored."""
    long = ok_only(silver).select("city_slug", utc_day("ts_utc").alias("day"), *POLLUTANTS)
    long = long.unpivot(["city_slug", "day"], list(POLLUTANTS), "pollutant", "value")
    long = long.where(F.col("value").isNotNull())
    return long.groupBy("city_slug", "day", "pollutant").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.min("value").alias("min_value"),
        _mean_double("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    )


def worst_hours(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-PM2.5 OK hours of each location (ties by earlier hour)."""
    w = Window.partitionBy("city_slug").orderBy(F.col("pm2_5").desc(), F.col("ts_utc").asc())
    ranked = ok_only(silver).withColumn("position", F.row_number().over(w))
    return ranked.where(F.col("position") <= k).select(
        "city_slug", F.col("position").cast("int").alias("position"), "ts_utc", "pm2_5",
        round_half_away(naqi_pm25("pm2_5"), 0).alias("naqi_pm25"),
    )


def pm25_percentiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of PM2.5 per location (OK rows).

    percentile_approx keeps a bounded sketch per group and returns values that occur
    in the data, with rank error at most n / accuracy.
    """
    p = F.percentile_approx("pm2_5", [0.5, 0.9, 0.99], accuracy)
    agg = ok_only(silver).groupBy("city_slug").agg(
        F.count(F.lit(1)).alias("n_readings"), p.alias("p")
    )
    return agg.select("city_slug", "n_readings", F.col("p")[0].alias("p50"),
                      F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))


def pollution_episodes(silver: DataFrame, threshold: float = 200.0) -> DataFrame:
    """Runs of consecutive hours whose index exceeds `threshold` (Poor or worse).

    A missing hour, a flagged hour or a better hour ends an episode.
    """
    bad = ok_only(silver).select("city_slug", "ts_utc", naqi_pm25("pm2_5").alias("naqi"))
    bad = bad.where(F.col("naqi") > threshold)
    prev = previous("ts_utc", ["city_slug"], ["ts_utc"])
    starts = prev.isNull() | (micros_between(prev, F.col("ts_utc")) != HOUR_MICROS)
    runs = island_id(bad, ["city_slug"], ["ts_utc"], starts, "episode")
    return runs.groupBy("city_slug", "episode").agg(
        F.min("ts_utc").alias("episode_start"),
        F.max("ts_utc").alias("episode_end"),
        F.count(F.lit(1)).alias("n_hours"),
        round_half_away(F.max("naqi"), 0).alias("peak_naqi"),
    ).drop("episode")


def coverage_gaps(silver: DataFrame) -> DataFrame:
    """Runs of missing hours between consecutive silver readings of each location."""
    prev = previous("ts_utc", ["city_slug"], ["ts_utc"])
    rows = silver.select("city_slug", "ts_utc", prev.alias("prev"))
    gap = micros_between("prev", "ts_utc")
    gaps = rows.where(gap > HOUR_MICROS)
    one_hour = F.make_dt_interval(hours=F.lit(1))
    return gaps.select(
        "city_slug",
        (F.col("prev") + one_hour).alias("gap_start"),
        (F.col("ts_utc") - one_hour).alias("gap_end"),
        (F.floor((gap - HOUR_MICROS) / HOUR_MICROS)).cast("bigint").alias("missing_hours"),
    )


def day_completeness(silver: DataFrame) -> DataFrame:
    """How many of the 24 hours of each UTC day each location has in silver."""
    rows = silver.select("city_slug", "ts_utc", utc_day("ts_utc").alias("day"),
                         F.hour("ts_utc").alias("__hour"))
    hours = rows.groupBy("city_slug", "day", "__hour").agg(
        F.min("ts_utc").alias("lo"), F.max("ts_utc").alias("hi")
    )
    out = hours.groupBy("city_slug", "day").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.min("lo").alias("first_hour"),
        F.max("hi").alias("last_hour"),
    )
    return out.withColumn("complete", F.col("n_hours") == 24)


# ---------------------------------------------------------------- data quality


def quality_audit(bronze: DataFrame, as_of: str | dt.datetime | None) -> DataFrame:
    """Deduplicated readings per location and flag, with the out-of-range ones that
    silver removes."""
    candidates = drop_future(drop_missing(bronze), as_of)
    versions = latest_version(candidates.select("city_slug", "ts_utc", "fetched_at_utc",
                                                "filename", "pm2_5", "pm10"),
                              VERSION_KEYS, VERSION_ORDER)
    flagged = versions.select("city_slug", quality_flag().alias("quality_flag"))
    return flagged.groupBy("city_slug", "quality_flag").agg(F.count(F.lit(1)).alias("n_rows"))


MISSING_TIME = "MISSING_TIME"
MISSING_PM25 = "MISSING_PM25"
FUTURE = "FUTURE"
SUPERSEDED = "SUPERSEDED"


def rejected_readings(bronze: DataFrame, as_of: str | dt.datetime | None,
                      by_day: DataFrame | None = None) -> DataFrame:
    """Every bronze row that does not become a silver row, with the first reason.

    Rows without time, PM2.5 or in the future are rejected where they stand. The rest
    are numbered within their (location, hour), newest version first, in one shuffle: all
    but the first are SUPERSEDED, identical copies of it too, and a first one outside the
    plausible range is rejected by its flag. A group has the fetches that cover one hour.
    `by_day`, the same snapshots through layers.bronze_by_day(), makes that shuffle smaller.
    """
    cols = ["filename", "city_slug", "ts_utc", "fetched_at_utc", "pm2_5"]
    ts, pm = F.col("ts_utc"), F.col("pm2_5")
    early = (
        F.when(ts.isNull(), F.lit(MISSING_TIME))
        .when(pm.isNull(), F.lit(MISSING_PM25))
        .when(ts > as_of_literal(as_of), F.lit(FUTURE))
    )
    candidates = bronze if by_day is None else by_day
    newest = Window.partitionBy(*version_keys(candidates)).orderBy(
        *[F.desc(name) for name in VERSION_ORDER], F.desc("pm2_5"))
    late = (
        F.when(F.col("__version") > 1, F.lit(SUPERSEDED))
        .when(pm < 0, F.lit("NEGATIVE_VALUE"))
        .when(pm > 1000, F.lit("IMPLAUSIBLE_HIGH"))
    )
    numbered = candidates.where(early.isNull()).withColumn("__version", F.row_number().over(newest))
    rejected = [rows.select(*cols, reason.alias("reason")).where(F.col("reason").isNotNull())
                for rows, reason in ((bronze, early), (numbered, late))]
    return rejected[0].unionByName(rejected[1])


def to_long(bronze: DataFrame) -> DataFrame:
    """Bronze as one row per (snapshot row, hour, pollutant), nulls kept."""
    ids = ["city_slug", "ts_utc", "fetched_at_utc", "filename"]
    return bronze.select(*ids, *POLLUTANTS).unpivot(ids, list(POLLUTANTS), "pollutant", "value")


def _per_pollutant(wide: DataFrame, ids: list[str], values: Sequence[str]) -> DataFrame:
    """One row per pollutant from columns named <pollutant>_<value>, a pollutant's side by side."""
    fields = [F.struct(F.lit(p).alias("pollutant"), *[F.col(f"{p}_{v}").alias(v) for v in values])
              for p in POLLUTANTS]
    return wide.select(*ids, F.inline(F.array(*fields)))


def revision_audit(bronze: DataFrame) -> DataFrame:
    """(location, hour, pollutant) values that differ between snapshots.

    A value is revised exactly when the lowest and the highest of its hour differ. That is found where
    the versions of an hour are together; only revised values, a small share of all, go on to the
    exact distinct counts of snapshots and values. `bronze` comes from layers.bronze_by_day().
    """
    hour = Window.partitionBy(*version_keys(bronze))
    values = F.array(*[
        F.struct(F.lit(p).alias("pollutant"), F.col(p).alias("value"),
                 (F.min(p).over(hour) < F.max(p).over(hour)).alias("revised")) for p in POLLUTANTS])
    ids = ["city_slug", "ts_utc", "fetched_at_utc", "filename"]
    revised = bronze.where(F.col("ts_utc").isNotNull()).select(*ids, F.filter(
        values, lambda each: each["revised"] & each["value"].isNotNull()).alias("values"))
    rows = revised.select(*ids, F.inline("values"))
    return rows.groupBy("city_slug", "ts_utc", "pollutant").agg(
        F.countDistinct("filename").alias("n_versions"), F.countDistinct("value").alias("n_values"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.min("fetched_at_utc").alias("first_fetched"), F.max("fetched_at_utc").alias("last_fetched"))


def revision_summary(bronze: DataFrame) -> DataFrame:
    """Per location and pollutant: observed hours and how many were revised.

    An hour is revised when it has two or more distinct values, that is when its
    minimum and maximum differ, so no distinct count is needed. All pollutants are reduced side
    by side; only the finished counts are turned into rows.
    """
    hours = bronze.where(F.col("ts_utc").isNotNull()).groupBy(*version_keys(bronze)).agg(*[
        side(p).alias(f"{p}_{name}") for p in POLLUTANTS
        for name, side in (("low", F.min), ("high", F.max))])
    counts = hours.groupBy("city_slug").agg(*[
        count for p in POLLUTANTS for count in (
            F.count(f"{p}_low").alias(f"{p}_n_hours"),
            F.count_if(F.col(f"{p}_low") < F.col(f"{p}_high")).alias(f"{p}_n_revised_hours"))])
    agg = _per_pollutant(counts, ["city_slug"], ["n_hours", "n_revised_hours"]).where("n_hours > 0")
    return agg.withColumn("revised_share", F.col("n_revised_hours") / F.col("n_hours"))


def fetch_lag(bronze: DataFrame) -> DataFrame:
    """How old readings are when fetched, per location, in fractional hours."""
    rows = bronze.where(F.col("ts_utc").isNotNull() & F.col("pm2_5").isNotNull()).select(
        "city_slug", hours_between("ts_utc", "fetched_at_utc").alias("lag")
    )
    return rows.groupBy("city_slug").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("lag").alias("min_lag_hours"),
        _mean_double("lag").alias("mean_lag_hours"),
        F.max("lag").alias("max_lag_hours"),
        F.count_if(F.col("lag") < 0).alias("n_future"),
    )


def approx_coverage(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct hours with any reading per location (HyperLogLog++)."""
    rows = bronze.where(F.col("ts_utc").isNotNull())
    return rows.groupBy("city_slug").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("ts_utc", rsd).alias("approx_hours"),
    )


def backfill_contribution(versions: DataFrame, as_of: str | dt.datetime | None) -> DataFrame:
    """Silver hours per location and feed: what each source, backfills included, filled."""
    kept = plausible_range(drop_future(versions, as_of))
    return kept.groupBy("city_slug", "source").agg(
        F.count(F.lit(1)).alias("n_hours"), F.max("ts_utc").alias("last_hour")
    )


def naqi_via_sql(spark: SparkSession, silver: DataFrame, view: str = "naqi_input_rows") -> DataFrame:
    """Index and category of every silver row, computed by SQL that calls the
    registered session functions."""
    register_naqi_functions(spark)
    silver.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT city_slug, ts_utc, quality_flag, naqi_pm25(pm2_5) AS naqi, "
        f"naqi_category(naqi_pm25(pm2_5)) AS category FROM {view}"
    )




# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the archive tables stating the same analyses for the reporting
# instant 2026-12-28 12:00:00; tests compare the DataFrame results with them.

_AS_OF = REPORT_AS_OF_SQL
_BRONZE = f"bronze AS ({BRONZE_MEASUREMENTS_SQL})"
_VERSIONS = f"versions AS ({NEWEST_VERSIONS_SQL})"
_FLAG = (
    "CASE WHEN pm2_5 < 0 THEN 'NEGATIVE_VALUE' WHEN pm2_5 > 1000 THEN 'IMPLAUSIBLE_HIGH' "
    "WHEN pm10 IS NOT NULL AND pm2_5 > pm10 THEN 'PM25_EXCEEDS_PM10' ELSE 'OK' END"
)
_MONTH = "CAST(date_trunc('month', ts_utc) AS DATE)"
_LONG = f"""long AS (
    SELECT city_slug, ts_utc, fetched_at_utc, filename, 'pm2_5' AS pollutant, pm2_5 AS value FROM bronze
    UNION ALL SELECT city_slug, ts_utc, fetched_at_utc, filename, 'pm10', pm10 FROM bronze
    UNION ALL SELECT city_slug, ts_utc, fetched_at_utc, filename, 'co', co FROM bronze
    UNION ALL SELECT city_slug, ts_utc, fetched_at_utc, filename, 'no2', no2 FROM bronze
    UNION ALL SELECT city_slug, ts_utc, fetched_at_utc, filename, 'so2', so2 FROM bronze
    UNION ALL SELECT city_slug, ts_utc, fetched_at_utc, filename, 'o3', o3 FROM bronze
)"""

PERIOD_COMPARISON_SQL = f"""
WITH {OK_CTE},
w AS (SELECT city_slug, pm2_5, ts_utc >= TIMESTAMP '2026-11-08 00:00:00' AS in_event FROM ok
      WHERE ts_utc >= TIMESTAMP '2026-10-25 00:00:00' AND ts_utc < TIMESTAMP '2026-11-15 00:00:00'),
m AS (SELECT city_slug, avg(CASE WHEN in_event THEN pm2_5 END) AS event_mean,
             avg(CASE WHEN NOT in_event THEN pm2_5 END) AS baseline_mean
      FROM w GROUP BY city_slug)
SELECT city_slug, event_mean, baseline_mean, event_mean - baseline_mean AS diff,
       CASE WHEN baseline_mean = 0 THEN NULL
            ELSE (event_mean - baseline_mean) / baseline_mean * 100 END AS pct_change
FROM m
"""

TRAILING_CITY_AVERAGE_SQL = f"""
WITH {SILVER_CTE},
m AS (SELECT city_name, avg(pm2_5) AS avg_pm25 FROM silver
      WHERE ts_utc >= {_AS_OF} - INTERVAL 30 DAY GROUP BY city_name)
SELECT city_name, avg_pm25,
       CAST(row_number() OVER (ORDER BY avg_pm25 DESC NULLS LAST, city_name) AS INTEGER) AS position
FROM m
"""

CITY_STABILITY_SQL = f"""
WITH {OK_CTE},
a AS (SELECT CAST(year(ts_utc) AS INTEGER) AS year, city_slug, count(*) AS n_readings,
             stddev_samp(pm2_5) AS pm25_stddev
      FROM ok GROUP BY 1, 2)
SELECT year, city_slug, n_readings, pm25_stddev,
       CASE WHEN pm25_stddev IS NULL THEN NULL
            ELSE CAST(rank() OVER (PARTITION BY year, pm25_stddev IS NULL ORDER BY pm25_stddev)
                      AS INTEGER) END AS stability_rank
FROM a
"""

POLLUTANT_CORRELATION_SQL = f"""
WITH {OK_CTE},
a AS (SELECT city_slug, count(*) AS n_pairs, corr(pm2_5, o3) AS r FROM ok
      WHERE pm2_5 IS NOT NULL AND o3 IS NOT NULL GROUP BY city_slug)
SELECT city_slug, n_pairs,
       CASE WHEN n_pairs < 2 OR r IS NULL OR isnan(r) THEN NULL
            ELSE greatest(-1.0, least(1.0, r)) END AS corr
FROM a
"""

DIURNAL_PROFILE_SQL = f"""
WITH {OK_CTE}
SELECT city_slug, CAST(hour(ts_utc) AS INTEGER) AS hour_of_day, count(*) AS n_readings,
       avg(pm2_5) AS pm2_5_mean
FROM ok GROUP BY 1, 2
"""

ROLLING_24H_PM25_SQL = f"""
WITH {OK_CTE}
SELECT city_slug, ts_utc, count(*) OVER w AS n_window, avg(pm2_5) OVER w AS pm2_5_24h
FROM ok
WINDOW w AS (PARTITION BY city_slug ORDER BY ts_utc
             RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW)
"""

NAQI_24H_SQL = f"""
WITH {OK_CTE},
r AS (SELECT city_slug, ts_utc, count(*) OVER w AS n_window, avg(pm2_5) OVER w AS pm2_5_24h
      FROM ok
      WINDOW w AS (PARTITION BY city_slug ORDER BY ts_utc
                   RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW))
SELECT city_slug, ts_utc, n_window, pm2_5_24h, {naqi_sql('pm2_5_24h')} AS naqi_24h,
       {category_sql(naqi_sql('pm2_5_24h'))} AS category
FROM r
"""

MONTHLY_CITY_SUMMARY_SQL = f"""
WITH {OK_CTE}
SELECT city_slug, {_MONTH} AS month, count(*) AS n_readings,
       {rounded_mean_sql('pm2_5', 1)} AS pm2_5_mean, {rounded_mean_sql('naqi', 0)} AS naqi_mean,
       round(max(naqi), 0) AS naqi_max
FROM ok GROUP BY 1, 2
"""

CATEGORY_HOURS_MONTHLY_SQL = f"""
WITH {OK_CTE},
g AS (SELECT city_slug, {_MONTH} AS month, {category_sql('naqi')} AS category, count(*) AS n_hours
      FROM ok GROUP BY 1, 2, 3)
SELECT city_slug, month, category, n_hours,
       n_hours / sum(n_hours) OVER (PARTITION BY city_slug, month) AS share
FROM g
"""

DAILY_CITY_RANK_SQL = f"""
WITH {OK_CTE},
d AS (SELECT CAST(ts_utc AS DATE) AS day, city_slug, {rounded_mean_sql('naqi', 0)} AS naqi_mean,
             avg(naqi) AS m
      FROM ok GROUP BY 1, 2)
SELECT day, city_slug, naqi_mean,
       CAST(rank() OVER (PARTITION BY day ORDER BY m DESC) AS INTEGER) AS day_rank
FROM d
"""

STATE_DAILY_SUMMARY_SQL = f"""
WITH {OK_CTE}
SELECT state, CAST(ts_utc AS DATE) AS day, count(DISTINCT city_slug) AS n_locations,
       count(*) AS n_readings, {rounded_mean_sql('pm2_5', 1)} AS pm2_5_mean,
       round(max(naqi), 0) AS naqi_max
FROM ok WHERE state IS NOT NULL GROUP BY 1, 2
"""

PM25_PM10_RATIO_SQL = f"""
WITH {OK_CTE}
SELECT city_slug, {_MONTH} AS month, count(*) AS n_readings, avg(pm2_5 / pm10) AS mean_ratio
FROM ok WHERE pm10 > 0 GROUP BY 1, 2
"""

POLLUTANT_DAILY_STATS_SQL = f"""
WITH {OK_CTE},
l AS (
    SELECT city_slug, CAST(ts_utc AS DATE) AS day, 'pm2_5' AS pollutant, pm2_5 AS value FROM ok
    UNION ALL SELECT city_slug, CAST(ts_utc AS DATE), 'pm10', pm10 FROM ok
    UNION ALL SELECT city_slug, CAST(ts_utc AS DATE), 'co', co FROM ok
    UNION ALL SELECT city_slug, CAST(ts_utc AS DATE), 'no2', no2 FROM ok
    UNION ALL SELECT city_slug, CAST(ts_utc AS DATE), 'so2', so2 FROM ok
    UNION ALL SELECT city_slug, CAST(ts_utc AS DATE), 'o3', o3 FROM ok
)
SELECT city_slug, day, pollutant, count(*) AS n_values, min(value) AS min_value,
       avg(value) AS mean_value, max(value) AS max_value
FROM l WHERE value IS NOT NULL GROUP BY 1, 2, 3
"""

WORST_HOURS_TOPK_SQL = f"""
WITH {OK_CTE},
r AS (SELECT city_slug, ts_utc, pm2_5, naqi,
             row_number() OVER (PARTITION BY city_slug ORDER BY pm2_5 DESC, ts_utc) AS position
      FROM ok)
SELECT city_slug, CAST(position AS INTEGER) AS position, ts_utc, pm2_5,
       round(naqi, 0) AS naqi_pm25
FROM r WHERE position <= 10
"""

POLLUTION_EPISODES_SQL = f"""
WITH {OK_CTE},
b AS (SELECT city_slug, ts_utc, naqi FROM ok WHERE naqi > 200),
s AS (SELECT *, CASE WHEN lag(ts_utc) OVER (PARTITION BY city_slug ORDER BY ts_utc)
                          = ts_utc - INTERVAL 1 HOUR THEN 0 ELSE 1 END AS starts
      FROM b),
g AS (SELECT *, sum(starts) OVER (PARTITION BY city_slug ORDER BY ts_utc
                                  ROWS UNBOUNDED PRECEDING) AS episode
      FROM s)
SELECT city_slug, min(ts_utc) AS episode_start, max(ts_utc) AS episode_end, count(*) AS n_hours,
       round(max(naqi), 0) AS peak_naqi
FROM g GROUP BY city_slug, episode
"""

HOURLY_COVERAGE_GAPS_SQL = f"""
WITH {SILVER_CTE},
p AS (SELECT city_slug, ts_utc, lag(ts_utc) OVER (PARTITION BY city_slug ORDER BY ts_utc) AS prev
      FROM silver)
SELECT city_slug, prev + INTERVAL 1 HOUR AS gap_start, ts_utc - INTERVAL 1 HOUR AS gap_end,
       CAST((epoch_us(ts_utc) - epoch_us(prev)) // 3600000000 - 1 AS BIGINT) AS missing_hours
FROM p WHERE epoch_us(ts_utc) - epoch_us(prev) > 3600000000
"""

CITY_DAY_COMPLETENESS_SQL = f"""
WITH {SILVER_CTE}
SELECT city_slug, CAST(ts_utc AS DATE) AS day, count(DISTINCT hour(ts_utc)) AS n_hours,
       min(ts_utc) AS first_hour, max(ts_utc) AS last_hour,
       count(DISTINCT hour(ts_utc)) = 24 AS complete
FROM silver GROUP BY 1, 2
"""

NAQI_SQL_FUNCTIONS_SQL = f"""
WITH {SILVER_CTE}
SELECT city_slug, ts_utc, quality_flag, {naqi_sql('pm2_5')} AS naqi,
       {category_sql(naqi_sql('pm2_5'))} AS category
FROM silver
"""

QUALITY_AUDIT_SQL = f"""
WITH {_VERSIONS}
SELECT city_slug, {_FLAG} AS quality_flag, count(*) AS n_rows
FROM versions WHERE ts_utc <= {_AS_OF} GROUP BY 1, 2
"""

REJECTED_READINGS_SQL = f"""
WITH {_BRONZE},
t AS (SELECT filename, city_slug, ts_utc, fetched_at_utc, pm2_5,
             CASE WHEN ts_utc IS NULL THEN 'MISSING_TIME' WHEN pm2_5 IS NULL THEN 'MISSING_PM25'
                  WHEN ts_utc > {_AS_OF} THEN 'FUTURE' END AS early
      FROM bronze),
c AS (SELECT *, row_number() OVER (PARTITION BY city_slug, ts_utc
                                   ORDER BY fetched_at_utc DESC, filename DESC) AS rn
      FROM t WHERE early IS NULL)
SELECT filename, city_slug, ts_utc, fetched_at_utc, pm2_5, early AS reason
FROM t WHERE early IS NOT NULL
UNION ALL
SELECT filename, city_slug, ts_utc, fetched_at_utc, pm2_5,
       CASE WHEN rn > 1 THEN 'SUPERSEDED' WHEN pm2_5 < 0 THEN 'NEGATIVE_VALUE'
            ELSE 'IMPLAUSIBLE_HIGH' END
FROM c WHERE rn > 1 OR pm2_5 < 0 OR pm2_5 > 1000
"""

LONG_MEASUREMENTS_SQL = f"""
WITH {_BRONZE}, {_LONG}
SELECT * FROM long
"""

REVISION_AUDIT_SQL = f"""
WITH {_BRONZE}, {_LONG}
SELECT city_slug, ts_utc, pollutant, count(DISTINCT filename) AS n_versions,
       count(DISTINCT value) AS n_values, min(value) AS min_value, max(value) AS max_value,
       min(fetched_at_utc) AS first_fetched, max(fetched_at_utc) AS last_fetched
FROM long WHERE ts_utc IS NOT NULL AND value IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT value) >= 2
"""

REVISION_SUMMARY_SQL = f"""
WITH {_BRONZE}, {_LONG},
h AS (SELECT city_slug, pollutant, ts_utc, count(DISTINCT value) >= 2 AS revised FROM long
      WHERE ts_utc IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2, 3)
SELECT city_slug, pollutant, count(*) AS n_hours, count(*) FILTER (WHERE revised) AS n_revised_hours,
       count(*) FILTER (WHERE revised) / count(*) AS revised_share
FROM h GROUP BY 1, 2
"""

FETCH_LAG_SQL = f"""
WITH {_BRONZE},
l AS (SELECT city_slug, (epoch_us(fetched_at_utc) - epoch_us(ts_utc)) / 3600000000.0 AS lag
      FROM bronze WHERE ts_utc IS NOT NULL AND pm2_5 IS NOT NULL)
SELECT city_slug, count(*) AS n_rows, min(lag) AS min_lag_hours, avg(lag) AS mean_lag_hours,
       max(lag) AS max_lag_hours, count(*) FILTER (WHERE lag < 0) AS n_future
FROM l GROUP BY 1
"""

BACKFILL_CONTRIBUTION_SQL = f"""
WITH {_VERSIONS}
SELECT city_slug, source, count(*) AS n_hours, max(ts_utc) AS last_hour
FROM versions WHERE ts_utc <= {_AS_OF} AND pm2_5 >= 0 AND pm2_5 <= 1000 GROUP BY 1, 2
"""
