"""Reports that look across pollutants, across fetches and ahead.

overall_index     the index over all six pollutants, with the one responsible for it
restated_days     daily PM2.5 as first published against today's figure
backfill_requests service requests that fill the hours missed by earlier fetches
forecast_week     the coming week's hourly PM2.5 from each location's recent readings
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.naqi import BAND_BOUNDS, naqi_category, sub_index
from airstrata.functions.numeric import round_half_away
from airstrata.functions.timeutil import as_of_datetime, as_of_literal, utc_day
from airstrata.operators.quality import (
    OK,
    drop_future,
    drop_missing,
    ok_only,
    plausible_range,
    quality_flag,
)
from airstrata.plans.fetchlog import fetch_requests

HOUR = "INTERVAL 1 HOUR"
#: Days of past readings that the service can return.
SERVICE_DAYS = 92


def overall_index(silver: DataFrame) -> DataFrame:
    """Per OK reading: the highest sub-index, rounded, its category and its pollutant.

    Pollutants without a value have no sub-index; of equal ones the first in the order of
    BAND_BOUNDS is named.
    """
    each = ok_only(silver).select("city_slug", "ts_utc",
                                  *[sub_index(p).alias(p) for p in BAND_BOUNDS])
    highest = F.greatest(*BAND_BOUNDS)
    responsible = F.coalesce(*[F.when(F.col(p) == highest, F.lit(p)) for p in BAND_BOUNDS])
    return each.select(
        "city_slug", "ts_utc", round_half_away(highest, 0).alias("naqi"),
        naqi_category(highest).alias("category"), responsible.alias("pollutant"))


def restated_days(bronze: DataFrame, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Each location's daily mean PM2.5 as first published and as known now.

    A day is published at the end of the following UTC day, from the versions fetched by then.
    n_changed counts hours whose value differs between the views or that only one of them has.
    Both views come from one aggregation, so the archive is read and shuffled once.
    """
    versions = drop_future(drop_missing(bronze), as_of)
    version = F.struct("fetched_at_utc", "filename", "pm2_5", "pm10")
    published_at = F.date_add(utc_day("ts_utc"), 2).cast("timestamp_ntz")
    hours = versions.groupBy("city_slug", "ts_utc").agg(
        F.max(F.when(F.col("fetched_at_utc") < published_at, version)).alias("published"),
        F.max(version).alias("current"))

    def ok_value(view: str) -> Column:
        value, coarse = F.col(f"{view}.pm2_5"), F.col(f"{view}.pm10")
        return F.when(quality_flag(value, coarse) == OK, value)

    values = hours.select("city_slug", utc_day("ts_utc").alias("day"),
                          ok_value("published").alias("published"),
                          ok_value("current").alias("current"))
    return values.where("published is not null or current is not null").groupBy(
        "city_slug", "day").agg(
        F.count("published").alias("n_published"), F.count("current").alias("n_current"),
        F.avg("published").alias("mean_published"), F.avg("current").alias("mean_current"),
        F.count_if(~F.col("published").eqNullSafe(F.col("current"))).alias("n_changed"))


def backfill_requests(locations: DataFrame, bronze: DataFrame,
                      run_date: str | dt.datetime | None = None,
                      days: int = SERVICE_DAYS) -> DataFrame:
    """One request per listed location with hours missing from the last `days` whole days.

    The request reaches back to the first missing hour. An hour with any archived row counts as
    present. A location's hours are gathered in one array, of 24 * days entries at most.
    """
    today = as_of_datetime(run_date).replace(hour=0, minute=0, second=0, microsecond=0)
    first, last = (as_of_literal(today - dt.timedelta(**back))
                   for back in ({"days": days}, {"hours": 1}))
    present = bronze.where(F.col("ts_utc").between(first, last)).groupBy("city_slug").agg(
        F.collect_set("ts_utc").alias("present"))
    expected = F.sequence(first, last, F.expr(HOUR))
    none = F.array().cast("array<timestamp_ntz>")
    missing = F.array_except(expected, F.coalesce("present", none))
    return fetch_requests(locations).join(present, "city_slug", "left").withColumn(
        "missing", missing).where(F.size("missing") > 0).withColumn(
        "first_missing", F.array_min("missing")).select(
        "city_slug", "latitude", "longitude", "hourly",
        F.date_diff(as_of_literal(today).cast("date"), F.col("first_missing").cast("date"))
        .alias("past_days"),
        "forecast_days", "timezone", F.size("missing").cast("bigint").alias("n_missing"),
        "first_missing")


def forecast_week(silver: DataFrame, start: str | dt.datetime | None = None,
                  learn_days: int = 14, hours: int = 168) -> DataFrame:
    """Expected PM2.5 of each location for every hour of the week from `start` on.

    The forecast for an hour of the day is the median reading of that hour over the location's
    last `learn_days` days with readings before `start`; an hour of the day without readings
    gets the median of the other hours. Readings from `start` on are not used. Locations without
    earlier readings have no forecast.
    """
    begin = as_of_literal(start)
    past = plausible_range(ok_only(silver)).where(F.col("ts_utc") < begin).select(
        "city_slug", "ts_utc", "pm2_5")
    newest = past.groupBy("city_slug").agg(F.max("ts_utc").alias("newest"))
    # One small row per location goes to the readings, so that older ones are left out where they are.
    recent = past.join(F.broadcast(newest), "city_slug").where(
        F.col("ts_utc") > F.col("newest") - F.make_dt_interval(days=F.lit(learn_days)))
    by_hour = recent.groupBy("city_slug", F.hour("ts_utc").alias("hour")).agg(
        F.median("pm2_5").alias("typical"))
    profile = by_hour.groupBy("city_slug").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "typical"))).alias("profile"),
        F.median("typical").alias("typical"))
    ahead = F.sequence(begin, begin + F.make_dt_interval(hours=F.lit(hours - 1)), F.expr(HOUR))
    return profile.withColumn("ts_utc", F.explode(ahead)).select(
        "city_slug", "ts_utc",
        F.coalesce(F.try_element_at("profile", F.hour("ts_utc")), "typical").alias("pm2_5_forecast"))
