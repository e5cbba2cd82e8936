"""Index over all pollutants, added quality flags, restated days, backfill requests, forecast."""

from __future__ import annotations

import datetime as dt

import pytest

from airstrata import jobs
from airstrata.functions.naqi import naqi_pm25, sub_index
from airstrata.operators.quality import SPIKE, isolated_spike
from airstrata.plans import layers, outlook
from tests.conftest import AS_OF, data_root, same_multiset

BRONZE = ("city_slug string, city_name string, state string, latitude double, longitude double, "
          "ts_utc timestamp_ntz, pm2_5 double, pm10 double, co double, no2 double, so2 double, "
          "o3 double, fetched_at_utc timestamp_ntz, source string, filename string")


def reading(slug, ts, pm2_5, fetched="2026-05-30 00:00:00", name="f", **others):
    """One bronze row, made up for the test."""
    values = [others.get(p) for p in ("pm10", "co", "no2", "so2", "o3")]
    return (slug, slug.title(), None, 1.0, 2.0, dt.datetime.fromisoformat(ts), pm2_5, *values,
            dt.datetime.fromisoformat(fetched), "feed", name)


def test_overall_index_names_the_highest_pollutant(spark):
    rows = [
        reading("a", "2026-05-01 00:00", 30.0, pm10=50.0),               # both 50: first listed
        reading("a", "2026-05-01 01:00", 15.0, o3=168.0),                # ozone 200
        reading("a", "2026-05-01 02:00", 15.0, co=40000.0),              # 400 + 6000 * 100 / 17000
        reading("a", "2026-05-01 03:00", 15.0, so2=99999.0, no2=100.0),  # levels off
        reading("a", "2026-05-01 04:00", 70.0, pm10=60.0),               # flagged, not OK
    ]
    silver = layers.silver(spark.createDataFrame(rows, BRONZE), AS_OF)
    out = outlook.overall_index(silver).orderBy("ts_utc").collect()
    assert [(r.naqi, r.category, r.pollutant) for r in out] == [
        (50.0, "Good", "pm2_5"), (200.0, "Moderate", "o3"), (435.0, "Severe", "co"),
        (592.0, "Severe", "so2")]


def test_sub_index_of_pm25_is_the_pm25_index(spark):
    values = spark.range(0, 7000).selectExpr("id / 10D AS pm2_5")
    assert values.where(~sub_index("pm2_5").eqNullSafe(naqi_pm25("pm2_5"))).count() == 0


def test_spikes_are_flagged_in_silver_and_left_out_of_gold(spark):
    rows = [reading("a", f"2026-05-01 0{h}:00", v) for h, v in
            enumerate([10.0, 30.1, 10.0, 30.0, 10.0])]                 # only the first is above 3x
    rows += [reading("b", f"2026-05-01 0{h}:00", v) for h, v in ((0, 1.0), (1, 90.0), (3, 1.0))]
    bronze = spark.createDataFrame(rows, BRONZE)
    silver = layers.silver(bronze, AS_OF, {SPIKE: isolated_spike()})
    flagged = silver.where("quality_flag <> 'OK'").collect()
    assert [(r.city_slug, r.ts_utc.hour, r.quality_flag) for r in flagged] == [("a", 1, SPIKE)]
    assert layers.daily_summary(silver).where("city_slug = 'a'").first().n_readings == 4
    assert same_multiset(silver.drop("quality_flag"), layers.silver(bronze, AS_OF).drop("quality_flag"))


def test_restated_days_compare_the_first_published_view(spark):
    rows = [
        reading("a", "2026-05-05 00:00", 10.0, "2026-05-06 23:59:59", "1"),
        reading("a", "2026-05-05 00:00", 20.0, "2026-05-07 00:00:00", "2"),   # revised too late
        reading("a", "2026-05-05 01:00", 30.0, "2026-05-06 10:00:00", "1"),
        reading("a", "2026-05-05 02:00", 40.0, "2026-06-01 00:00:00", "3"),   # backfilled
        reading("a", "2026-05-05 01:00", None, "2026-06-01 00:00:00", "3"),   # hides nothing
        reading("a", "2026-05-06 00:00", 5.0, "2026-05-07 10:00:00", "4"),
        reading("a", "2026-05-07 00:00", 2000.0, "2026-05-08 10:00:00", "5"),  # never valid
    ]
    out = outlook.restated_days(spark.createDataFrame(rows, BRONZE), AS_OF).orderBy("day").collect()
    assert [tuple(r)[2:] for r in out] == [(2, 3, 20.0, 30.0, 2), (1, 1, 5.0, 5.0, 0)]


def test_backfill_requests_reach_the_first_missing_hour(spark):
    hours = [dt.datetime(2026, 5, 1) + dt.timedelta(hours=h) for h in range(72)]
    full = [reading("full", str(h), None) for h in hours]
    gap = [reading("gap", str(h), 1.0) for h in hours if h.day != 2 or h.hour != 5]
    bronze = spark.createDataFrame(full + gap, BRONZE)
    listed = spark.createDataFrame(
        [(slug, slug, None, 1.0, 2.0) for slug in ("full", "gap", "new")],
        "city_slug string, city_name string, state string, latitude double, longitude double")
    out = outlook.backfill_requests(listed, bronze, "2026-05-04 12:00:00", days=3)
    found = {r.city_slug: (r.past_days, r.n_missing, r.first_missing) for r in out.collect()}
    assert found == {"gap": (2, 1, dt.datetime(2026, 5, 2, 5)), "new": (3, 72, hours[0])}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_covers_the_week_and_beats_last_weeks_values(spark, folder):
    root, start = str(data_root() / folder), "2026-12-21 00:00:00"
    silver = jobs.silver_rows(spark, root, AS_OF).where("quality_flag = 'OK'").checkpoint()
    forecast = outlook.forecast_week(silver, start).checkpoint()
    earlier = silver.where(f"ts_utc < TIMESTAMP_NTZ'{start}'")
    assert same_multiset(forecast, outlook.forecast_week(earlier, start))
    assert forecast.count() == 168 * earlier.select("city_slug").distinct().count()
    assert forecast.where("pm2_5_forecast >= 0 AND NOT isnan(pm2_5_forecast)").count() == forecast.count()
    silver.createOrReplaceTempView("ok_readings")
    forecast.createOrReplaceTempView("forecasts")
    new, old = spark.sql("""
        SELECT avg(abs(f.pm2_5_forecast - r.pm2_5)), avg(abs(e.pm2_5 - r.pm2_5)) FROM forecasts f
        JOIN ok_readings r USING (city_slug, ts_utc)
        JOIN ok_readings e ON e.city_slug = r.city_slug AND e.ts_utc = r.ts_utc - INTERVAL 168 HOURS
    """).first()
    assert new is None or new <= old


def test_pm25_reports_read_and_shuffle_only_particles(spark):
    report = jobs.diurnal_profile(spark, str(data_root() / "odd"), AS_OF)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "pm2_5" in plan
    for unused in ("ozone", "carbon_monoxide", "latitude", "state"):
        assert unused not in plan.split("ReadSchema")[-1].split("\n")[0]
