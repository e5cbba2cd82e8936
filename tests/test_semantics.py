"""Layer semantics on small, made-up snapshots with the awkward cases spelled out."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airstrata.plans import fetchlog, layers
from airstrata.schemas import ARCHIVED_SNAPSHOT_SCHEMA
from tests.conftest import data_root, same_multiset

AS_OF = "2026-12-28 12:00:00"


def snapshot(name, fetched, times, pm25, pm10, slug="testville", ozone="same", city="Testville"):
    """One made-up snapshot row; unspecified gases get constant arrays."""
    n = len(times) if times is not None else 0
    gas = [1.0] * n
    o3 = gas if ozone == "same" else ozone
    hourly = (times, pm10, pm25, gas, gas, gas, o3)
    payload = (1.0, 2.0, 0.5, 0, "GMT", "GMT", 10.0, ("iso8601",) * 7, hourly)
    return (name, slug, city, None, 1.0, 2.0, fetched, "feed", payload)


def frame(spark, rows):
    return spark.createDataFrame(rows, ARCHIVED_SNAPSHOT_SCHEMA)


def test_ragged_and_empty_arrays(spark):
    rows = [
        snapshot("a.json", "2026-03-02T00:00:00+00:00", ["2026-03-01T00:00", "2026-03-01T01:00",
                 "2026-03-01T02:00"], [1.0, 2.0, 3.0], [5.0, 6.0], ozone=None),
        snapshot("b.json", "2026-03-02T00:00:00+00:00", [], [], [], ozone=[]),
    ]
    out = layers.bronze(frame(spark, rows)).orderBy("ts_utc").collect()
    assert len(out) == 3
    assert [r.pm10 for r in out] == [5.0, 6.0, None]
    assert all(r.o3 is None for r in out)


H = "2026-03-01T05:00"


@pytest.mark.parametrize("versions,expected", [
    ([(10.0, 20.0), (12.0, 20.0)], (12.0, "OK")),
    ([(10.0, 20.0), (None, 20.0)], (10.0, "OK")),
    ([(10.0, 20.0), (-1.0, 20.0)], None),
    ([(10.0, 20.0), (1000.1, 2000.0)], None),
    ([(10.0, 20.0), (25.0, 20.0)], (25.0, "PM25_EXCEEDS_PM10")),
    ([(10.0, 20.0), (12.0, None)], (12.0, "OK")),
    ([(0.0, 0.0)], (0.0, "OK")),
    ([(1000.0, 1000.0)], (1000.0, "OK")),
])
def test_silver_version_rules(spark, versions, expected):
    rows = [snapshot(f"v{i}.json", f"2026-03-0{i + 2}T00:00:00+00:00", [H], [p], [c])
            for i, (p, c) in enumerate(versions)]
    silver = layers.silver(layers.bronze(frame(spark, rows)), AS_OF).collect()
    if expected is None:
        assert silver == []
    else:
        assert [(r.pm2_5, r.quality_flag) for r in silver] == [expected]
        if versions[-1][1] is None:
            assert silver[0].pm10 is None


def test_as_of_boundary_and_equal_fetch_times(spark):
    rows = [
        snapshot("x/a_1.json", "2026-03-02T00:00:00+00:00", ["2026-12-28T12:00"], [5.0], [9.0]),
        snapshot("x/b_1.json", "2026-03-02T00:00:00+00:00", ["2026-12-28T12:00"], [7.0], [9.0]),
        snapshot("x/a_2.json", "2026-03-02T00:00:00+00:00", ["2026-12-28T13:00"], [5.0], [9.0]),
    ]
    silver = layers.silver(layers.bronze(frame(spark, rows)), AS_OF).collect()
    # The hour equal to as_of is kept, the one after is not; equal fetch times go to the
    # greatest filename.
    assert [(str(r.ts_utc), r.pm2_5) for r in silver] == [("2026-12-28 12:00:00", 7.0)]


def test_replaying_or_reordering_snapshots_changes_nothing(spark):

    snaps = spark.read.parquet(str(data_root() / "odd" / "air_snapshots.parquet"))
    base = layers.silver(layers.bronze(snaps), AS_OF)
    twice = layers.silver(layers.bronze(snaps.unionByName(snaps).orderBy(F.rand(3))), AS_OF)
    assert same_multiset(base, twice)
    keys = base.groupBy("city_slug", "ts_utc").count().where("count > 1").count()
    assert keys == 0


def test_daily_summary_laws(spark):

    snaps = spark.read.parquet(str(data_root() / "odd" / "air_snapshots.parquet"))
    daily = layers.daily_summary(layers.silver(layers.bronze(snaps), AS_OF))
    bad = daily.where(
        (F.col("naqi_min") > F.col("naqi_mean")) | (F.col("naqi_mean") > F.col("naqi_max"))
        | (F.col("n_readings") < 1) | (F.col("n_readings") > 24)
    )
    assert bad.count() == 0


def test_one_day_thirty_and_ninety(spark):
    rows = [snapshot("d.json", "2026-03-02T00:00:00+00:00", ["2026-03-01T01:00", "2026-03-01T02:00"],
                     [30.0, 90.0], [100.0, 100.0])]
    out = layers.daily_summary(layers.silver(layers.bronze(frame(spark, rows)), AS_OF)).first()
    assert (out.naqi_min, out.naqi_mean, out.naqi_max, out.pm2_5_mean) == (50.0, 125.0, 200.0, 60.0)


def test_failure_streaks_do_not_depend_on_bucket_size(spark):

    attempts = spark.read.parquet(str(data_root() / "odd" / "fetch_attempts.parquet"))
    base = fetchlog.failure_streaks(attempts, "hour")
    for bucket in ("minute", "day", "year"):
        assert same_multiset(base, fetchlog.failure_streaks(attempts, bucket))


def test_constant_series_sparkline_and_single_point(spark):
    from airstrata.plans import dashboard

    trend = spark.createDataFrame(
        [("a", f"2026-03-01 0{h}:00:00", 42.0) for h in range(4)] + [("b", "2026-03-01 00:00:00", 7.0)],
        "city_slug string, ts string, naqi_pm25 double",
    ).select("city_slug", F.col("ts").cast("timestamp_ntz").alias("ts_utc"), "naqi_pm25")
    pts = {(r.city_slug, r.x, r.y) for r in dashboard.sparkline_points(trend).collect()}
    assert pts == {("a", 0.0, 30.0), ("a", 33.3, 30.0), ("a", 66.7, 30.0), ("a", 100.0, 30.0),
                   ("b", None, 30.0)}


def test_unlisted_category_gets_unknown_colour(spark):
    from airstrata.plans import dashboard

    palette = spark.createDataFrame(
        [("Good", "#00AA00", 1), ("Unknown", "#999999", 7)], "category string, colour string, band_order int")
    latest = spark.createDataFrame([("a", "Good"), ("b", "Hazardous"), ("c", "good")],
                                   "city_slug string, category string")
    got = {r.city_slug: r.colour for r in dashboard.category_colour(latest, palette).collect()}
    assert got == {"a": "#00AA00", "b": "#999999", "c": "#999999"}


def test_run_fails_only_when_every_location_fails(spark, tmp_path):
    import json as _json

    from airstrata.plans.fetch_run import fetch_run

    locations = spark.createDataFrame(
        [(f"loc-{i}", f"Loc {i}", None, float(i), float(i)) for i in range(6)],
        "city_slug string, city_name string, state string, latitude double, longitude double")

    def one_works(params):
        # A made-up service for the test: only the location at latitude 0 answers.
        if params["latitude"] != 0.0:
            return None, None, "timed out"
        hourly = {"time": ["2026-03-01T00:00"], "pm10": [2.0], "pm2_5": [1.0],
                  "carbon_monoxide": [1.0], "nitrogen_dioxide": [1.0],
                  "sulphur_dioxide": [1.0], "ozone": [1.0]}
        return 200, _json.dumps({"hourly": hourly}), None

    def none_work(params):
        return 503, None, "HTTP 503"

    results, outcome = fetch_run(locations, one_works, str(tmp_path / "a"), partitions=3)
    o = outcome.first()
    assert (o.n_ok, o.n_failed, o.run_failed) == (1, 5, False)
    assert o.failed_slugs == [f"loc-{i}" for i in range(1, 6)]
    assert results.where("status = 'ok' AND n_hours = 1").count() == 1
    _, outcome = fetch_run(locations, none_work, str(tmp_path / "b"), partitions=3)
    assert outcome.first().run_failed is True


def test_reports_default_to_the_current_time(spark, scratch):
    """A reading of last week shows up without naming an instant, whatever the year."""
    import datetime as dt

    from airstrata import jobs
    from airstrata.schemas import ARCHIVED_SNAPSHOT_SCHEMA

    hour = (dt.datetime.now(dt.UTC) - dt.timedelta(days=3)).strftime("%Y-%m-%dT%H:00")
    hourly = {"time": [hour], "pm2_5": [12.0], "pm10": [20.0]}  # made up for the test
    row = {"filename": "raw/x.json", "city_slug": "x", "city_name": "X", "latitude": 1.0,
           "longitude": 2.0, "fetched_at_utc": f"{hour}:00+00:00", "source": "s",
           "payload": {"hourly": hourly}}
    spark.createDataFrame([row], ARCHIVED_SNAPSHOT_SCHEMA).write.parquet(
        f"{scratch}/air_snapshots.parquet")
    assert [r.city_slug for r in jobs.gold_latest(spark, scratch).collect()] == ["x"]


def test_a_year_alone_is_malformed_time_text(spark):
    import pytest

    from airstrata.functions.timeutil import parse_utc

    with pytest.raises(Exception, match="malformed"):
        spark.createDataFrame([("2026",)], "t string").select(parse_utc("t")).collect()


def test_overwriting_a_layer_leaves_no_old_partition(spark, scratch):
    from airstrata.sources.sinks import write_layer

    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        for days in (6, 2):
            write_layer(spark.range(days).selectExpr("id", "id AS day"), f"{scratch}/t", ["day"])
        assert spark.read.parquet(f"{scratch}/t").count() == 2
    finally:
        spark.conf.set(setting, before)
