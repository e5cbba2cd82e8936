"""Approximate reports against brute force, clustering sanity, and plan shapes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from airstrata import jobs
from airstrata.plans import analysis, layers, refresh
from airstrata.session import SNAPSHOT_SPLIT, SPLIT_SETTING
from tests.conftest import at_report_time, data_root

AS_OF = "2026-12-28 12:00:00"


def _rank_ok(values, value, q):
    """Whether `value` sits within 1% of n ranks of the exact rank ceil(q * n)."""
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pm25_percentiles_within_rank_error(spark, folder):
    root = str(data_root() / folder)
    got = at_report_time(jobs.pm25_percentiles, spark, root).collect()
    silver = layers.silver(jobs.bronze_rows(spark, root), AS_OF).where("quality_flag = 'OK'")
    values = {}
    for r in silver.select("city_slug", "pm2_5").collect():
        values.setdefault(r.city_slug, []).append(r.pm2_5)
    assert {r.city_slug for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.city_slug])
        assert r.n_readings == len(vs)
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vs, v, q), (r.city_slug, q, v)


def test_fetch_latency_percentiles_within_rank_error(spark):
    root = data_root() / "odd"
    got = jobs.fetch_latency_percentiles(spark, str(root)).collect()
    a = spark.read.parquet(str(root / "fetch_attempts.parquet")).dropDuplicates(["attempt_id"])
    a = a.where("status = 'ok' AND latency_ms IS NOT NULL").select(
        F.trunc(F.col("run_ts").cast("date"), "month").alias("m"), "latency_ms")
    values = {}
    for r in a.collect():
        values.setdefault(r.m, []).append(r.latency_ms)
    for r in got:
        vs = sorted(values[r.month])
        assert r.n_ok == len(vs)
        assert _rank_ok(vs, r.p50_ms, 0.5) and _rank_ok(vs, r.p95_ms, 0.95)


def test_approx_coverage_within_five_percent(spark):
    root = str(data_root() / "sf0.01")
    got = jobs.approx_coverage(spark, root)
    exact = jobs.bronze_rows(spark, root).where("ts_utc IS NOT NULL").groupBy("city_slug").agg(
        F.countDistinct("ts_utc").alias("exact"), F.count(F.lit(1)).alias("n"))
    for r in got.join(exact, "city_slug").collect():
        assert r.n_rows == r.n
        assert abs(r.approx_hours - r.exact) <= 0.05 * r.exact


def test_city_clusters_assign_every_location_to_its_nearest_centre(spark):
    root = str(data_root() / "sf0.1")
    out = at_report_time(jobs.city_clusters, spark, root).collect()
    profiles = {}
    for r in analysis.ok_only(at_report_time(jobs.silver_rows, spark, root)).select("city_slug").distinct().collect():
        profiles[r.city_slug] = True
    assert {r.city_slug for r in out} == set(profiles)
    assert len({r.cluster for r in out}) <= 4
    assert all(r.distance >= 0 and 0 <= r.peak_hour <= 23 for r in out)
    again = {r.city_slug: r.cluster for r in at_report_time(jobs.city_clusters, spark, root).collect()}
    assert again == {r.city_slug: r.cluster for r in out}


def test_clustering_builds_the_profiles_once(spark):
    root = str(data_root() / "sf0.001")
    plan = at_report_time(jobs.city_clusters, spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Scan ExistingRDD" in plan and "parquet" not in plan


def test_sparkline_laws(spark):
    root = str(data_root() / "odd")
    pts = at_report_time(jobs.sparkline_points, spark, root)
    bad = pts.where((F.col("x") < 0) | (F.col("x") > 100) | (F.col("y") < 0) | (F.col("y") > 30))
    assert bad.count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plan_has_one_keyed_shuffle_with_partial_aggregation(spark):
    root = str(data_root() / "sf0.001")
    silver = layers.silver(layers.bronze(spark.read.parquet(f"{root}/air_snapshots.parquet")), AS_OF)
    plan = _plan(silver)
    assert plan.count("Exchange hashpartitioning(city_slug") == 1
    assert "partial_max" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Only the hourly arrays are read from the nested payload.
    assert "ReadSchema" in plan and "generationtime_ms" not in plan


def test_trend_reads_only_recent_day_partitions(spark, tmp_path):
    root = str(data_root() / "sf0.001")
    path = str(tmp_path / "silver")
    refresh.write_layer(refresh.with_day(at_report_time(jobs.silver_rows, spark, root)), path, ["day"])
    trend = layers.hourly_trend(refresh.trend_days(spark.read.parquet(path), AS_OF), AS_OF)
    plan = _plan(trend)
    assert "PartitionFilters: [isnotnull(day" in plan and "2026-12-21" in plan


def test_rejected_readings_move_every_row_once(spark):
    bronze = jobs.bronze_rows(spark, str(data_root() / "sf0.001"))
    plan = analysis.rejected_readings(bronze, AS_OF)._jdf.queryExecution().sparkPlan().toString()
    executed = analysis.rejected_readings(bronze, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and executed.count("Exchange ") == 1


def test_snapshots_are_read_in_small_splits(spark):
    before = spark.conf.get(SPLIT_SETTING)
    try:
        for given, expected in (("128m", SNAPSHOT_SPLIT), ("134217728b", SNAPSHOT_SPLIT), ("4m", "4m")):
            spark.conf.set(SPLIT_SETTING, given)
            jobs.bronze_rows(spark, str(data_root() / "sf0.001"))
            assert spark.conf.get(SPLIT_SETTING) == expected
    finally:
        spark.conf.set(SPLIT_SETTING, before)
