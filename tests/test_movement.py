"""What moves between tasks: snapshots before they become rows, repeated files, merged days."""

from __future__ import annotations

from pyspark.sql import functions as F

from airstrata import jobs
from airstrata.plans import analysis, layers, outlook, refresh
from airstrata.sources.archive import one_per_filename
from airstrata.sources.tables import read_snapshots
from tests.conftest import AS_OF, data_root, same_multiset


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def odd_snapshots(spark):
    return read_snapshots(spark, str(data_root() / "odd"))


def test_versions_are_compared_where_a_day_was_gathered(spark):
    by_day, rows = (build(odd_snapshots(spark)) for build in (layers.bronze_by_day, layers.bronze))
    assert same_multiset(by_day.drop("day").checkpoint(), rows.where("ts_utc IS NOT NULL").checkpoint())
    assert by_day.where("day <> CAST(ts_utc AS DATE)").isEmpty()
    silver = layers.silver(by_day, AS_OF)
    assert plan_of(silver).count("Exchange hashpartitioning") == 1
    assert same_multiset(silver.checkpoint(), layers.silver(rows, AS_OF).checkpoint())


def test_tasks_that_sort_versions_grow_in_number_with_the_input(spark):
    snapshots = odd_snapshots(spark).repartition(20).checkpoint()
    assert layers.newest_versions(layers.bronze_by_day(snapshots)).rdd.getNumPartitions() == 40


def test_revised_values_are_found_in_one_scan(spark):
    audit = analysis.revision_audit(layers.bronze_by_day(odd_snapshots(spark)))
    assert plan_of(audit).count("FileScan parquet") == 1
    summary = analysis.revision_summary(layers.bronze_by_day(odd_snapshots(spark)))
    assert audit.count() == summary.agg(F.sum("n_revised_hours")).first()[0] > 0


def test_trend_reports_leave_out_older_days_before_they_move(spark):
    recent = plan_of(jobs.pm25_rows(spark, str(data_root() / "odd"), AS_OF, 30))
    assert ">= 2026-11-28" in recent.split("Exchange hashpartitioning")[1]


def test_forecast_leaves_out_older_readings_before_they_move(spark):
    silver = jobs.pm25_rows(spark, str(data_root() / "odd"), AS_OF)
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        assert "BroadcastHashJoin" in plan_of(outlook.forecast_week(silver, AS_OF))
    finally:
        spark.conf.set(name, before)


def test_only_repeated_files_are_compared(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), ("c", 3), (None, 4), (None, 4)],
                                 "filename string, n int")
    expected = [(None, 4), ("a", 1), ("b", 2), ("c", 3)]
    for limit in (1_000_000, 1):
        kept = one_per_filename(rows, limit)
        assert sorted(map(tuple, kept.collect()), key=lambda row: row[0] or "") == expected
    assert "LeftAnti" in plan_of(one_per_filename(rows))


def test_days_written_once_are_read_without_a_comparison(spark, tmp_path):
    store, bronze = str(tmp_path / "store"), layers.bronze_by_day(odd_snapshots(spark))
    days = refresh.upsert_versions(spark, bronze, store)
    assert same_multiset(days, spark.read.parquet(store).select("day").distinct())
    assert "Exchange" not in plan_of(refresh.read_versions(spark, store))
    refresh.upsert_versions(spark, bronze.where("day = DATE'2026-09-12'"), store)
    assert same_multiset(refresh.read_versions(spark, store).select(*layers.VERSION_KEYS),
                         layers.newest_versions(bronze).select(*layers.VERSION_KEYS))
