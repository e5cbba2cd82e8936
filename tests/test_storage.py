"""Stored layers: full refresh, silver count, raw archive, merge, dashboard export."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from airstrata import jobs
from airstrata.plans import layers, refresh
from airstrata.sources.archive import write_raw
from airstrata.sources.sinks import write_layer
from airstrata.sources.tables import read_raw_json
from tests.conftest import at_report_time, assert_same_rows, data_root, duck_rows, same_multiset

ROOT = "sf0.001"


def test_full_refresh_counts_and_is_idempotent(spark, scratch):
    root = str(data_root() / ROOT)
    first = {r.layer: r.n_rows for r in at_report_time(jobs.full_refresh, spark, root, out=scratch).collect()}
    again = {r.layer: r.n_rows for r in at_report_time(jobs.full_refresh, spark, root, out=scratch).collect()}
    assert first == again
    cols, expected = duck_rows(data_root() / ROOT, refresh.FULL_REFRESH_SQL)
    assert first == {layer: n for layer, n in expected}
    # The layers are queryable by name after a refresh.
    n = spark.sql("SELECT count(*) FROM silver_measurements").first()[0]
    assert n == first["silver"]
    exported = spark.read.text(f"{scratch}/exports/latest.json").collect()
    records = json.loads("".join(r.value for r in exported))
    assert len(records) == first["gold_latest"]


def test_silver_count_reads_written_table(spark, scratch):
    root = data_root() / ROOT
    out = at_report_time(jobs.silver_count, spark, str(root), out=f"{scratch}/silver")
    cols, expected = duck_rows(root, refresh.SILVER_COUNT_SQL)
    assert_same_rows(out, cols, expected)
    days = spark.read.parquet(f"{scratch}/silver").select("day").distinct().count()
    assert days > 1


@pytest.mark.parametrize("folder", [ROOT, "odd"])
def test_merge_equals_full_silver(spark, scratch, folder):
    root = data_root() / folder
    merged = at_report_time(jobs.silver_upsert_batch, spark, str(root), store=f"{scratch}/store")
    cols, expected = duck_rows(root, layers.SILVER_MEASUREMENTS_SQL)
    assert_same_rows(merged, cols, expected)


def test_merge_replay_changes_nothing(spark, scratch):
    root = str(data_root() / "odd")
    store = f"{scratch}/store"
    snaps = spark.read.parquet(f"{root}/air_snapshots.parquet")
    bronze = layers.bronze(snaps)
    refresh.upsert_versions(spark, bronze, store)
    before = refresh.read_versions(spark, store).checkpoint()
    refresh.upsert_versions(spark, bronze, store)
    assert same_multiset(before, refresh.read_versions(spark, store))


def test_interrupted_merge_loses_nothing(spark, tmp_path):
    store = tmp_path / "store"
    bronze = layers.bronze(spark.read.parquet(f"{data_root()}/odd/air_snapshots.parquet"))
    cut = bronze.agg(F.percentile_approx("fetched_at_utc", 0.5)).first()[0]
    early = bronze.where(F.col("fetched_at_utc") < F.lit(cut))
    late = bronze.where(F.col("fetched_at_utc") >= F.lit(cut))
    refresh.upsert_versions(spark, early, str(store))
    files = {f: f.read_bytes() for f in store.rglob("*.parquet")}
    hours = refresh.read_versions(spark, str(store)).select(*layers.VERSION_KEYS).checkpoint()

    # A merge that stopped midway has placed the files of some days only.
    refresh.upsert_versions(spark, late.where("day(ts_utc) % 2 = 0"), str(store))
    assert files and all(f.read_bytes() == content for f, content in files.items())
    left = refresh.read_versions(spark, str(store)).select(*layers.VERSION_KEYS)
    assert hours.join(left, list(layers.VERSION_KEYS), "left_anti").count() == 0

    refresh.upsert_versions(spark, late, str(store))
    whole = refresh.with_day(layers.newest_versions(bronze)).checkpoint()
    assert same_multiset(refresh.read_versions(spark, str(store)).select(*whole.columns), whole)
    refresh.compact_versions(spark, str(store), str(tmp_path / "compact"))
    compact = spark.read.parquet(str(tmp_path / "compact")).select(*whole.columns)
    assert same_multiset(compact, whole)


def test_merges_leave_a_bounded_store(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(refresh.compact_days, "__defaults__", (3,))
    store = str(tmp_path / "store")
    bronze = layers.bronze(spark.read.parquet(f"{data_root()}/odd/air_snapshots.parquet")).where(
        "ts_utc >= '2026-09-10' AND ts_utc < '2026-09-13'").checkpoint()
    for part in range(9):
        refresh.upsert_versions(spark, bronze.where(F.crc32("filename") % 9 == part), store)
        assert not refresh.busy_days(spark, store, 3)
    # Nothing was deleted, but replaced files are no longer read.
    files = {f"{f.parent.name}/{f.name}" for f in (tmp_path / "store").glob("day=*/*.parquet")}
    replaced = [json.loads(line)["file"] for f in (tmp_path / "store/_compacted").glob("*.json")
                for line in f.read_text().splitlines()]
    assert replaced and files.issuperset(replaced)
    assert refresh.busy_days(spark, store, 0)
    whole = refresh.with_day(layers.newest_versions(bronze))
    assert same_multiset(refresh.read_versions(spark, store).select(*whole.columns), whole)


def test_day_filters_prune_the_version_store(spark, tmp_path):
    store = str(tmp_path / "store")
    bronze = layers.bronze(spark.read.parquet(f"{data_root()}/odd/air_snapshots.parquet"))
    refresh.upsert_versions(spark, bronze, store)
    one_day = refresh.read_versions(spark, store).where("day = DATE'2026-09-12'")
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "day" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_a_hot_day_is_written_by_several_tasks(spark, tmp_path):
    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(advisory)
    hot = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id") % 30)
    rows = spark.range(0, 300_000, numPartitions=6).select(
        F.date_add(F.lit("2026-01-01").cast("date"), hot.cast("int")).alias("day"), F.rand(1).alias("x"))
    spark.conf.set(advisory, "512k")
    try:
        write_layer(rows, str(tmp_path / "layer"), ["day"])
    finally:
        spark.conf.set(advisory, before)
    files = {day.name: len(list(day.glob("*.parquet"))) for day in (tmp_path / "layer").glob("day=*")}
    assert files.pop("day=2026-01-01") > 2
    assert len(files) == 2 and set(files.values()) == {1}
    assert spark.read.parquet(str(tmp_path / "layer")).count() == 300_000


def test_write_raw_stores_each_file_once(spark, scratch):
    root = data_root() / "odd"
    out = jobs.write_raw(spark, str(root), archive_path=f"{scratch}/archive")
    cols, expected = duck_rows(root, refresh.WRITE_RAW_SQL)
    assert_same_rows(out, cols, expected)
    # The archive keeps the whole payload: bronze from it equals bronze from the table.
    from airstrata.sources.archive import read_archive

    archived = read_archive(spark, f"{scratch}/archive").drop("fetch_date")
    again = layers.bronze(archived)
    dedup = layers.bronze(spark.read.parquet(f"{root}/air_snapshots.parquet")
                          .dropDuplicates(["filename"]))
    assert same_multiset(again, dedup)


def test_dashboard_export_records(spark, scratch):
    root = str(data_root() / ROOT)
    recs = at_report_time(jobs.dashboard_export, spark, root, out_dir=scratch)
    latest = at_report_time(jobs.gold_latest, spark, root)
    rows = recs.where(F.col("payload") == "latest").orderBy("position").collect()
    assert [r.position for r in rows] == list(range(latest.count()))
    parsed = [json.loads(r.record) for r in rows]
    assert list(parsed[0].keys()) == latest.columns
    values = [p["naqi_pm25"] for p in parsed]
    assert values == sorted(values, reverse=True)
    # Each written file is one JSON array holding every record in order.
    for name, payload in (("latest.json", "latest"), ("hourly_trend.json", "hourly_trend"),
                          ("daily_summary.json", "daily_summary")):
        text = "".join(r.value for r in spark.read.text(f"{scratch}/{name}").collect())
        array = json.loads(text)
        expected = [json.loads(r.record) for r in recs.where(F.col("payload") == payload)
                    .orderBy("position").collect()]
        assert array == expected
    trend = [json.loads(r.record) for r in recs.where(F.col("payload") == "hourly_trend")
             .orderBy("position").collect()]
    keys = [(t["city_slug"], t["ts_utc"]) for t in trend]
    assert keys == sorted(keys)
    assert all(len(t["ts_utc"]) == 19 for t in trend)


def test_raw_archive_is_compressed_and_read_as_json(spark, tmp_path):
    root, path = str(data_root() / ROOT), tmp_path / "archive"
    snapshots = jobs.read_snapshots(spark, root)
    write_raw(snapshots, str(path))
    files = [file.name for file in path.glob("fetch_date=*/part-*")]
    assert files and all(name.endswith(".json.gz") for name in files)
    names = snapshots.select("filename").distinct().count()
    assert read_raw_json(spark, str(path), multiline=False).count() == names
