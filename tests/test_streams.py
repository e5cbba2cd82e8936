"""Streams equal their batch counterparts, across restarts and out-of-order arrival."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airstrata import jobs
from airstrata.plans import analysis, fetchlog, layers
from airstrata.schemas import ARCHIVED_SNAPSHOT_SCHEMA
from airstrata.sources.tables import read_raw_json
from airstrata.streaming import bronze as bronze_stream
from airstrata.streaming import fetch as fetch_stream
from airstrata.streaming import silver as silver_stream
from airstrata.streaming.sources import attempt_stream, raw_json_stream, snapshot_stream
from tests.conftest import assert_same_rows, data_root, duck_rows, same_multiset

AS_OF = "2026-12-28 12:00:00"


def land(table_path, landing, order, parts):
    """Split a table into `parts` Parquet files; `order` reverses or keeps row order."""
    table = pq.read_table(table_path)
    n = table.num_rows
    idx = list(range(n))[::-1] if order == "reversed" else list(range(n))
    size = -(-n // parts)
    names = []
    for i in range(parts):
        chunk = table.take(idx[i * size:(i + 1) * size])
        name = f"{landing}/part-{i:04d}.parquet"
        pq.write_table(chunk, name)
        names.append(name)
    return names


def stage(landing_all, landing, names):
    """Move files into the watched folder (a file stream sees complete files only)."""
    import shutil

    for name in names:
        shutil.copy(name, f"{landing}/{name.rsplit('/', 1)[1]}")


@pytest.fixture()
def folders(tmp_path):
    for sub in ("all", "landing"):
        (tmp_path / sub).mkdir()
    return tmp_path


def test_bronze_stream_restart_equals_batch(spark, folders):
    root = data_root() / "sf0.001"
    names = land(root / "air_snapshots.parquet", folders / "all", "stored", 4)
    landing, out, ckpt = folders / "landing", str(folders / "bronze"), str(folders / "ckpt")
    stage(folders / "all", landing, names[:2])
    bronze_stream.run_bronze_stream(snapshot_stream(spark, str(landing), 1), out, ckpt)
    first = spark.read.parquet(out).count()
    stage(folders / "all", landing, names[2:])
    bronze_stream.run_bronze_stream(snapshot_stream(spark, str(landing), 1), out, ckpt)
    assert 0 < first < spark.read.parquet(out).count()
    cols, expected = duck_rows(root, layers.BRONZE_MEASUREMENTS_SQL)
    assert_same_rows(bronze_stream.read_bronze(spark, out), cols, expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_silver_gold_latest_quality_streams_equal_batch(spark, folders, folder):
    root = data_root() / folder
    names = land(root / "air_snapshots.parquet", folders / "all", "reversed", 3)
    landing = folders / "landing"
    base = str(folders / "state")
    stage(folders / "all", landing, names[:1])
    for names_now in (names[:1], names[1:]):
        stage(folders / "all", landing, names_now)
        stream = snapshot_stream(spark, str(landing), 1)
        silver_stream.run_gold_stream(spark, stream, f"{base}/store", f"{base}/gold",
                                      f"{base}/ckpt-gold", AS_OF)
        stream = snapshot_stream(spark, str(landing), 1)
        silver_stream.run_quality_stream(spark, stream, f"{base}/qstore", f"{base}/audit",
                                         f"{base}/ckpt-quality", AS_OF)
    cols, expected = duck_rows(root, layers.SILVER_MEASUREMENTS_SQL)
    assert_same_rows(silver_stream.read_stream_silver(spark, f"{base}/store", AS_OF), cols, expected)
    cols, expected = duck_rows(root, layers.GOLD_DAILY_SUMMARY_SQL)
    assert_same_rows(silver_stream.read_gold_daily_summary(spark, f"{base}/gold"), cols, expected)
    cols, expected = duck_rows(root, layers.GOLD_LATEST_SQL)
    assert_same_rows(silver_stream.read_gold_latest(spark, f"{base}/gold"), cols, expected)
    cols, expected = duck_rows(root, layers.GOLD_HOURLY_TREND_SQL)
    assert_same_rows(silver_stream.read_gold_trend(spark, f"{base}/store", AS_OF), cols, expected)
    cols, expected = duck_rows(root, analysis.QUALITY_AUDIT_SQL)
    assert_same_rows(silver_stream.read_quality_audit(spark, f"{base}/audit"), cols, expected)


def test_revision_that_empties_a_day_clears_it(spark, tmp_path):
    # Two made-up snapshots of one location: the later one revises the only hour of a
    # day to an out-of-range value, so that day must vanish from the daily summary.
    from airstrata.schemas import ARCHIVED_SNAPSHOT_SCHEMA

    def snap(name, fetched, pm):
        hourly = (["2026-03-01T05:00"], [20.0], [pm], [200.0], [5.0], [3.0], [40.0])
        payload = (0.0, 0.0, 1.0, 0, "GMT", "GMT", 0.0, ("iso8601",) * 7, hourly)
        return (name, "testville", "Testville", None, 1.0, 2.0, fetched, "feed", payload)

    first = spark.createDataFrame([snap("a_20260302T000000Z.json", "2026-03-02T00:00:00+00:00", 12.0)],
                                  ARCHIVED_SNAPSHOT_SCHEMA)
    later = spark.createDataFrame([snap("a_20260303T000000Z.json", "2026-03-03T00:00:00+00:00", -4.0)],
                                  ARCHIVED_SNAPSHOT_SCHEMA)
    store, gold = str(tmp_path / "store"), str(tmp_path / "gold")
    silver_stream.refresh_increment(spark, first, store, gold, AS_OF)
    assert silver_stream.read_gold_daily_summary(spark, gold).count() == 1
    silver_stream.refresh_increment(spark, later, store, gold, AS_OF)
    assert silver_stream.read_gold_daily_summary(spark, gold).count() == 0
    assert silver_stream.read_gold_latest(spark, gold).count() == 0
    # An older valid version arriving last must not bring the hour back.
    silver_stream.refresh_increment(spark, first, store, gold, AS_OF)
    assert silver_stream.read_stream_silver(spark, store, AS_OF).count() == 0


def test_fetch_outcome_stream_counts_repeated_lines_once(spark, folders):
    root = data_root() / "odd"
    names = land(root / "fetch_attempts.parquet", folders / "all", "stored", 3)
    landing, base = folders / "landing", str(folders / "state")
    for batch in (names[:1], names[1:], names[:1]):
        stage(folders / "all", landing, batch)
        lines = attempt_stream(spark, str(landing), 1)
        fetch_stream.run_fetch_outcome_stream(spark, lines, base, str(folders / "ckpt"))
    # Replaying the first file under another name repeats every one of its lines.
    import shutil

    shutil.copy(names[0], f"{landing}/replayed.parquet")
    lines = attempt_stream(spark, str(landing), 1)
    fetch_stream.run_fetch_outcome_stream(spark, lines, base, str(folders / "ckpt"))
    cols, expected = duck_rows(root, fetchlog.FETCH_OUTCOMES_SQL)
    assert_same_rows(fetch_stream.read_fetch_outcomes(spark, base), cols, expected)


def test_moving_as_of_refreshes_the_days_between(spark, tmp_path):
    root = data_root() / "odd"
    snaps = spark.read.parquet(str(root / "air_snapshots.parquet"))
    store, gold = str(tmp_path / "store"), str(tmp_path / "gold")
    silver_stream.refresh_increment(spark, snaps, store, gold, "2026-12-20 06:00:00")
    # Nothing new arrives, but the clock moves on.
    silver_stream.refresh_increment(spark, snaps.limit(0), store, gold, AS_OF)
    cols, expected = duck_rows(root, layers.GOLD_DAILY_SUMMARY_SQL)
    assert_same_rows(silver_stream.read_gold_daily_summary(spark, gold), cols, expected)
    cols, expected = duck_rows(root, layers.GOLD_LATEST_SQL)
    assert_same_rows(silver_stream.read_gold_latest(spark, gold), cols, expected)


def test_interrupted_refresh_leaves_the_last_tables(spark, tmp_path, monkeypatch):
    from airstrata.streaming import state

    snaps = spark.read.parquet(str(data_root() / "odd" / "air_snapshots.parquet"))
    early, store, gold = "2026-06-01 06:00:00", str(tmp_path / "store"), str(tmp_path / "gold")
    silver_stream.refresh_increment(spark, snaps, store, gold, early)
    before = [silver_stream.read_gold_daily_summary(spark, gold).checkpoint(),
              silver_stream.read_gold_latest(spark, gold).checkpoint()]

    def stopped(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:  # all tables are written, but not published
        patch.setattr(state, "_publish", stopped)
        with pytest.raises(KeyboardInterrupt):
            silver_stream.refresh_increment(spark, snaps, store, gold, AS_OF)
    assert same_multiset(before[0], silver_stream.read_gold_daily_summary(spark, gold))
    assert same_multiset(before[1], silver_stream.read_gold_latest(spark, gold))
    silver_stream.refresh_increment(spark, snaps.limit(0), store, gold, AS_OF)
    cols, expected = duck_rows(data_root() / "odd", layers.GOLD_DAILY_SUMMARY_SQL)
    assert_same_rows(silver_stream.read_gold_daily_summary(spark, gold), cols, expected)


def test_raw_json_stream_reads_each_file_once(spark, tmp_path):
    landing, out = tmp_path / "raw", str(tmp_path / "bronze")
    snaps = spark.read.schema(ARCHIVED_SNAPSHOT_SCHEMA).parquet(
        str(data_root() / "odd" / "air_snapshots.parquet")).dropDuplicates(["filename"]).limit(40)
    texts = [row[0] for row in snaps.drop("filename").select(F.to_json(F.struct("*"))).collect()]
    for part in (texts[:25], texts[25:]):
        for number, text in enumerate(part):
            folder = landing / f"2026-01-{number + 1:02}"
            folder.mkdir(parents=True, exist_ok=True)
            (folder / f"{len(part)}_{number}.json").write_text(
                json.dumps(json.loads(text), indent=2), encoding="utf-8")
        stream = raw_json_stream(spark, str(landing), packed=False)
        bronze_stream.run_bronze_stream(stream, out, str(tmp_path / "checkpoint"))
    whole = layers.bronze(read_raw_json(spark, str(landing)))
    assert whole.select("filename").distinct().count() > 30
    assert same_multiset(bronze_stream.read_bronze(spark, out), whole)


def test_live_dashboard_follows_files_and_the_clock(spark, scratch):
    root, later = data_root() / "sf0.001", "2027-01-01 00:00:00"
    found = jobs.live_dashboard(spark, str(root), AS_OF, later, scratch).collect()
    now = layers.REPORT_AS_OF_SQL, f"TIMESTAMP '{later}'"
    expected = []
    for sql in (layers.GOLD_LATEST_SQL, layers.GOLD_HOURLY_TREND_SQL, layers.GOLD_DAILY_SUMMARY_SQL):
        cols, rows = duck_rows(root, sql.replace(*now))
        expected.append([dict(zip(cols, row)) for row in rows])
    latest, trend, daily = expected
    counts = [Counter(row["city_slug"] for row in rows) for rows in (trend, daily)]
    assert sorted(tuple(row) for row in found) == sorted(
        (r["city_slug"], r["city_name"], r["ts_utc"], r["naqi_pm25"], r["category"],
         *(count[r["city_slug"]] for count in counts)) for r in latest)
    with open(f"{scratch}/exports/daily_summary.json", encoding="utf-8") as file:
        assert len(json.load(file)) == len(daily)
