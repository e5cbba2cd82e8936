"""Hourly runs from recorded replies, and moving old snapshots into bundles."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from airstrata import jobs
from airstrata.plans import layers
from airstrata.schemas import REQUEST_VARIABLES
from airstrata.sources import archive
from tests.conftest import AS_OF, assert_same_rows, data_root, same_multiset

RUN = "2027-01-01 06:00:00"


def latest_after_run(root):
    """The latest readings by SQL over all snapshots and the good replies of listed locations."""
    con = duckdb.connect()
    hourly = json.dumps({"time": ["VARCHAR"]} | {name: ["DOUBLE"] for name in REQUEST_VARIABLES})
    fields = ", ".join(f"'{n}': payload.hourly.{n}" for n in ("time", *REQUEST_VARIABLES))
    for table in ("air_locations", "service_replies"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    con.execute(f"""
        CREATE VIEW air_snapshots AS
        SELECT city_slug, city_name, state, latitude, longitude, fetched_at_utc, source, filename,
               {{'hourly': {{{fields}}}}} AS payload
        FROM read_parquet('{root}/air_snapshots.parquet')
        UNION ALL
        SELECT l.*, replied_at_utc, 'run', 'run',
               {{'hourly': from_json(json_extract(body, '$.hourly'), '{hourly}')}}
        FROM air_locations l JOIN service_replies r USING (city_slug)
        WHERE http_status = 200 AND json_valid(body)""")
    sql = layers.GOLD_LATEST_SQL.replace(layers.REPORT_AS_OF_SQL, f"TIMESTAMP '{RUN}'")
    found = con.execute(sql)
    return [column[0] for column in found.description], found.fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_hourly_run_shows_new_replies_and_keeps_older_readings(spark, scratch, folder):
    root = data_root() / folder
    places = {"run_at": RUN, "archive": f"{scratch}/raw", "out": f"{scratch}/layers"}
    latest = jobs.hourly_run(spark, str(root), **places).checkpoint()
    assert latest.columns.index("nh3") == latest.columns.index("co") + 1
    assert_same_rows(latest.drop("nh3"), *latest_after_run(root))

    replies = {r.city_slug: r.body for r in spark.read.parquet(f"{root}/service_replies.parquet")
               .where("http_status = 200").collect()}
    listed = {r.city_slug for r in spark.read.parquet(f"{root}/air_locations.parquet").collect()}
    measured = 0
    for row in latest.collect():
        body = replies.get(row.city_slug) if row.city_slug in listed else None
        hourly = json.loads(body)["hourly"] if body and body.endswith("}") else {}
        hour = row.ts_utc.strftime("%Y-%m-%dT%H:%M")
        values = dict(zip(hourly.get("time") or [], zip(hourly.get("pm2_5") or [],
                                                        hourly.get("ammonia") or [])))
        pm2_5, ammonia = values.get(hour, (None, None))
        if pm2_5 is None or ammonia is None:
            assert row.nh3 is None
        else:
            assert row.nh3 == pytest.approx(ammonia, abs=0.0501)
            measured += 1
    assert measured > 0

    # The same replies again: nothing new is archived, and nothing shown changes.
    files = archive.read_archive(spark, f"{scratch}/raw").count()
    assert same_multiset(latest, jobs.hourly_run(spark, str(root), **places))
    assert archive.read_archive(spark, f"{scratch}/raw").count() == files


def test_fetch_run_archives_good_replies_and_reports_bad_ones(spark, scratch):
    root = str(data_root() / "sf0.1")
    found = jobs.fetch_run(spark, root, RUN, f"{scratch}/raw").collect()
    replies = {r.city_slug: r for r in spark.read.parquet(f"{root}/service_replies.parquet").collect()}
    assert len(found) == spark.read.parquet(f"{root}/air_locations.parquet").count()
    for row in found:
        reply = replies.get(row.city_slug)
        try:
            good = reply.http_status == 200 and isinstance(json.loads(reply.body), dict)
        except (AttributeError, ValueError):
            good = False
        assert (row.status, row.error is None, row.filename is not None) == (
            "ok" if good else "failed", good, good), row
    assert {row.status for row in found} == {"ok", "failed"}
    archived = {r.filename for r in archive.read_archive(spark, f"{scratch}/raw").collect()}
    assert archived == {row.filename for row in found if row.filename}


def test_a_run_without_any_reply_publishes_nothing(spark, tmp_path):
    root = data_root() / "sf0.001"
    folder = tmp_path / "tables"
    for table in ("air_snapshots", "air_locations", "service_replies"):
        rows = spark.read.parquet(f"{root}/{table}.parquet")
        rows.where(F.lit(table != "service_replies")).write.parquet(f"{folder}/{table}.parquet")
    with pytest.raises(RuntimeError, match="every location failed"):
        jobs.hourly_run(spark, str(folder), RUN, str(tmp_path / "raw"), str(tmp_path / "layers"))
    assert not (tmp_path / "layers").exists()


def test_rotation_moves_old_snapshots_once_even_when_interrupted(spark, scratch):
    root, path = str(data_root() / "odd"), f"{scratch}/raw"
    snapshots = spark.read.parquet(f"{root}/air_snapshots.parquet").dropDuplicates(["filename"])
    # A variable made up for this test: bundles must keep what the usual schema doesn't name.
    hourly = F.col("payload.hourly").withField("ammonia", F.array(F.lit(1.5)))
    late = snapshots.where("city_slug = 'dhanpur' AND filename LIKE '%/2026-03-%'").checkpoint()
    assert late.count() > 0
    archive.write_raw(snapshots.withColumn("payload", F.col("payload").withField("hourly", hourly))
                      .join(late.select("filename"), "filename", "left_anti"), path)
    before = archive.read_history(spark, path, (*REQUEST_VARIABLES, "ammonia")).checkpoint()

    # A rotation that stops after its bundles are written has moved nothing.
    old = spark.read.text(path).where("fetch_date < DATE'2026-09-29'")
    archive.write_bundles(old, path)
    assert archive.read_bundles(spark, path).isEmpty()
    assert archive.read_archive(spark, path).count() == before.count()

    day = dt.date(2026, 12, 28)
    assert archive.rotate_archive(spark, path, day) > 0
    assert archive.rotate_archive(spark, path, day) == 0
    after = archive.read_history(spark, path, (*REQUEST_VARIABLES, "ammonia"))
    assert same_multiset(before.drop("bundle"), after.drop("bundle"))
    moved = F.when(F.col("fetch_date") < "2026-09-29", F.date_format("fetch_date", "yyyy-MM"))
    assert after.where(~F.col("bundle").eqNullSafe(moved)).isEmpty()

    # Snapshots already bundled aren't stored again; late ones are active until the next rotation.
    archive.write_raw(snapshots, path)
    places = archive.read_history(spark, path)
    assert places.count() == places.select("filename").distinct().count() == snapshots.count()
    assert places.where("fetch_date < DATE'2026-09-29' AND bundle IS NULL").count() == late.count()
    assert archive.rotate_archive(spark, path, day) > 0
    silver = layers.silver(layers.bronze(archive.read_history(spark, path)), AS_OF)
    assert same_multiset(silver, layers.silver(layers.bronze(snapshots), AS_OF))
