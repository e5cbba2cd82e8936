"""The command line: reports, a full refresh, and fetching into an archive to refresh from."""

from __future__ import annotations

import json

from airstrata.__main__ import main
from tests.conftest import data_root


def test_report_writes_parquet(spark, tmp_path):
    out = str(tmp_path / "latest")
    main(["report", "gold_latest", str(data_root() / "sf0.001"), out])
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["city_slug", "city_name"] and written.count() > 0


def test_refresh_writes_every_layer(spark, tmp_path, capsys):
    out = str(tmp_path / "layers")
    main(["refresh", str(data_root() / "sf0.001"), out, "--as-of", "2026-12-28 12:00:00"])
    for layer in ("bronze", "silver", "gold/latest", "gold/hourly_trend", "gold/daily_summary"):
        assert spark.read.parquet(f"{out}/{layer}").count() > 0
    assert "gold_daily_summary" in capsys.readouterr().out


# Made-up replies of the air-quality service: one hour of readings, or an error.
HOUR = {"time": ["2026-03-01T05:00"], "pm2_5": [42.0], "pm10": [60.0], "carbon_monoxide": [200.0],
        "nitrogen_dioxide": [9.0], "sulphur_dioxide": [3.0], "ozone": [40.0]}


def _some_fail(params):
    if params["latitude"] > 25:
        return 503, None, "HTTP 503"
    return 200, json.dumps({"latitude": params["latitude"], "hourly": HOUR}), None


def _all_fail(params):
    return None, None, "no connection"


def test_refresh_reads_what_fetch_archived(spark, tmp_path):
    locations, archive, out = str(data_root() / "sf0.001"), str(tmp_path / "raw"), str(tmp_path / "out")
    fetch = ["fetch", locations, archive, "--url", "https://service.invalid"]
    assert main(fetch, transport=_some_fail) == 0
    assert main(["refresh", archive, out, "--snapshots", "packed"]) == 0
    latest = spark.read.parquet(f"{out}/gold/latest")
    listed = spark.read.parquet(f"{locations}/air_locations.parquet").where("latitude <= 25")
    assert latest.count() == listed.select("city_slug").distinct().count() > 0
    assert [r.pm2_5 for r in latest.select("pm2_5").distinct().collect()] == [42.0]


def test_fetch_fails_only_if_every_location_failed(spark, tmp_path):
    fetch = ["fetch", str(data_root() / "sf0.001"), str(tmp_path / "raw"), "--url", "https://service.invalid"]
    assert main(fetch, transport=_all_fail) == 1


def test_run_fetches_rebuilds_and_carries_added_variables(spark, tmp_path, capsys):
    def reply(params):
        assert params["hourly"].endswith(",ammonia")
        return 200, json.dumps({"hourly": HOUR | {"ammonia": [7.0]}}), None

    archive, out = str(tmp_path / "raw"), str(tmp_path / "out")
    run = ["run", str(data_root() / "sf0.001"), archive, out, "--url", "https://service.invalid",
           "--add", "ammonia=nh3"]
    assert main(run, transport=reply) == 0
    latest = spark.read.parquet(f"{out}/gold/latest")
    assert {(r.pm2_5, r.nh3) for r in latest.collect()} == {(42.0, 7.0)}
    assert main(["rotate", archive]) == 0
    assert "0 file(s)" in capsys.readouterr().out  # all of them are new
