"""Reading raw JSON snapshots as the fetch job writes them: one indented file each."""

from __future__ import annotations

import json

import pytest

from airstrata.plans import layers
from airstrata.sources.tables import read_raw_json


def _snapshot(slug, fetched, times, pm25):
    """A made-up snapshot in the service's layout, for the test."""
    n = len(times)
    hourly = {"time": times, "pm10": [40.0] * n, "pm2_5": pm25,
              "carbon_monoxide": [200.0] * n, "nitrogen_dioxide": [5.0] * n,
              "sulphur_dioxide": [3.0] * n, "ozone": None}
    return {
        "city_slug": slug, "city_name": "Testville ", "state": None,
        "latitude": 10.5, "longitude": 20.25, "fetched_at_utc": fetched, "source": "feed",
        "payload": {"latitude": 10.5, "longitude": 20.25, "generationtime_ms": 0.2,
                    "utc_offset_seconds": 0, "timezone": "GMT", "timezone_abbreviation": "GMT",
                    "elevation": 12.0,
                    "hourly_units": {k: "x" for k in ["time", "pm10", "pm2_5", "carbon_monoxide",
                                                      "nitrogen_dioxide", "sulphur_dioxide", "ozone"]},
                    "hourly": hourly},
    }


def test_pretty_files_in_day_folders_reach_bronze(spark, tmp_path):
    day1, day2 = tmp_path / "2026-03-02", tmp_path / "2026-03-03" / "retry"
    day1.mkdir()
    day2.mkdir(parents=True)
    a = _snapshot("testville", "2026-03-02T00:10:00.5+00:00", ["2026-03-01T00:00", "2026-03-01T01:00"],
                  [10.0, None])
    b = _snapshot("testville", "2026-03-03T00:10:00+00:00", ["2026-03-02T00:00"], [12.5])
    (day1 / "testville_20260302T001000Z.json").write_text(json.dumps(a, indent=2))
    (day2 / "testville_20260303T001000Z.json").write_text(json.dumps(b, indent=2))
    (day1 / "notes.txt").write_text("not a snapshot")

    raw = read_raw_json(spark, str(tmp_path))
    bronze = layers.bronze(raw).orderBy("ts_utc").collect()
    assert len(bronze) == 3
    assert [r.pm2_5 for r in bronze] == [10.0, None, 12.5]
    assert all(r.o3 is None and r.city_name == "Testville " for r in bronze)
    assert {r.filename.rsplit("/", 1)[1] for r in bronze} == {
        "testville_20260302T001000Z.json", "testville_20260303T001000Z.json"}
    assert str(bronze[0].fetched_at_utc) == "2026-03-02 00:10:00.500000"


def test_malformed_file_fails_the_read(spark, tmp_path):
    # A deliberately truncated file, made up for the test.
    (tmp_path / "broken_20260302T001000Z.json").write_text('{"city_slug": "x", "payload": {')
    with pytest.raises(Exception):
        read_raw_json(spark, str(tmp_path)).collect()
