"""Bronze, silver and gold against independently written SQL over the same archive."""

from __future__ import annotations

import pytest

from airstrata import jobs
from airstrata.plans import layers
from tests.conftest import at_report_time, assert_same_rows, data_root, duck_rows

CASES = [
    (jobs.bronze_measurements, layers.BRONZE_MEASUREMENTS_SQL),
    (jobs.newest_versions, layers.NEWEST_VERSIONS_SQL),
    (jobs.silver_measurements, layers.SILVER_MEASUREMENTS_SQL),
    (jobs.gold_latest, layers.GOLD_LATEST_SQL),
    (jobs.gold_hourly_trend, layers.GOLD_HOURLY_TREND_SQL),
    (jobs.gold_daily_summary, layers.GOLD_DAILY_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_layer_matches_reference_sql(spark, folder, job, sql):
    root = data_root() / folder
    cols, expected = duck_rows(root, sql)
    assert_same_rows(at_report_time(job, spark, root), cols, expected)
