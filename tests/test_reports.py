"""Dashboard datasets, analyses, archive audits and fetch-log reports against
independently written SQL over the same archive tables."""

from __future__ import annotations

import pytest

from airstrata import jobs
from airstrata.plans import analysis, archive, dashboard, fetchlog
from tests.conftest import at_report_time, assert_same_rows, data_root, duck_rows

CASES = [
    (jobs.rank_cities, dashboard.RANK_CITIES_SQL),
    (jobs.worst_city, dashboard.WORST_CITY_SQL),
    (jobs.last_update, dashboard.LAST_UPDATE_SQL),
    (jobs.city_series, dashboard.CITY_SERIES_SQL),
    (jobs.distinct_cities, dashboard.DISTINCT_CITIES_SQL),
    (jobs.city_cards, dashboard.CITY_CARDS_SQL),
    (jobs.category_colour, dashboard.CATEGORY_COLOUR_SQL),
    (jobs.sparkline_points, dashboard.SPARKLINE_POINTS_SQL),
    (jobs.reading_age, dashboard.READING_AGE_SQL),
    (jobs.stale_cities, dashboard.STALE_CITIES_SQL),
    (jobs.period_comparison, analysis.PERIOD_COMPARISON_SQL),
    (jobs.trailing_city_average, analysis.TRAILING_CITY_AVERAGE_SQL),
    (jobs.city_stability, analysis.CITY_STABILITY_SQL),
    (jobs.pollutant_correlation, analysis.POLLUTANT_CORRELATION_SQL),
    (jobs.diurnal_profile, analysis.DIURNAL_PROFILE_SQL),
    (jobs.rolling_24h_pm25, analysis.ROLLING_24H_PM25_SQL),
    (jobs.naqi_24h, analysis.NAQI_24H_SQL),
    (jobs.monthly_city_summary, analysis.MONTHLY_CITY_SUMMARY_SQL),
    (jobs.category_hours_monthly, analysis.CATEGORY_HOURS_MONTHLY_SQL),
    (jobs.daily_city_rank, analysis.DAILY_CITY_RANK_SQL),
    (jobs.state_daily_summary, analysis.STATE_DAILY_SUMMARY_SQL),
    (jobs.pm25_pm10_ratio, analysis.PM25_PM10_RATIO_SQL),
    (jobs.pollutant_daily_stats, analysis.POLLUTANT_DAILY_STATS_SQL),
    (jobs.worst_hours_topk, analysis.WORST_HOURS_TOPK_SQL),
    (jobs.pollution_episodes, analysis.POLLUTION_EPISODES_SQL),
    (jobs.hourly_coverage_gaps, analysis.HOURLY_COVERAGE_GAPS_SQL),
    (jobs.city_day_completeness, analysis.CITY_DAY_COMPLETENESS_SQL),
    (jobs.naqi_sql_functions, analysis.NAQI_SQL_FUNCTIONS_SQL),
    (jobs.quality_audit, analysis.QUALITY_AUDIT_SQL),
    (jobs.rejected_readings, analysis.REJECTED_READINGS_SQL),
    (jobs.long_measurements, analysis.LONG_MEASUREMENTS_SQL),
    (jobs.revision_audit, analysis.REVISION_AUDIT_SQL),
    (jobs.revision_summary, analysis.REVISION_SUMMARY_SQL),
    (jobs.fetch_lag, analysis.FETCH_LAG_SQL),
    (jobs.backfill_contribution, analysis.BACKFILL_CONTRIBUTION_SQL),
    (jobs.snapshot_shape_audit, archive.SNAPSHOT_SHAPE_AUDIT_SQL),
    (jobs.duplicate_snapshots, archive.DUPLICATE_SNAPSHOTS_SQL),
    (jobs.city_name_history, archive.CITY_NAME_HISTORY_SQL),
    (jobs.location_reconciliation, archive.LOCATION_RECONCILIATION_SQL),
    (jobs.archive_daily_volume, archive.ARCHIVE_DAILY_VOLUME_SQL),
    (jobs.fetch_requests, fetchlog.FETCH_REQUESTS_SQL),
    (jobs.fetch_outcomes, fetchlog.FETCH_OUTCOMES_SQL),
    (jobs.fetch_success_rate, fetchlog.FETCH_SUCCESS_RATE_SQL),
    (jobs.fetch_failure_streaks, fetchlog.FETCH_FAILURE_STREAKS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, folder, job, sql):
    root = data_root() / folder
    cols, expected = duck_rows(root, sql)
    assert_same_rows(at_report_time(job, spark, root), cols, expected)
