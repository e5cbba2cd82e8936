"""Runnable jobs over an archive folder: one function of (spark, root) per report.

`root` is a folder holding the archive tables as Parquet: air_snapshots, air_locations,
fetch_attempts, service_replies and category_palette. Each job reads what it needs, builds the
layers it depends on lazily and returns a DataFrame; nothing is collected to the driver.

Reports that look at "now" take `as_of`, a UTC instant; the default is the current time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.functions.timeutil import as_of_datetime, parse_utc
from airstrata.operators.quality import SPIKE, isolated_spike
from airstrata.plans import (
    analysis,
    archive,
    clustering,
    dashboard,
    export,
    fetchlog,
    layers,
    outlook,
    refresh,
)
from airstrata.plans import fetch_run as runs
from airstrata.schemas import POLLUTANT_FIELDS, REQUEST_VARIABLES
from airstrata.session import ensure_checkpoint_dir, scratch_path
from airstrata.sources import archive as raw_archive
from airstrata.sources.fetch import recorded_snapshots
from airstrata.sources.sinks import write_layer
from airstrata.sources.tables import (
    read_fetch_attempts,
    read_locations,
    read_palette,
    read_replies,
    read_snapshots,
)
from airstrata.streaming import bronze as bronze_stream
from airstrata.streaming import fetch as fetch_stream
from airstrata.streaming import silver as silver_stream
from airstrata.streaming.sources import attempt_stream, raw_json_stream, snapshot_stream, table_files

AsOf = str | dt.datetime | None


def bronze_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bronze built from the archived snapshots."""
    return layers.bronze(read_snapshots(spark, root))


def silver_rows(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Silver built from the archived snapshots."""
    return layers.silver(layers.bronze_by_day(read_snapshots(spark, root)), as_of)


def pm25_rows(spark: SparkSession, root: str, as_of: AsOf = None,
              days: float | None = None) -> DataFrame:
    """Silver with PM2.5 and PM10 only, for reports that need no other pollutant.

    The other hourly arrays are not read, and choosing the newest versions moves fewer columns.
    With `days`, UTC days that end before as_of - days are left out from the start.
    """
    particles = {field: name for field, name in POLLUTANT_FIELDS.items() if name in ("pm2_5", "pm10")}
    bronze = layers.bronze_by_day(read_snapshots(spark, root), particles)
    if days is not None:
        bronze = refresh.trend_days(bronze, as_of, days)
    return layers.silver(bronze.drop("state", "latitude", "longitude", "source"), as_of)


def _stored(df: DataFrame, name: str, out: str | None, partition_by: str | None = None) -> DataFrame:
    """Write a table as ZSTD Parquet to `out`, by default a new folder, and read it back."""
    path = out or scratch_path(df.sparkSession, name)
    write_layer(df, path, [partition_by] if partition_by else None)
    return df.sparkSession.read.parquet(path)


def bronze_measurements(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed hourly rows of every snapshot, every version and copy kept, as stored in `out`."""
    return _stored(bronze_rows(spark, root), "bronze", out)


def newest_versions(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of each (location, hour), before time and range filters."""
    return layers.newest_versions(layers.bronze_by_day(read_snapshots(spark, root))).drop("day")


def silver_measurements(spark: SparkSession, root: str, as_of: AsOf = None,
                        out: str | None = None) -> DataFrame:
    """Cleaned, deduplicated, flagged hourly readings, stored in `out` by UTC day."""
    silver = refresh.with_day(silver_rows(spark, root, as_of))
    return _stored(silver, "silver", out, refresh.DAY).drop(refresh.DAY)


def gold_latest(spark: SparkSession, root: str, as_of: AsOf = None,
                out: str | None = None) -> DataFrame:
    """Newest OK reading per location with index and category, as stored in `out`."""
    return _stored(_latest(spark, root, as_of), "gold-latest", out)


def gold_hourly_trend(spark: SparkSession, root: str, as_of: AsOf = None,
                      out: str | None = None) -> DataFrame:
    """OK readings of the seven days before as_of, as stored in `out`."""
    return _stored(_trend(spark, root, as_of), "gold-hourly-trend", out)


def gold_daily_summary(spark: SparkSession, root: str, as_of: AsOf = None,
                       out: str | None = None) -> DataFrame:
    """Daily index and PM2.5 summary per location and name, as stored in `out`."""
    return _stored(layers.daily_summary(pm25_rows(spark, root, as_of)), "gold-daily-summary", out)


def spike_flags(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Silver's flags with isolated one-hour PM2.5 spikes marked as well."""
    rules = {SPIKE: isolated_spike()}
    return layers.silver(bronze_rows(spark, root), as_of, rules).select(
        "city_slug", "ts_utc", "pm2_5", "quality_flag")


# ---------------------------------------------------------------- dashboard


def _latest(spark: SparkSession, root: str, as_of: AsOf) -> DataFrame:
    return layers.gold_latest(silver_rows(spark, root, as_of))


def _trend(spark: SparkSession, root: str, as_of: AsOf) -> DataFrame:
    return layers.hourly_trend(pm25_rows(spark, root, as_of, 7), as_of)


def rank_cities(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Locations by latest rounded index, worst first."""
    return dashboard.rank_cities(_latest(spark, root, as_of))


def worst_city(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """The location with the worst latest air."""
    return dashboard.worst_cities(_latest(spark, root, as_of), 1)


def last_update(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Newest reading time across locations."""
    return dashboard.last_update(_latest(spark, root, as_of))


def city_series(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Time-ordered index series per location for the trend chart."""
    return dashboard.city_series(_trend(spark, root, as_of))


def distinct_cities(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Trend locations with their legend label."""
    return dashboard.distinct_cities(_trend(spark, root, as_of))


def city_cards(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Latest reading per location with its seven-day series."""
    silver = silver_rows(spark, root, as_of)
    return dashboard.city_cards(layers.gold_latest(silver), layers.hourly_trend(silver, as_of))


def category_colour(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Category colour of each latest reading."""
    return dashboard.category_colour(_latest(spark, root, as_of), read_palette(spark, root))


def sparkline_points(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Scaled sparkline coordinates per trend row."""
    return dashboard.sparkline_points(_trend(spark, root, as_of))


def reading_age(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Freshness label of each latest reading."""
    return dashboard.reading_ages(_latest(spark, root, as_of), as_of)


def stale_cities(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Locations whose newest OK reading predates the trend window."""
    return dashboard.stale_cities(_latest(spark, root, as_of), as_of)


def dashboard_export(spark: SparkSession, root: str, as_of: AsOf = None,
                     out_dir: str | None = None) -> DataFrame:
    """Write the three dashboard JSON arrays and return their records.

    The three payloads are written by separate jobs, so silver is pinned once with a
    reliable checkpoint instead of being rebuilt from the raw rows for each.
    """
    ensure_checkpoint_dir(spark)
    silver = silver_rows(spark, root, as_of).checkpoint(eager=True)
    target = out_dir or scratch_path(spark, "dashboard-export")
    return export.export_dashboard(
        layers.gold_latest(silver), layers.hourly_trend(silver, as_of),
        layers.daily_summary(silver), target,
    )


# ---------------------------------------------------------------- analyses over silver


def period_comparison(spark: SparkSession, root: str, as_of: AsOf = None,
                      start: str | None = None) -> DataFrame:
    """Event week against the two weeks before, per location."""
    begin = start or str(as_of_datetime(as_of) - dt.timedelta(days=7))
    return analysis.compare_periods(pm25_rows(spark, root, as_of), begin)


def trailing_city_average(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """30-day mean PM2.5 per stored city name, highest first."""
    return analysis.trailing_average(pm25_rows(spark, root, as_of, 30), as_of, 30)


def city_stability(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Locations ranked per year by PM2.5 standard deviation."""
    return analysis.stability(pm25_rows(spark, root, as_of))


def pollutant_correlation(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """PM2.5 / ozone correlation per location."""
    return analysis.correlation(silver_rows(spark, root, as_of), "pm2_5", "o3")


def diurnal_profile(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Mean PM2.5 by hour of day per location."""
    return analysis.diurnal_profile(pm25_rows(spark, root, as_of))


def rolling_24h_pm25(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Trailing 24-hour mean PM2.5 at every OK reading."""
    return analysis.rolling_mean_24h(pm25_rows(spark, root, as_of))


def naqi_24h(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Index of the trailing 24-hour PM2.5 mean at every OK reading."""
    return analysis.naqi_24h(pm25_rows(spark, root, as_of))


def monthly_city_summary(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Monthly PM2.5 and index summary per location."""
    return analysis.monthly_summary(pm25_rows(spark, root, as_of))


def category_hours_monthly(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Hours per index category, location and month."""
    return analysis.category_hours_monthly(pm25_rows(spark, root, as_of))


def daily_city_rank(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Daily ranking of locations by mean index."""
    return analysis.daily_rank(pm25_rows(spark, root, as_of))


def state_daily_summary(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Regional daily rollup per state."""
    return analysis.state_daily_summary(silver_rows(spark, root, as_of))


def pm25_pm10_ratio(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Monthly fine-to-coarse particle ratio per location."""
    return analysis.pm25_pm10_ratio(silver_rows(spark, root, as_of))


def pollutant_daily_stats(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Daily min, mean and max of every pollutant per location."""
    return analysis.pollutant_daily_stats(silver_rows(spark, root, as_of))


def worst_hours_topk(spark: SparkSession, root: str, as_of: AsOf = None,
                     k: int = 10) -> DataFrame:
    """The k highest-PM2.5 OK hours of each location."""
    return analysis.worst_hours(pm25_rows(spark, root, as_of), k)


def pm25_percentiles(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Approximate PM2.5 percentiles per location."""
    return analysis.pm25_percentiles(pm25_rows(spark, root, as_of))


def pollution_episodes(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Runs of consecutive Poor-or-worse hours per location."""
    return analysis.pollution_episodes(pm25_rows(spark, root, as_of))


def hourly_coverage_gaps(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Runs of missing hours in each location's silver series."""
    return analysis.coverage_gaps(pm25_rows(spark, root, as_of))


def city_day_completeness(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Hours present per location and UTC day."""
    return analysis.day_completeness(pm25_rows(spark, root, as_of))


def overall_naqi(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Index over all six pollutants per OK reading, with the pollutant responsible."""
    return outlook.overall_index(silver_rows(spark, root, as_of))


def pm25_forecast(spark: SparkSession, root: str, as_of: AsOf = None,
                  start: str | None = None) -> DataFrame:
    """Hourly PM2.5 expected in the week from `start`, by default as_of."""
    return outlook.forecast_week(pm25_rows(spark, root, as_of), start or as_of)


def city_clusters(spark: SparkSession, root: str, as_of: AsOf = None,
                  k: int = 4) -> DataFrame:
    """Locations grouped by k-means over their hour-of-day PM2.5 profiles."""
    return clustering.city_clusters(pm25_rows(spark, root, as_of), k)


def naqi_sql_functions(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Index and category of every silver row through the registered SQL functions."""
    return analysis.naqi_via_sql(spark, silver_rows(spark, root, as_of))


# ---------------------------------------------------------------- analyses over bronze


def quality_audit(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Deduplicated readings per location and quality flag, out-of-range included."""
    return analysis.quality_audit(bronze_rows(spark, root), as_of)


def rejected_readings(spark: SparkSession, root: str, as_of: AsOf = None,
                      out: str | None = None) -> DataFrame:
    """Bronze rows that do not reach silver, with the reason, as quarantined in `out`."""
    pm25 = layers.bronze_by_day(read_snapshots(spark, root), {"pm2_5": "pm2_5"})
    rejected = analysis.rejected_readings(bronze_rows(spark, root), as_of, pm25)
    return _stored(rejected, "quarantine", out)


def restated_days(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Daily PM2.5 as first published against today's figure."""
    return outlook.restated_days(bronze_rows(spark, root), as_of)


def long_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Bronze in long form: one row per pollutant."""
    return analysis.to_long(bronze_rows(spark, root))


def revision_audit(spark: SparkSession, root: str) -> DataFrame:
    """Values revised between snapshots."""
    return analysis.revision_audit(layers.bronze_by_day(read_snapshots(spark, root)))


def revision_summary(spark: SparkSession, root: str) -> DataFrame:
    """Share of revised hours per location and pollutant."""
    return analysis.revision_summary(layers.bronze_by_day(read_snapshots(spark, root)))


def fetch_lag(spark: SparkSession, root: str) -> DataFrame:
    """Age of readings when fetched, per location."""
    return analysis.fetch_lag(bronze_rows(spark, root))


def approx_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct hours per location across all versions."""
    return analysis.approx_coverage(bronze_rows(spark, root))


def backfill_contribution(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Silver hours per location and feed."""
    return analysis.backfill_contribution(newest_versions(spark, root), as_of)


# ---------------------------------------------------------------- archive and fetch log


def snapshot_shape_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Shape checks of each raw snapshot's hourly block, as stored in `out`."""
    return _stored(archive.snapshot_shapes(read_snapshots(spark, root)), "snapshot-audit", out)


def duplicate_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots fetched more than once for one location and instant."""
    return archive.duplicate_snapshots(read_snapshots(spark, root))


def city_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Display names each location carried, with first and last fetch."""
    return archive.city_name_history(read_snapshots(spark, root))


def location_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Location list against locations present in the archive."""
    return archive.location_reconciliation(read_locations(spark, root), read_snapshots(spark, root))


def archive_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Archive growth per run date."""
    return archive.archive_daily_volume(read_snapshots(spark, root))


def fetch_requests(spark: SparkSession, root: str) -> DataFrame:
    """One service request per listed location."""
    return fetchlog.fetch_requests(read_locations(spark, root))


def backfill_requests(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Requests that fill the hours missing from the archive, for listed locations."""
    return outlook.backfill_requests(read_locations(spark, root), bronze_rows(spark, root), as_of)


def fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every fetch run."""
    return fetchlog.fetch_outcomes(read_fetch_attempts(spark, root))


def fetch_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly fetch reliability per location."""
    return fetchlog.success_rate(read_fetch_attempts(spark, root))


def fetch_failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive failed fetches per location."""
    return fetchlog.failure_streaks(read_fetch_attempts(spark, root))


def fetch_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Monthly latency percentiles of successful fetches."""
    return fetchlog.latency_percentiles(read_fetch_attempts(spark, root))


def _recorded_run(spark: SparkSession, root: str, variables=REQUEST_VARIABLES) -> DataFrame:
    """What the recorded replies give for every listed location."""
    requests = fetchlog.fetch_requests(read_locations(spark, root), variables, keep_envelope=True)
    return recorded_snapshots(requests, read_replies(spark, root), variables)


def fetch_run(spark: SparkSession, root: str, run_at: AsOf = None,
              archive: str | None = None) -> DataFrame:
    """Archive the recorded replies of the run at `run_at`; each listed location's outcome."""
    target = archive or scratch_path(spark, "fetch-run")
    return runs.archive_run(_recorded_run(spark, root), target, as_of_datetime(run_at))[0]


def hourly_run(spark: SparkSession, root: str, run_at: AsOf = None, archive: str | None = None,
               out: str | None = None) -> DataFrame:
    """One hourly run from recorded replies, on an archive that holds all snapshots so far.

    Ammonia is carried down to the latest readings, which are returned.
    """
    target = archive or scratch_path(spark, "hourly-archive")
    raw_archive.write_raw(read_snapshots(spark, root), target)
    fetched = _recorded_run(spark, root, (*REQUEST_VARIABLES, "ammonia"))
    return runs.hourly_run(spark, fetched, target, out or scratch_path(spark, "hourly-layers"),
                           as_of_datetime(run_at), {"ammonia": "nh3"})


def rotate_raw_archive(spark: SparkSession, root: str, run_date: str | None = None,
                       archive: str | None = None) -> DataFrame:
    """Archive all snapshots, move those over 90 days old into bundles, and tell where each is."""
    target = archive or scratch_path(spark, "rotated-archive")
    raw_archive.write_raw(read_snapshots(spark, root), target)
    raw_archive.rotate_archive(spark, target, as_of_datetime(run_date).date())
    return raw_archive.read_history(spark, target).select(
        "filename", "city_slug", "fetch_date", "bundle")


# ---------------------------------------------------------------- stored layers


def full_refresh(spark: SparkSession, root: str, as_of: AsOf = None,
                 out: str | None = None) -> DataFrame:
    """Rebuild and publish every layer from the raw snapshots; row count per layer."""
    target = out or scratch_path(spark, "refresh")
    snapshots = read_snapshots(spark, root)
    return refresh.full_refresh(spark, snapshots, target, as_of)


def silver_count(spark: SparkSession, root: str, as_of: AsOf = None,
                 out: str | None = None) -> DataFrame:
    """Persist silver partitioned by day and count it back from storage."""
    target = out or scratch_path(spark, "silver")
    silver = refresh.with_day(silver_rows(spark, root, as_of))
    refresh.write_layer(silver, target, [refresh.DAY])
    return refresh.silver_row_count(spark, target)


def silver_upsert_batch(spark: SparkSession, root: str, as_of: AsOf = None,
                        cutoff: str | None = None, store: str | None = None) -> DataFrame:
    """Store silver from snapshots fetched before `cutoff` (by default a day before as_of),
    merge all later snapshots into it by (location, hour), and return the stored silver."""
    target = store or scratch_path(spark, "silver-store")
    snapshots = read_snapshots(spark, root)
    fetched = parse_utc("fetched_at_utc", "fetch time")
    day_before = as_of_datetime(as_of) - dt.timedelta(days=1)
    cut = F.lit(cutoff or str(day_before)).cast("timestamp_ntz")
    before = layers.bronze_by_day(snapshots.where(fetched < cut))
    after = layers.bronze_by_day(snapshots.where(~(fetched < cut)))
    refresh.store_versions(layers.newest_versions(before), target)
    refresh.upsert_versions(spark, after, target)
    return refresh.silver_from_store(spark, target, as_of)


def write_raw(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    """Pack the snapshots into the raw archive, append them a second time to show that
    archived files are skipped, and return what the archive holds."""
    target = archive_path or scratch_path(spark, "raw-archive")
    snapshots = read_snapshots(spark, root)
    raw_archive.write_raw(snapshots, target)
    raw_archive.write_raw(snapshots, target)
    return raw_archive.archived_files(spark, target)


# ---------------------------------------------------------------- streams
# Each stream reads the archive table's files as a file stream, runs every available
# micro-batch to completion, and returns what its sink holds afterwards. Running a job
# again with the same folders resumes from its checkpoint.


def _snapshots_stream(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_stream(spark, table_files(root, "air_snapshots"))


def stream_bronze(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bronze written incrementally by a stream over the archived snapshots."""
    base = out or scratch_path(spark, "stream-bronze")
    bronze_stream.run_bronze_stream(_snapshots_stream(spark, root), f"{base}/bronze",
                                    f"{base}/checkpoint")
    return bronze_stream.read_bronze(spark, f"{base}/bronze")


def stream_silver_upsert(spark: SparkSession, root: str, as_of: AsOf = None,
                         out: str | None = None) -> DataFrame:
    """Silver kept current by upserting each micro-batch into the version store."""
    base = out or scratch_path(spark, "stream-silver")
    silver_stream.run_silver_stream(spark, _snapshots_stream(spark, root), f"{base}/store",
                                    f"{base}/checkpoint")
    return silver_stream.read_stream_silver(spark, f"{base}/store", as_of)


def stream_gold_refresh(spark: SparkSession, root: str, as_of: AsOf = None,
                        out: str | None = None) -> DataFrame:
    """Daily summary kept current by recomputing only the days each micro-batch touches."""
    base = out or scratch_path(spark, "stream-gold")
    silver_stream.run_gold_stream(spark, _snapshots_stream(spark, root), f"{base}/store",
                                  f"{base}/gold", f"{base}/checkpoint", as_of)
    return silver_stream.read_gold_daily_summary(spark, f"{base}/gold")


def live_dashboard(spark: SparkSession, root: str, as_of: AsOf = None, moved_to: AsOf = None,
                   out: str | None = None) -> DataFrame:
    """Follow the raw JSON archive until as_of, then let the clock move on to `moved_to`.

    Returns each location's published latest reading with its rows in the other gold tables.
    """
    base = out or scratch_path(spark, "live-dashboard")
    raw_archive.write_raw(read_snapshots(spark, root), f"{base}/raw")
    for instant in (as_of, moved_to):
        silver_stream.run_gold_stream(spark, raw_json_stream(spark, f"{base}/raw"), f"{base}/store",
                                      f"{base}/gold", f"{base}/checkpoint", instant,
                                      f"{base}/exports")
    latest = silver_stream.read_gold_latest(spark, f"{base}/gold").select(
        "city_slug", "city_name", "ts_utc", "naqi_pm25", "category")
    trend = silver_stream.read_gold_trend(spark, f"{base}/store", moved_to)
    daily = silver_stream.read_gold_daily_summary(spark, f"{base}/gold")
    for name, table in (("n_trend", trend), ("n_days", daily)):
        counts = table.groupBy("city_slug").agg(F.count(F.lit(1)).alias(name))
        latest = latest.join(counts, "city_slug", "left").fillna(0, [name])
    return latest


def stream_latest_per_city(spark: SparkSession, root: str, as_of: AsOf = None,
                           out: str | None = None) -> DataFrame:
    """Newest OK reading per location, maintained as snapshots stream in."""
    base = out or scratch_path(spark, "stream-latest")
    silver_stream.run_latest_stream(spark, _snapshots_stream(spark, root), f"{base}/store",
                                    f"{base}/latest", f"{base}/checkpoint", as_of)
    return silver_stream.read_gold_latest(spark, f"{base}/latest")


def stream_quality_audit(spark: SparkSession, root: str, as_of: AsOf = None,
                         out: str | None = None) -> DataFrame:
    """Running per-location, per-flag counts of deduplicated readings."""
    base = out or scratch_path(spark, "stream-quality")
    silver_stream.run_quality_stream(spark, _snapshots_stream(spark, root), f"{base}/store",
                                     f"{base}/audit", f"{base}/checkpoint", as_of)
    return silver_stream.read_quality_audit(spark, f"{base}/audit")


def stream_fetch_outcomes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-run fetch outcomes maintained as log lines stream in."""
    base = out or scratch_path(spark, "stream-fetch")
    lines = attempt_stream(spark, table_files(root, "fetch_attempts"))
    fetch_stream.run_fetch_outcome_stream(spark, lines, f"{base}/state", f"{base}/checkpoint")
    return fetch_stream.read_fetch_outcomes(spark, f"{base}/state")
