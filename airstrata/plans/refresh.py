"""Full and incremental refreshes of the stored layers.

Silver is stored as the newest version of every (location, hour) *before* the time and
range filters, partitioned by UTC day, and silver rows are derived from it on read.
Keeping out-of-range winners is what lets a later merge stay correct: a newest version
outside [0, 1000] must keep hiding older versions that arrive after it, and an hour that
is in the future today becomes valid once as_of passes it.

An upsert appends its batch's newest versions to the days they belong to, and readers take
the newest of the stored versions of each hour. A merge that is interrupted loses no hour, and
replaying it changes no result. Days that many merges wrote to are compacted on the way: their
newest versions are appended once more, and a manifest then takes the older files out of the
store, so what a day's readers open stays bounded. No file is deleted.
compact_versions() writes the newest versions alone into a new folder.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.functions.timeutil import as_of_datetime, utc_day
from airstrata.operators.dedupe import latest_version
from airstrata.plans import archive as archive_plans
from airstrata.plans import layers
from airstrata.plans.analysis import rejected_readings
from airstrata.plans.export import export_dashboard
from airstrata.schemas import BRONZE_COLUMNS, POLLUTANT_FIELDS
from airstrata.sources.manifests import current_rows, read_manifests, replace_files
from airstrata.sources.sinks import path_exists, register_layers, write_layer

DAY = layers.DAY
#: Merges that may write to a day before its stored versions are compacted.
MERGES_A_DAY = 24

LAYER_PATHS = {
    "bronze": "bronze",
    "silver": "silver",
    "gold_latest": "gold/latest",
    "gold_hourly_trend": "gold/hourly_trend",
    "gold_daily_summary": "gold/daily_summary",
}

VIEW_NAMES = {
    "bronze": "bronze_measurements",
    "silver": "silver_measurements",
    "gold_latest": "gold_latest",
    "gold_hourly_trend": "gold_hourly_trend",
    "gold_daily_summary": "gold_daily_summary",
}


def with_day(df: DataFrame) -> DataFrame:
    """Add the UTC day of ts_utc as the `day` partition column."""
    return df.withColumn(DAY, utc_day("ts_utc"))


def trend_days(silver: DataFrame, as_of, days: float = 7) -> DataFrame:
    """Prune a day-partitioned silver table to the days the trend window can touch."""
    first = (as_of_datetime(as_of) - dt.timedelta(days=days)).date()
    return silver.where(F.col(DAY) >= F.lit(first.isoformat()).cast("date"))


def full_refresh(spark: SparkSession, snapshots: DataFrame, out: str,
                 as_of: str | dt.datetime | None = None, with_audits: bool = True,
                 pollutants: Mapping[str, str] = POLLUTANT_FIELDS) -> DataFrame:
    """Rebuild every layer and the dashboard export from raw snapshots alone.

    Each layer is overwritten as ZSTD Parquet and read back for the next step, so gold
    reads silver through partition pruning and counts are of what was written. Also
    writes the snapshot shape audit and the quarantine of rejected rows next to bronze,
    and registers the five layers as SQL views. `pollutants` maps the snapshots' hourly
    variables to columns. Returns (layer, n_rows).
    """
    out, as_of = out.rstrip("/"), as_of_datetime(as_of)  # one instant for all layers
    paths = {name: f"{out}/{rel}" for name, rel in LAYER_PATHS.items()}

    write_layer(layers.bronze(snapshots, pollutants), paths["bronze"])
    bronze = spark.read.parquet(paths["bronze"])
    if with_audits:
        write_layer(archive_plans.snapshot_shapes(snapshots), f"{out}/snapshot_audit")
        pm25 = layers.bronze_by_day(snapshots, {"pm2_5": "pm2_5"})
        write_layer(rejected_readings(bronze, as_of, pm25), f"{out}/quarantine")

    versions = layers.bronze_by_day(snapshots, pollutants)
    write_layer(with_day(layers.silver(versions, as_of)), paths["silver"], [DAY])
    silver = spark.read.parquet(paths["silver"])

    write_layer(layers.gold_latest(silver), paths["gold_latest"])
    write_layer(layers.hourly_trend(trend_days(silver, as_of), as_of), paths["gold_hourly_trend"])
    write_layer(layers.daily_summary(silver), paths["gold_daily_summary"])

    written = {name: spark.read.parquet(path) for name, path in paths.items()}
    written["silver"] = written["silver"].drop(DAY)
    export_dashboard(written["gold_latest"], written["gold_hourly_trend"],
                     written["gold_daily_summary"], f"{out}/exports")
    register_layers(spark, {VIEW_NAMES[name]: df for name, df in written.items()})

    counts = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(counts, "layer string, n_rows bigint")


def silver_row_count(spark: SparkSession, silver_path: str) -> DataFrame:
    """Row count of the persisted silver table, read back from storage."""
    return spark.read.parquet(silver_path).agg(F.count(F.lit(1)).alias("n_rows"))


# ---------------------------------------------------------------- incremental silver


def store_versions(versions: DataFrame, path: str) -> None:
    """Write a newest-version store from scratch, partitioned by UTC day."""
    write_layer(with_day(versions), path, [DAY])


def _manifests(path: str) -> str:
    return f"{path.rstrip('/')}/_compacted"


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """The newest stored version of each (location, hour): bronze columns plus the day.

    A write holds one version of an hour, so days that a single one wrote to are read as they are.
    The day follows from the hour; as one of the keys it lets filters on it prune the scan.
    """
    stored = current_rows(spark.read.parquet(path), read_manifests(spark, _manifests(path)))
    merged = F.col(DAY).isin([dt.date.fromisoformat(day) for day in busy_days(spark, path, 1)])
    newest = latest_version(stored.where(merged), [*layers.VERSION_KEYS, DAY], layers.VERSION_ORDER)
    return stored.where(~merged).unionByName(newest)


def _day_files(spark: SparkSession, path: str) -> set[str]:
    """Files of a store as day=<day>/part-..., from its listing."""
    stored = spark.read.schema(f"city_slug string, {DAY} date").parquet(path)
    return {"/".join(name.rsplit("/", 2)[1:]) for name in stored.inputFiles() if f"/{DAY}=" in name}


def _day_of(file: str) -> str:
    return file.split("/")[0].removeprefix(f"{DAY}=")


def busy_days(spark: SparkSession, path: str, merges: int) -> dict[str, list[str]]:
    """Days (yyyy-MM-dd) whose current files come from more than `merges` writes, with those files.

    Taken from the listing of the store; file names carry the write they come from.
    """
    replaced = {row.file for row in read_manifests(spark, _manifests(path))}
    files, writes = defaultdict(list), defaultdict(set)
    for file in _day_files(spark, path) - replaced:
        day = _day_of(file)
        files[day].append(file)
        writes[day].add(re.sub(r"^part-\d+-|\.c\d+\..*$", "", file.split("/")[1]))
    return {day: files[day] for day in files if len(writes[day]) > merges}


def compact_days(spark: SparkSession, path: str, merges: int = MERGES_A_DAY) -> list[str]:
    """Compact the days that more than `merges` merges wrote to; returns them.

    Until the manifest is in place, the rows appended here merely repeat stored ones.
    """
    busy = busy_days(spark, path, merges)
    if busy:
        days = F.col(DAY).isin([dt.date.fromisoformat(day) for day in busy])
        write_layer(read_versions(spark, path).where(days), path, [DAY], mode="append")
        replace_files(spark, _manifests(path), uuid.uuid4().hex,
                      [file for files in busy.values() for file in files])
    return sorted(busy)


def compact_versions(spark: SparkSession, path: str, target: str) -> None:
    """Write a store's newest versions to `target`, a new folder, leaving out those that later
    merges replaced. The old store stays as it is."""
    write_layer(read_versions(spark, path), target, [DAY], mode="error")


def silver_from_store(spark: SparkSession, path: str,
                      as_of: str | dt.datetime | None = None) -> DataFrame:
    """Silver rows for as_of, derived from the newest-version store."""
    versions = read_versions(spark, path).select(*BRONZE_COLUMNS)
    return layers.silver_from_versions(versions, as_of)


def upsert_versions(spark: SparkSession, batch_bronze: DataFrame, path: str) -> DataFrame:
    """Merge a batch of bronze rows into the store; returns the touched days.

    The touched days are those that the write added files to.
    """
    before = _day_files(spark, path) if path_exists(spark, path) else set()
    incoming = with_day(layers.newest_versions(batch_bronze)).select(*BRONZE_COLUMNS, DAY)
    write_layer(incoming, path, [DAY], mode="append")
    days = {_day_of(file) for file in _day_files(spark, path) - before}
    compact_days(spark, path)
    return spark.createDataFrame([(dt.date.fromisoformat(day),) for day in sorted(days)], f"{DAY} date")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the archive tables stating what the stored layers hold for the
# reporting instant 2026-12-28 12:00:00; tests compare with them.

FULL_REFRESH_SQL = f"""
SELECT 'bronze' AS layer, (SELECT count(*) FROM ({layers.BRONZE_MEASUREMENTS_SQL})) AS n_rows
UNION ALL SELECT 'silver', (SELECT count(*) FROM ({layers.SILVER_MEASUREMENTS_SQL}))
UNION ALL SELECT 'gold_latest', (SELECT count(*) FROM ({layers.GOLD_LATEST_SQL}))
UNION ALL SELECT 'gold_hourly_trend', (SELECT count(*) FROM ({layers.GOLD_HOURLY_TREND_SQL}))
UNION ALL SELECT 'gold_daily_summary', (SELECT count(*) FROM ({layers.GOLD_DAILY_SUMMARY_SQL}))
"""

SILVER_COUNT_SQL = f"SELECT count(*) AS n_rows FROM ({layers.SILVER_MEASUREMENTS_SQL})"

WRITE_RAW_SQL = """
SELECT DISTINCT ON (filename) filename, city_slug,
       CAST(strptime(substr(regexp_extract(regexp_extract(filename, '[^/]*$'), '[^_]*$'), 1, 8),
                     '%Y%m%d') AS DATE) AS fetch_date,
       CAST(coalesce(len(payload.hourly.time), 0) AS INTEGER) AS n_hours
FROM air_snapshots
"""
