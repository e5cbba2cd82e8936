"""Streams that keep silver, gold and the quality audit current as snapshots arrive.

All four share one newest-version store. Late backfills of any age are merged, the
newest fetch wins whatever the arrival order, and nothing is dropped by a watermark.
as_of, the reporting instant, is applied when rollups are built and results are read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airstrata.functions.timeutil import as_of_literal
from airstrata.operators.dedupe import latest_version
from airstrata.operators.quality import ok_only, quality_flag
from airstrata.plans import layers
from airstrata.plans.export import export_dashboard
from airstrata.plans.refresh import (
    DAY,
    read_versions,
    silver_from_store,
    trend_days,
    upsert_versions,
)
from airstrata.schemas import BRONZE_COLUMNS, SILVER_COLUMNS
from airstrata.sources.sinks import path_exists
from airstrata.streaming.sources import run_available
from airstrata.streaming.state import Rollups, read_rollup, roll_days, upsert_and_roll

AsOf = str | dt.datetime | None


def _foreach_batch(snapshots: DataFrame, checkpoint: str,
                   handle: Callable[[DataFrame], object]):
    def apply(batch: DataFrame, epoch_id: int) -> None:
        handle(layers.bronze_by_day(batch))

    return (
        snapshots.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


# ---------------------------------------------------------------- silver


def run_silver_stream(spark: SparkSession, snapshots: DataFrame, store: str,
                      checkpoint: str) -> StreamingQuery:
    """Upsert every micro-batch of snapshots into the newest-version store."""
    return run_available(
        _foreach_batch(snapshots, checkpoint, lambda b: upsert_versions(spark, b, store))
    )


def read_stream_silver(spark: SparkSession, store: str, as_of: AsOf = None) -> DataFrame:
    """Silver for as_of, from the store the silver stream maintains."""
    return silver_from_store(spark, store, as_of)


def _run_rollup_stream(spark: SparkSession, snapshots: DataFrame, store: str, rollups: Rollups,
                       checkpoint: str, as_of: AsOf,
                       published: Callable[[], object] = lambda: None) -> StreamingQuery:
    """Upsert each micro-batch and recompute the rollups of its touched days, then follow the
    clock, which moves even when no file arrives. `published` is called after each refresh."""

    def refresh(batch: DataFrame) -> None:
        if upsert_and_roll(spark, batch, store, rollups, as_of):
            published()

    query = run_available(_foreach_batch(snapshots, checkpoint, refresh))
    if path_exists(spark, store) and roll_days(spark, store, rollups, (), as_of):
        published()
    return query


# ---------------------------------------------------------------- gold


def _silver_of(versions: DataFrame, as_of: AsOf) -> DataFrame:
    silver = layers.silver_from_versions(versions.select(*BRONZE_COLUMNS), as_of)
    return silver.withColumn(DAY, F.col("ts_utc").cast("date"))


def _newest_ok_per_day(versions: DataFrame, as_of: AsOf) -> DataFrame:
    return latest_version(ok_only(_silver_of(versions, as_of)), ["city_slug", DAY], ["ts_utc"])


def gold_rollups(gold_dir: str) -> Rollups:
    """Day rollups behind the gold tables: the daily summary itself, and the newest OK
    reading of every (location, day), from which gold latest is reduced."""
    return Rollups(gold_dir.rstrip("/"), {
        "daily_summary": lambda versions, as_of: layers.daily_summary(_silver_of(versions, as_of)),
        "daily_latest": _newest_ok_per_day})


def run_gold_stream(spark: SparkSession, snapshots: DataFrame, store: str, gold_dir: str,
                    checkpoint: str, as_of: AsOf = None, exports: str | None = None) -> StreamingQuery:
    """Keep the gold tables current as snapshots arrive and as as_of moves on.

    With `exports`, the dashboard's JSON arrays are written to that folder after each refresh.
    """

    def export() -> None:
        if exports:
            export_dashboard(read_gold_latest(spark, gold_dir),
                             read_gold_trend(spark, store, as_of),
                             read_gold_daily_summary(spark, gold_dir), exports)

    return _run_rollup_stream(spark, snapshots, store, gold_rollups(gold_dir), checkpoint, as_of,
                              export)


def refresh_increment(spark: SparkSession, snapshots: DataFrame, store: str, gold_dir: str,
                      as_of: AsOf = None) -> set[dt.date]:
    """Batch form of the gold stream: merge a DataFrame of new snapshots into the store and
    refresh the gold day rollups of the days it touches, or that as_of passed; returns those."""
    return upsert_and_roll(spark, layers.bronze_by_day(snapshots), store, gold_rollups(gold_dir), as_of)


def read_gold_daily_summary(spark: SparkSession, gold_dir: str) -> DataFrame:
    """The streamed daily summary, in gold_daily_summary's columns."""
    rows = read_rollup(spark, gold_dir.rstrip("/"), "daily_summary")
    return rows.select(*layers.DAILY_SUMMARY_COLUMNS)


def read_gold_latest(spark: SparkSession, gold_dir: str) -> DataFrame:
    """Gold latest reduced from the per-day newest OK readings."""
    rows = read_rollup(spark, gold_dir.rstrip("/"), "daily_latest")
    return layers.gold_latest(rows.select(*SILVER_COLUMNS))


def read_gold_trend(spark: SparkSession, store: str, as_of: AsOf = None,
                    days: float = 7) -> DataFrame:
    """The trend for as_of, read from the store with partition pruning; always current
    even when only as_of has moved."""
    versions = trend_days(read_versions(spark, store), as_of, days)
    silver = layers.silver_from_versions(versions.select(*BRONZE_COLUMNS), as_of)
    return layers.hourly_trend(silver, as_of, days)


# ---------------------------------------------------------------- latest per location


def run_latest_stream(spark: SparkSession, snapshots: DataFrame, store: str, latest_dir: str,
                      checkpoint: str, as_of: AsOf = None) -> StreamingQuery:
    """Maintain the newest OK reading per location as snapshots stream in.

    A revision of the current hour replaces it, and when that revision is no longer
    OK the per-day rollup falls back to the next newest OK hour.
    """
    rollups = Rollups(latest_dir.rstrip("/"), {"daily_latest": _newest_ok_per_day})
    return _run_rollup_stream(spark, snapshots, store, rollups, checkpoint, as_of)


# ---------------------------------------------------------------- quality audit


def _daily_flag_counts(versions: DataFrame, as_of: AsOf) -> DataFrame:
    """Counts per (location, flag, day) of the newest versions up to as_of."""
    past = versions.where(F.col("ts_utc") <= as_of_literal(as_of))
    flagged = past.select("city_slug", DAY, quality_flag().alias("quality_flag"))
    return flagged.groupBy("city_slug", "quality_flag", DAY).agg(F.count(F.lit(1)).alias("n_rows"))


def run_quality_stream(spark: SparkSession, snapshots: DataFrame, store: str, audit_dir: str,
                       checkpoint: str, as_of: AsOf = None) -> StreamingQuery:
    """Keep per-day flag counts current; a newer version moves its hour between flags."""
    rollups = Rollups(audit_dir.rstrip("/"), {"daily_counts": _daily_flag_counts})
    return _run_rollup_stream(spark, snapshots, store, rollups, checkpoint, as_of)


def read_quality_audit(spark: SparkSession, audit_dir: str) -> DataFrame:
    """Running counts per location and flag, summed over days."""
    rows = read_rollup(spark, audit_dir.rstrip("/"), "daily_counts")
    return rows.groupBy("city_slug", "quality_flag").agg(F.sum("n_rows").alias("n_rows"))
