"""Fetch runs: request every listed location, archive the snapshots, report; and the hourly run,
which also rebuilds and publishes every layer from the archive."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.functions.timeutil import fetch_date_from_filename
from airstrata.plans.fetchlog import fetch_requests
from airstrata.plans.refresh import LAYER_PATHS, full_refresh
from airstrata.schemas import POLLUTANT_FIELDS
from airstrata.sources.archive import read_history, write_raw
from airstrata.sources.fetch import (
    Transport,
    archive_snapshots,
    fetch_snapshots,
    materialise,
    run_outcome,
)


def archive_run(fetched: DataFrame, archive_path: str,
                run_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Archive the good replies of a run.

    Returns (per-location results, run outcome). The results carry the archived
    filename for successes and the error for failures.
    """
    fetched = materialise(fetched)
    snapshots = archive_snapshots(fetched, run_ts, f"{archive_path.rstrip('/')}/raw")
    write_raw(snapshots, archive_path)
    names = snapshots.select("city_slug", "filename")
    results = fetched.join(names, "city_slug", "left").select(
        "city_slug", "status", "http_status", "latency_ms", "error", "filename",
        F.coalesce(F.array_size("payload.hourly.time"), F.lit(0)).cast("int").alias("n_hours"),
        fetch_date_from_filename("filename").alias("fetch_date"),
    )
    return results, run_outcome(fetched)


def fetch_run(locations: DataFrame, transport: Transport, archive_path: str,
              run_ts: dt.datetime | None = None,
              clock: Callable[[], dt.datetime] | None = None,
              partitions: int = 8) -> tuple[DataFrame, DataFrame]:
    """Fetch the last two days for every listed location and archive the successes;
    see archive_run()."""
    kwargs = {"clock": clock} if clock else {}
    fetched = fetch_snapshots(fetch_requests(locations, keep_envelope=True), transport,
                              partitions=partitions, **kwargs)
    return archive_run(fetched, archive_path, run_ts or dt.datetime.now(dt.timezone.utc))


def hourly_run(spark: SparkSession, fetched: DataFrame, archive_path: str, out: str,
               run_ts: dt.datetime, added: Mapping[str, str] | None = None) -> DataFrame:
    """Archive a run's replies, then rebuild and publish every layer from the archive alone.

    `fetched` comes from fetch_snapshots() or recorded_snapshots(). `added` maps further hourly
    variables of the service to columns, which every layer down to the latest readings carries;
    they are null where a snapshot has none. Layers and exports are written under `out` as by
    full_refresh(). Returns the latest readings. A location whose fetch failed keeps its older
    reading; the run fails only if every location failed, and then changes nothing published.
    """
    _, outcome = archive_run(fetched, archive_path, run_ts)
    if outcome.first()["run_failed"]:
        raise RuntimeError("every location failed; the published layers stay as they were")
    pollutants = {**POLLUTANT_FIELDS, **(added or {})}
    history = read_history(spark, archive_path, tuple(pollutants)).drop("fetch_date", "bundle")
    full_refresh(spark, history, out, run_ts.replace(tzinfo=None), pollutants=pollutants)
    return spark.read.parquet(f"{out.rstrip('/')}/{LAYER_PATHS['gold_latest']}")
