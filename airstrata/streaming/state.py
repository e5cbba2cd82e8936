"""Table-backed state shared by the streams: the newest-version store and day rollups.

A rollup is a table that holds, for each day, the rows derived from that day's silver rows. A
refresh writes the days it recomputes under a new name (`roll=...`) and then replaces one small
file, current.json, which tells for every day the roll that counts, and the reporting instant of
the last refresh. Readers see all tables of a refresh at once or none: one that stops midway leaves
the tables as they were. Rolls that current.json no longer names are never read again, and can be
deleted whenever that suits the storage.

The instant is kept so that a refresh can follow the clock: hours that lay in the future at the
last refresh count now, so the days between both instants are recomputed too.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.functions.timeutil import as_of_datetime
from airstrata.plans.refresh import DAY, read_versions, upsert_versions
from airstrata.sources.sinks import path_exists, write_layer, write_single_file

TOMBSTONE_KEY = "city_slug"
ROLL = "roll"


class Rollups(NamedTuple):
    """Tables kept in one folder: each name with a function from versions (bronze columns plus
    `day`) and the reporting instant to the table's rows (also with `day`)."""

    folder: str
    tables: dict[str, Callable[[DataFrame, dt.datetime], DataFrame]]


def published(spark: SparkSession, folder: str) -> tuple[dt.datetime | None, dict[dt.date, str]]:
    """The last refresh's instant and the roll that counts for each day; one small row a day."""
    path = f"{folder}/current.json"
    if not path_exists(spark, path):
        return None, {}
    rows = spark.read.schema(f"{DAY} date, {ROLL} string, as_of string").json(path).collect()
    return as_of_datetime(rows[0]["as_of"]), {row[DAY]: row[ROLL] for row in rows}


def _publish(spark: SparkSession, folder: str, as_of: dt.datetime, rolls: dict[dt.date, str]) -> None:
    lines = [(json.dumps({DAY: day.isoformat(), ROLL: roll, "as_of": as_of.isoformat(" ")}),)
             for day, roll in sorted(rolls.items())]
    write_single_file(spark.createDataFrame(lines, "value string"), f"{folder}/current.json")


def read_rollup(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    """A rollup as last published, or None before the first refresh."""
    _, rolls = published(spark, folder)
    if not rolls:
        return None
    rows = spark.read.option("basePath", f"{folder}/{table}").parquet(
        *[f"{folder}/{table}/{ROLL}={roll}" for roll in sorted(set(rolls.values()))])
    current = [f"{roll}/{day}" for day, roll in rolls.items()]
    # On partition columns only, so replaced days aren't opened.
    return rows.where(F.concat(ROLL, F.lit("/"), F.col(DAY).cast("string")).isin(current)).where(
        F.col(TOMBSTONE_KEY).isNotNull()).drop(ROLL)


def days_between(first: dt.datetime | None, last: dt.datetime) -> set[dt.date]:
    """The days with hours that are past at one of two instants only."""
    if first is None or first == last:
        return set()
    first, last = sorted([first.date(), last.date()])
    return {first + dt.timedelta(days=n) for n in range((last - first).days + 1)}


def roll_days(spark: SparkSession, store: str, rollups: Rollups, days: Iterable[dt.date],
              as_of: str | dt.datetime | None) -> set[dt.date]:
    """Recompute the rollups for `days`, and for those that moved into the past (or the future)
    since the last refresh; returns all of them.

    The versions concerned are read once, with partition pruning, and kept for all tables; a lost
    cache is recomputed from the store. A day left without rows gets a row of nulls, which readers
    drop, so that every roll has a partition for each of its days.
    """
    as_of = as_of_datetime(as_of)
    before, rolls = published(spark, rollups.folder)
    days = set(days) | days_between(before, as_of)
    if not days:
        return days
    roll = f"r{uuid.uuid4().hex}"
    versions = read_versions(spark, store).where(F.col(DAY).isin(sorted(days))).persist(
        StorageLevel.MEMORY_AND_DISK)
    emptied = spark.createDataFrame([(day,) for day in sorted(days)], f"{DAY} date")
    try:
        for table, build in rollups.tables.items():
            rows = build(versions, as_of).unionByName(emptied, allowMissingColumns=True)
            write_layer(rows, f"{rollups.folder}/{table}/{ROLL}={roll}", [DAY], mode="error")
    finally:
        versions.unpersist()
    _publish(spark, rollups.folder, as_of, rolls | dict.fromkeys(days, roll))
    return days


def upsert_and_roll(spark: SparkSession, batch_bronze: DataFrame, store: str, rollups: Rollups,
                    as_of: str | dt.datetime | None) -> set[dt.date]:
    """Merge a batch into the store, then recompute the rollups of the days it touched."""
    touched = upsert_versions(spark, batch_bronze, store).collect()  # at most the archive's span
    return roll_days(spark, store, rollups, [row[DAY] for row in touched], as_of)
