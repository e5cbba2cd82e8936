"""The packed raw archive: snapshots stored once each as JSON Lines, by run date.

One JSON file per location per fetch is a small-files problem at scale, so the archive
packs many snapshots per file, partitioned by the run's UTC date. Appends skip
snapshots whose filename is already archived, so re-delivered files are stored once
and replaying an append changes nothing.

rotate_archive() moves old snapshots into monthly bundles, in two steps. First the bundles are
written and checked; then one new manifest lists the files they replace, which readers of the
active archive leave out from then on. A rotation that stops before its manifest is in place has
changed nothing and can be repeated. Replaced files are never read again, and can be deleted
whenever that suits the storage.

    <archive>/fetch_date=.../                   active snapshots (gzip)
    <archive>/_rotated/rotation=.../bundle=.../ bundles by month (gzip)
    <archive>/_rotated/manifests/*.json         the files that each finished rotation replaced
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstrata.functions.timeutil import fetch_date_from_filename
from airstrata.schemas import REQUEST_VARIABLES, snapshot_schema
from airstrata.sources.manifests import current_rows, read_manifests, replace_files, table_file
from airstrata.sources.sinks import path_exists

FILENAME = T.StructField("filename", T.StringType())
BUNDLE = "bundle"


def _rotated(path: str) -> str:
    return f"{path.rstrip('/')}/_rotated"


def _manifests(path: str) -> str:
    return f"{_rotated(path)}/manifests"


def read_archive(spark: SparkSession, path: str,
                 variables: Sequence[str] = REQUEST_VARIABLES) -> DataFrame:
    """The active archive with its run-date partition column `fetch_date`."""
    schema = T.StructType([FILENAME, *snapshot_schema(variables),
                           T.StructField("fetch_date", T.DateType())])
    files = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    return current_rows(files, read_manifests(spark, _manifests(path)))


def read_bundles(spark: SparkSession, path: str,
                 variables: Sequence[str] = REQUEST_VARIABLES) -> DataFrame:
    """Snapshots that rotations moved into bundles, with fetch_date and `bundle` (yyyy-MM)."""
    schema = T.StructType([FILENAME, *snapshot_schema(variables),
                           T.StructField("rotation", T.StringType()),
                           T.StructField(BUNDLE, T.StringType())])
    rotations = sorted({row.name for row in read_manifests(spark, _manifests(path))})
    if rotations:
        bundles = spark.read.schema(schema).option("mode", "FAILFAST").option(
            "basePath", _rotated(path)).json(
            [f"{_rotated(path)}/rotation={rotation}" for rotation in rotations])
    else:
        bundles = spark.createDataFrame([], schema)
    return bundles.drop("rotation").withColumn("fetch_date", fetch_date_from_filename("filename"))


def read_history(spark: SparkSession, path: str,
                 variables: Sequence[str] = REQUEST_VARIABLES) -> DataFrame:
    """Every snapshot, active or bundled; `bundle` is null for active ones."""
    active = read_archive(spark, path, variables).withColumn(BUNDLE, F.lit(None).cast("string"))
    return active.unionByName(read_bundles(spark, path, variables))


def one_per_filename(snapshots: DataFrame, max_repeated: int = 1_000_000) -> DataFrame:
    """One row per filename, comparing only files delivered more than once; the others stay in place.

    Repeated names are found by hash, in a first pass over that column. Hashes that two names share
    merely send both to the comparison. Above `max_repeated` hashes, all rows are compared.
    """
    name = "__name"
    hashed = snapshots.withColumn(name, F.xxhash64("filename"))
    repeated = hashed.groupBy(name).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(name)
    if repeated.limit(max_repeated + 1).count() > max_repeated:
        return snapshots.dropDuplicates(["filename"])
    single, copies = (hashed.join(F.broadcast(repeated), name, side).drop(name)
                      for side in ("left_anti", "left_semi"))
    return single.unionByName(copies.dropDuplicates(["filename"]))


def write_raw(snapshots: DataFrame, path: str) -> None:
    """Append snapshots not yet archived, one row per filename, partitioned by run date.

    Only the partitions of the incoming run dates are read to find what is archived
    already (partition pruning), and the check is an anti-join on filename. Hourly variables
    beyond the usual ones are stored too.
    """
    spark = snapshots.sparkSession
    incoming = (
        snapshots.select("filename", *snapshot_schema().fieldNames())
        .transform(one_per_filename)
        .withColumn("fetch_date", fetch_date_from_filename("filename"))
    )
    if path_exists(spark, path):
        dates = incoming.select("fetch_date").distinct()
        archived = read_history(spark, path).select("filename", "fetch_date").join(
            dates, "fetch_date", "left_semi"
        )
        incoming = incoming.join(archived.select("filename"), "filename", "left_anti")
    incoming.write.mode("append").option("compression", "gzip").partitionBy("fetch_date").json(path)


def _checksum(lines: DataFrame) -> tuple:
    """Number of lines and a sum of their hashes, the same in any order."""
    return tuple(lines.agg(F.count(F.lit(1)), F.sum(F.xxhash64("value").cast("decimal(38,0)"))).first())


def write_bundles(lines: DataFrame, path: str) -> str:
    """First step of a rotation: copy lines (value, fetch_date) as they are into new bundles.

    Returns the rotation's name. Nothing reads the bundles before a manifest of that name is in place.
    """
    rotation = uuid.uuid4().hex
    folder = f"{_rotated(path)}/rotation={rotation}"
    lines.select("value", F.date_format("fetch_date", "yyyy-MM").alias(BUNDLE)).write.partitionBy(
        BUNDLE).option("compression", "gzip").text(folder)
    if _checksum(lines) != _checksum(lines.sparkSession.read.text(folder)):
        raise RuntimeError(f"bundles in {folder} differ from the snapshots to move")
    return rotation


def rotate_archive(spark: SparkSession, path: str, run_date: dt.date, keep_days: int = 90) -> int:
    """Move snapshots fetched more than `keep_days` before run_date into monthly bundles.

    Returns the number of files replaced; 0 if there was nothing to move. Snapshots that arrive
    late for a day already moved are active until the next rotation. Run one rotation at a time.
    """
    first_kept = (run_date - dt.timedelta(days=keep_days)).isoformat()
    lines = current_rows(spark.read.text(path), read_manifests(spark, _manifests(path))).where(
        F.col("fetch_date").cast("date") < F.lit(first_kept).cast("date"))
    files = [row[0] for row in lines.select(table_file()).distinct().collect()]
    if files:
        replace_files(spark, _manifests(path), write_bundles(lines, path), files)
    return len(files)


def archived_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per active snapshot: filename, city_slug, fetch_date, n_hours."""
    arch = read_archive(spark, path)
    n_hours = F.coalesce(F.array_size(F.col("payload.hourly.time")), F.lit(0)).cast("int")
    return arch.select("filename", "city_slug", "fetch_date", n_hours.alias("n_hours"))
