"""Audits of the raw snapshot archive itself: shapes, copies, names and volume.

Rows of the archive with one filename are re-deliveries of the same file, so every
audit first reduces to one row per filename, and only compact per-file facts (array
lengths, not the arrays) travel through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.timeutil import fetch_date_from_filename, parse_utc
from airstrata.schemas import HOURLY_TIME_FIELD, REQUEST_VARIABLES

HOURLY_ARRAYS = (HOURLY_TIME_FIELD, *REQUEST_VARIABLES)


def _length(field: str):
    arr = F.col(f"payload.hourly.{field}")
    return F.when(arr.isNull(), F.lit(None).cast("int")).otherwise(F.array_size(arr))


def one_row_per_file(snapshots: DataFrame, *cols) -> DataFrame:
    """Reduce re-delivered copies to one row per filename, keeping the given columns."""
    picked = snapshots.select("filename", *cols)
    return picked.groupBy("filename").agg(
        *[F.first(c).alias(c) for c in picked.columns if c != "filename"]
    )


def snapshot_shapes(snapshots: DataFrame) -> DataFrame:
    """Validate each snapshot's hourly block: lengths, null arrays, ragged or empty."""
    lengths = [_length(f).alias(f"len_{f}") for f in HOURLY_ARRAYS]
    pm25 = F.col("payload.hourly.pm2_5")
    null_pm25 = F.coalesce(F.array_size(F.filter(pm25, lambda x: x.isNull())), F.lit(0))
    files = one_row_per_file(snapshots, "city_slug", *lengths, null_pm25.alias("null_pm25"))
    lens = [F.col(f"len_{f}") for f in HOURLY_ARRAYS]
    min_len = F.least(*lens)
    max_len = F.greatest(*lens)
    null_arrays = sum((c.isNull().cast("int") for c in lens), F.lit(0))
    return files.select(
        "filename",
        "city_slug",
        F.col(f"len_{HOURLY_TIME_FIELD}").alias("time_len"),
        min_len.alias("min_len"),
        max_len.alias("max_len"),
        null_arrays.cast("int").alias("null_arrays"),
        F.coalesce(min_len < max_len, F.lit(False)).alias("ragged"),
        F.coalesce(max_len == 0, F.lit(True)).alias("empty"),
        F.col("null_pm25").cast("int").alias("null_pm25"),
    )


def duplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Groups of snapshots for one location fetched at the same instant more than once.

    Rows sharing a filename are copies of one file, so a group is identical exactly
    when it holds one filename; a row hash double-checks the content without shipping
    payloads through the shuffle.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in snapshots.columns])
    rows = snapshots.select(
        "city_slug",
        parse_utc("fetched_at_utc", "fetch time").alias("fetched_at_utc"),
        "filename",
        row_hash.alias("__h"),
    )
    groups = rows.groupBy("city_slug", "fetched_at_utc").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("filename").alias("n_files"),
        F.min("__h").alias("__lo"),
        F.max("__h").alias("__hi"),
    )
    identical = (F.col("n_files") == 1) & (F.col("__lo") == F.col("__hi"))
    return groups.where(F.col("n_rows") > 1).select(
        "city_slug", "fetched_at_utc", "n_rows", "n_files", identical.alias("identical")
    )


def city_name_history(snapshots: DataFrame) -> DataFrame:
    """Every stored display name of each location, with first and last fetch."""
    rows = snapshots.select(
        "city_slug", "city_name", "filename",
        parse_utc("fetched_at_utc", "fetch time").alias("fetched"),
    )
    return rows.groupBy("city_slug", "city_name").agg(
        F.min("fetched").alias("first_fetched"),
        F.max("fetched").alias("last_fetched"),
        F.countDistinct("filename").alias("n_snapshots"),
    )


def location_reconciliation(locations: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare the location list with the locations present in the archive."""
    seen = snapshots.select(
        "city_slug", "filename", parse_utc("fetched_at_utc", "fetch time").alias("fetched")
    ).groupBy("city_slug").agg(
        F.countDistinct("filename").alias("n_snapshots"),
        F.max("fetched").alias("last_fetched"),
        F.lit(True).alias("__seen"),
    )
    listed = locations.select("city_slug", F.lit(True).alias("__listed")).distinct()
    both = listed.join(seen, "city_slug", "full_outer")
    in_list = F.coalesce(F.col("__listed"), F.lit(False))
    in_archive = F.coalesce(F.col("__seen"), F.lit(False))
    status = (
        F.when(in_list & in_archive, F.lit("OK"))
        .when(in_list, F.lit("NEVER_FETCHED"))
        .otherwise(F.lit("NOT_LISTED"))
    )
    return both.select(
        "city_slug",
        in_list.alias("in_list"),
        F.coalesce(F.col("n_snapshots"), F.lit(0)).cast("bigint").alias("n_snapshots"),
        "last_fetched",
        status.alias("status"),
    )


def archive_daily_volume(snapshots: DataFrame) -> DataFrame:
    """Archive growth per run date: distinct snapshots, hourly entries, locations."""
    n_time = F.coalesce(F.array_size(F.col("payload.hourly.time")), F.lit(0))
    files = one_row_per_file(snapshots, "city_slug", n_time.alias("n_time"))
    files = files.withColumn("fetch_date", fetch_date_from_filename("filename"))
    return files.groupBy("fetch_date").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.sum("n_time").cast("bigint").alias("n_entries"),
        F.countDistinct("city_slug").alias("n_locations"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the archive tables stating the same audits; tests compare with them.

_FETCHED = "CAST(regexp_replace(fetched_at_utc, '[+-][0-9]{2}:[0-9]{2}$', '') AS TIMESTAMP)"
_LENS = ("a0", "a1", "a2", "a3", "a4", "a5", "a6")

SNAPSHOT_SHAPE_AUDIT_SQL = f"""
WITH f AS (SELECT DISTINCT ON (filename) filename, city_slug, payload.hourly AS h FROM air_snapshots),
l AS (SELECT filename, city_slug, len(h.time) AS a0, len(h.pm10) AS a1, len(h.pm2_5) AS a2,
             len(h.carbon_monoxide) AS a3, len(h.nitrogen_dioxide) AS a4,
             len(h.sulphur_dioxide) AS a5, len(h.ozone) AS a6,
             coalesce(len(list_filter(h.pm2_5, lambda x: x IS NULL)), 0) AS null_pm25
      FROM f)
SELECT filename, city_slug, CAST(a0 AS INTEGER) AS time_len,
       CAST(least({', '.join(_LENS)}) AS INTEGER) AS min_len,
       CAST(greatest({', '.join(_LENS)}) AS INTEGER) AS max_len,
       CAST({' + '.join(f'CAST({a} IS NULL AS INTEGER)' for a in _LENS)} AS INTEGER) AS null_arrays,
       coalesce(least({', '.join(_LENS)}) < greatest({', '.join(_LENS)}), false) AS ragged,
       coalesce(greatest({', '.join(_LENS)}) = 0, true) AS empty,
       CAST(null_pm25 AS INTEGER) AS null_pm25
FROM l
"""

DUPLICATE_SNAPSHOTS_SQL = f"""
WITH r AS (SELECT city_slug, {_FETCHED} AS fetched_at_utc, filename,
                  CAST(struct_pack(filename, city_slug, city_name, state, latitude, longitude,
                                   fetched_at_utc, source, payload) AS VARCHAR) AS body
           FROM air_snapshots)
SELECT city_slug, fetched_at_utc, count(*) AS n_rows, count(DISTINCT filename) AS n_files,
       count(DISTINCT body) = 1 AS identical
FROM r GROUP BY 1, 2 HAVING count(*) > 1
"""

CITY_NAME_HISTORY_SQL = f"""
SELECT city_slug, city_name, min({_FETCHED}) AS first_fetched, max({_FETCHED}) AS last_fetched,
       count(DISTINCT filename) AS n_snapshots
FROM air_snapshots GROUP BY 1, 2
"""

LOCATION_RECONCILIATION_SQL = f"""
WITH s AS (SELECT city_slug, count(DISTINCT filename) AS n, max({_FETCHED}) AS lf
           FROM air_snapshots GROUP BY 1),
l AS (SELECT DISTINCT city_slug FROM air_locations)
SELECT coalesce(l.city_slug, s.city_slug) AS city_slug, l.city_slug IS NOT NULL AS in_list,
       coalesce(s.n, 0) AS n_snapshots, s.lf AS last_fetched,
       CASE WHEN l.city_slug IS NOT NULL AND s.city_slug IS NOT NULL THEN 'OK'
            WHEN l.city_slug IS NOT NULL THEN 'NEVER_FETCHED' ELSE 'NOT_LISTED' END AS status
FROM l FULL OUTER JOIN s ON l.city_slug = s.city_slug
"""

ARCHIVE_DAILY_VOLUME_SQL = """
WITH f AS (SELECT DISTINCT ON (filename) filename, city_slug,
                  coalesce(len(payload.hourly.time), 0) AS n
           FROM air_snapshots)
SELECT CAST(strptime(substr(regexp_extract(regexp_extract(filename, '[^/]*$'), '[^_]*$'), 1, 8),
                     '%Y%m%d') AS DATE) AS fetch_date,
       count(*) AS n_snapshots, CAST(sum(n) AS BIGINT) AS n_entries,
       count(DISTINCT city_slug) AS n_locations
FROM f GROUP BY 1
"""
