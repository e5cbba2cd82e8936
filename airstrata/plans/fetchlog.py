"""Analyses of the fetch log: run outcomes, reliability, outages and latency.

Log lines can repeat; lines with one attempt_id are copies, so each analysis counts
distinct attempts. The flagship location is fetched far more often than the rest, so a
per-location series of attempts is not bounded; failure streaks are found with a
bucketed scan instead of one window per location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.timeutil import month_start
from airstrata.schemas import REQUEST_VARIABLES

OK_STATUS = "ok"
FAILED_STATUS = "failed"


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per attempt_id (repeated log lines are copies)."""
    return attempts.dropDuplicates(["attempt_id"])


def fetch_requests(locations: DataFrame, variables=REQUEST_VARIABLES, past_days: int = 2,
                   forecast_days: int = 0, timezone: str = "UTC",
                   keep_envelope: bool = False) -> DataFrame:
    """One service request per listed location; adding a location is adding a row.

    With keep_envelope the location's name and state ride along, for the snapshot
    envelope the fetch job writes.
    """
    ids = ["city_slug", "city_name", "state"] if keep_envelope else ["city_slug"]
    return locations.select(
        *ids, "latitude", "longitude",
        F.lit(",".join(variables)).alias("hourly"),
        F.lit(past_days).cast("int").alias("past_days"),
        F.lit(forecast_days).cast("int").alias("forecast_days"),
        F.lit(timezone).alias("timezone"),
    )


def fetch_outcomes(attempts: DataFrame) -> DataFrame:
    """Per run: successes, failures, sorted failed locations, and whether all failed."""
    rows = distinct_attempts(attempts)
    failed = F.col("status") == FAILED_STATUS
    agg = rows.groupBy("run_id").agg(
        F.min("run_ts").alias("run_ts"),
        F.count_if(F.col("status") == OK_STATUS).alias("n_ok"),
        F.count_if(failed).alias("n_failed"),
        F.sort_array(F.collect_set(F.when(failed, F.col("city_slug")))).alias("failed_slugs"),
    )
    return agg.withColumn("run_failed", F.col("n_ok") == 0)


def success_rate(attempts: DataFrame) -> DataFrame:
    """Monthly reliability per location: attempts, successes, failures, no-response."""
    rows = distinct_attempts(attempts).withColumn("month", month_start("run_ts"))
    failed = F.col("status") == FAILED_STATUS
    agg = rows.groupBy("city_slug", "month").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("status") == OK_STATUS).alias("n_ok"),
        F.count_if(failed).alias("n_failed"),
        F.count_if(failed & F.col("http_status").isNull()).alias("n_no_response"),
    )
    return agg.withColumn("success_rate", F.col("n_ok") / F.col("n_attempts"))


def latency_percentiles(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile latency of successful fetches per month."""
    rows = distinct_attempts(attempts).where(
        (F.col("status") == OK_STATUS) & F.col("latency_ms").isNotNull()
    )
    agg = rows.groupBy(month_start("run_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_ok"),
        F.percentile_approx("latency_ms", [0.5, 0.95], accuracy).alias("p"),
    )
    return agg.select("month", "n_ok", F.col("p")[0].cast("int").alias("p50_ms"),
                      F.col("p")[1].cast("int").alias("p95_ms"))


def failure_streaks(attempts: DataFrame, bucket: str = "hour") -> DataFrame:
    """Maximal runs of consecutive failed attempts per location, in (run_ts, attempt_id)
    order; an ok attempt ends a run.

    Each failed attempt belongs to the streak opened after the last ok attempt before
    it. That marker is found per (location, time bucket) with a window bounded by the
    bucket, and the marker carried in from earlier buckets comes from one row per
    bucket, so a location with a huge share of attempts is spread over many tasks.
    """
    rows = distinct_attempts(attempts).select(
        "city_slug", "run_ts", "attempt_id",
        (F.col("status") == FAILED_STATUS).alias("failed"),
        F.date_trunc(bucket, "run_ts").cast("timestamp_ntz").alias("__bucket"),
    )
    order_key = F.struct("run_ts", "attempt_id")
    ok_marker = F.when(~F.col("failed"), order_key)
    in_bucket = Window.partitionBy("city_slug", "__bucket").orderBy("run_ts", "attempt_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumn("__local_ok", F.max(ok_marker).over(in_bucket))

    per_bucket = rows.groupBy("city_slug", "__bucket").agg(F.max(ok_marker).alias("__last_ok"))
    earlier = Window.partitionBy("city_slug").orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = per_bucket.select(
        "city_slug", "__bucket", F.max("__last_ok").over(earlier).alias("__carry")
    )
    failed = local.where("failed").join(carry, ["city_slug", "__bucket"])
    opener = F.coalesce(F.col("__local_ok"), F.col("__carry"))
    streak = failed.withColumn("__opener", opener)
    return streak.groupBy("city_slug", "__opener").agg(
        F.min("run_ts").alias("streak_start"),
        F.max("run_ts").alias("streak_end"),
        F.count(F.lit(1)).alias("n_failed"),
    ).drop("__opener")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the fetch log stating the same analyses; tests compare with them.

_ATTEMPTS = "a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts)"

FETCH_REQUESTS_SQL = """
SELECT city_slug, latitude, longitude,
       'pm10,pm2_5,carbon_monoxide,nitrogen_dioxide,sulphur_dioxide,ozone' AS hourly,
       2 AS past_days, 0 AS forecast_days, 'UTC' AS timezone
FROM air_locations
"""

FETCH_OUTCOMES_SQL = f"""
WITH {_ATTEMPTS}
SELECT run_id, min(run_ts) AS run_ts,
       count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status = 'failed') AS n_failed,
       coalesce(list_sort(list_distinct(list(city_slug) FILTER (WHERE status = 'failed'))),
                CAST([] AS VARCHAR[])) AS failed_slugs,
       count(*) FILTER (WHERE status = 'ok') = 0 AS run_failed
FROM a GROUP BY run_id
"""

FETCH_SUCCESS_RATE_SQL = f"""
WITH {_ATTEMPTS}
SELECT city_slug, CAST(date_trunc('month', run_ts) AS DATE) AS month, count(*) AS n_attempts,
       count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status = 'failed') AS n_failed,
       count(*) FILTER (WHERE status = 'failed' AND http_status IS NULL) AS n_no_response,
       count(*) FILTER (WHERE status = 'ok') / count(*) AS success_rate
FROM a GROUP BY 1, 2
"""

FETCH_FAILURE_STREAKS_SQL = f"""
WITH {_ATTEMPTS},
s AS (SELECT *, sum(CASE WHEN status = 'failed' THEN 0 ELSE 1 END)
                    OVER (PARTITION BY city_slug ORDER BY run_ts, attempt_id
                          ROWS UNBOUNDED PRECEDING) AS opener
      FROM a)
SELECT city_slug, min(run_ts) AS streak_start, max(run_ts) AS streak_end, count(*) AS n_failed
FROM s WHERE status = 'failed' GROUP BY city_slug, opener
"""
