"""Stream fetch-log lines into per-run outcomes.

Repeated log lines (one attempt_id) can arrive in different micro-batches, so attempts
are kept in a table partitioned by run date: each micro-batch appends only attempts not
stored yet (an anti-join over the touched dates, which also makes a replayed batch a
no-op) and recomputes the outcomes of the touched run dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airstrata.plans.fetchlog import fetch_outcomes
from airstrata.sources.sinks import path_exists, write_partitions
from airstrata.streaming.sources import run_available

RUN_DATE = "run_date"


def store_attempts(spark: SparkSession, batch: DataFrame, attempts_path: str) -> list:
    """Append attempts of the batch that are not stored yet; returns touched run dates."""
    incoming = batch.dropDuplicates(["attempt_id"]).withColumn(RUN_DATE, F.to_date("run_ts"))
    dates = [r[RUN_DATE] for r in incoming.select(RUN_DATE).distinct().collect()]
    if not dates:
        return dates
    if path_exists(spark, attempts_path):
        stored = spark.read.parquet(attempts_path).where(F.col(RUN_DATE).isin(dates))
        incoming = incoming.join(stored.select("attempt_id"), "attempt_id", "left_anti")
    incoming.write.mode("append").option("compression", "zstd").partitionBy(RUN_DATE).parquet(
        attempts_path
    )
    return dates


def refresh_outcomes(spark: SparkSession, attempts_path: str, outcomes_path: str,
                     dates: list) -> None:
    """Recompute the outcomes of every run of the given run dates."""
    stored = spark.read.parquet(attempts_path).where(F.col(RUN_DATE).isin(dates))
    outcomes = fetch_outcomes(stored.drop(RUN_DATE)).withColumn(RUN_DATE, F.to_date("run_ts"))
    write_partitions(outcomes, outcomes_path, [RUN_DATE])


def run_fetch_outcome_stream(spark: SparkSession, attempts: DataFrame, state_dir: str,
                             checkpoint: str) -> StreamingQuery:
    """Maintain per-run fetch outcomes as log lines stream in."""
    attempts_path = f"{state_dir.rstrip('/')}/attempts"
    outcomes_path = f"{state_dir.rstrip('/')}/outcomes"

    def apply(batch: DataFrame, epoch_id: int) -> None:
        dates = store_attempts(spark, batch, attempts_path)
        if dates:
            refresh_outcomes(spark, attempts_path, outcomes_path, dates)

    writer = attempts.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return run_available(writer)


def read_fetch_outcomes(spark: SparkSession, state_dir: str) -> DataFrame:
    """The streamed run outcomes, in fetch_outcomes' columns."""
    out = spark.read.parquet(f"{state_dir.rstrip('/')}/outcomes")
    return out.select("run_id", "run_ts", "n_ok", "n_failed", "failed_slugs", "run_failed")
