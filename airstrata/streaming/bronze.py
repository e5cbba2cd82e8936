"""Stream snapshots into bronze: each input row flattened exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airstrata.plans import layers
from airstrata.streaming.sources import run_available


def bronze_stream_writer(snapshots: DataFrame, out: str, checkpoint: str):
    """Writer appending bronze rows of a snapshot stream to a ZSTD Parquet table.

    The file sink's own log makes each micro-batch visible exactly once, so a restart
    from the checkpoint neither loses nor repeats input. No watermark: hours of any age
    are kept.
    """
    return (
        layers.bronze(snapshots)
        .writeStream.format("parquet")
        .option("compression", "zstd")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def run_bronze_stream(snapshots: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Process all available snapshots into bronze and stop."""
    return run_available(bronze_stream_writer(snapshots, out, checkpoint))


def read_bronze(spark: SparkSession, out: str) -> DataFrame:
    """The streamed bronze table (only committed micro-batches are visible)."""
    return spark.read.parquet(out)
