"""Writers: ZSTD Parquet layers, SQL views, and ordered JSON arrays for the dashboard."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Least size of a task's share when rows are dealt for a partitioned write.
SMALLEST_SHARE = "64k"


@contextmanager
def partitioned_by(df: DataFrame, partition_by: Sequence[str]) -> Iterator[DataFrame]:
    """Rows brought together by partition value, for a write within the `with` block.

    A value gets one file, or several from as many tasks where its rows exceed the session's
    advisory partition size, so that one hot day never depends on a single task. Creating the
    files of many small days takes longer than moving their rows, so for the time of the write
    small shares aren't gathered in one task either.
    """
    conf, name = df.sparkSession.conf, "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = conf.get(name)
    conf.set(name, SMALLEST_SHARE)
    try:
        yield df.hint("rebalance", *[F.col(column) for column in partition_by])
    finally:
        conf.set(name, before)


def write_layer(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write a layer as ZSTD Parquet, optionally partitioned (e.g. silver by day).

    `mode='overwrite'` replaces the whole layer, whatever the session's partition overwrite
    mode; write_partitions() replaces single partitions.
    """
    options = {"compression": "zstd", "partitionOverwriteMode": "static"}
    if not partition_by:
        df.write.mode(mode).options(**options).parquet(path)
        return
    with partitioned_by(df, partition_by) as dealt:
        dealt.write.mode(mode).options(**options).partitionBy(*partition_by).parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in df (dynamic partition overwrite).

    Partitions with no rows in df are left alone, so a caller that must empty a
    partition has to handle it explicitly.
    """
    options = {"compression": "zstd", "partitionOverwriteMode": "dynamic"}
    with partitioned_by(df, partition_by) as dealt:
        dealt.write.mode("overwrite").options(**options).partitionBy(*partition_by).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its Hadoop filesystem (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def register_layers(spark: SparkSession, layers: Mapping[str, DataFrame]) -> None:
    """Expose each layer as a temporary SQL view under its name."""
    for name, df in layers.items():
        df.createOrReplaceTempView(name)


def to_json_record(columns: Sequence[str]):
    """One JSON object per row: the columns in order, nulls written as null,
    timestamps as 'yyyy-MM-dd HH:mm:ss', dates as 'yyyy-MM-dd'."""
    return F.to_json(
        F.struct(*columns),
        {
            "ignoreNullFields": "false",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
            "timestampFormat": "yyyy-MM-dd HH:mm:ss",
            "dateFormat": "yyyy-MM-dd",
        },
    )


def write_json_array(records: DataFrame, path: str, count: int, start: int = 0,
                     record: str = "record", position: str = "position") -> None:
    """Write `count` records (JSON text) as one file holding one JSON array.

    `records` must already be laid out in position order: partitions holding
    consecutive positions, in partition order (as operators.ordering.positioned leaves
    them). A file has one writer, which streams the partitions one after the other; its memory
    does not grow with their number. The file replaces an earlier one when it is complete.
    """
    if count == 0:
        lines = records.sparkSession.createDataFrame([("[]",)], "value string")
    else:
        p = F.col(position)
        lines = records.select(F.concat(
            F.when(p == F.lit(start), F.lit("[")).otherwise(F.lit("")),
            F.col(record),
            F.when(p == F.lit(start + count - 1), F.lit("]")).otherwise(F.lit(",")),
        ).alias("value"))
    write_single_file(lines, path)


def write_single_file(lines: DataFrame, path: str) -> None:
    """Write text lines as one file, which appears at `path` when it is complete."""
    parts = f"{path}.{uuid.uuid4().hex}"
    lines.coalesce(1).write.text(parts)
    _move_only_part(lines.sparkSession, parts, path)


def _move_only_part(spark: SparkSession, folder: str, path: str) -> None:
    """Rename the one part file of a folder just written to `path`; remove the folder."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    source = hadoop.Path(folder)
    part, = source.getFileSystem(conf).globStatus(hadoop.Path(f"{folder}/part-*"))
    options = getattr(hadoop, "Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(options, 1)
    overwrite[0] = options.OVERWRITE
    files = hadoop.FileContext.getFileContext(source.getFileSystem(conf).getUri(), conf)
    files.rename(part.getPath(), hadoop.Path(path), overwrite)
    source.getFileSystem(conf).delete(source, True)
