"""Replacing files of a stored table without deleting any.

New files are written first. Then one manifest names the files they replace, and readers leave
those out from then on. A replacement that stops before its manifest is in place can be repeated.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.sources.sinks import path_exists, write_single_file


def table_file() -> Column:
    """A row's file within a table partitioned by one column: <column>=<value>/part-..."""
    return F.substring_index("_metadata.file_path", "/", -2)


def read_manifests(spark: SparkSession, folder: str) -> list:
    """(name, file) for every file replaced so far.

    Collected: one small row per file, as many as listing the table gives the driver anyway.
    """
    if not path_exists(spark, folder):
        return []
    return spark.read.schema("name string, file string").option(
        "pathGlobFilter", "*.json").json(folder).collect()


def current_rows(table: DataFrame, manifests: list) -> DataFrame:
    """Rows of files that nothing replaced; the others aren't opened."""
    replaced = [row.file for row in manifests]
    return table.where(~table_file().isin(replaced)) if replaced else table


def replace_files(spark: SparkSession, folder: str, name: str, files: Sequence[str]) -> None:
    """Put the manifest `name` in place, which takes `files` out of their table."""
    rows = [(json.dumps({"name": name, "file": file}),) for file in files]
    write_single_file(spark.createDataFrame(rows, "value string"), f"{folder}/{name}.json")
