"""Shared fixtures: one local Spark session, archive folders, and a DuckDB runner."""

from __future__ import annotations

import datetime as dt
import decimal
import inspect
import math
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

ARCHIVE_TABLES = ("air_snapshots", "air_locations", "fetch_attempts", "category_palette")


AS_OF = "2026-12-28 12:00:00"
INSTANTS = {"as_of": AS_OF, "start": "2026-11-08 00:00:00", "cutoff": "2026-12-01 00:00:00"}


def at_report_time(job, spark, root, **options):
    """Run a job of airstrata.jobs for the instant that the expected results state."""
    accepted = inspect.signature(job).parameters
    fixed = {name: value for name, value in INSTANTS.items() if name in accepted}
    return job(spark, str(root), **fixed, **options)


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("airstrata-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        import tempfile

        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="airstrata-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for one test's outputs."""
    return str(tmp_path)


def duck_rows(root: Path, sql: str):
    """Run SQL in DuckDB with the archive tables of `root` as views: (columns, rows)."""
    import duckdb

    con = duckdb.connect()
    for table in ARCHIVE_TABLES:
        path = root / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    """A comparable, hashable form of a value from either engine."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value.asDict().values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, f"{v:.6e}") if isinstance(v, float) else (1, repr(v))
        for v in row
    )


def close(a, b, rel=1e-9):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, dt.datetime) != isinstance(b, dt.datetime):
        return False
    return a == b


def assert_same_rows(df, cols, expected, rel=1e-9):
    """Compare a Spark result with DuckDB rows as multisets, doubles approximately."""
    assert list(df.columns) == list(cols), (df.columns, cols)
    left = sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_sort_key)
    right = sorted((tuple(norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(left) == len(right), (len(left), len(right))
    bad = [(a, b) for a, b in zip(left, right) if not close(a, b, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def same_multiset(a, b) -> bool:
    """Whether two DataFrames hold the same rows with the same multiplicities.

    Both sides are pinned with a checkpoint first: exceptAll over some generator plans
    trips an internal planner error otherwise.
    """
    a, b = a.checkpoint(), b.checkpoint()
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
