"""The dashboard's JSON payloads: the three gold tables as ordered arrays of records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.operators.ordering import positioned
from airstrata.plans.dashboard import rank_order
from airstrata.sources.sinks import to_json_record, write_json_array

PAYLOAD_FILES = {
    "latest": "latest.json",
    "hourly_trend": "hourly_trend.json",
    "daily_summary": "daily_summary.json",
}


def payload_orders():
    """Export order of each payload."""
    return {
        "latest": rank_order(),
        "hourly_trend": [F.col("city_slug").asc(), F.col("ts_utc").asc()],
        "daily_summary": [F.col("city_slug").asc(), F.col("day").asc(), F.col("city_name").asc()],
    }


def payload_records(name: str, table: DataFrame) -> tuple[DataFrame, int]:
    """(payload, position from 0, record) for one gold table in its export order, with
    the number of records."""
    record = to_json_record(table.columns).alias("record")
    with_record = table.select(*table.columns, record)
    ordered, count = positioned(with_record, payload_orders()[name], start=0)
    position = F.col("position").cast("int")
    return ordered.select(F.lit(name).alias("payload"), position.alias("position"), "record"), count


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dashboard_records(latest: DataFrame, trend: DataFrame, daily: DataFrame) -> DataFrame:
    """All three payloads as one DataFrame of records."""
    tables = {"latest": latest, "hourly_trend": trend, "daily_summary": daily}
    return _union([payload_records(name, t)[0] for name, t in tables.items()])


def export_dashboard(latest: DataFrame, trend: DataFrame, daily: DataFrame,
                     out_dir: str) -> DataFrame:
    """Write latest.json, hourly_trend.json and daily_summary.json under out_dir and
    return the exported records."""
    tables = {"latest": latest, "hourly_trend": trend, "daily_summary": daily}
    parts = []
    for name, table in tables.items():
        records, count = payload_records(name, table)
        write_json_array(records, f"{out_dir.rstrip('/')}/{PAYLOAD_FILES[name]}", count)
        parts.append(records)
    return _union(parts)
