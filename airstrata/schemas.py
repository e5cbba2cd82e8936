"""Declared schemas and column lists of every layer.

Declaring the raw snapshot schema instead of inferring it saves a pass over the archive,
lets file streams start without sampling, and keeps column pruning down to the nested
hourly arrays that the layers actually read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import types as T

# Hourly fields of the service payload, in the order the service returns them, and the
# short bronze column each becomes. `time` is the hour start; the others are µg/m³.
HOURLY_TIME_FIELD = "time"
POLLUTANT_FIELDS: dict[str, str] = {
    "pm2_5": "pm2_5",
    "pm10": "pm10",
    "carbon_monoxide": "co",
    "nitrogen_dioxide": "no2",
    "sulphur_dioxide": "so2",
    "ozone": "o3",
}

# Bronze/silver pollutant column order, and the order gold_latest publishes them in.
POLLUTANTS: tuple[str, ...] = ("pm2_5", "pm10", "co", "no2", "so2", "o3")
GOLD_POLLUTANT_ORDER: tuple[str, ...] = ("pm2_5", "pm10", "o3", "no2", "so2", "co")

# Variables requested from the service, comma-joined in this order.
REQUEST_VARIABLES: tuple[str, ...] = (
    "pm10",
    "pm2_5",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "ozone",
)


def payload_schema(variables: Sequence[str] = REQUEST_VARIABLES) -> T.StructType:
    """The service's payload with these hourly variables."""
    hourly = [T.StructField(name, T.ArrayType(T.DoubleType())) for name in variables]
    units = [T.StructField(name, T.StringType()) for name in ("time", *variables)]
    return T.StructType(
        [
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("generationtime_ms", T.DoubleType()),
            T.StructField("utc_offset_seconds", T.LongType()),
            T.StructField("timezone", T.StringType()),
            T.StructField("timezone_abbreviation", T.StringType()),
            T.StructField("elevation", T.DoubleType()),
            T.StructField("hourly_units", T.StructType(units)),
            T.StructField("hourly", T.StructType(
                [T.StructField("time", T.ArrayType(T.StringType())), *hourly])),
        ]
    )


ENVELOPE_FIELDS: tuple[str, ...] = ("city_slug", "city_name", "state", "latitude", "longitude")


def snapshot_schema(variables: Sequence[str] = REQUEST_VARIABLES) -> T.StructType:
    """One snapshot as the fetch job writes it: the location's envelope plus the payload."""
    return T.StructType(
        [
            T.StructField("city_slug", T.StringType()),
            T.StructField("city_name", T.StringType()),
            T.StructField("state", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("fetched_at_utc", T.StringType()),
            T.StructField("source", T.StringType()),
            T.StructField("payload", payload_schema(variables)),
        ]
    )


SNAPSHOT_SCHEMA = snapshot_schema()

# Archived snapshot rows carry the file they came from.
ARCHIVED_SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("filename", T.StringType())] + list(SNAPSHOT_SCHEMA.fields)
)

# What the service answered when a run asked for each location.
REPLY_SCHEMA = T.StructType(
    [
        T.StructField("city_slug", T.StringType()),
        T.StructField("replied_at_utc", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("city_slug", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

FETCH_ATTEMPT_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("city_slug", T.StringType()),
        T.StructField("past_days", T.IntegerType()),
        T.StructField("forecast_days", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("latency_ms", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("filename", T.StringType()),
    ]
)

PALETTE_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("colour", T.StringType()),
        T.StructField("band_order", T.IntegerType()),
    ]
)

BRONZE_COLUMNS: tuple[str, ...] = (
    *ENVELOPE_FIELDS,
    "ts_utc",
    *POLLUTANTS,
    "fetched_at_utc",
    "source",
    "filename",
)

SILVER_COLUMNS: tuple[str, ...] = (
    *ENVELOPE_FIELDS,
    "ts_utc",
    *POLLUTANTS,
    "fetched_at_utc",
    "quality_flag",
)

GOLD_LATEST_COLUMNS: tuple[str, ...] = (
    *ENVELOPE_FIELDS,
    "ts_utc",
    *GOLD_POLLUTANT_ORDER,
    "naqi_pm25",
    "category",
)

HOURLY_TREND_COLUMNS: tuple[str, ...] = (
    "city_slug",
    "city_name",
    "ts_utc",
    "pm2_5",
    "naqi_pm25",
    "category",
)

DAILY_SUMMARY_COLUMNS: tuple[str, ...] = (
    "city_slug",
    "city_name",
    "day",
    "naqi_min",
    "naqi_mean",
    "naqi_max",
    "pm2_5_mean",
    "n_readings",
)
