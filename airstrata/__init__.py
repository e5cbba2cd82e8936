"""airstrata: hourly air-quality readings refined into bronze, silver and gold layers on Spark.

The library turns overlapping JSON snapshots of hourly pollutant readings into typed
time series, keeps the newest version of every (location, hour), applies quality rules,
computes the PM2.5 national air-quality index and its category, and serves latest-reading,
trend and daily-summary tables, in batch or incrementally with Structured Streaming.

Every transformation is a DataFrame -> DataFrame or Column -> Column function, so batch
jobs, streaming micro-batches and ad-hoc SQL share one definition.
"""

__version__ = "0.1.0"
