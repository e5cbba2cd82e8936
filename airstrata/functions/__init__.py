"""Column-level functions: the PM2.5 index, rounding, exact means and time handling."""

from airstrata.functions.naqi import (
    CATEGORIES,
    NAQI_CATEGORY_SQL,
    NAQI_PM25_SQL,
    naqi_category,
    naqi_pm25,
    register_naqi_functions,
)
from airstrata.functions.numeric import exact_mean, round_half_away, rounded_mean
from airstrata.functions.timeutil import (
    as_of_literal,
    fetch_date_from_filename,
    hours_between,
    micros_between,
    month_start,
    parse_utc,
    reading_age,
    run_stamp,
    serving_time,
    snapshot_name,
    utc_day,
)

__all__ = [
    "CATEGORIES",
    "NAQI_CATEGORY_SQL",
    "NAQI_PM25_SQL",
    "as_of_literal",
    "exact_mean",
    "fetch_date_from_filename",
    "hours_between",
    "micros_between",
    "month_start",
    "naqi_category",
    "naqi_pm25",
    "parse_utc",
    "reading_age",
    "register_naqi_functions",
    "round_half_away",
    "rounded_mean",
    "run_stamp",
    "serving_time",
    "snapshot_name",
    "utc_day",
]
