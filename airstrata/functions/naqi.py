"""India's National Air Quality Index (NAQI) sub-index for PM2.5 and its category.

The sub-index is piecewise linear in the hourly concentration c (µg/m³). Band upper
bounds are inclusive. Each band multiplies before it divides, in double precision, so
results are bit-for-bit stable. Above 250 the index keeps rising until c = 500 and then
levels off near 592.3: it is deliberately not capped at 500.

    c up to   index                                  category of the index
    30        c * 50 / 30                            <= 50   Good
    60        50 + (c - 30) * 50 / 30                <= 100  Satisfactory
    90        100 + (c - 60) * 100 / 30              <= 200  Moderate
    120       200 + (c - 90) * 100 / 30              <= 300  Poor
    250       300 + (c - 120) * 100 / 130            <= 400  Very Poor
    above     400 + min(c - 250, 250) * 100 / 130    above   Severe
    null      null                                           Unknown

The category is taken from the unrounded index, so c = 30.1 shows a rounded index of 50
yet reads Satisfactory.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Category names in band order, followed by the label for a missing index.
CATEGORIES: tuple[str, ...] = (
    "Good",
    "Satisfactory",
    "Moderate",
    "Poor",
    "Very Poor",
    "Severe",
    "Unknown",
)


def naqi_pm25(c: Column | str) -> Column:
    """Unrounded PM2.5 sub-index of a concentration column; null stays null."""
    c = (F.col(c) if isinstance(c, str) else c).cast("double")
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(c <= 30, c * 50.0 / 30)
        .when(c <= 60, 50 + (c - 30) * 50.0 / 30)
        .when(c <= 90, 100 + (c - 60) * 100.0 / 30)
        .when(c <= 120, 200 + (c - 90) * 100.0 / 30)
        .when(c <= 250, 300 + (c - 120) * 100.0 / 130)
        .otherwise(400 + F.least(c - 250, F.lit(250.0)) * 100.0 / 130)
    )


# Upper bounds of the first five bands of each pollutant's sub-index, in µg/m³.
BAND_BOUNDS: dict[str, tuple[int, int, int, int, int]] = {
    "pm2_5": (30, 60, 90, 120, 250),
    "pm10": (50, 100, 250, 350, 430),
    "no2": (40, 80, 180, 280, 400),
    "so2": (40, 80, 380, 800, 1600),
    "co": (1000, 2000, 10000, 17000, 34000),
    "o3": (50, 100, 168, 208, 748),
}


def sub_index(pollutant: str) -> Column:
    """Unrounded sub-index of a pollutant's column by its own bands; null stays null.

    The last band levels off where that of PM2.5 does.
    """
    v = F.col(pollutant).cast("double")
    a, b, c, d, e = BAND_BOUNDS[pollutant]
    above = F.least((v - e) * 100.0 / (e - d), F.lit(25000.0 / 130))
    return (
        F.when(v <= a, v * 50.0 / a)
        .when(v <= b, 50 + (v - a) * 50.0 / (b - a))
        .when(v <= c, 100 + (v - b) * 100.0 / (c - b))
        .when(v <= d, 200 + (v - c) * 100.0 / (d - c))
        .when(v <= e, 300 + (v - d) * 100.0 / (e - d))
        .when(v.isNotNull(), 400 + above)
    )


def naqi_category(index: Column | str) -> Column:
    """Category of an unrounded index; a null index reads Unknown."""
    i = F.col(index) if isinstance(index, str) else index
    return (
        F.when(i.isNull(), F.lit("Unknown"))
        .when(i <= 50, F.lit("Good"))
        .when(i <= 100, F.lit("Satisfactory"))
        .when(i <= 200, F.lit("Moderate"))
        .when(i <= 300, F.lit("Poor"))
        .when(i <= 400, F.lit("Very Poor"))
        .otherwise(F.lit("Severe"))
    )


# The same two functions as session SQL functions, so ad-hoc SQL can nest them
# (naqi_category(naqi_pm25(pm2_5))) and use them inside aggregates. Spark inlines SQL
# functions into the calling plan, so they stay inside whole-stage code generation.
NAQI_PM25_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION naqi_pm25(c DOUBLE)
RETURNS DOUBLE
RETURN CASE
    WHEN c IS NULL THEN CAST(NULL AS DOUBLE)
    WHEN c <= 30 THEN c * 50.0D / 30
    WHEN c <= 60 THEN 50 + (c - 30) * 50.0D / 30
    WHEN c <= 90 THEN 100 + (c - 60) * 100.0D / 30
    WHEN c <= 120 THEN 200 + (c - 90) * 100.0D / 30
    WHEN c <= 250 THEN 300 + (c - 120) * 100.0D / 130
    ELSE 400 + LEAST(c - 250, 250.0D) * 100.0D / 130
END
"""

NAQI_CATEGORY_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION naqi_category(i DOUBLE)
RETURNS STRING
RETURN CASE
    WHEN i IS NULL THEN 'Unknown'
    WHEN i <= 50 THEN 'Good'
    WHEN i <= 100 THEN 'Satisfactory'
    WHEN i <= 200 THEN 'Moderate'
    WHEN i <= 300 THEN 'Poor'
    WHEN i <= 400 THEN 'Very Poor'
    ELSE 'Severe'
END
"""


def register_naqi_functions(spark: SparkSession) -> None:
    """Register naqi_pm25(c) and naqi_category(i) as temporary SQL functions."""
    spark.sql(NAQI_PM25_SQL)
    spark.sql(NAQI_CATEGORY_SQL)
