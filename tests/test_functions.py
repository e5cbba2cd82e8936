"""Column functions: the index, rounding, exact means, time handling."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from airstrata.functions import (
    naqi_category,
    naqi_pm25,
    parse_utc,
    reading_age,
    register_naqi_functions,
    round_half_away,
    rounded_mean,
)
from airstrata.functions.numeric import nearest_mean

INDEX_CASES = [
    (None, None, "Unknown"),
    (0.0, 0.0, "Good"),
    (6.1, 10.0, "Good"),
    (10.2, 17.0, "Good"),
    (11.1, 19.0, "Good"),
    (21.2, 35.0, "Good"),
    (39.5, 66.0, "Satisfactory"),
    (53.8, 90.0, "Satisfactory"),
    (30.0, 50.0, "Good"),
    (30.1, 50.0, "Satisfactory"),
    (60.0, 100.0, "Satisfactory"),
    (60.1, 100.0, "Moderate"),
    (90.0, 200.0, "Moderate"),
    (90.1, 200.0, "Poor"),
    (120.0, 300.0, "Poor"),
    (120.1, 300.0, "Very Poor"),
    (250.0, 400.0, "Very Poor"),
    (250.1, 400.0, "Severe"),
    (380.0, 500.0, "Severe"),
    (500.0, 592.0, "Severe"),
    (1000.0, 592.0, "Severe"),
]


def test_index_and_category_edges(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in INDEX_CASES], "pm2_5 double")
    got = df.select(
        "pm2_5",
        round_half_away(naqi_pm25("pm2_5"), 0).alias("i"),
        naqi_category(naqi_pm25("pm2_5")).alias("c"),
    ).collect()
    assert [(r.pm2_5, r.i, r.c) for r in got] == INDEX_CASES


def test_index_never_decreases_and_sql_functions_agree(spark):
    register_naqi_functions(spark)
    grid = spark.range(0, 12001).select((F.col("id") / 10.0).alias("c"))
    grid.createOrReplaceTempView("grid")
    rows = spark.sql(
        "SELECT c, naqi_pm25(c) AS s, naqi_category(naqi_pm25(c)) AS sc FROM grid ORDER BY c"
    ).withColumn("k", naqi_pm25("c")).withColumn("kc", naqi_category(naqi_pm25("c"))).collect()
    assert all(r.s == r.k and r.sc == r.kc for r in rows)
    values = [r.k for r in rows]
    assert all(a <= b for a, b in zip(values, values[1:]))
    assert abs(values[5000] - 592.3076923) < 1e-6 and values[-1] == values[5000]
    # Inside an aggregate, nested.
    mean = spark.sql("SELECT avg(naqi_pm25(c)) FROM grid WHERE c <= 30").first()[0]
    assert abs(mean - 25.0) < 1e-9


def test_round_half_away(spark):
    cases = [(2.5, 0, 3.0), (-2.5, 0, -3.0), (0.15, 1, 0.2), (1.25, 1, 1.3), (None, 1, None),
             (592.3076923, 0, 592.0), (24.4999, 0, 24.0)]
    df = spark.createDataFrame([(v,) for v, _, _ in cases], "v double")
    got = [df.select(round_half_away("v", d)).collect()[i][0] for i, (_, d, _) in enumerate(cases)]
    assert got == [e for _, _, e in cases]


def _nearest_round(values, digits):
    mean = float(sum(Fraction(v) for v in values) / len(values))
    whole = math.floor(abs(mean) * 10**digits + Fraction(1, 2))
    return math.copysign(whole, mean) / 10**digits


def test_rounded_mean_is_exact_against_fractions(spark):
    rng = random.Random(11)
    rows = []
    for g in range(300):
        n = rng.randint(1, 30)
        base = [rng.choice([7.5, 12.9, 17.1, 21.2, 30.0, 90.0]) * rng.choice([1, 50 / 30]) for _ in range(n)]
        noise = [round(rng.uniform(0, 600), rng.randint(0, 3)) for _ in range(rng.randint(0, 5))]
        for v in base + noise:
            rows.append((g, v))
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.m0, r.m1) for r in df.groupBy("g").agg(
        rounded_mean("v", 0).alias("m0"), rounded_mean("v", 1).alias("m1")).collect()}
    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    for g, values in by_group.items():
        assert got[g] == (_nearest_round(values, 0), _nearest_round(values, 1)), (g, values)


def test_mean_a_hair_below_a_tie_is_the_double_at_the_tie(spark):
    # Hourly indices whose exact mean lies below 24.5, which is the double nearest to it.
    pm = [16.8, 23.8, 9.2, 15.4, 18.1, 10.2, 12.9, 11.6, 11.8, 19.5, 11.0, 14.4, 6.7, 17.1,
          15.0, 18.8, 10.6, 13.2, 18.2, 19.4, 21.4, 8.3]
    df = spark.createDataFrame([(v,) for v in pm], "pm2_5 double").select(
        naqi_pm25("pm2_5").alias("i"))
    assert df.agg(nearest_mean("i"), rounded_mean("i", 0)).first()[:] == (24.5, 25.0)
    assert df.where("i < 0").agg(rounded_mean("i", 0)).first()[0] is None


def test_nearest_mean_is_correctly_rounded(spark):
    rng = random.Random(5)
    rows = [(g, rng.uniform(-1, 1) * 10 ** rng.randint(-2, 6)) for g in range(500)
            for _ in range(rng.randint(1, 40))]
    groups = {}
    for g, value in rows:
        groups.setdefault(g, []).append(value)
    # Numbers below 2^-18 apart are cut at 2^-70, so the values used are cut alike.
    found = spark.createDataFrame(rows, "g int, v double").groupBy("g").agg(nearest_mean("v"))
    for g, mean in found.collect():
        cut = [Fraction(math.floor(Fraction(v) * 2**70), 2**70) for v in groups[g]]
        assert mean == float(sum(cut) / len(cut))


@pytest.mark.parametrize("age_seconds,label", [
    (29, "just now"), (30, "1 min ago"), (59.5 * 60, "1 hr ago"), (23.5 * 3600, "1 d ago"),
    (36 * 3600, "2 d ago"), (45 * 60, "45 min ago"), (5 * 3600, "5 hr ago"),
])
def test_reading_age_labels(spark, age_seconds, label):
    import datetime as dt

    as_of = dt.datetime(2026, 12, 28, 12, 0, 0)
    ts = (as_of - dt.timedelta(seconds=age_seconds)).isoformat(sep=" ")
    df = spark.createDataFrame([(ts,)], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    assert df.select(reading_age("t", "2026-12-28 12:00:00")).first()[0] == label


def test_parse_utc_fails_on_malformed_text(spark):
    ok = spark.createDataFrame([("2026-08-21T13:10:22.254900+00:00",), ("2026-08-19T00:00",), (None,)],
                               "t string")
    got = [r[0] for r in ok.select(parse_utc("t")).collect()]
    assert str(got[0]) == "2026-08-21 13:10:22.254900" and str(got[1]) == "2026-08-19 00:00:00"
    assert got[2] is None
    # Deliberately malformed time text, made up for the test.
    bad = spark.createDataFrame([("2026-13-45 junk",)], "t string")
    with pytest.raises(Exception, match="malformed"):
        bad.select(parse_utc("t")).collect()
