"""Locations grouped by the shape of their day: k-means over hour-of-day PM2.5 means.

Each location becomes a 24-value profile (its mean PM2.5 at each UTC hour, a missing
hour filled with the location's overall mean). Spark MLlib's KMeans clusters the
profiles with distributed Lloyd iterations; only the k centres travel to the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.operators.quality import ok_only
from airstrata.session import ensure_checkpoint_dir

HOURS = list(range(24))


def diurnal_profiles(silver: DataFrame) -> DataFrame:
    """One row per location: readings, overall mean, peak hour and 24 hourly means."""
    rows = ok_only(silver).select("city_slug", "pm2_5", F.hour("ts_utc").alias("hour"))
    by_hour = rows.groupBy("city_slug").pivot("hour", HOURS).agg(F.avg("pm2_5"))
    overall = rows.groupBy("city_slug").agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg("pm2_5").alias("pm2_5_mean")
    )
    prof = by_hour.join(overall, "city_slug")
    filled = [F.coalesce(F.col(str(h)), F.col("pm2_5_mean")).alias(f"h{h:02d}") for h in HOURS]
    prof = prof.select("city_slug", "n_readings", "pm2_5_mean", *filled)
    peak = F.array_position(F.array(*[F.col(f"h{h:02d}") for h in HOURS]),
                            F.greatest(*[F.col(f"h{h:02d}") for h in HOURS])) - 1
    return prof.withColumn("peak_hour", peak.cast("int"))


def city_clusters(silver: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster locations by their hour-of-day profile.

    Returns city_slug, cluster (0..k-1, numbered from the cleanest centre up),
    n_readings, pm2_5_mean, peak_hour and the distance of the profile to its centre.
    The profiles are laid out deterministically (hashed by location, sorted within
    partitions) so that a given seed always gives the same clustering. They are stored before the
    iterations, which would each build them from the readings again.
    """
    ensure_checkpoint_dir(silver.sparkSession)
    prof = diurnal_profiles(silver).checkpoint()
    n = prof.count()
    if n == 0:
        return prof.select("city_slug", F.lit(None).cast("int").alias("cluster"), "n_readings",
                           "pm2_5_mean", "peak_hour", F.lit(None).cast("double").alias("distance"))
    parts = prof.sparkSession.sparkContext.defaultParallelism
    prof = prof.repartition(parts, "city_slug").sortWithinPartitions("city_slug")
    features = VectorAssembler(inputCols=[f"h{h:02d}" for h in HOURS], outputCol="features")
    data = features.transform(prof)
    model = KMeans(k=max(1, min(k, n)), seed=seed, maxIter=max_iter,
                   featuresCol="features", predictionCol="raw_cluster").fit(data)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    # Number clusters by the level of their centre, cleanest first.
    order = sorted(range(len(centres)), key=lambda i: (sum(centres[i]), centres[i]))
    relabel = F.create_map(*[x for new_id, old in enumerate(order)
                             for x in (F.lit(old), F.lit(new_id))])
    scored = model.transform(data)
    centre = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres])
    vec = F.array(*[F.col(f"h{h:02d}") for h in HOURS])
    chosen = F.element_at(centre, F.col("raw_cluster") + 1)
    sq = F.aggregate(
        F.zip_with(vec, chosen, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    )
    return scored.select(
        "city_slug", relabel[F.col("raw_cluster")].cast("int").alias("cluster"), "n_readings",
        "pm2_5_mean", "peak_hour", F.sqrt(sq).alias("distance"),
    )
