"""Audience segmentation: standardized attendee features and k-means segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def population(profiles: DataFrame) -> DataFrame:
    """Attendees with bookings and a parsed preference list."""
    return profiles.where(F.col("bookings").isNotNull() & F.col("preferences").isNotNull())


def audience_features(profiles: DataFrame) -> DataFrame:
    """(user_id, feature, value, z): bookings plus one 0/1 indicator per distinct preference,
    z-scored with the population standard deviation (z = 0 for a constant feature).

    The preference vocabulary is one small row (a categorical list), expanded against each
    attendee; the means and deviations are one aggregation over the long table.
    """
    pop = population(profiles)
    vocab = pop.select(F.explode("preferences").alias("f")).distinct().agg(F.sort_array(F.collect_list("f")).alias("vocab"))
    wide = pop.crossJoin(F.broadcast(vocab))
    indicators = wide.select("user_id", F.explode(F.transform("vocab", lambda f: F.struct(
        f.alias("feature"), F.when(F.array_contains("preferences", f), F.lit(1.0)).otherwise(F.lit(0.0)).alias("value"))))
        .alias("fv")).select("user_id", "fv.feature", "fv.value")
    bookings = pop.select("user_id", F.lit("bookings").alias("feature"), F.col("bookings").cast("double").alias("value"))
    long = bookings.unionByName(indicators)
    stats = long.groupBy("feature").agg(F.avg("value").alias("_m"), F.stddev_pop("value").alias("_s"))
    z = F.when(F.col("_s") > 0, (F.col("value") - F.col("_m")) / F.col("_s")).otherwise(F.lit(0.0))
    return long.join(F.broadcast(stats), "feature").select("user_id", "feature", "value", z.alias("z"))


def feature_vectors(features: DataFrame) -> DataFrame:
    """(user_id, z array in a fixed feature order: bookings first, then preferences sorted)."""
    ordered = F.struct(F.when(F.col("feature") == "bookings", 0).otherwise(1).alias("o"),
                       F.col("feature").alias("f"), F.col("z").alias("z"))
    packed = features.groupBy("user_id").agg(F.sort_array(F.collect_list(ordered)).alias("zs"))
    return packed.select("user_id", F.transform("zs", lambda s: s["z"]).alias("z"))


def audience_segments(profiles: DataFrame, k: int = 5, seed: int = 42, restarts: int = 4,
                      max_iter: int = 100) -> DataFrame:
    """(user_id, cluster): k-means (k-means|| start, Lloyd iterations) on the z vectors; the run
    with the lowest within-cluster sum of squares of ``restarts`` seeded runs is kept."""
    vecs = feature_vectors(audience_features(profiles)).select("user_id", array_to_vector("z").alias("features"))
    vecs = vecs.cache()
    best, best_cost = None, None
    for r in range(restarts):
        model = KMeans(k=k, seed=seed + r, maxIter=max_iter, tol=1e-9, featuresCol="features").fit(vecs)
        cost = model.summary.trainingCost
        if best_cost is None or cost < best_cost:
            best, best_cost = model, cost
    labelled = best.transform(vecs).select("user_id", F.col("prediction").cast("int").alias("cluster"))
    return labelled
