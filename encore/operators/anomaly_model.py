"""A model of anomalous ticket sales, learned from labelled past sales.

Anomalies are mostly extreme sales, prices or sentiment. Boosted trees find the limits beyond which
a value is extreme. Missing values are filled with the median of the past sales and flagged.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUTOFF = date(2026, 1, 1)
NUMBERS = ["tickets_sold", "ticket_price", "sentiment_score", "days_to_event", "revenue"]


def sale_features(sales: DataFrame) -> DataFrame:
    """One row per event with what is known of its sale, without anomaly scores."""
    once = sales.dropDuplicates(["event_id"])
    known = once.withColumn("revenue", F.col("tickets_sold") * F.col("ticket_price"))
    missing = [F.col(name).isNull().cast("double").alias(f"no_{name}") for name in NUMBERS]
    return known.select("event_id", "event_date", "is_anomaly", *(F.col(name).cast("double") for name in NUMBERS), *missing,
                        F.month("event_date").cast("double").alias("month"))


def anomaly_scores(sales: DataFrame, cutoff: date = CUTOFF, seed: int = 7) -> DataFrame:
    """(event_id, event_date, anomaly_probability) of all sales from ``cutoff`` on.

    Learns from the labelled sales before it. Where those are all normal or all anomalous, every
    sale gets their share of anomalies (0 without any labelled sale).
    """
    rows = sale_features(sales)
    later = rows.where(F.col("event_date") >= F.lit(cutoff)).drop("is_anomaly")
    past = rows.where((F.col("event_date") < F.lit(cutoff)) & F.col("is_anomaly").isNotNull()).withColumn(
        "label", (F.col("is_anomaly") == -1).cast("double"))
    seen = past.agg(F.avg("label").alias("share"), *(F.count(name).alias(name) for name in NUMBERS)).first()
    if seen["share"] in (None, 0.0, 1.0):
        return later.select("event_id", "event_date", F.lit(seen["share"] or 0.0).alias("anomaly_probability"))
    known = [name for name in NUMBERS if seen[name]]  # a column without any value has no median
    features = known + [f"no_{name}" for name in NUMBERS] + ["month"]
    steps = [Imputer(strategy="median", inputCols=known, outputCols=known), VectorAssembler(inputCols=features, outputCol="features"),
             GBTClassifier(maxDepth=4, maxIter=30, stepSize=0.2, subsamplingRate=0.8, seed=seed)]
    scored = Pipeline(stages=steps).fit(past).transform(later)
    return scored.select("event_id", "event_date", F.get(vector_to_array("probability"), F.lit(1)).alias("anomaly_probability"))
