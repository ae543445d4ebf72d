"""Organizer report documents (JSON text): validation and flattening of the pricing section."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The parts of a report body that the flat table reads. Numbers are read as doubles so that
# integers, decimals and nulls all parse; counts are cast afterwards.
REPORT_SCHEMA = (
    "pricing_strategies MAP<STRING, MAP<STRING, STRUCT<price: DOUBLE, estimated_attendance: DOUBLE, "
    "estimated_revenue: DOUBLE>>>, sentiment STRUCT<average: DOUBLE>, "
    "anomalies STRUCT<total: DOUBLE, percentage: DOUBLE>"
)


def valid_json(body) -> F.Column:
    """True when the text is one well-formed JSON value with nothing after it."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))


def report_quarantine(reports: DataFrame) -> DataFrame:
    """Reports whose body is not valid JSON (e.g. cut off), with the reason."""
    return (reports.where(~valid_json(F.col("body")))
                   .select("report_id", "organizer", F.lit("body is not valid JSON").alias("reason")))


def flatten_pricing(reports: DataFrame) -> DataFrame:
    """One row per report, category and strategy under ``pricing_strategies``, with the report's
    sentiment average and anomaly figures; absent or NULL numbers become 0."""
    ok = reports.where(valid_json(F.col("body")))
    parsed = ok.select("report_id", "organizer", F.from_json("body", REPORT_SCHEMA).alias("b"))
    cats = parsed.select("report_id", "organizer", "b", F.explode("b.pricing_strategies").alias("category", "s"))
    rows = cats.select("report_id", "organizer", "category", "b", F.explode("s").alias("strategy", "v"))
    zero = F.lit(0.0)
    return rows.select(
        "report_id", "organizer", "category", "strategy",
        F.coalesce("v.price", zero).alias("price"),
        F.coalesce("v.estimated_attendance", zero).alias("attendance"),
        F.coalesce("v.estimated_revenue", zero).alias("revenue"),
        F.coalesce("b.sentiment.average", zero).alias("sentiment_average"),
        F.coalesce(F.col("b.anomalies.total").cast("bigint"), F.lit(0).cast("bigint")).alias("anomaly_total"),
        F.coalesce("b.anomalies.percentage", zero).alias("anomaly_pct"))
