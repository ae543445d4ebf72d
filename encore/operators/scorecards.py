"""One line per listed event: responses, bookings, ratings and review sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def event_scorecard(events: DataFrame, rsvps: DataFrame, profiles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Figures of every catalog event, 0 or null where there is nothing to count.

    ``events`` has one row per event and ``profiles`` parsed lists of booked events. A user's latest
    answer counts, and of answers given at the same time the one with the larger sequence number.
    """
    latest = F.max_by("interested", F.struct("responded_at", "seq"))
    answers = rsvps.groupBy("event", "user").agg(latest.alias("interested"))
    responses = answers.groupBy(F.col("event").alias("event_id")).agg(
        F.count(F.lit(1)).alias("responded"), F.count_if(F.col("interested") == 1).alias("interested"))
    bookings = profiles.select(F.explode(F.array_distinct("booked_events")).alias("event_id")).groupBy("event_id").agg(F.count(F.lit(1)).alias("booked"))
    rated = reviews.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(F.when(F.col("rating").between(1, 5), F.col("rating"))).alias("mean_rating"),
        F.avg("sentiment_score").alias("mean_sentiment"))
    joined = events.select("event_id", "name", "genre").join(responses, "event_id", "left").join(bookings, "event_id", "left").join(rated, "event_id", "left")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("responded", "interested", "booked", "reviews")]
    return joined.select("event_id", "name", "genre", *counts, "mean_rating", "mean_sentiment")
