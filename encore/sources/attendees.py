"""Attendee profiles: typed ingest of the text literals and home-town normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import (list_literal_ok, parse_list_literal, parse_point_part,
                                   point_literal_ok, strip_unicode)

LIST_COLUMNS = ("preferences", "social_connections", "booked_events")


def parse_profiles(raw: DataFrame) -> DataFrame:
    """Typed attendee table: one row per input row.

    ``location`` "(lat, lon)" becomes ``lat``/``lon``; the list literals become
    ``array<string>``. NULL stays NULL; a literal that does not parse also becomes NULL
    (see ``profile_quarantine`` for those rows).
    """
    return raw.select(
        "user_id",
        parse_point_part("location", 1).alias("lat"),
        parse_point_part("location", 2).alias("lon"),
        parse_list_literal("preferences").alias("preferences"),
        F.col("bookings").cast("int").alias("bookings"),
        F.col("avg_distance").cast("double").alias("avg_distance"),
        parse_list_literal("social_connections").alias("social_connections"),
        parse_list_literal("booked_events").alias("booked_events"),
    )


def profile_quarantine(raw: DataFrame) -> DataFrame:
    """Rows with at least one unparsable literal, raw values kept, with the failing columns."""
    checks = [F.when(F.col("location").isNotNull() & ~point_literal_ok("location"), F.lit("location"))]
    checks += [F.when(F.col(c).isNotNull() & ~list_literal_ok(c), F.lit(c)) for c in LIST_COLUMNS]
    failing = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (raw.withColumn("failed_columns", failing)
               .where(F.size("failed_columns") > 0))


def home_locations(raw: DataFrame) -> DataFrame:
    """``home_town`` -> lower-case (city, country) for location matching.

    Parts are split on commas and stripped of Unicode white space; the city is the first part,
    the country the last when there are two or more parts, else ''. Blank home towns drop out.
    """
    parts = F.transform(F.split(F.col("home_town"), ",", -1), lambda p: F.lower(strip_unicode(p)))
    located = raw.where(F.col("home_town").isNotNull() & (F.length(strip_unicode("home_town")) > 0))
    return located.select(
        "user_id",
        F.element_at(parts, 1).alias("city"),
        F.when(F.size(parts) >= 2, F.element_at(parts, -1)).otherwise(F.lit("")).alias("country"),
    )
