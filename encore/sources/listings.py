"""Event listings: the catalog (one row per event) and its location keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_COLUMNS = ["event_id", "seq", "name", "event_date", "venue", "city", "country", "lat", "lon",
                   "genre", "popularity", "bookings", "description"]


def catalog(raw: DataFrame) -> DataFrame:
    """One row per event_id. Repeated export rows are copies, so any one of them is the event.

    ``dropDuplicates`` on the key is a partial/final aggregation: each map task collapses its own
    copies before the shuffle.
    """
    return raw.dropDuplicates(["event_id"]).select(*CATALOG_COLUMNS)


def validation_report(events: DataFrame) -> DataFrame:
    """Events unusable for distance or popularity work: NULL or out-of-range lat, lon, popularity."""
    lat_bad = F.col("lat").isNull() | (F.col("lat") < -90) | (F.col("lat") > 90)
    lon_bad = F.col("lon").isNull() | (F.col("lon") < -180) | (F.col("lon") > 180)
    pop_bad = F.col("popularity").isNull() | (F.col("popularity") < 0) | (F.col("popularity") > 1)
    reasons = F.filter(F.array(F.when(lat_bad, F.lit("lat")), F.when(lon_bad, F.lit("lon")),
                               F.when(pop_bad, F.lit("popularity"))), lambda x: x.isNotNull())
    return (events.where(lat_bad | lon_bad | pop_bad)
                  .select("event_id", reasons.alias("problems")))


def event_locations(events: DataFrame) -> DataFrame:
    """Lower-case city and country of each event (no trimming; NULL as ''); blank pairs drop out."""
    located = events.select(
        "event_id",
        F.coalesce(F.lower("city"), F.lit("")).alias("city"),
        F.coalesce(F.lower("country"), F.lit("")).alias("country"),
    )
    return located.where((F.col("city") != "") | (F.col("country") != ""))
