"""Regional taste and market demand over listings, searches and reviews.

``listings`` here is the raw export: repeated rows count wherever a mean or count is taken
over rows, since each copy is a listing row of the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.ranking import group_argmax, group_top_k, top_k
from encore.functions.text import split_whitespace


def city_genre_popularity(listings: DataFrame) -> DataFrame:
    """Mean popularity on the full grid of distinct cities × distinct genres (0 for empty cells).

    The grid is the answer: the genre vocabulary (a small categorical list, one row) is
    expanded once per city.
    """
    rows = listings.where(F.col("city").isNotNull() & F.col("genre").isNotNull())
    cells = rows.groupBy("city", "genre").agg(F.avg("popularity").alias("popularity"))
    cities = listings.where(F.col("city").isNotNull()).select("city").distinct()
    genres = listings.where(F.col("genre").isNotNull()).agg(F.collect_set("genre").alias("genres"))
    grid = cities.crossJoin(F.broadcast(genres)).select("city", F.explode("genres").alias("genre"))
    return (grid.join(cells, ["city", "genre"], "left")
                .select("city", "genre", F.coalesce("popularity", F.lit(0.0)).alias("popularity")))


def top_genre_by_city(listings: DataFrame) -> DataFrame:
    """Genre of largest mean popularity per city, ties to the first genre in code-point order."""
    grid = city_genre_popularity(listings)
    return group_argmax(grid, ["city"], [F.round("popularity", 9).desc(), F.col("genre")]).select(
        "city", "genre", "popularity")


def distinctive_genres(listings: DataFrame, k: int = 3) -> DataFrame:
    """Lift = cell − plain mean of the same genre's cells in the other cities; best k per city."""
    grid = city_genre_popularity(listings)
    per_genre = grid.groupBy("genre").agg(F.sum("popularity").alias("_s"), F.count(F.lit(1)).alias("_c"))
    lifted = (grid.join(per_genre, "genre")
                  .where(F.col("_c") > 1)
                  .withColumn("lift", F.col("popularity")
                              - (F.col("_s") - F.col("popularity")) / (F.col("_c") - F.lit(1)).cast("double")))
    best = group_top_k(lifted, ["city"], k, [F.round("lift", 9).desc(), F.col("genre")])
    return best.select("city", "rank", "genre", "lift")


def avg_bookings_by_genre(listings: DataFrame) -> DataFrame:
    """Sum of bookings (NULL as 0) over the genre's rows ÷ its row count."""
    return (listings.where(F.col("genre").isNotNull()).groupBy("genre")
            .agg((F.coalesce(F.sum("bookings"), F.lit(0)).cast("double") / F.count(F.lit(1))).alias("avg_bookings")))


def term_genre_map(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Each distinct term -> the first catalog genre (by smallest seq) whose lower-cased value is
    one of the term's whitespace-separated lower-cased words, else 'other'."""
    genres = (listings.where(F.col("genre").isNotNull())
                      .groupBy("genre").agg(F.min("seq").alias("first_seq"))
                      .withColumn("word", F.lower("genre")))
    terms = searches.where(F.col("search_term").isNotNull()).select("search_term").distinct()
    words = terms.select("search_term", F.explode(F.array_distinct(split_whitespace(F.lower("search_term"))))
                         .alias("word"))
    hits = (words.join(genres, "word")
                 .groupBy("search_term")
                 .agg(F.min_by("genre", F.struct("first_seq", "genre")).alias("mapped_genre")))
    return (terms.join(hits, "search_term", "left")
                 .select("search_term", F.coalesce("mapped_genre", F.lit("other")).alias("mapped_genre")))


def genre_search_volume(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Searches per mapped genre ('other' included).

    Rows are pre-aggregated per term before meeting the map, so the join sees one row per term.
    """
    per_term = (searches.where(F.col("search_term").isNotNull())
                        .groupBy("search_term").agg(F.count(F.lit(1)).alias("n")))
    mapped = per_term.join(term_genre_map(searches, listings), "search_term")
    return mapped.groupBy(F.col("mapped_genre").alias("genre")).agg(F.sum("n").cast("bigint").alias("searches"))


def unmet_demand(searches: DataFrame, listings: DataFrame, k: int = 5) -> DataFrame:
    """searches / events per genre over the union of both sides (10 × searches without events)."""
    demand = genre_search_volume(searches, listings)
    supply = (listings.where(F.col("genre").isNotNull())
                      .groupBy("genre").agg(F.count(F.lit(1)).alias("events")))
    both = (demand.join(supply, "genre", "full")
                  .select("genre", F.coalesce("searches", F.lit(0)).cast("bigint").alias("searches"),
                          F.coalesce("events", F.lit(0)).cast("bigint").alias("events")))
    ratio = F.when(F.col("events") > 0, F.col("searches") / F.col("events").cast("double")) \
             .otherwise(F.lit(10.0) * F.col("searches"))
    return top_k(both.withColumn("ratio", ratio), k, [F.col("ratio").desc(), F.col("genre")]).select(
        "rank", "genre", "searches", "events", "ratio")


def genre_sentiment(reviews: DataFrame, events: DataFrame) -> DataFrame:
    """Mean non-null review sentiment per genre of known, genred events."""
    joined = (reviews.select("event_id", "sentiment_score")
                     .join(events.where(F.col("genre").isNotNull()).select("event_id", "genre"), "event_id"))
    return (joined.groupBy("genre")
                  .agg(F.avg("sentiment_score").alias("sentiment"), F.count("sentiment_score").alias("_n"))
                  .where(F.col("_n") > 0).select("genre", "sentiment"))


def review_rating_distribution(reviews: DataFrame, events: DataFrame) -> DataFrame:
    """Per genre of reviewed, known events: counts of each valid rating 1–5, the count of
    ratings outside 1–5 (reported apart, never averaged) and the mean valid rating."""
    joined = (reviews.select("event_id", "rating")
                     .join(events.where(F.col("genre").isNotNull()).select("event_id", "genre"), "event_id"))
    valid = F.col("rating").between(1, 5)
    aggs = [F.count_if(F.col("rating") == r).alias(f"r{r}") for r in range(1, 6)]
    return (joined.groupBy("genre")
                  .agg(F.count_if(valid).alias("valid_ratings"),
                       F.count_if(F.col("rating").isNotNull() & ~valid).alias("out_of_range"),
                       F.avg(F.when(valid, F.col("rating"))).alias("mean_rating"), *aggs))
