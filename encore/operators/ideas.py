"""Opportunity scoring: five rules turn trend, demand and regional analyses into event ideas.

Every rule works on a small, already-cut input (a top-k, one row per genre, city or platform),
so these plans are cheap; the heavy lifting happens in the analyses they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.ranking import global_rank, top_k
from encore.functions.text import split_whitespace

IDEA_COLUMNS = ["rank", "rule", "name", "description", "target_regions", "score"]


def _word_set(c):
    return F.array_distinct(split_whitespace(F.lower(c)))


def ideas_trending(growing: DataFrame, sentiment: DataFrame, min_sentiment: float = 0.5) -> DataFrame:
    """Pairs of a fast-growing term (a top-k, so a handful of rows) and a well-reviewed genre
    whose word sets overlap or are small together."""
    good = sentiment.where(F.col("sentiment") > min_sentiment)
    pairs = F.broadcast(growing.select("search_term")).crossJoin(good.select("genre", "sentiment"))
    a, b = _word_set("search_term"), _word_set("genre")
    keep = F.arrays_overlap(a, b) | ((F.size(a) + F.size(b)) < 5)
    return (pairs.where(keep)
                 .select("search_term", "genre",
                         F.concat_ws(" ", "genre", "search_term").alias("name"),
                         (F.lit(0.8) + F.lit(0.2) * F.col("sentiment")).alias("score")))


def ideas_unmet_demand(demand: DataFrame, top_genres: DataFrame) -> DataFrame:
    """Premium experiences for genres (not 'other') whose demand ratio is above 1, aimed at the
    cities where that genre tops the popularity grid."""
    wanted = demand.where((F.col("genre") != "other") & (F.col("ratio") > 1))
    regions = (top_genres.join(F.broadcast(wanted.select("genre")), "genre")
                         .groupBy("genre").agg(F.sort_array(F.collect_list("city")).alias("target_regions")))
    return (wanted.join(regions, "genre", "left")
                  .select("genre",
                          F.concat(F.lit("Premium "), F.col("genre"), F.lit(" Experience")).alias("name"),
                          F.coalesce("target_regions", F.array().cast("array<string>")).alias("target_regions"),
                          F.least(F.lit(1.0), F.lit(0.6) + F.lit(0.1) * F.col("ratio")).alias("score")))


def ideas_regional(distinctive: DataFrame, min_lift: float = 0.2) -> DataFrame:
    """A festival per city whose most distinctive genre lifts above ``min_lift``."""
    first = distinctive.where(F.col("rank") == 1).select("city", F.col("genre").alias("g1"), "lift")
    second = distinctive.where(F.col("rank") == 2).select("city", F.col("genre").alias("g2"))
    both = first.where(F.col("lift") > min_lift).join(second, "city", "left")
    name = F.when(F.col("g2").isNotNull(),
                  F.concat_ws(" ", "city", "g1", F.lit("meets"), "g2", F.lit("Festival"))) \
            .otherwise(F.concat_ws(" ", "city", "g1", F.lit("Showcase")))
    return both.select("city", name.alias("name"), F.array("city").alias("target_regions"),
                       (F.lit(0.7) + F.lit(0.15) * F.col("lift")).alias("score"))


def ideas_platform(top_genres: DataFrame) -> DataFrame:
    """One idea per platform from its most mentioned genre."""
    return top_genres.select(
        "platform",
        F.concat(F.col("platform"), F.lit("-Inspired "), F.col("genre"), F.lit(" Event")).alias("name"),
        F.lit(0.75).alias("score"))


def ideas_conversion(conversion: DataFrame, k: int = 3, min_rate: float = 0.3) -> DataFrame:
    """Premium experiences for the best-converting terms above ``min_rate``."""
    best = top_k(conversion.where(F.col("rate").isNotNull()), k, [F.col("rate").desc(), F.col("search_term")])
    return (best.where(F.col("rate") > min_rate)
                .select("search_term",
                        F.concat(F.lit("Premium "), F.col("search_term"), F.lit(" Experience")).alias("name"),
                        (F.lit(0.6) + F.lit(0.4) * F.col("rate")).alias("score")))


def ranked_ideas(trending: DataFrame, unmet: DataFrame, regional: DataFrame, platform: DataFrame,
                 conversion: DataFrame) -> DataFrame:
    """All rules' ideas, unduplicated, ranked by score, then rule, then name."""
    empty = F.array().cast("array<string>")
    parts = [
        trending.select(F.lit(1).alias("rule"), "name", empty.alias("target_regions"), "score",
                        F.format_string("Pair the fast-growing search '%s' with well-reviewed %s events.",
                                        "search_term", "genre").alias("description")),
        unmet.select(F.lit(2).alias("rule"), "name", "target_regions", "score",
                     F.format_string("Searches for %s outstrip the events listed; stage it where it is most popular.",
                                     "genre").alias("description")),
        regional.select(F.lit(3).alias("rule"), "name", "target_regions", "score",
                        F.format_string("Fuse the genres that set %s apart from other cities.",
                                        "city").alias("description")),
        platform.select(F.lit(4).alias("rule"), "name", empty.alias("target_regions"), "score",
                        F.format_string("Build on the genre most mentioned on %s.", "platform").alias("description")),
        conversion.select(F.lit(5).alias("rule"), "name", empty.alias("target_regions"), "score",
                          F.format_string("Searches for '%s' convert well into bookings.",
                                          "search_term").alias("description")),
    ]
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    ranked = global_rank(allrows, [F.col("score").desc(), F.col("rule"), F.col("name")])
    return ranked.withColumn("rank", F.col("rank").cast("int")).select(*IDEA_COLUMNS)
