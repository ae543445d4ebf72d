"""Search and social trends: term counts, monthly grids, growth, hashtags and word weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.ranking import group_argmax, top_k
from encore.functions.text import hashtags, words2


def _terms(searches: DataFrame) -> DataFrame:
    return searches.where(F.col("search_term").isNotNull())


def top_search_terms(searches: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent terms, exact strings, ties by term."""
    counts = _terms(searches).groupBy("search_term").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.col("n").desc(), F.col("search_term")]).select("rank", "search_term", "n")


def monthly_search_counts(searches: DataFrame) -> DataFrame:
    """Counts per (observed yyyy-MM month, term) on the full zero-filled grid.

    The grid is the answer itself (months × terms). Months are few (bounded by the calendar
    span of the log), so each term row is expanded against the month list of a one-row
    aggregate; the planner broadcasts that single row.
    """
    s = _terms(searches).withColumn("month", F.date_format("search_date", "yyyy-MM"))
    counts = s.groupBy("month", "search_term").agg(F.count(F.lit(1)).alias("n"))
    months = s.agg(F.collect_set("month").alias("months"))
    terms = s.select("search_term").distinct()
    grid = terms.crossJoin(F.broadcast(months)).select("search_term", F.explode("months").alias("month"))
    return (grid.join(counts, ["month", "search_term"], "left")
                .select("month", "search_term", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def fastest_growing_terms(searches: DataFrame, k: int = 5) -> DataFrame:
    """(last − first) / first between the table-wide first and last month, best k."""
    s = _terms(searches).withColumn("month", F.trunc("search_date", "month"))
    bounds = s.agg(F.min("month").alias("first_m"), F.max("month").alias("last_m"))
    per_term = (s.crossJoin(F.broadcast(bounds))
                 .groupBy("search_term", "first_m", "last_m")
                 .agg(F.count_if(F.col("month") == F.col("first_m")).alias("f"),
                      F.count_if(F.col("month") == F.col("last_m")).alias("l")))
    grown = (per_term.where((F.col("first_m") != F.col("last_m")) & (F.col("f") > 0))
                     .withColumn("growth", (F.col("l") - F.col("f")).cast("double") / F.col("f")))
    return top_k(grown, k, [F.col("growth").desc(), F.col("search_term")]).select("rank", "search_term", "growth")


def top_genre_by_platform(mentions: DataFrame) -> DataFrame:
    """Most mentioned genre per platform, ties to the first genre in code-point order."""
    counts = (mentions.where(F.col("genre").isNotNull())
                      .groupBy("platform", "genre").agg(F.count(F.lit(1)).alias("n")))
    return group_argmax(counts, ["platform"], [F.col("n").desc(), F.col("genre")]).select("platform", "genre", "n")


def top_hashtags(mentions: DataFrame, k: int = 5) -> DataFrame:
    """Every '#word' match counts (case-sensitive, Unicode letters and digits)."""
    tags = mentions.select(F.explode(hashtags("trending_hashtags")).alias("hashtag"))
    counts = tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.col("n").desc(), F.col("hashtag")]).select("rank", "hashtag", "n")


def weighted_word_counts(df: DataFrame, text: str, weight: Column | None = None, k: int = 100) -> DataFrame:
    """The table behind a word cloud: lower-cased words (two or more word characters) of ``text``,
    each occurrence adding its row's ``weight`` (1 when omitted); the k heaviest, ties by word."""
    w = F.lit(1) if weight is None else weight
    words = df.where(F.col(text).isNotNull()).select(F.explode(words2(text)).alias("word"), w.alias("_w"))
    totals = words.groupBy("word").agg(F.sum("_w").alias("weight"))
    return top_k(totals, k, [F.col("weight").desc(), F.col("word")]).select("rank", "word", "weight")


def search_word_weights(searches: DataFrame, k: int = 100) -> DataFrame:
    """Lower-cased words (two or more word characters) weighted by how often they were searched."""
    out = weighted_word_counts(_terms(searches), "search_term", None, k)
    return out.withColumn("weight", F.col("weight").cast("bigint"))


def top_search_by_city(searches: DataFrame) -> DataFrame:
    """Most searched term per city, ties to the first term in code-point order."""
    counts = (searches.where(F.col("city").isNotNull() & F.col("search_term").isNotNull())
                      .groupBy("city", "search_term").agg(F.count(F.lit(1)).alias("n")))
    return group_argmax(counts, ["city"], [F.col("n").desc(), F.col("search_term")]).select("city", "search_term", "n")


def search_conversion(searches: DataFrame) -> DataFrame:
    """Per term: searches and the mean of the non-null conversion flags."""
    return (_terms(searches).groupBy("search_term")
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.avg(F.col("converted_to_booking").cast("double")).alias("rate")))


def search_trend_by_city(searches: DataFrame) -> DataFrame:
    """Per city and observed yyyy-MM month: each term's searches and its share of the city's
    searches that month (the regional view of the search trend chart; no zero fill)."""
    s = (searches.where(F.col("city").isNotNull() & F.col("search_term").isNotNull())
                 .withColumn("month", F.date_format("search_date", "yyyy-MM")))
    counts = s.groupBy("city", "month", "search_term").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("city", "month").agg(F.sum("n").alias("_t"))
    return (counts.join(totals, ["city", "month"])
                  .select("city", "month", "search_term", "n", (F.col("n") / F.col("_t")).alias("share")))


def engagement_weighted_hashtags(mentions: DataFrame, k: int = 10) -> DataFrame:
    """Hashtags weighted by the engagement of the mentions using them (every match adds its
    mention's engagement_score), best k, ties by hashtag."""
    tags = mentions.select(F.explode(hashtags("trending_hashtags")).alias("hashtag"), "engagement_score")
    weights = tags.groupBy("hashtag").agg(F.sum("engagement_score").alias("engagement"),
                                          F.count(F.lit(1)).alias("mentions"))
    return top_k(weights, k, [F.round("engagement", 9).desc(), F.col("hashtag")]).select(
        "rank", "hashtag", "engagement", "mentions")
