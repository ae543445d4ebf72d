"""How articles are read: together in sessions, for how long, and most of all up to each day.

Sessions, readers and articles can each hold a large share of the click log, so nothing here sorts or
gathers the clicks of one of them in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.quantiles import group_medians
from encore.functions.ranking import group_top_k, next_in_group, top_k
from encore.operators.neighbours import cosine_neighbours
from encore.session import cut_lineage

DAY_MS = 86_400_000


def co_read_articles(clicks: DataFrame, k: int = 10) -> DataFrame:
    """(article_id, rank, neighbour_id, shared_sessions, similarity): articles read in the same sessions.

    The similarity of two articles is the number of sessions with both, divided by the geometric mean
    of the numbers of sessions with each.
    """
    reads = clicks.select(F.col("click_article_id").alias("item"), F.struct("user_id", "session_id").alias("feature")).distinct()
    found = cosine_neighbours(reads.withColumn("weight", F.lit(1.0)), k)
    return found.select(F.col("item").alias("article_id"), "rank", F.col("neighbour").alias("neighbour_id"),
                        F.col("shared").alias("shared_sessions"), "similarity")


def article_engagement(clicks: DataFrame) -> DataFrame:
    """Clicks, sessions, exits and reading times of each article.

    An article is read until the next click of the session; the last click of a session is an exit.
    Rows that are equal in every column are one click.
    """
    once = clicks.distinct().select("user_id", "session_id", "click_article_id", "click_timestamp")
    timed = next_in_group(once, ["user_id", "session_id"], ["click_timestamp", "click_article_id"], "click_timestamp", "next_click")
    seconds = (F.col("next_click") - F.col("click_timestamp")) / 1000
    read = cut_lineage(timed.select("user_id", "session_id", "click_article_id", seconds.alias("seconds")))
    # Per session first, so that the sessions of a popular article are counted by many tasks.
    by_session = read.groupBy("click_article_id", "user_id", "session_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.count("seconds").alias("timed"), F.sum("seconds").alias("seconds"))
    totals = by_session.groupBy("click_article_id").agg(
        F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("sessions"), (F.sum("clicks") - F.sum("timed")).alias("exits"),
        F.try_divide(F.sum("seconds"), F.sum("timed")).alias("mean_seconds"))
    medians = group_medians(read.where("seconds is not null"), "click_article_id", "seconds").withColumnRenamed("median", "median_seconds")
    return totals.join(medians, "click_article_id", "left")


def front_page_by_day(clicks: DataFrame, articles: DataFrame, n: int = 5) -> DataFrame:
    """(day, rank, article_id, category_id, source): the n most clicked articles before each day.

    The first day has no clicks before it and gets the newest articles. Totals are kept only for the
    days on which an article was clicked. Of those, the n highest of a day are enough: whoever is on a
    later front page was among them on the last day it was clicked, as the totals ahead of it only grow.
    """
    day = F.floor(F.col("click_timestamp") / DAY_MS)
    daily = clicks.groupBy(day.alias("clicked"), F.col("click_article_id").alias("article_id")).agg(F.count(F.lit(1)).alias("clicks"))
    by_article = Window.partitionBy("article_id").orderBy("clicked")
    totals = daily.select("clicked", "article_id", F.sum("clicks").over(by_article).alias("total"), F.lead("clicked").over(by_article).alias("until"))
    order = [F.desc("total"), F.col("article_id")]
    leading = group_top_k(totals, ["clicked"], n, order, "place")
    span = clicks.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    # A total holds from the day after the clicks to the day of the next ones.
    until = F.least(F.coalesce("until", "last"), "last")
    pages = leading.join(F.broadcast(span)).where(F.col("clicked") < until).select(
        "article_id", "total", F.explode(F.sequence(F.col("clicked") + 1, until)).alias("day"))
    best = group_top_k(pages, ["day"], n, order, "place")
    known = best.join(articles.select("article_id", "category_id", "seq"), "article_id")
    popular = known.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy("seq", "article_id"))).withColumn("source", F.lit("popular"))
    before = articles.join(F.broadcast(span)).where(F.col("created_at_ts") < F.col("first") * DAY_MS)
    newest = top_k(before, n, [F.desc("created_at_ts"), F.col("article_id")]).select(
        F.col("first").alias("day"), "rank", "article_id", "category_id", F.lit("newest").alias("source"))
    columns = [F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "rank", "article_id", "category_id", "source"]
    return popular.select(*columns).unionByName(newest.select(*columns))
