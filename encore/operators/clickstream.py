"""Clickstream analytics over ``click_log`` and ``article_meta``.

The click log is the largest table and carries a heavy reader (one user with a large share of
all clicks) and a hot article. Every per-user or per-article result is computed from
pre-aggregated counts (one row per user × key), so no task ever holds a hot user's raw rows;
per-user cuts use window top-k with its partial limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.joins import join_crowded, without
from encore.functions.quantiles import exact_percentiles
from encore.functions.ranking import global_rank, group_top_k, top_k
from encore.functions.sampling import hash_uniform, smallest_keys
from encore.session import cut_lineage

DAY_MS = 86_400_000
# English weekday names, Monday first (weekday 0).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def click_time(c: str = "click_timestamp") -> Column:
    return F.timestamp_millis(F.col(c))


def typed_clicks(clicks: DataFrame) -> DataFrame:
    """Epoch-millisecond columns become UTC timestamps; everything else passes through."""
    return clicks.select(
        "user_id", "session_id", F.timestamp_millis("session_start").alias("session_start_time"),
        "session_size", "click_article_id", F.timestamp_millis("click_timestamp").alias("click_time"),
        "click_environment", "click_deviceGroup", "click_country", "click_region", "file_hour")


def typed_articles(articles: DataFrame) -> DataFrame:
    return articles.withColumn("created_at", F.timestamp_millis("created_at_ts"))


# ---------------------------------------------------------------- sampling

def sample_users(clicks: DataFrame, max_users: int = 10_000, seed: int = 42) -> DataFrame:
    """All clicks of min(max_users, |users|) users drawn uniformly by a seeded hash."""
    users = clicks.select("user_id").distinct()
    chosen = smallest_keys(users, max_users, hash_uniform(seed, "user_id"), ["user_id"])
    # At most max_users ids: a bounded broadcast.
    return clicks.join(F.broadcast(chosen), "user_id", "left_semi")


def sample_rows(df: DataFrame, n: int = 100_000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, each row with the same chance.

    The rows depend on the seed and their values alone, not on how the input is split.
    """
    return smallest_keys(df, n, hash_uniform(seed, *df.columns), df.columns)


def hourly_scan(clicks: DataFrame, max_files: int = 20, rows_per_file: int = 10_000) -> DataFrame:
    """The first ``max_files`` hourly files, each capped to its first rows by click time."""
    files = clicks.select("file_hour").where(F.col("file_hour").isNotNull()).distinct() \
                  .orderBy("file_hour").limit(max_files)
    rows = clicks.join(F.broadcast(files), "file_hour", "left_semi")
    order = [F.col("click_timestamp").asc_nulls_first(), F.col("user_id").asc_nulls_first(),
             F.col("click_article_id").asc_nulls_first(), F.col("session_id").asc_nulls_first(),
             F.col("click_country").asc_nulls_first(), F.col("click_region").asc_nulls_first()]
    # The cap is far above what a per-file window would limit before its shuffle, so rows are
    # numbered by one distributed sort over (file, click order) and shifted by each file's
    # first number; no file is sorted inside a single task.
    numbered = global_rank(rows, [F.col("file_hour")] + order, "_g")
    starts = numbered.groupBy("file_hour").agg(F.min("_g").alias("_first"))
    capped = numbered.join(F.broadcast(starts), "file_hour").where(F.col("_g") - F.col("_first") < rows_per_file)
    return capped.select("file_hour", "user_id", "click_article_id", "click_timestamp", "click_country",
                         "click_region")


# ---------------------------------------------------------------- preferences and popularity

def _known(clicks: DataFrame, articles: DataFrame) -> DataFrame:
    return clicks.join(articles.select(F.col("article_id").alias("click_article_id"), "category_id"),
                       "click_article_id")


def _reads(clicks: DataFrame, articles: DataFrame) -> DataFrame:
    """Clicks c per (user, known article) with the article's category.

    Counted before the join, so a heavy reader's repeats never reach it. The readers of a hot article,
    who may be most of all readers, do not meet in one task.
    """
    pairs = cut_lineage(clicks.groupBy("user_id", "click_article_id").agg(F.count(F.lit(1)).alias("c")))
    catalog = articles.select(F.col("article_id").alias("click_article_id"), "category_id")
    return join_crowded(pairs, catalog, ["click_article_id"])


def user_category_shares(clicks: DataFrame, articles: DataFrame) -> DataFrame:
    """Each user's clicks per category over known articles and their share of the user's total."""
    counts = _reads(clicks, articles).groupBy("user_id", "category_id").agg(F.sum("c").alias("clicks"))
    total = F.sum("clicks").over(Window.partitionBy("user_id"))
    return counts.withColumn("share", F.col("clicks") / total)


def popular_categories(clicks: DataFrame, articles: DataFrame, k: int = 10) -> DataFrame:
    # Count per article first: the join then sees one row per article, not one per click.
    per_article = clicks.groupBy("click_article_id").agg(F.count(F.lit(1)).alias("c"))
    counts = _known(per_article, articles).groupBy("category_id").agg(F.sum("c").cast("bigint").alias("n"))
    return top_k(counts, k, [F.col("n").desc(), F.col("category_id")]).select("rank", "category_id", "n")


def user_location_visits(clicks: DataFrame, k: int = 1000) -> DataFrame:
    rows = clicks.where(F.col("click_country").isNotNull() & F.col("click_region").isNotNull())
    counts = rows.groupBy("user_id", "click_country", "click_region").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("user_id"), F.col("click_country"), F.col("click_region")]
    return top_k(counts, k, order).select("rank", "user_id", "click_country", "click_region", "n")


def popular_articles(clicks: DataFrame, articles: DataFrame, n: int = 5) -> DataFrame:
    """Catalog rows of the n most clicked ids (unknown ids included in the cut), by seq."""
    counts = clicks.groupBy("click_article_id").agg(F.count(F.lit(1)).alias("clicks"))
    best = counts.orderBy(F.col("clicks").desc(), "click_article_id").limit(n)
    known = best.join(articles.select(F.col("article_id").alias("click_article_id"), "category_id", "seq"),
                      "click_article_id")
    ranked = known.withColumn("rank", F.row_number().over(Window.orderBy("seq", "click_article_id")).cast("int"))
    return ranked.select("rank", F.col("click_article_id").alias("article_id"), "category_id", "clicks")


def newest_articles(articles: DataFrame, n: int = 5) -> DataFrame:
    typed = typed_articles(articles)
    return top_k(typed, n, [F.col("created_at").desc(), F.col("article_id")]).select(
        "rank", "article_id", "category_id", "created_at")


def category_recommendations(clicks: DataFrame, articles: DataFrame, n: int = 5,
                             top_categories: int = 5) -> DataFrame:
    """Unclicked articles of each user's favourite clicked categories, first n in catalog order.

    Only the first (n + clicked-in-category) articles of a category can be the answer, so each
    (user, category) pair is joined to that prefix of the category's catalog, never to all of it.
    """
    read = cut_lineage(_reads(clicks, articles))
    per_cat = read.groupBy("user_id", "category_id").agg(
        F.sum("c").alias("c"), F.count_distinct("click_article_id").alias("m"))
    fav = cut_lineage(group_top_k(per_cat, ["user_id"], top_categories, [F.col("c").desc(), F.col("category_id")], "_r"))
    # Position of each article in its category's catalog order. Numbered by one distributed sort
    # over (category, seq) and shifted by each category's first number, so a category holding
    # a large share of the catalog is not sorted inside one task.
    numbered = global_rank(articles.select("category_id", "article_id", "seq"),
                           [F.col("category_id"), F.col("seq"), F.col("article_id")], "_g")
    starts = numbered.groupBy("category_id").agg(F.min("_g").alias("_first"))
    catalog = numbered.join(starts, "category_id").withColumn("_pos", F.col("_g") - F.col("_first") + 1)
    # Each (user, category) asks for exactly the positions it may need, so the join is on
    # (category, position) and never pairs a user with a whole large category. All who like a
    # category ask for its first positions.
    wanted = fav.select("user_id", "category_id",
                        F.explode(F.sequence(F.lit(1), F.col("m") + F.lit(n))).alias("_pos"))
    cand = join_crowded(wanted, catalog.select("category_id", "article_id", "seq", "_pos"), ["category_id", "_pos"])
    total = read.count() + (fav.agg(F.sum(F.col("m") + n)).first()[0] or 0)
    unread = without(cand, read.withColumnRenamed("click_article_id", "article_id"), ["user_id", "article_id"], total)
    best = group_top_k(unread, ["user_id"], n, [F.col("seq"), F.col("article_id")])
    return best.select("user_id", "rank", "article_id")


def click_recommendations(clicks: DataFrame, articles: DataFrame, n: int = 5) -> DataFrame:
    """Category picks when a user gets a full n; otherwise the popular list replaces them."""
    cat = cut_lineage(category_recommendations(clicks, articles, n))
    full = cat.groupBy("user_id").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") == n).select("user_id")
    chosen = cat.join(full, "user_id", "left_semi").withColumn("source", F.lit("category"))
    users = clicks.select("user_id").distinct()
    rest = users.join(full, "user_id", "left_anti")
    popular = popular_articles(clicks, articles, n).select("rank", "article_id")
    filled = rest.crossJoin(F.broadcast(popular)).withColumn("source", F.lit("popular"))
    cols = ["user_id", "rank", "article_id", "source"]
    return chosen.select(*cols).unionByName(filled.select(*cols))


def recency_popularity(clicks: DataFrame, articles: DataFrame, k: int = 100) -> DataFrame:
    """Σ 1/(whole days before the latest click + 1) per article, best k, with confidence."""
    latest = clicks.agg(F.max("click_timestamp").alias("_latest"))
    days = F.floor((F.col("_latest") - F.col("click_timestamp")) / F.lit(DAY_MS))
    weighted = clicks.crossJoin(F.broadcast(latest)).select("click_article_id", (F.lit(1.0) / (days + 1)).alias("w"))
    scores = weighted.groupBy(F.col("click_article_id").alias("article_id")).agg(F.sum("w").alias("score"))
    # Sums taken in another order differ in their last digits, which must not part equal articles.
    best = top_k(scores, k, [F.round("score", 9).desc(), F.col("article_id")])
    best = best.join(articles.select("article_id", "category_id"), "article_id", "left")
    top = best.agg(F.max("score").alias("_top"))
    return (best.crossJoin(F.broadcast(top))
                .select("rank", "article_id", "category_id", "score", (F.col("score") / F.col("_top")).alias("confidence")))


# ---------------------------------------------------------------- locations

def _located(clicks: DataFrame) -> DataFrame:
    return clicks.where(F.col("click_country").isNotNull() & F.col("click_region").isNotNull())


def top_click_locations(clicks: DataFrame, k: int = 20) -> DataFrame:
    counts = _located(clicks).groupBy("click_country", "click_region").agg(F.count(F.lit(1)).alias("frequency"))
    return top_k(counts, k, [F.col("frequency").desc(), F.col("click_country"), F.col("click_region")]).select(
        "rank", "click_country", "click_region", "frequency")


def user_location_preferences(clicks: DataFrame, k: int = 20) -> DataFrame:
    counts = (_located(clicks).groupBy("user_id", "click_country", "click_region")
              .agg(F.count(F.lit(1)).alias("frequency")))
    own = group_top_k(counts, ["user_id"], k,
                      [F.col("frequency").desc(), F.col("click_country"), F.col("click_region")])
    own = own.withColumn("source", F.lit("user"))
    users = clicks.select("user_id").distinct()
    rest = users.join(counts.select("user_id").distinct(), "user_id", "left_anti")
    overall = rest.crossJoin(F.broadcast(top_click_locations(clicks, k))).withColumn("source", F.lit("overall"))
    cols = ["user_id", "rank", "click_country", "click_region", "frequency", "source"]
    return own.select(*cols).unionByName(overall.select(*cols))


# ---------------------------------------------------------------- activity and engagement

def hourly_activity(clicks: DataFrame) -> DataFrame:
    counts = clicks.groupBy(F.hour(click_time()).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    hours = clicks.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return F.broadcast(hours).join(counts, "hour", "left").select(
        "hour", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def weekday_activity(clicks: DataFrame) -> DataFrame:
    counts = clicks.groupBy(F.weekday(F.to_date(click_time())).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    days = clicks.sparkSession.createDataFrame(list(enumerate(WEEKDAY_NAMES)), "day int, name string")
    return F.broadcast(days).join(counts, "day", "left").select(
        "day", "name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def peak_times(clicks: DataFrame, k: int = 3) -> DataFrame:
    hours = top_k(hourly_activity(clicks), k, [F.col("n").desc(), F.col("hour")]).select(
        F.lit("hour").alias("kind"), "rank", F.col("hour").alias("value"), "n")
    days = top_k(weekday_activity(clicks), k, [F.col("n").desc(), F.col("day")]).select(
        F.lit("weekday").alias("kind"), "rank", F.col("day").alias("value"), "n")
    return hours.unionByName(days)


def _mode_with_share(clicks: DataFrame, col: str, name: str) -> DataFrame:
    counts = clicks.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("c"))
    return counts.agg(F.min_by(col, F.struct(-F.col("c"), F.col(col))).alias(name),
                      (F.max("c") / F.sum("c")).alias(f"{name}_share"))


def preferred_platform(clicks: DataFrame) -> DataFrame:
    """Most common device group and environment (ties to the smaller code) with their shares."""
    return (_mode_with_share(clicks, "click_deviceGroup", "device")
            .crossJoin(_mode_with_share(clicks, "click_environment", "environment"))
            .select("device", "device_share", "environment", "environment_share"))


def device_distribution(clicks: DataFrame) -> DataFrame:
    counts = (clicks.where(F.col("click_deviceGroup").isNotNull())
                    .groupBy(F.col("click_deviceGroup").alias("device")).agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n").alias("_t"))
    return counts.crossJoin(F.broadcast(total)).select("device", "n", (F.lit(100.0) * F.col("n") / F.col("_t")).alias("pct"))


def top_countries(clicks: DataFrame, k: int = 10) -> DataFrame:
    counts = (clicks.where(F.col("click_country").isNotNull())
                    .groupBy("click_country").agg(F.count(F.lit(1)).alias("n")))
    return top_k(counts, k, [F.col("n").desc(), F.col("click_country")]).select("rank", "click_country", "n")


def session_size_stats(clicks: DataFrame) -> DataFrame:
    """Mean and exact median of session_size over click rows."""
    mean = clicks.agg(F.avg("session_size").alias("mean_session_size"))
    median = exact_percentiles(clicks, "session_size", [0.5]).select(F.col("p0").alias("median_session_size"))
    return mean.crossJoin(median)


def user_activity_tiers(clicks: DataFrame, active: int = 5, power: int = 20) -> DataFrame:
    per_user = clicks.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    return per_user.agg(F.count(F.lit(1)).alias("users"),
                        F.count_if(F.col("c") > active).alias("active"),
                        F.count_if(F.col("c") > power).alias("power"))


def user_retention(clicks: DataFrame, max_users: int | None = 10_000) -> DataFrame:
    """Whole 24-hour spans from first to last click for the most active users, or all without ``max_users``."""
    per_user = clicks.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"), F.min("click_timestamp").alias("lo"),
                                            F.max("click_timestamp").alias("hi"))
    kept = per_user if max_users is None else per_user.orderBy(F.col("c").desc(), "user_id").limit(max_users)
    days = F.floor((F.col("hi") - F.col("lo")) / F.lit(DAY_MS))
    return kept.select(days.alias("d")).agg(
        F.count(F.lit(1)).alias("users"), F.avg("d").alias("avg_active_days"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("d") > 0), F.count(F.lit(1))).alias("returning_pct"))


def daily_readers(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact clicks and approximate distinct readers per UTC day (HyperLogLog++)."""
    return (clicks.groupBy(F.to_date(click_time()).alias("day"))
                  .agg(F.count(F.lit(1)).alias("clicks"),
                       F.approx_count_distinct("user_id", rsd).alias("readers")))


# ---------------------------------------------------------------- audience report

def audience_report(clicks: DataFrame, articles: DataFrame, user_id: int | None = None) -> DataFrame:
    """One nested row: recommendations, predicted popular articles, locations and insights.

    With ``user_id`` the recommendations and locations are that reader's own; without it they
    are the general lists. Every section is a small aggregate folded into arrays of structs.
    """
    def packed(df: DataFrame, name: str, cols: list[str]) -> DataFrame:
        return df.agg(F.sort_array(F.collect_list(F.struct(*cols))).alias(name))

    if user_id is None:
        recs = popular_articles(clicks, articles, 5).withColumn("source", F.lit("popular"))
        locs = top_click_locations(clicks, 5)
    else:
        # Both fill up short lists from the clicks of all readers, so they need the whole log.
        mine = F.col("user_id") == F.lit(user_id)
        recs = click_recommendations(clicks, articles, 5).where(mine).drop("user_id")
        locs = user_location_preferences(clicks, 5).where(mine & (F.col("rank") <= 5)).drop("user_id", "source")
    report = packed(recs, "recommendations", ["rank", "article_id", "source"])
    report = report.crossJoin(packed(recency_popularity(clicks, articles, 5), "predicted_popular",
                                     ["rank", "article_id", "category_id", "score", "confidence"]))
    report = report.crossJoin(packed(locs, "locations", ["rank", "click_country", "click_region", "frequency"]))
    report = report.crossJoin(packed(popular_categories(clicks, articles, 3), "top_categories",
                                     ["rank", "category_id", "n"]))
    report = report.crossJoin(packed(peak_times(clicks, 3), "peak_times", ["kind", "rank", "value", "n"]))
    report = report.crossJoin(preferred_platform(clicks).select(F.struct("*").alias("platform")))
    report = report.crossJoin(session_size_stats(clicks).select(F.struct("*").alias("sessions")))
    report = report.crossJoin(user_activity_tiers(clicks).select(F.struct("*").alias("activity")))
    report = report.crossJoin(user_retention(clicks).select(F.struct("*").alias("retention")))
    return report.select(F.lit(user_id).cast("bigint").alias("user_id"), "*")


def least_active_reader(clicks: DataFrame) -> int | None:
    counts = clicks.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    first = counts.orderBy("c", "user_id").first()
    return first and first.user_id


def reader_report(clicks: DataFrame, articles: DataFrame, reader: int | None) -> DataFrame:
    """One row for one reader: articles to offer, their locations, and figures of the whole audience.

    A reader without clicks gets the popular articles and locations, and the newest articles while
    nobody has clicked yet.
    """
    def ranked(df: DataFrame, value: str, name: str) -> DataFrame:
        rows = F.sort_array(F.collect_list(F.struct("rank", F.col(value).alias("value"))))
        return df.agg(F.transform(rows, lambda row: row["value"]).alias(name))

    mine = F.col("user_id") == F.lit(reader)
    if not clicks.where(mine).isEmpty():
        recs = click_recommendations(clicks, articles, 5).where(mine)
        places = user_location_preferences(clicks).where(mine & (F.col("rank") <= 5))
    else:
        recs = newest_articles(articles, 5) if clicks.isEmpty() else popular_articles(clicks, articles, 5)
        places = top_click_locations(clicks, 5)
    places = places.select("rank", F.struct("click_country", "click_region", "frequency").alias("place"))
    peaks = peak_times(clicks, 3)
    names = F.array(*(F.lit(name) for name in WEEKDAY_NAMES))
    days = peaks.where("kind = 'weekday'").select("rank", F.get(names, F.col("value")).alias("name"))
    tiers = user_activity_tiers(clicks).select(F.col("active").alias("active_readers"), F.col("power").alias("power_readers"))
    sections = [ranked(recency_popularity(clicks, articles, 5), "article_id", "predicted_articles"),
                ranked(places, "place", "locations"), ranked(peaks.where("kind = 'hour'"), "value", "peak_hours"),
                ranked(days, "name", "peak_days"), preferred_platform(clicks).select("device", "environment"),
                session_size_stats(clicks), ranked(popular_categories(clicks, articles, 3), "category_id", "popular_categories"),
                tiers, user_retention(clicks, None).select("avg_active_days", "returning_pct")]
    report = ranked(recs, "article_id", "recommended_articles")
    for section in sections:
        report = report.crossJoin(section)  # one row each
    return report.select(F.lit(reader).cast("bigint").alias("user_id"), "*")
