"""Ticket sales, pricing scenarios, feedback sentiment and anomaly profiles of ``box_office``.

Repeated export rows count wherever a roll-up is taken over rows; queries that list individual
sales consider an exact copy once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.quantiles import exact_percentiles
from encore.functions.ranking import global_rank, top_k


def revenue() -> Column:
    return F.col("tickets_sold") * F.col("ticket_price")


def enrich(sales: DataFrame) -> DataFrame:
    """All columns plus month, day_of_week (Monday = 0), weekend flag and revenue."""
    dow = F.weekday("event_date")
    return (sales.withColumn("month", F.month("event_date"))
                 .withColumn("day_of_week", dow)
                 .withColumn("weekend", F.when(dow >= 5, 1).otherwise(0))
                 .withColumn("revenue", revenue()))


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Tickets (NULL as 0) and revenue per calendar month that has rows."""
    return (sales.groupBy(F.trunc("event_date", "month").alias("month"))
                 .agg(F.coalesce(F.sum("tickets_sold"), F.lit(0)).cast("bigint").alias("tickets"),
                      F.sum(revenue()).alias("revenue")))


def sales_by_weekday(sales: DataFrame) -> DataFrame:
    """Mean tickets and revenue per weekday (Monday = 0) with its English name."""
    return (sales.groupBy(F.weekday("event_date").alias("day_of_week"),
                          F.date_format("event_date", "EEEE").alias("day_name"))
                 .agg(F.avg("tickets_sold").alias("avg_tickets"), F.avg(revenue()).alias("avg_revenue")))


def weekend_vs_weekday(sales: DataFrame) -> DataFrame:
    """Mean tickets, price and revenue of weekend (Sat, Sun) and weekday events."""
    day_type = F.when(F.weekday("event_date") >= 5, "Weekend").otherwise("Weekday")
    return (sales.groupBy(day_type.alias("day_type"))
                 .agg(F.avg("tickets_sold").alias("avg_tickets"), F.avg("ticket_price").alias("avg_price"),
                      F.avg(revenue()).alias("avg_revenue")))


def category_performance(sales: DataFrame) -> DataFrame:
    """Sales, price, revenue and sentiment figures per category."""
    return (sales.where(F.col("event_category").isNotNull()).groupBy("event_category")
                 .agg(F.avg("tickets_sold").alias("avg_tickets"),
                      F.coalesce(F.sum("tickets_sold"), F.lit(0)).cast("bigint").alias("total_tickets"),
                      F.avg("ticket_price").alias("avg_price"),
                      F.avg(revenue()).alias("avg_revenue"),
                      F.coalesce(F.sum(revenue()), F.lit(0.0)).alias("total_revenue"),
                      F.avg("sentiment_score").alias("avg_sentiment")))


def top_selling_events(sales: DataFrame, k: int = 5) -> DataFrame:
    """Best sellers by tickets (exact copies once), ties by event_id."""
    rows = (sales.where(F.col("tickets_sold").isNotNull())
            .select("event_id", "event_date", "event_category", "tickets_sold", "ticket_price").distinct())
    best = top_k(rows, k, [F.col("tickets_sold").desc(), F.col("event_id")])
    return best.select("rank", "event_id", F.date_format("event_date", "yyyy-MM-dd").alias("event_date"),
                       "event_category", "tickets_sold", "ticket_price", revenue().alias("revenue"))


def _category_means(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("event_category").isNotNull()).groupBy("event_category")
                 .agg(F.avg("ticket_price").alias("p"), F.avg("tickets_sold").alias("a")))


def pricing_strategies(sales: DataFrame) -> DataFrame:
    """Revenue-maximizing (1.2p, 0.9a) and attendance-maximizing (0.8p, 1.2a) scenarios."""
    means = _category_means(sales)
    scenarios = F.array(
        F.struct(F.lit("revenue_maximizing").alias("strategy"), (F.col("p") * 1.2).alias("price"),
                 (F.col("a") * 0.9).alias("attendance")),
        F.struct(F.lit("attendance_maximizing").alias("strategy"), (F.col("p") * 0.8).alias("price"),
                 (F.col("a") * 1.2).alias("attendance")))
    return (means.select("event_category", F.inline(scenarios))
                 .withColumn("revenue", F.col("price") * F.col("attendance")))


def price_response_curve(sales: DataFrame, elasticity: float = -0.7, steps: int = 20) -> DataFrame:
    """Price p·m and attendance a·(1 + e·(m − 1)) for m = 0.5 + i/(steps − 1), i = 0..steps−1."""
    means = _category_means(sales)
    curve = means.select("event_category", "p", "a",
                         F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step"))
    m = F.lit(0.5) + F.col("step") / F.lit(float(steps - 1))
    return (curve.withColumn("price", F.col("p") * m)
                 .withColumn("attendance", F.col("a") * (F.lit(1.0) + F.lit(elasticity) * (m - F.lit(1.0))))
                 .withColumn("revenue", F.col("price") * F.col("attendance"))
                 .select("event_category", F.col("step").cast("int").alias("step"), "price", "attendance",
                         "revenue"))


# ---------------------------------------------------------------- sentiment

BUCKETS = [("very negative", 0), ("negative", 1), ("neutral", 2), ("positive", 3)]


def bucket_of(score: Column) -> Column:
    """Right-closed bins (−1, −0.5], (−0.5, 0], (0, 0.5], (0.5, 1]; anything else is NULL."""
    return (F.when((score > -1.0) & (score <= -0.5), "very negative")
             .when((score > -0.5) & (score <= 0.0), "negative")
             .when((score > 0.0) & (score <= 0.5), "neutral")
             .when((score > 0.5) & (score <= 1.0), "positive"))


def sentiment_buckets(sales: DataFrame) -> DataFrame:
    return sales.select("event_id", "sentiment_score", bucket_of(F.col("sentiment_score")).alias("bucket"))


def sentiment_distribution(sales: DataFrame) -> DataFrame:
    """Count and share per bucket, all four buckets in order."""
    counts = (sales.select(bucket_of(F.col("sentiment_score")).alias("bucket"))
                   .where(F.col("bucket").isNotNull())
                   .groupBy("bucket").agg(F.count(F.lit(1)).alias("n")))
    labels = sales.sparkSession.createDataFrame(BUCKETS, "bucket string, ordinal int")
    joined = F.broadcast(labels).join(counts, "bucket", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    total = joined.agg(F.sum("n").alias("_total"))
    return (joined.crossJoin(F.broadcast(total))
                  .select("bucket", "ordinal", F.col("n").cast("bigint").alias("n"),
                          F.when(F.col("_total") > 0, F.lit(100.0) * F.col("n") / F.col("_total"))
                           .otherwise(F.lit(0.0)).alias("pct")))


def overall_sentiment(sales: DataFrame) -> DataFrame:
    avg = sales.agg(F.avg("sentiment_score").alias("average"))
    label = (F.when(F.col("average") > 0, "Positive").when(F.col("average") < 0, "Negative")
              .otherwise("Neutral"))
    return avg.select("average", label.alias("label"))


def sentiment_by_category(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("event_category").isNotNull()).groupBy("event_category")
                 .agg(F.avg("sentiment_score").alias("avg_sentiment")))


def rolling_sentiment(sales: DataFrame, window: int = 5) -> DataFrame:
    """Mean score over each row and the ``window − 1`` rows before it, in (event_date, event_id)
    order; NULL unless all of them have a score.

    Rows are numbered globally (see ``global_rank``) and each row is sent to the ``window``
    positions it contributes to, so the frame is a shuffle aggregation instead of one
    unpartitioned window.
    """
    rows = global_rank(sales.select("event_id", "event_date", "sentiment_score"),
                       [F.col("event_date"), F.col("event_id")], "rn")
    spread = (rows.select("rn", "sentiment_score", F.explode(F.sequence(F.lit(0), F.lit(window - 1))).alias("_j"))
                  .select((F.col("rn") + F.col("_j")).alias("rn"), "sentiment_score"))
    frames = (spread.groupBy("rn")
                    .agg(F.count(F.lit(1)).alias("_rows"), F.count("sentiment_score").alias("_scored"),
                         F.avg("sentiment_score").alias("_mean")))
    joined = rows.join(frames, "rn", "left")
    rolling = F.when((F.col("_rows") == window) & (F.col("_scored") == window), F.col("_mean"))
    return joined.select("event_id", "event_date", "sentiment_score", rolling.alias("rolling"))


def extreme_feedback(sales: DataFrame, k: int = 3) -> DataFrame:
    """The k most positive and k most negative scored rows (exact copies once)."""
    keys = ["event_id", "sentiment_score"]
    rows = sales.where(F.col("sentiment_score").isNotNull()).select(*keys).distinct()
    pos = top_k(rows, k, [F.col("sentiment_score").desc(), F.col("event_id")]).withColumn("side", F.lit("positive"))
    neg = top_k(rows, k, [F.col("sentiment_score").asc(), F.col("event_id")]).withColumn("side", F.lit("negative"))
    # The texts of 2k rows are looked up last, so that no other text is shuffled.
    found = sales.join(F.broadcast(pos.unionByName(neg)), keys)
    return found.select("side", "rank", "event_id", "x_text", "sentiment_score").distinct()


# ---------------------------------------------------------------- anomalies

ANOMALY_FLAGS = ["high_sales", "low_sales", "high_price", "low_price", "unusual_sentiment"]


def anomaly_rate_by_category(sales: DataFrame) -> DataFrame:
    """100 × anomalous / labelled rows per category (NULL with no labelled row)."""
    return (sales.where(F.col("event_category").isNotNull()).groupBy("event_category")
                 .agg(F.try_divide(F.lit(100.0) * F.count_if(F.col("is_anomaly") == -1),
                                   F.count("is_anomaly")).alias("anomaly_pct")))


def anomaly_rate_by_month(sales: DataFrame) -> DataFrame:
    """100 × anomalous / all rows per month, every month of the calendar span, labelled by its
    last day; months without rows are NULL."""
    per_month = (sales.groupBy(F.trunc("event_date", "month").alias("m"))
                      .agg((F.lit(100.0) * F.count_if(F.col("is_anomaly") == -1) / F.count(F.lit(1)))
                           .alias("anomaly_pct")))
    span = sales.agg(F.trunc(F.min("event_date"), "month").alias("lo"), F.trunc(F.max("event_date"), "month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return (months.join(per_month, "m", "left")
                  .select(F.last_day("m").alias("month_end"), "anomaly_pct"))


def anomaly_flags(sales: DataFrame, lo: float = 0.1, hi: float = 0.9) -> DataFrame:
    """Flags of each anomalous row against the interpolated lo/hi percentiles of all rows."""
    t = exact_percentiles(sales, "tickets_sold", [lo, hi]).select(F.col("p0").alias("t_lo"), F.col("p1").alias("t_hi"))
    p = exact_percentiles(sales, "ticket_price", [lo, hi]).select(F.col("p0").alias("p_lo"), F.col("p1").alias("p_hi"))
    limits = F.broadcast(t.crossJoin(p))
    flagged = sales.where(F.col("is_anomaly") == -1).crossJoin(limits)

    def flag(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))
    s = F.col("sentiment_score")
    return flagged.select(
        "event_id", "event_date", "event_category", "tickets_sold", "ticket_price", "sentiment_score",
        flag(F.col("tickets_sold") > F.col("t_hi")).alias("high_sales"),
        flag(F.col("tickets_sold") < F.col("t_lo")).alias("low_sales"),
        flag(F.col("ticket_price") > F.col("p_hi")).alias("high_price"),
        flag(F.col("ticket_price") < F.col("p_lo")).alias("low_price"),
        flag((s > 0.8) | (s < -0.5)).alias("unusual_sentiment"))


def anomaly_type_counts(flags: DataFrame) -> DataFrame:
    counts = flags.agg(*[F.count_if(F.col(f)).alias(f) for f in ANOMALY_FLAGS])
    return counts.unpivot([], ANOMALY_FLAGS, "type", "n").select("type", F.col("n").cast("bigint").alias("n"))


def anomaly_report(flags: DataFrame) -> DataFrame:
    """The export table: ISO date, figures as stored and each flag as Yes/No."""
    yes_no = [F.when(F.col(f), "Yes").otherwise("No").alias(f) for f in ANOMALY_FLAGS]
    return flags.select(F.date_format("event_date", "yyyy-MM-dd").alias("event_date"), "event_category",
                        "tickets_sold", "ticket_price", "sentiment_score", *yes_no)


def approx_sales_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate q10, q50, q90 of tickets and price per category (rank error ≤ n/accuracy)."""
    long = (sales.where(F.col("event_category").isNotNull())
                 .select("event_category",
                         F.inline(F.array(
                             F.struct(F.lit("tickets_sold").alias("measure"),
                                      F.col("tickets_sold").cast("double").alias("value")),
                             F.struct(F.lit("ticket_price").alias("measure"),
                                      F.col("ticket_price").alias("value")))))
                 .where(F.col("value").isNotNull()))
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    agg = long.groupBy("event_category", "measure").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("event_category", "measure", "n", F.col("q")[0].alias("q10"),
                      F.col("q")[1].alias("q50"), F.col("q")[2].alias("q90"))


# ---------------------------------------------------------------- organizer report

def sales_summary(sales: DataFrame) -> DataFrame:
    """The report's one-row headline: counts, date range, tickets, sentiment, anomalies and the
    best and worst month of year by mean tickets (ties to the earlier month)."""
    head = sales.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.concat_ws(" to ", F.date_format(F.min("event_date"), "yyyy-MM-dd"),
                    F.date_format(F.max("event_date"), "yyyy-MM-dd")).alias("date_range"),
        F.coalesce(F.sum("tickets_sold"), F.lit(0)).cast("bigint").alias("total_tickets"),
        F.avg("tickets_sold").alias("avg_tickets"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.count_if(F.col("is_anomaly") == -1).alias("anomaly_count"))
    head = head.withColumn("anomaly_pct", F.try_divide(F.lit(100.0) * F.col("anomaly_count"), F.col("total_events")))
    months = (sales.where(F.col("tickets_sold").isNotNull())
                   .groupBy(F.month("event_date").alias("m")).agg(F.avg("tickets_sold").alias("t")))
    best = months.agg(F.min_by("m", F.struct(-F.col("t"), F.col("m"))).alias("best_month"),
                      F.min_by("m", F.struct(F.col("t"), F.col("m"))).alias("worst_month"))
    return head.crossJoin(best)


def organizer_report_document(sales: DataFrame) -> DataFrame:
    """The nested report: summary, top events, pricing strategies, sentiment and anomalies.

    Every section is a small aggregate (one row, k rows, or a few per category), collected into
    arrays of structs inside Spark and joined as one-row tables.
    """
    summary = sales_summary(sales)
    top = top_selling_events(sales, 5).agg(F.sort_array(F.collect_list(F.struct(
        "rank", "event_id", "event_date", "event_category", "tickets_sold", "ticket_price", "revenue")))
        .alias("top_selling_events"))
    strategies = pricing_strategies(sales).agg(F.sort_array(F.collect_list(F.struct(
        "event_category", "strategy", "price", "attendance", "revenue"))).alias("pricing_strategies"))
    dist = sentiment_distribution(sales).agg(F.sort_array(F.collect_list(F.struct(
        "ordinal", "bucket", "n", "pct"))).alias("distribution"))
    overall = overall_sentiment(sales)
    summary_cols = [c for c in summary.columns]
    return (summary.select(F.struct(*summary_cols).alias("summary"),
                           F.struct("anomaly_count", "anomaly_pct").alias("anomalies"))
                   .crossJoin(top).crossJoin(strategies)
                   .crossJoin(dist.crossJoin(overall).select(
                       F.struct("average", "label", "distribution").alias("sentiment"))))
