"""Jobs: organizer analytics over ticket sales (``box_office``).

Each job takes ``(spark, table_dir)``; the ``*_SQL`` constants state the same results in plain
SQL over the raw tables and are used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import anomaly_model
from encore.operators import sales as ops
from encore.plans.common import raw
from encore.session import fresh_output
from encore.sources.sinks import commit_write, write_csv


def _sales(spark, d):
    return raw(spark, d, "box_office")


BOX_OFFICE_ENRICHED_SQL = """
SELECT *, CAST(month(event_date) AS INTEGER) AS month, CAST(isodow(event_date) - 1 AS INTEGER) AS day_of_week,
       CASE WHEN isodow(event_date) >= 6 THEN 1 ELSE 0 END AS weekend,
       tickets_sold * ticket_price AS revenue
FROM box_office"""


def box_office_enriched(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every sale with month, weekday, weekend flag and revenue."""
    return ops.enrich(_sales(spark, table_dir))


MONTHLY_SALES_SQL = """
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month,
       CAST(coalesce(sum(tickets_sold), 0) AS BIGINT) AS tickets,
       sum(tickets_sold * ticket_price) AS revenue
FROM box_office GROUP BY 1"""


def monthly_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tickets and revenue per calendar month."""
    return ops.monthly_sales(_sales(spark, table_dir))


SALES_BY_WEEKDAY_SQL = """
SELECT CAST(isodow(event_date) - 1 AS INTEGER) AS day_of_week, dayname(event_date) AS day_name,
       avg(tickets_sold) AS avg_tickets, avg(tickets_sold * ticket_price) AS avg_revenue
FROM box_office GROUP BY 1, 2"""


def sales_by_weekday(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean tickets and revenue per weekday."""
    return ops.sales_by_weekday(_sales(spark, table_dir))


WEEKEND_VS_WEEKDAY_SQL = """
SELECT CASE WHEN isodow(event_date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       avg(tickets_sold) AS avg_tickets, avg(ticket_price) AS avg_price,
       avg(tickets_sold * ticket_price) AS avg_revenue
FROM box_office GROUP BY 1"""


def weekend_vs_weekday(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weekend against weekday averages."""
    return ops.weekend_vs_weekday(_sales(spark, table_dir))


CATEGORY_PERFORMANCE_SQL = """
SELECT event_category, avg(tickets_sold) AS avg_tickets,
       CAST(coalesce(sum(tickets_sold), 0) AS BIGINT) AS total_tickets, avg(ticket_price) AS avg_price,
       avg(tickets_sold * ticket_price) AS avg_revenue,
       coalesce(sum(tickets_sold * ticket_price), 0.0) AS total_revenue, avg(sentiment_score) AS avg_sentiment
FROM box_office WHERE event_category IS NOT NULL GROUP BY event_category"""


def category_performance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-category sales, price, revenue and sentiment figures."""
    return ops.category_performance(_sales(spark, table_dir))


_TOP_SELLING_SQL = """
top_selling AS (
  SELECT CAST(rank AS INTEGER) AS rank, event_id, strftime(event_date, '%Y-%m-%d') AS event_date,
         event_category, tickets_sold, ticket_price, tickets_sold * ticket_price AS revenue
  FROM (SELECT *, row_number() OVER (ORDER BY tickets_sold DESC, event_id) AS rank
        FROM (SELECT DISTINCT * FROM box_office) WHERE tickets_sold IS NOT NULL)
  WHERE rank <= 5)"""

TOP_SELLING_EVENTS_SQL = "WITH " + _TOP_SELLING_SQL + "\nSELECT * FROM top_selling"


def top_selling_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Five best-selling events."""
    return ops.top_selling_events(_sales(spark, table_dir), 5)


_MEANS_SQL = """
means AS (SELECT event_category, avg(ticket_price) AS p, avg(tickets_sold) AS a
          FROM box_office WHERE event_category IS NOT NULL GROUP BY event_category)"""

PRICING_STRATEGIES_SQL = "WITH " + _MEANS_SQL + """
SELECT event_category, 'revenue_maximizing' AS strategy, 1.2 * p AS price, 0.9 * a AS attendance,
       (1.2 * p) * (0.9 * a) AS revenue FROM means
UNION ALL
SELECT event_category, 'attendance_maximizing', 0.8 * p, 1.2 * a, (0.8 * p) * (1.2 * a) FROM means"""


def pricing_strategies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Two fixed pricing scenarios per category."""
    return ops.pricing_strategies(_sales(spark, table_dir))


PRICE_RESPONSE_CURVE_SQL = "WITH " + _MEANS_SQL + """
SELECT event_category, CAST(step AS INTEGER) AS step, p * (0.5 + step / 19.0) AS price,
       a * (1 + (-0.7) * ((0.5 + step / 19.0) - 1)) AS attendance,
       (p * (0.5 + step / 19.0)) * (a * (1 + (-0.7) * ((0.5 + step / 19.0) - 1))) AS revenue
FROM means, range(20) t(step)"""


def price_response_curve(spark: SparkSession, table_dir: str) -> DataFrame:
    """Attendance and revenue over twenty price levels per category."""
    return ops.price_response_curve(_sales(spark, table_dir), -0.7, 20)


_BUCKET_SQL = """CASE WHEN sentiment_score > -1 AND sentiment_score <= -0.5 THEN 'very negative'
     WHEN sentiment_score > -0.5 AND sentiment_score <= 0 THEN 'negative'
     WHEN sentiment_score > 0 AND sentiment_score <= 0.5 THEN 'neutral'
     WHEN sentiment_score > 0.5 AND sentiment_score <= 1 THEN 'positive' END"""

SENTIMENT_BUCKETS_SQL = "SELECT event_id, sentiment_score, " + _BUCKET_SQL + " AS bucket FROM box_office"

SENTIMENT_DISTRIBUTION_SQL = """
WITH b AS (SELECT """ + _BUCKET_SQL + """ AS bucket FROM box_office),
c AS (SELECT bucket, count(*) AS n FROM b WHERE bucket IS NOT NULL GROUP BY bucket),
l AS (SELECT * FROM (VALUES ('very negative', 0), ('negative', 1), ('neutral', 2), ('positive', 3)) v(bucket, ordinal)),
j AS (SELECT l.bucket, CAST(l.ordinal AS INTEGER) AS ordinal, CAST(coalesce(c.n, 0) AS BIGINT) AS n
      FROM l LEFT JOIN c ON c.bucket = l.bucket)
SELECT bucket, ordinal, n,
       CASE WHEN sum(n) OVER () > 0 THEN 100.0 * n / sum(n) OVER () ELSE 0.0 END AS pct FROM j"""

OVERALL_SENTIMENT_SQL = """
SELECT average, CASE WHEN average > 0 THEN 'Positive' WHEN average < 0 THEN 'Negative' ELSE 'Neutral' END AS label
FROM (SELECT avg(sentiment_score) AS average FROM box_office)"""

SENTIMENT_BY_CATEGORY_SQL = """
SELECT event_category, avg(sentiment_score) AS avg_sentiment FROM box_office
WHERE event_category IS NOT NULL GROUP BY event_category"""

ROLLING_SENTIMENT_SQL = """
SELECT event_id, event_date, sentiment_score,
       CASE WHEN count(*) OVER w = 5 AND count(sentiment_score) OVER w = 5 THEN avg(sentiment_score) OVER w END AS rolling
FROM box_office
WINDOW w AS (ORDER BY event_date, event_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

EXTREME_FEEDBACK_SQL = """
WITH d AS (SELECT DISTINCT * FROM box_office WHERE sentiment_score IS NOT NULL)
SELECT 'positive' AS side, CAST(rank AS INTEGER) AS rank, event_id, x_text, sentiment_score FROM (
  SELECT *, row_number() OVER (ORDER BY sentiment_score DESC, event_id) AS rank FROM d) WHERE rank <= 3
UNION ALL
SELECT 'negative', CAST(rank AS INTEGER), event_id, x_text, sentiment_score FROM (
  SELECT *, row_number() OVER (ORDER BY sentiment_score ASC, event_id) AS rank FROM d) WHERE rank <= 3"""


def sentiment_buckets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each sale's right-closed sentiment bucket."""
    return ops.sentiment_buckets(_sales(spark, table_dir))


def sentiment_distribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count and share of sales per sentiment bucket."""
    return ops.sentiment_distribution(_sales(spark, table_dir))


def overall_sentiment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean sentiment of all sales with its sign label."""
    return ops.overall_sentiment(_sales(spark, table_dir))


def sentiment_by_category(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean sentiment per category."""
    return ops.sentiment_by_category(_sales(spark, table_dir))


def rolling_sentiment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Five-sale rolling mean of sentiment along the calendar."""
    return ops.rolling_sentiment(_sales(spark, table_dir), 5)


def extreme_feedback(spark: SparkSession, table_dir: str) -> DataFrame:
    """Three most positive and three most negative feedback texts."""
    return ops.extreme_feedback(_sales(spark, table_dir), 3)


ANOMALY_RATE_BY_CATEGORY_SQL = """
SELECT event_category,
       CASE WHEN count(is_anomaly) > 0 THEN 100.0 * count(*) FILTER (WHERE is_anomaly = -1) / count(is_anomaly) END
         AS anomaly_pct
FROM box_office WHERE event_category IS NOT NULL GROUP BY event_category"""

ANOMALY_RATE_BY_MONTH_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', event_date) AS DATE) AS m,
                  100.0 * count(*) FILTER (WHERE is_anomaly = -1) / count(*) AS anomaly_pct
           FROM box_office GROUP BY 1),
span AS (SELECT CAST(g AS DATE) AS m FROM (
  SELECT unnest(generate_series(CAST(date_trunc('month', min(event_date)) AS TIMESTAMP),
                                CAST(date_trunc('month', max(event_date)) AS TIMESTAMP),
                                INTERVAL 1 MONTH)) AS g FROM box_office))
SELECT last_day(span.m) AS month_end, m.anomaly_pct FROM span LEFT JOIN m ON m.m = span.m"""

_FLAGS_SQL = """
lim AS (SELECT quantile_cont(tickets_sold, 0.1) AS t_lo, quantile_cont(tickets_sold, 0.9) AS t_hi,
               quantile_cont(ticket_price, 0.1) AS p_lo, quantile_cont(ticket_price, 0.9) AS p_hi FROM box_office),
flags AS (
  SELECT event_id, event_date, event_category, tickets_sold, ticket_price, sentiment_score,
         coalesce(tickets_sold > t_hi, false) AS high_sales, coalesce(tickets_sold < t_lo, false) AS low_sales,
         coalesce(ticket_price > p_hi, false) AS high_price, coalesce(ticket_price < p_lo, false) AS low_price,
         coalesce(sentiment_score > 0.8 OR sentiment_score < -0.5, false) AS unusual_sentiment
  FROM box_office, lim WHERE is_anomaly = -1)"""

ANOMALY_FLAGS_SQL = "WITH " + _FLAGS_SQL + "\nSELECT * FROM flags"

ANOMALY_TYPE_COUNTS_SQL = "WITH " + _FLAGS_SQL + """
SELECT 'high_sales' AS type, CAST(count(*) FILTER (WHERE high_sales) AS BIGINT) AS n FROM flags
UNION ALL SELECT 'low_sales', count(*) FILTER (WHERE low_sales) FROM flags
UNION ALL SELECT 'high_price', count(*) FILTER (WHERE high_price) FROM flags
UNION ALL SELECT 'low_price', count(*) FILTER (WHERE low_price) FROM flags
UNION ALL SELECT 'unusual_sentiment', count(*) FILTER (WHERE unusual_sentiment) FROM flags"""

ANOMALY_REPORT_EXPORT_SQL = "WITH " + _FLAGS_SQL + """
SELECT strftime(event_date, '%Y-%m-%d') AS event_date, event_category, tickets_sold, ticket_price, sentiment_score,
       CASE WHEN high_sales THEN 'Yes' ELSE 'No' END AS high_sales,
       CASE WHEN low_sales THEN 'Yes' ELSE 'No' END AS low_sales,
       CASE WHEN high_price THEN 'Yes' ELSE 'No' END AS high_price,
       CASE WHEN low_price THEN 'Yes' ELSE 'No' END AS low_price,
       CASE WHEN unusual_sentiment THEN 'Yes' ELSE 'No' END AS unusual_sentiment
FROM flags"""


def anomaly_rate_by_category(spark: SparkSession, table_dir: str) -> DataFrame:
    """Anomalous share of labelled sales per category."""
    return ops.anomaly_rate_by_category(_sales(spark, table_dir))


def anomaly_rate_by_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """Monthly anomaly percentage with gaps for empty months."""
    return ops.anomaly_rate_by_month(_sales(spark, table_dir))


def anomaly_flags(spark: SparkSession, table_dir: str) -> DataFrame:
    """Explanation flags of each anomalous sale."""
    return ops.anomaly_flags(_sales(spark, table_dir))


def anomaly_type_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Anomalous sales per flag."""
    return ops.anomaly_type_counts(ops.anomaly_flags(_sales(spark, table_dir)))


def anomaly_report_export(spark: SparkSession, table_dir: str) -> DataFrame:
    """Anomalous sales with Yes/No flags, exported as a CSV file; returns the exported rows."""
    report = ops.anomaly_report(ops.anomaly_flags(_sales(spark, table_dir)))
    write_csv(report, fresh_output(spark, "anomaly_report"))
    return report


def approx_sales_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of tickets and price per category."""
    return ops.approx_sales_quantiles(_sales(spark, table_dir))


ORGANIZER_REPORT_SQL = """
WITH months AS (SELECT month(event_date) AS m, avg(tickets_sold) AS t FROM box_office
                WHERE tickets_sold IS NOT NULL GROUP BY 1),
best AS (SELECT (SELECT m FROM months ORDER BY t DESC, m LIMIT 1) AS best_month,
                (SELECT m FROM months ORDER BY t ASC, m LIMIT 1) AS worst_month),
head AS (
  SELECT count(*) AS total_events,
         strftime(min(event_date), '%Y-%m-%d') || ' to ' || strftime(max(event_date), '%Y-%m-%d') AS date_range,
         CAST(coalesce(sum(tickets_sold), 0) AS BIGINT) AS total_tickets, avg(tickets_sold) AS avg_tickets,
         avg(sentiment_score) AS avg_sentiment,
         count(*) FILTER (WHERE is_anomaly = -1) AS anomaly_count FROM box_office)
SELECT total_events, date_range, total_tickets, avg_tickets, avg_sentiment, anomaly_count,
       CASE WHEN total_events > 0 THEN 100.0 * anomaly_count / total_events END AS anomaly_pct,
       CAST(best_month AS INTEGER) AS best_month, CAST(worst_month AS INTEGER) AS worst_month
FROM head, best"""


def organizer_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Writes the nested report document (JSON) and returns its one-row summary."""
    sales = _sales(spark, table_dir)
    commit_write(ops.organizer_report_document(sales).coalesce(1), fresh_output(spark, "organizer_report"), "json")
    return ops.sales_summary(sales)


def sales_anomaly_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """How likely each sale from 2026 on is anomalous, learned from the labelled sales before."""
    return anomaly_model.anomaly_scores(raw(spark, table_dir, "box_office"))
