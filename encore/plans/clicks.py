"""Jobs: clickstream analytics over ``click_log`` and ``article_meta``.

Each job takes ``(spark, table_dir)``; the ``*_SQL`` constants state the same results in plain
SQL over the raw tables and are used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import articles as art
from encore.operators import clickstream as cs
from encore.operators import reading
from encore.plans.common import raw
from encore.session import fresh_output
from encore.sources.sinks import write_table


def _clicks(spark, d):
    return raw(spark, d, "click_log")


def _articles(spark, d):
    return raw(spark, d, "article_meta")


def click_log_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed clicks with UTC timestamps, written as a table and read back."""
    return write_table(cs.typed_clicks(_clicks(spark, table_dir)), fresh_output(spark, "clicks"))


CLICK_LOG_INGEST_SQL = """
SELECT user_id, session_id, epoch_ms(session_start) AS session_start_time, session_size, click_article_id,
       epoch_ms(click_timestamp) AS click_time, click_environment, click_deviceGroup, click_country,
       click_region, file_hour
FROM click_log"""


ARTICLE_INGEST_SQL = """
SELECT article_id, seq, category_id, epoch_ms(created_at_ts) AS created_at, words_count FROM article_meta"""


def article_ingest(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Articles with their publication times, written as a table; a re-run with the same ``out`` reuses it."""
    typed = cs.typed_articles(_articles(spark, table_dir))
    return write_table(typed.select("article_id", "seq", "category_id", "created_at", "words_count"),
                       out or fresh_output(spark, "articles"))


def click_user_sample(spark: SparkSession, table_dir: str) -> DataFrame:
    """All clicks of up to 10,000 randomly chosen readers."""
    return cs.sample_users(_clicks(spark, table_dir), 10_000, 42)


def click_row_sample(spark: SparkSession, table_dir: str) -> DataFrame:
    """An exact-size random sample of 100,000 click rows."""
    return cs.sample_rows(_clicks(spark, table_dir), 100_000, 42)


def hourly_click_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """First 20 hourly files, 10,000 rows each."""
    return cs.hourly_scan(_clicks(spark, table_dir), 20, 10_000)


HOURLY_CLICK_SCAN_SQL = """
WITH files AS (SELECT DISTINCT file_hour FROM click_log WHERE file_hour IS NOT NULL ORDER BY file_hour LIMIT 20)
SELECT file_hour, user_id, click_article_id, click_timestamp, click_country, click_region FROM (
  SELECT *, row_number() OVER (PARTITION BY file_hour ORDER BY click_timestamp ASC NULLS FIRST,
           user_id ASC NULLS FIRST, click_article_id ASC NULLS FIRST, session_id ASC NULLS FIRST,
           click_country ASC NULLS FIRST, click_region ASC NULLS FIRST) AS r
  FROM click_log WHERE file_hour IN (SELECT file_hour FROM files))
WHERE r <= 10000"""


USER_CATEGORY_SHARES_SQL = """
SELECT user_id, category_id, count(*) AS clicks,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
FROM click_log c JOIN article_meta a ON a.article_id = c.click_article_id
GROUP BY user_id, category_id"""


def user_category_shares(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each reader's share of clicks per category."""
    return cs.user_category_shares(_clicks(spark, table_dir), _articles(spark, table_dir))


POPULAR_CATEGORIES_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, category_id, n FROM (
  SELECT category_id, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, category_id) AS rank
  FROM click_log c JOIN article_meta a ON a.article_id = c.click_article_id GROUP BY category_id)
WHERE rank <= 10"""


def popular_categories(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ten most clicked categories."""
    return cs.popular_categories(_clicks(spark, table_dir), _articles(spark, table_dir), 10)


USER_LOCATION_VISITS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, user_id, click_country, click_region, n FROM (
  SELECT user_id, click_country, click_region, count(*) AS n,
         row_number() OVER (ORDER BY count(*) DESC, user_id, click_country, click_region) AS rank
  FROM click_log WHERE click_country IS NOT NULL AND click_region IS NOT NULL
  GROUP BY user_id, click_country, click_region)
WHERE rank <= 1000"""


def user_location_visits(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 1,000 largest (user, country, region) click counts."""
    return cs.user_location_visits(_clicks(spark, table_dir), 1000)


SIMILAR_ARTICLES_SQL = """
WITH f AS (SELECT article_id, category_id,
                  CASE WHEN max(words_count) OVER () > 0
                       THEN CAST(words_count AS DOUBLE) / max(words_count) OVER () ELSE 0.0 END AS w
           FROM article_meta),
p AS (SELECT a.article_id, b.article_id AS neighbour_id,
             ((CASE WHEN a.category_id = b.category_id THEN 1.0 ELSE 0.0 END) + a.w * b.w)
             / sqrt((1 + a.w * a.w) * (1 + b.w * b.w)) AS similarity
      FROM f a JOIN f b ON a.article_id <> b.article_id)
SELECT article_id, CAST(rank AS INTEGER) AS rank, neighbour_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY similarity DESC, neighbour_id) AS rank
  FROM p WHERE similarity > 0)
WHERE rank <= 10"""


def similar_articles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ten most similar articles of every article."""
    return art.similar_articles(_articles(spark, table_dir), 10)


_CATEGORY_RECS_SQL = """
known AS (SELECT c.user_id, c.click_article_id, a.category_id
          FROM click_log c JOIN article_meta a ON a.article_id = c.click_article_id),
fav AS (SELECT user_id, category_id FROM (
          SELECT user_id, category_id,
                 row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) AS r
          FROM known GROUP BY user_id, category_id) WHERE r <= 5),
cand AS (SELECT f.user_id, a.article_id, a.seq FROM fav f JOIN article_meta a ON a.category_id = f.category_id
         WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.user_id = f.user_id AND k.click_article_id = a.article_id)),
category_recs AS (
  SELECT user_id, CAST(rank AS INTEGER) AS rank, article_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq, article_id) AS rank FROM cand)
  WHERE rank <= 5),
popular AS (
  SELECT CAST(row_number() OVER (ORDER BY a.seq, a.article_id) AS INTEGER) AS rank, a.article_id,
         a.category_id, t.clicks
  FROM (SELECT click_article_id, count(*) AS clicks FROM click_log GROUP BY 1
        ORDER BY clicks DESC, click_article_id LIMIT 5) t
  JOIN article_meta a ON a.article_id = t.click_article_id)"""

CATEGORY_RECOMMENDATIONS_SQL = "WITH " + _CATEGORY_RECS_SQL + "\nSELECT * FROM category_recs"
POPULAR_ARTICLES_SQL = "WITH " + _CATEGORY_RECS_SQL + "\nSELECT * FROM popular"
CLICK_RECOMMENDATIONS_SQL = "WITH " + _CATEGORY_RECS_SQL + """,
full_users AS (SELECT user_id FROM category_recs GROUP BY user_id HAVING count(*) = 5)
SELECT user_id, rank, article_id, 'category' AS source FROM category_recs
WHERE user_id IN (SELECT user_id FROM full_users)
UNION ALL
SELECT u.user_id, p.rank, p.article_id, 'popular'
FROM (SELECT DISTINCT user_id FROM click_log WHERE user_id NOT IN (SELECT user_id FROM full_users)) u
CROSS JOIN popular p"""


def category_recommendations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Unread articles of each reader's favourite categories, in catalog order."""
    return cs.category_recommendations(_clicks(spark, table_dir), _articles(spark, table_dir), 5)


def popular_articles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Catalog entries of the five most clicked articles."""
    return cs.popular_articles(_clicks(spark, table_dir), _articles(spark, table_dir), 5)


def click_recommendations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Five article recommendations for every reader."""
    return cs.click_recommendations(_clicks(spark, table_dir), _articles(spark, table_dir), 5)


NEWEST_ARTICLES_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, article_id, category_id, created_at FROM (
  SELECT article_id, category_id, epoch_ms(created_at_ts) AS created_at,
         row_number() OVER (ORDER BY created_at_ts DESC, article_id) AS rank FROM article_meta)
WHERE rank <= 5"""


def newest_articles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Five most recently published articles."""
    return cs.newest_articles(_articles(spark, table_dir), 5)


RECENCY_POPULARITY_SQL = """
WITH l AS (SELECT max(click_timestamp) AS latest FROM click_log),
s AS (SELECT click_article_id AS article_id, sum(1.0 / (floor((latest - click_timestamp) / 86400000) + 1)) AS score
      FROM click_log, l GROUP BY 1),
b AS (SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, article_id) AS rank FROM s)
SELECT CAST(b.rank AS INTEGER) AS rank, b.article_id, a.category_id, b.score,
       b.score / max(b.score) OVER () AS confidence
FROM b LEFT JOIN article_meta a ON a.article_id = b.article_id WHERE b.rank <= 100"""


def recency_popularity(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 100 articles predicted most popular by recency-weighted clicks."""
    return cs.recency_popularity(_clicks(spark, table_dir), _articles(spark, table_dir), 100)


_TOP_LOCATIONS_SQL = """
top_loc AS (
  SELECT CAST(rank AS INTEGER) AS rank, click_country, click_region, frequency FROM (
    SELECT click_country, click_region, count(*) AS frequency,
           row_number() OVER (ORDER BY count(*) DESC, click_country, click_region) AS rank
    FROM click_log WHERE click_country IS NOT NULL AND click_region IS NOT NULL
    GROUP BY click_country, click_region)
  WHERE rank <= 20)"""

TOP_CLICK_LOCATIONS_SQL = "WITH " + _TOP_LOCATIONS_SQL + "\nSELECT * FROM top_loc"

USER_LOCATION_PREFERENCES_SQL = "WITH " + _TOP_LOCATIONS_SQL + """,
own AS (
  SELECT user_id, CAST(rank AS INTEGER) AS rank, click_country, click_region, frequency, 'user' AS source FROM (
    SELECT user_id, click_country, click_region, count(*) AS frequency,
           row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, click_country, click_region) AS rank
    FROM click_log WHERE click_country IS NOT NULL AND click_region IS NOT NULL
    GROUP BY user_id, click_country, click_region)
  WHERE rank <= 20)
SELECT * FROM own
UNION ALL
SELECT u.user_id, t.rank, t.click_country, t.click_region, t.frequency, 'overall'
FROM (SELECT DISTINCT user_id FROM click_log WHERE user_id NOT IN (SELECT user_id FROM own)) u CROSS JOIN top_loc t"""


def top_click_locations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Twenty most frequent click locations."""
    return cs.top_click_locations(_clicks(spark, table_dir), 20)


def user_location_preferences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each reader's twenty most frequent click locations, or the overall ones."""
    return cs.user_location_preferences(_clicks(spark, table_dir), 20)


HOURLY_ACTIVITY_SQL = """
SELECT CAST(h.hour AS INTEGER) AS hour, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM range(24) h(hour)
LEFT JOIN (SELECT hour(epoch_ms(click_timestamp)) AS hour, count(*) AS n FROM click_log GROUP BY 1) c
  ON c.hour = h.hour"""

WEEKDAY_ACTIVITY_SQL = """
SELECT CAST(d.day AS INTEGER) AS day, d.name, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'),
             (5, 'Saturday'), (6, 'Sunday')) d(day, name)
LEFT JOIN (SELECT isodow(epoch_ms(click_timestamp)) - 1 AS day, count(*) AS n FROM click_log GROUP BY 1) c
  ON c.day = d.day"""

PEAK_TIMES_SQL = """
WITH h AS (""" + HOURLY_ACTIVITY_SQL + """), d AS (""" + WEEKDAY_ACTIVITY_SQL + """)
SELECT 'hour' AS kind, CAST(rank AS INTEGER) AS rank, value, n FROM (
  SELECT hour AS value, n, row_number() OVER (ORDER BY n DESC, hour) AS rank FROM h) WHERE rank <= 3
UNION ALL
SELECT 'weekday', CAST(rank AS INTEGER), value, n FROM (
  SELECT day AS value, n, row_number() OVER (ORDER BY n DESC, day) AS rank FROM d) WHERE rank <= 3"""


def hourly_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clicks per UTC hour of day, all 24 hours."""
    return cs.hourly_activity(_clicks(spark, table_dir))


def weekday_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clicks per weekday, all seven days."""
    return cs.weekday_activity(_clicks(spark, table_dir))


def peak_times(spark: SparkSession, table_dir: str) -> DataFrame:
    """Three busiest hours and weekdays."""
    return cs.peak_times(_clicks(spark, table_dir), 3)


PREFERRED_PLATFORM_SQL = """
WITH d AS (SELECT click_deviceGroup AS v, count(*) AS c FROM click_log WHERE click_deviceGroup IS NOT NULL GROUP BY 1),
e AS (SELECT click_environment AS v, count(*) AS c FROM click_log WHERE click_environment IS NOT NULL GROUP BY 1)
SELECT (SELECT v FROM d ORDER BY c DESC, v LIMIT 1) AS device,
       (SELECT max(c) FROM d) / (SELECT sum(c) FROM d) AS device_share,
       (SELECT v FROM e ORDER BY c DESC, v LIMIT 1) AS environment,
       (SELECT max(c) FROM e) / (SELECT sum(c) FROM e) AS environment_share"""

DEVICE_DISTRIBUTION_SQL = """
SELECT click_deviceGroup AS device, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM click_log WHERE click_deviceGroup IS NOT NULL GROUP BY 1"""

TOP_COUNTRIES_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, click_country, n FROM (
  SELECT click_country, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, click_country) AS rank
  FROM click_log WHERE click_country IS NOT NULL GROUP BY 1)
WHERE rank <= 10"""

SESSION_SIZE_STATS_SQL = """
SELECT avg(session_size) AS mean_session_size, quantile_cont(session_size, 0.5) AS median_session_size
FROM click_log"""

USER_ACTIVITY_TIERS_SQL = """
SELECT count(*) AS users, count(*) FILTER (WHERE c > 5) AS active, count(*) FILTER (WHERE c > 20) AS power
FROM (SELECT user_id, count(*) AS c FROM click_log GROUP BY user_id)"""

USER_RETENTION_SQL = """
WITH k AS (SELECT user_id, floor((max(click_timestamp) - min(click_timestamp)) / 86400000) AS d
           FROM click_log GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 10000)
SELECT count(*) AS users, avg(d) AS avg_active_days,
       100.0 * count(*) FILTER (WHERE d > 0) / count(*) AS returning_pct FROM k"""


def preferred_platform(spark: SparkSession, table_dir: str) -> DataFrame:
    """Most common device group and environment."""
    return cs.preferred_platform(_clicks(spark, table_dir))


def device_distribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of clicks per device group."""
    return cs.device_distribution(_clicks(spark, table_dir))


def top_countries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ten countries with the most clicks."""
    return cs.top_countries(_clicks(spark, table_dir), 10)


def session_size_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Click-weighted mean and median session size."""
    return cs.session_size_stats(_clicks(spark, table_dir))


def user_activity_tiers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Readers, active readers and power users."""
    return cs.user_activity_tiers(_clicks(spark, table_dir))


def user_retention(spark: SparkSession, table_dir: str) -> DataFrame:
    """Active span and returning share of the 10,000 most active readers."""
    return cs.user_retention(_clicks(spark, table_dir), 10_000)


def approx_daily_readers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clicks and approximate distinct readers per day."""
    return cs.daily_readers(_clicks(spark, table_dir))


def audience_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """The general audience report (no reader given)."""
    return cs.audience_report(_clicks(spark, table_dir), _articles(spark, table_dir), None)


def audience_report_for_reader(spark: SparkSession, table_dir: str, reader: int | None = None) -> DataFrame:
    """The audience report for one reader, by default the one with the fewest clicks."""
    clicks = _clicks(spark, table_dir)
    return cs.reader_report(clicks, _articles(spark, table_dir), cs.least_active_reader(clicks) if reader is None else reader)


# ---------------------------------------------------------------- reading

CO_READ_ARTICLES_SQL = """
WITH reads AS (SELECT DISTINCT click_article_id AS a, user_id, session_id FROM click_log),
sizes AS (SELECT a, count(*) AS n FROM reads GROUP BY a),
pairs AS (SELECT x.a, y.a AS b, count(*) AS shared FROM reads x JOIN reads y USING (user_id, session_id) WHERE x.a <> y.a GROUP BY ALL),
scored AS (SELECT p.a, p.b, shared, shared / sqrt(s.n * t.n) AS similarity FROM pairs p JOIN sizes s ON s.a = p.a JOIN sizes t ON t.a = p.b)
SELECT a AS article_id, rank::INT AS rank, b AS neighbour_id, shared AS shared_sessions, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY a ORDER BY round(similarity, 9) DESC, b) AS rank FROM scored)
WHERE rank <= 10"""


def co_read_articles(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every article, the ten articles most strongly read in the same sessions."""
    return reading.co_read_articles(_clicks(spark, table_dir))


ARTICLE_ENGAGEMENT_SQL = """
WITH timed AS (
  SELECT click_article_id, user_id, session_id,
         (lead(click_timestamp) OVER (PARTITION BY user_id, session_id ORDER BY click_timestamp, click_article_id) - click_timestamp) / 1000 AS s
  FROM (SELECT DISTINCT * FROM click_log))
SELECT click_article_id, count(*) AS clicks, count(DISTINCT (user_id, session_id)) AS sessions, count(*) - count(s) AS exits,
       avg(s) AS mean_seconds, median(s) AS median_seconds
FROM timed GROUP BY click_article_id"""


def article_engagement(spark: SparkSession, table_dir: str) -> DataFrame:
    """How long each article is read, and how often it ends a session."""
    return reading.article_engagement(_clicks(spark, table_dir))


FRONT_PAGE_BY_DAY_SQL = """
WITH clicks AS (SELECT click_article_id AS article_id, epoch_ms(click_timestamp)::DATE AS clicked FROM click_log),
days AS (SELECT unnest(range(min(clicked), max(clicked) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day FROM clicks),
counts AS (SELECT day, article_id, count(*) AS n FROM days JOIN clicks ON clicked < day GROUP BY ALL),
best AS (SELECT day, article_id FROM counts QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, article_id) <= 5),
newest AS (
  SELECT day, article_id, row_number() OVER (PARTITION BY day ORDER BY created_at_ts DESC, article_id) AS rank
  FROM days JOIN article_meta ON epoch_ms(created_at_ts) < day WHERE day NOT IN (SELECT day FROM counts))
SELECT day, row_number() OVER (PARTITION BY day ORDER BY seq)::INT AS rank, article_id, category_id, 'popular' AS source
FROM best JOIN article_meta USING (article_id)
UNION ALL
SELECT day, rank::INT, article_id, category_id, 'newest' FROM newest JOIN article_meta USING (article_id) WHERE rank <= 5"""


def front_page_by_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """Five articles for readers without a history, as known at the start of each day."""
    return reading.front_page_by_day(_clicks(spark, table_dir), _articles(spark, table_dir))
