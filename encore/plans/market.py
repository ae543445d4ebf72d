"""Jobs: search and social trends, regional taste, market demand and event ideas.

Each job takes ``(spark, table_dir)``; the ``*_SQL`` constants state the same results in plain
SQL over the raw tables and are used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import ideas, market, trends
from encore.plans.common import events, raw
from encore.session import fresh_output
from encore.sources.sinks import write_csv


def _searches(spark, d):
    return raw(spark, d, "search_log")


def _listings(spark, d):
    return raw(spark, d, "listings")


def _mentions(spark, d):
    return raw(spark, d, "social_posts")


# ---------------------------------------------------------------- trends

TOP_SEARCH_TERMS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, search_term, n FROM (
  SELECT search_term, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, search_term) AS rank
  FROM search_log WHERE search_term IS NOT NULL GROUP BY search_term)
WHERE rank <= 10"""


def top_search_terms(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ten most frequent search terms."""
    return trends.top_search_terms(_searches(spark, table_dir), 10)


MONTHLY_SEARCH_COUNTS_SQL = """
WITH s AS (SELECT strftime(search_date, '%Y-%m') AS month, search_term FROM search_log
           WHERE search_term IS NOT NULL),
c AS (SELECT month, search_term, count(*) AS n FROM s GROUP BY month, search_term)
SELECT m.month, t.search_term, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (SELECT DISTINCT month FROM s) m CROSS JOIN (SELECT DISTINCT search_term FROM s) t
LEFT JOIN c ON c.month = m.month AND c.search_term = t.search_term"""


def monthly_search_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Zero-filled month × term search counts."""
    return trends.monthly_search_counts(_searches(spark, table_dir))


FASTEST_GROWING_TERMS_SQL = """
WITH s AS (SELECT date_trunc('month', search_date) AS month, search_term FROM search_log
           WHERE search_term IS NOT NULL),
b AS (SELECT min(month) AS first_m, max(month) AS last_m FROM s),
t AS (SELECT search_term, count(*) FILTER (WHERE month = first_m) AS f,
             count(*) FILTER (WHERE month = last_m) AS l
      FROM s, b WHERE first_m <> last_m GROUP BY search_term),
g AS (SELECT search_term, CAST(l - f AS DOUBLE) / f AS growth FROM t WHERE f > 0)
SELECT CAST(rank AS INTEGER) AS rank, search_term, growth FROM (
  SELECT *, row_number() OVER (ORDER BY growth DESC, search_term) AS rank FROM g)
WHERE rank <= 5"""


def fastest_growing_terms(spark: SparkSession, table_dir: str) -> DataFrame:
    """Five terms growing fastest from the log's first month to its last."""
    return trends.fastest_growing_terms(_searches(spark, table_dir), 5)


TOP_GENRE_BY_PLATFORM_SQL = """
SELECT platform, genre, n FROM (
  SELECT platform, genre, count(*) AS n,
         row_number() OVER (PARTITION BY platform ORDER BY count(*) DESC, genre) AS r
  FROM social_posts WHERE genre IS NOT NULL GROUP BY platform, genre)
WHERE r = 1"""


def top_genre_by_platform(spark: SparkSession, table_dir: str) -> DataFrame:
    """Most mentioned genre on each platform."""
    return trends.top_genre_by_platform(_mentions(spark, table_dir))


TOP_HASHTAGS_SQL = r"""
WITH t AS (SELECT unnest(regexp_extract_all(trending_hashtags, '#([\p{L}\p{N}_]+)', 1)) AS hashtag
           FROM social_posts WHERE trending_hashtags IS NOT NULL)
SELECT CAST(rank AS INTEGER) AS rank, hashtag, n FROM (
  SELECT hashtag, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, hashtag) AS rank
  FROM t GROUP BY hashtag)
WHERE rank <= 5"""


def top_hashtags(spark: SparkSession, table_dir: str) -> DataFrame:
    """Five most used hashtags."""
    return trends.top_hashtags(_mentions(spark, table_dir), 5)


SEARCH_WORD_WEIGHTS_SQL = r"""
WITH w AS (SELECT unnest(regexp_extract_all(lower(search_term), '[\p{L}\p{N}_]{2,}', 0)) AS word
           FROM search_log WHERE search_term IS NOT NULL)
SELECT CAST(rank AS INTEGER) AS rank, word, weight FROM (
  SELECT word, count(*) AS weight, row_number() OVER (ORDER BY count(*) DESC, word) AS rank
  FROM w GROUP BY word)
WHERE rank <= 100"""


def search_word_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Word-cloud weights of search words."""
    return trends.search_word_weights(_searches(spark, table_dir), 100)


TOP_SEARCH_BY_CITY_SQL = """
SELECT city, search_term, n FROM (
  SELECT city, search_term, count(*) AS n,
         row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, search_term) AS r
  FROM search_log WHERE city IS NOT NULL AND search_term IS NOT NULL GROUP BY city, search_term)
WHERE r = 1"""


def top_search_by_city(spark: SparkSession, table_dir: str) -> DataFrame:
    """Most searched term per city."""
    return trends.top_search_by_city(_searches(spark, table_dir))


SEARCH_CONVERSION_SQL = """
SELECT search_term, count(*) AS searches, avg(CAST(converted_to_booking AS DOUBLE)) AS rate
FROM search_log WHERE search_term IS NOT NULL GROUP BY search_term"""


def search_conversion(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of each term's searches that led to a booking."""
    return trends.search_conversion(_searches(spark, table_dir))


# ---------------------------------------------------------------- regional taste

_GRID_SQL = """
cells AS (SELECT city, genre, avg(popularity) AS p FROM listings
          WHERE city IS NOT NULL AND genre IS NOT NULL GROUP BY city, genre),
grid AS (
  SELECT c.city, g.genre, coalesce(cells.p, 0.0) AS popularity
  FROM (SELECT DISTINCT city FROM listings WHERE city IS NOT NULL) c
  CROSS JOIN (SELECT DISTINCT genre FROM listings WHERE genre IS NOT NULL) g
  LEFT JOIN cells ON cells.city = c.city AND cells.genre = g.genre)"""

CITY_GENRE_POPULARITY_SQL = "WITH " + _GRID_SQL + "\nSELECT city, genre, popularity FROM grid"

TOP_GENRE_BY_CITY_SQL = "WITH " + _GRID_SQL + """
SELECT city, genre, popularity FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY round(popularity, 9) DESC, genre) AS r FROM grid)
WHERE r = 1"""

_DISTINCTIVE_SQL = _GRID_SQL + """,
lifted AS (
  SELECT city, genre, popularity
         - (sum(popularity) OVER (PARTITION BY genre) - popularity)
           / (count(*) OVER (PARTITION BY genre) - 1) AS lift,
         count(*) OVER (PARTITION BY genre) AS c
  FROM grid),
distinctive AS (
  SELECT city, CAST(rank AS INTEGER) AS rank, genre, lift FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY round(lift, 9) DESC, genre) AS rank
    FROM lifted WHERE c > 1)
  WHERE rank <= 3)"""

DISTINCTIVE_GENRES_SQL = "WITH " + _DISTINCTIVE_SQL + "\nSELECT city, rank, genre, lift FROM distinctive"


def city_genre_popularity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean popularity on the full city × genre grid."""
    return market.city_genre_popularity(_listings(spark, table_dir))


def top_genre_by_city(spark: SparkSession, table_dir: str) -> DataFrame:
    """The most popular genre of each city."""
    return market.top_genre_by_city(_listings(spark, table_dir))


def distinctive_genres(spark: SparkSession, table_dir: str) -> DataFrame:
    """The three genres most more popular in each city than elsewhere."""
    return market.distinctive_genres(_listings(spark, table_dir), 3)


# ---------------------------------------------------------------- market demand

AVG_BOOKINGS_BY_GENRE_SQL = """
SELECT genre, CAST(coalesce(sum(bookings), 0) AS DOUBLE) / count(*) AS avg_bookings
FROM listings WHERE genre IS NOT NULL GROUP BY genre"""


def avg_bookings_by_genre(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bookings per listed event in each genre."""
    return market.avg_bookings_by_genre(_listings(spark, table_dir))


_TERM_MAP_SQL = r"""
genres AS (SELECT genre, min(seq) AS first_seq, lower(genre) AS word FROM listings
           WHERE genre IS NOT NULL GROUP BY genre),
terms AS (SELECT DISTINCT search_term FROM search_log WHERE search_term IS NOT NULL),
words AS (SELECT DISTINCT search_term,
                 unnest(regexp_extract_all(lower(search_term), '[^\s\p{Z}]+', 0)) AS word FROM terms),
hits AS (SELECT w.search_term, arg_min(g.genre, g.first_seq) AS mapped_genre
         FROM words w JOIN genres g ON g.word = w.word GROUP BY w.search_term),
term_map AS (SELECT t.search_term, coalesce(h.mapped_genre, 'other') AS mapped_genre
             FROM terms t LEFT JOIN hits h ON h.search_term = t.search_term),
volume AS (SELECT m.mapped_genre AS genre, count(*) AS searches
           FROM search_log s JOIN term_map m ON m.search_term = s.search_term GROUP BY m.mapped_genre)"""

TERM_GENRE_MAP_SQL = "WITH " + _TERM_MAP_SQL + "\nSELECT search_term, mapped_genre FROM term_map"

GENRE_SEARCH_VOLUME_SQL = "WITH " + _TERM_MAP_SQL + "\nSELECT genre, searches FROM volume"

_UNMET_SQL = _TERM_MAP_SQL + """,
supply AS (SELECT genre, count(*) AS events FROM listings WHERE genre IS NOT NULL GROUP BY genre),
both_sides AS (
  SELECT coalesce(v.genre, s.genre) AS genre, CAST(coalesce(v.searches, 0) AS BIGINT) AS searches,
         CAST(coalesce(s.events, 0) AS BIGINT) AS events
  FROM volume v FULL OUTER JOIN supply s ON s.genre = v.genre),
unmet AS (
  SELECT CAST(rank AS INTEGER) AS rank, genre, searches, events, ratio FROM (
    SELECT *, row_number() OVER (ORDER BY ratio DESC, genre) AS rank FROM (
      SELECT *, CASE WHEN events > 0 THEN CAST(searches AS DOUBLE) / events
                     ELSE 10.0 * searches END AS ratio FROM both_sides))
  WHERE rank <= 5)"""

UNMET_DEMAND_SQL = "WITH " + _UNMET_SQL + "\nSELECT rank, genre, searches, events, ratio FROM unmet"


def term_genre_map(spark: SparkSession, table_dir: str) -> DataFrame:
    """Search term -> catalog genre it names, or 'other'."""
    return market.term_genre_map(_searches(spark, table_dir), _listings(spark, table_dir))


def genre_search_volume(spark: SparkSession, table_dir: str) -> DataFrame:
    """Searches per catalog genre through the term map."""
    return market.genre_search_volume(_searches(spark, table_dir), _listings(spark, table_dir))


def unmet_demand(spark: SparkSession, table_dir: str) -> DataFrame:
    """Five genres whose search demand most exceeds listed supply."""
    return market.unmet_demand(_searches(spark, table_dir), _listings(spark, table_dir), 5)


_GENRE_SENTIMENT_SQL = """
ev AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1),
sentiment AS (
  SELECT e.genre, avg(r.sentiment_score) AS sentiment
  FROM event_reviews r JOIN ev e ON e.event_id = r.event_id
  WHERE e.genre IS NOT NULL GROUP BY e.genre HAVING count(r.sentiment_score) > 0)"""

GENRE_SENTIMENT_SQL = "WITH " + _GENRE_SENTIMENT_SQL + "\nSELECT genre, sentiment FROM sentiment"


def genre_sentiment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean review sentiment per genre."""
    return market.genre_sentiment(raw(spark, table_dir, "event_reviews"), events(spark, table_dir))


# ---------------------------------------------------------------- event ideas

_IDEAS_SQL = _UNMET_SQL + "," + _GENRE_SENTIMENT_SQL + "," + _DISTINCTIVE_SQL + r""",
growing AS (
  SELECT search_term, growth FROM (
    SELECT *, row_number() OVER (ORDER BY growth DESC, search_term) AS rank FROM (
      SELECT search_term, CAST(l - f AS DOUBLE) / f AS growth FROM (
        SELECT search_term, count(*) FILTER (WHERE month = first_m) AS f,
               count(*) FILTER (WHERE month = last_m) AS l
        FROM (SELECT date_trunc('month', search_date) AS month, search_term FROM search_log
              WHERE search_term IS NOT NULL) s,
             (SELECT min(date_trunc('month', search_date)) AS first_m,
                     max(date_trunc('month', search_date)) AS last_m
              FROM search_log WHERE search_term IS NOT NULL) b
        WHERE first_m <> last_m GROUP BY search_term)
      WHERE f > 0))
  WHERE rank <= 5),
trending AS (
  SELECT g.search_term, s.genre, s.genre || ' ' || g.search_term AS name, 0.8 + 0.2 * s.sentiment AS score
  FROM growing g CROSS JOIN sentiment s
  WHERE s.sentiment > 0.5
    AND (len(list_intersect(list_distinct(regexp_extract_all(lower(g.search_term), '[^\s\p{Z}]+', 0)),
                            list_distinct(regexp_extract_all(lower(s.genre), '[^\s\p{Z}]+', 0)))) > 0
         OR len(list_distinct(regexp_extract_all(lower(g.search_term), '[^\s\p{Z}]+', 0)))
            + len(list_distinct(regexp_extract_all(lower(s.genre), '[^\s\p{Z}]+', 0))) < 5)),
top_city AS (
  SELECT city, genre FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY round(popularity, 9) DESC, genre) AS r FROM grid)
  WHERE r = 1),
unmet_ideas AS (
  SELECT u.genre, 'Premium ' || u.genre || ' Experience' AS name,
         coalesce((SELECT list_sort(list(t.city)) FROM top_city t WHERE t.genre = u.genre),
                  CAST([] AS VARCHAR[])) AS target_regions,
         least(1.0, 0.6 + 0.1 * u.ratio) AS score
  FROM unmet u WHERE u.genre <> 'other' AND u.ratio > 1),
regional AS (
  SELECT d1.city,
         CASE WHEN d2.genre IS NOT NULL THEN d1.city || ' ' || d1.genre || ' meets ' || d2.genre || ' Festival'
              ELSE d1.city || ' ' || d1.genre || ' Showcase' END AS name,
         [d1.city] AS target_regions, 0.7 + 0.15 * d1.lift AS score
  FROM distinctive d1 LEFT JOIN distinctive d2 ON d2.city = d1.city AND d2.rank = 2
  WHERE d1.rank = 1 AND d1.lift > 0.2),
platform AS (
  SELECT platform, platform || '-Inspired ' || genre || ' Event' AS name, 0.75 AS score FROM (
    SELECT platform, genre, row_number() OVER (PARTITION BY platform ORDER BY count(*) DESC, genre) AS r
    FROM social_posts WHERE genre IS NOT NULL GROUP BY platform, genre)
  WHERE r = 1),
conversion AS (
  SELECT search_term, 'Premium ' || search_term || ' Experience' AS name, 0.6 + 0.4 * rate AS score FROM (
    SELECT *, row_number() OVER (ORDER BY rate DESC, search_term) AS r FROM (
      SELECT search_term, avg(CAST(converted_to_booking AS DOUBLE)) AS rate
      FROM search_log WHERE search_term IS NOT NULL GROUP BY search_term)
    WHERE rate IS NOT NULL)
  WHERE r <= 3 AND rate > 0.3)"""

IDEAS_TRENDING_SQL = "WITH " + _IDEAS_SQL + "\nSELECT search_term, genre, name, score FROM trending"
IDEAS_UNMET_DEMAND_SQL = "WITH " + _IDEAS_SQL + "\nSELECT genre, name, target_regions, score FROM unmet_ideas"
IDEAS_REGIONAL_SQL = "WITH " + _IDEAS_SQL + "\nSELECT city, name, target_regions, score FROM regional"
IDEAS_PLATFORM_SQL = "WITH " + _IDEAS_SQL + "\nSELECT platform, name, score FROM platform"
IDEAS_CONVERSION_SQL = "WITH " + _IDEAS_SQL + "\nSELECT search_term, name, score FROM conversion"
EVENT_IDEAS_SQL = "WITH " + _IDEAS_SQL + """,
all_ideas AS (
  SELECT 1 AS rule, name, CAST([] AS VARCHAR[]) AS target_regions, score,
         printf('Pair the fast-growing search ''%s'' with well-reviewed %s events.', search_term, genre)
           AS description FROM trending
  UNION ALL SELECT 2, name, target_regions, score,
         printf('Searches for %s outstrip the events listed; stage it where it is most popular.', genre)
    FROM unmet_ideas
  UNION ALL SELECT 3, name, target_regions, score,
         printf('Fuse the genres that set %s apart from other cities.', city) FROM regional
  UNION ALL SELECT 4, name, CAST([] AS VARCHAR[]), score,
         printf('Build on the genre most mentioned on %s.', platform) FROM platform
  UNION ALL SELECT 5, name, CAST([] AS VARCHAR[]), score,
         printf('Searches for ''%s'' convert well into bookings.', search_term) FROM conversion)
SELECT CAST(row_number() OVER (ORDER BY score DESC, rule, name) AS INTEGER) AS rank,
       CAST(rule AS INTEGER) AS rule, name, description, target_regions, score
FROM all_ideas"""


def _trending(spark, d):
    s = _searches(spark, d)
    return ideas.ideas_trending(trends.fastest_growing_terms(s, 5),
                                market.genre_sentiment(raw(spark, d, "event_reviews"), events(spark, d)))


def _unmet(spark, d):
    s, listings = _searches(spark, d), _listings(spark, d)
    return ideas.ideas_unmet_demand(market.unmet_demand(s, listings, 5), market.top_genre_by_city(listings))


def _regional(spark, d):
    return ideas.ideas_regional(market.distinctive_genres(_listings(spark, d), 3))


def _platform(spark, d):
    return ideas.ideas_platform(trends.top_genre_by_platform(_mentions(spark, d)))


def _conversion(spark, d):
    return ideas.ideas_conversion(trends.search_conversion(_searches(spark, d)), 3)


def ideas_trending(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fast-growing search terms paired with well-reviewed genres."""
    return _trending(spark, table_dir)


def ideas_unmet_demand(spark: SparkSession, table_dir: str) -> DataFrame:
    """Premium experiences for under-supplied genres."""
    return _unmet(spark, table_dir)


def ideas_regional(spark: SparkSession, table_dir: str) -> DataFrame:
    """City festivals of distinctive genres."""
    return _regional(spark, table_dir)


def ideas_platform(spark: SparkSession, table_dir: str) -> DataFrame:
    """One idea per social platform."""
    return _platform(spark, table_dir)


def ideas_conversion(spark: SparkSession, table_dir: str) -> DataFrame:
    """Premium experiences for well-converting search terms."""
    return _conversion(spark, table_dir)


IDEA_WORD_WEIGHTS_SQL = "WITH " + _IDEAS_SQL + r""",
all_ideas AS (
  SELECT name, score FROM trending UNION ALL SELECT name, score FROM unmet_ideas
  UNION ALL SELECT name, score FROM regional UNION ALL SELECT name, score FROM platform
  UNION ALL SELECT name, score FROM conversion),
w AS (SELECT unnest(regexp_extract_all(lower(name), '[\p{L}\p{N}_]{2,}', 0)) AS word,
             CAST(floor(10 * score) AS BIGINT) AS v FROM all_ideas)
SELECT CAST(rank AS INTEGER) AS rank, word, weight FROM (
  SELECT word, sum(v) AS weight, row_number() OVER (ORDER BY sum(v) DESC, word) AS rank FROM w GROUP BY word)
WHERE rank <= 100"""


def idea_word_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Word-cloud weights of the idea names: each word weighted by int(10 × the idea's score)."""
    ranked = ideas.ranked_ideas(_trending(spark, table_dir), _unmet(spark, table_dir),
                                _regional(spark, table_dir), _platform(spark, table_dir),
                                _conversion(spark, table_dir))
    out = trends.weighted_word_counts(ranked, "name", F.floor(F.col("score") * 10).cast("bigint"), 100)
    return out.withColumn("weight", F.col("weight").cast("bigint"))


def event_ideas(spark: SparkSession, table_dir: str) -> DataFrame:
    """All ideas ranked, exported as a CSV file; returns the ranked ideas."""
    ranked = ideas.ranked_ideas(_trending(spark, table_dir), _unmet(spark, table_dir),
                                _regional(spark, table_dir), _platform(spark, table_dir),
                                _conversion(spark, table_dir))
    write_csv(ranked, fresh_output(spark, "event_ideas"), single_file=True)
    return ranked


# ---------------------------------------------------------------- further views

SEARCH_TREND_BY_CITY_SQL = """
WITH c AS (SELECT city, strftime(search_date, '%Y-%m') AS month, search_term, count(*) AS n
           FROM search_log WHERE city IS NOT NULL AND search_term IS NOT NULL GROUP BY 1, 2, 3)
SELECT city, month, search_term, n, n / sum(n) OVER (PARTITION BY city, month) AS share FROM c"""


def search_trend_by_city(spark: SparkSession, table_dir: str) -> DataFrame:
    """Monthly term counts and shares per city."""
    return trends.search_trend_by_city(_searches(spark, table_dir))


ENGAGEMENT_WEIGHTED_HASHTAGS_SQL = r"""
WITH t AS (SELECT unnest(regexp_extract_all(trending_hashtags, '#([\p{L}\p{N}_]+)', 1)) AS hashtag, engagement_score
           FROM social_posts WHERE trending_hashtags IS NOT NULL),
w AS (SELECT hashtag, sum(engagement_score) AS engagement, count(*) AS mentions FROM t GROUP BY hashtag)
SELECT CAST(rank AS INTEGER) AS rank, hashtag, engagement, mentions FROM (
  SELECT *, row_number() OVER (ORDER BY round(engagement, 9) DESC, hashtag) AS rank FROM w)
WHERE rank <= 10"""


def engagement_weighted_hashtags(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ten hashtags carrying the most engagement."""
    return trends.engagement_weighted_hashtags(_mentions(spark, table_dir), 10)


REVIEW_RATING_DISTRIBUTION_SQL = """
WITH ev AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1),
j AS (SELECT e.genre, r.rating FROM event_reviews r JOIN ev e ON e.event_id = r.event_id WHERE e.genre IS NOT NULL)
SELECT genre, count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS valid_ratings,
       count(*) FILTER (WHERE rating IS NOT NULL AND NOT rating BETWEEN 1 AND 5) AS out_of_range,
       avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS mean_rating,
       count(*) FILTER (WHERE rating = 1) AS r1, count(*) FILTER (WHERE rating = 2) AS r2,
       count(*) FILTER (WHERE rating = 3) AS r3, count(*) FILTER (WHERE rating = 4) AS r4,
       count(*) FILTER (WHERE rating = 5) AS r5
FROM j GROUP BY genre"""


def review_rating_distribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rating counts per genre, out-of-range ratings apart."""
    return market.review_rating_distribution(raw(spark, table_dir, "event_reviews"), events(spark, table_dir))


PLATFORM_GENRE_SENTIMENT_SQL = """
SELECT platform, genre, count(*) AS mentions, avg(sentiment_score) AS sentiment
FROM social_posts WHERE genre IS NOT NULL GROUP BY platform, genre"""


def platform_genre_sentiment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mentions and their mean sentiment per platform and genre, to judge each platform's idea."""
    return (raw(spark, table_dir, "social_posts").where("genre is not null").groupBy("platform", "genre")
            .agg(F.count(F.lit(1)).alias("mentions"), F.avg("sentiment_score").alias("sentiment")))
