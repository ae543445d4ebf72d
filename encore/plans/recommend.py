"""Jobs: collaborative, content, hybrid and location-priority event recommendation, the batch
run for requested users, and the evaluation of recommenders on later interest.

Each job takes ``(spark, table_dir)``; the ``*_SQL`` constants state results in plain SQL
(by brute force, e.g. all user pairs) and are used by the tests as an independent check.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import collaborative as cf
from encore.operators import content
from encore.operators import hybrid, new_events, scorecards
from encore.plans.common import events, listing_locations as listing_locs, profiles, raw, user_locations
from encore.session import fresh_output
from encore.sources.sinks import commit_write, read_csv, write_csv


def inputs(spark: SparkSession, table_dir: str, rsvps: DataFrame | None = None) -> hybrid.RecommenderInputs:
    rs = raw(spark, table_dir, "rsvps") if rsvps is None else rsvps
    return hybrid.RecommenderInputs(rs, user_locations(spark, table_dir), listing_locs(spark, table_dir),
                                    content.tfidf(events(spark, table_dir)))


# ---------------------------------------------------------------- locations and friends

ATTENDEE_HOME_LOCATIONS_SQL = r"""
WITH parts AS (
  SELECT user_id, list_transform(string_split(home_town, ','),
                                 lambda p: lower(regexp_replace(p, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS p
  FROM attendees
  WHERE home_town IS NOT NULL AND regexp_replace(home_town, '[\s\p{Z}]+', '', 'g') <> '')
SELECT user_id, p[1] AS city, CASE WHEN len(p) >= 2 THEN p[len(p)] ELSE '' END AS country FROM parts"""

LISTING_LOCATIONS_SQL = """
WITH ev AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1)
SELECT event_id, coalesce(lower(city), '') AS city, coalesce(lower(country), '') AS country FROM ev
WHERE coalesce(lower(city), '') <> '' OR coalesce(lower(country), '') <> ''"""


def attendee_home_locations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lower-case (city, country) of each attendee's home town."""
    return user_locations(spark, table_dir)


def listing_locations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lower-case (city, country) of each listed event."""
    return listing_locs(spark, table_dir)


LOCAL_EVENT_COUNTS_SQL = "WITH u AS (" + ATTENDEE_HOME_LOCATIONS_SQL.replace("WITH parts AS", "WITH parts2 AS").replace(
    "FROM parts", "FROM parts2") + "), e AS (" + LISTING_LOCATIONS_SQL + """)
SELECT u.user_id,
       CAST(CASE WHEN u.city <> '' THEN (SELECT count(*) FROM e WHERE e.city = u.city) ELSE 0 END AS BIGINT) AS same_city,
       CAST(CASE WHEN u.country <> '' THEN (SELECT count(*) FROM e WHERE e.country = u.country AND e.city <> u.city)
            ELSE 0 END AS BIGINT) AS same_country
FROM u"""


def local_event_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Events in each located user's city and elsewhere in their country."""
    return cf.local_event_counts(user_locations(spark, table_dir), listing_locs(spark, table_dir))


_EDGES_SQL = r"""
edges AS (SELECT DISTINCT user, friend FROM (
  SELECT user, unnest(list_distinct(regexp_extract_all(friends, '[^\s\p{Z}]+', 0)[1:50])) AS friend
  FROM friend_lists WHERE friends IS NOT NULL))"""

FRIEND_EDGES_SQL = "WITH " + _EDGES_SQL + "\nSELECT user, friend FROM edges"

FRIEND_LIKED_EVENTS_SQL = "WITH " + _EDGES_SQL + """
SELECT DISTINCT e.user, r.event FROM edges e JOIN rsvps r ON r.user = e.friend WHERE r.interested = 1"""


def friend_edges(spark: SparkSession, table_dir: str) -> DataFrame:
    """Directed friend edges, first 50 tokens per list."""
    return cf.friend_edges(raw(spark, table_dir, "friend_lists"), 50)


def friend_liked_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Events a user's friends are interested in."""
    edges = cf.friend_edges(raw(spark, table_dir, "friend_lists"), 50)
    return cf.friend_liked_events(edges, raw(spark, table_dir, "rsvps"))


FRIEND_EVENT_INTEREST_SQL = """
WITH edges AS (SELECT DISTINCT user, unnest(regexp_extract_all(friends, '[^\\s]+')) AS friend FROM friend_lists),
liked AS (SELECT DISTINCT user AS friend, event FROM rsvps WHERE interested = 1)
SELECT user, event, count(*) AS friends FROM edges JOIN liked USING (friend) GROUP BY user, event"""


def friend_event_interest(spark: SparkSession, table_dir: str) -> DataFrame:
    """All events that any of a user's friends is interested in, with the number of friends."""
    return cf.friend_event_interest(raw(spark, table_dir, "friend_lists"), raw(spark, table_dir, "rsvps"))


# ---------------------------------------------------------------- collaborative filtering

INTERACTION_WEIGHTS_SQL = """
SELECT user, event, CAST(coalesce(sum(coalesce(interested, 0)), 0) AS BIGINT) AS weight
FROM rsvps GROUP BY user, event"""

_SIMILAR_SQL = """
w AS (SELECT user, event, sum(coalesce(interested, 0)) AS weight FROM rsvps GROUP BY user, event),
nw AS (SELECT * FROM w WHERE weight <> 0),
norms AS (SELECT user, sqrt(sum(weight * weight)) AS norm FROM nw GROUP BY user),
dots AS (SELECT a.user, b.user AS neighbour, sum(a.weight * b.weight) AS dot
         FROM nw a JOIN nw b ON a.event = b.event AND a.user <> b.user GROUP BY a.user, b.user),
sims AS (SELECT d.user, d.neighbour, d.dot / (n1.norm * n2.norm) AS similarity
         FROM dots d JOIN norms n1 ON n1.user = d.user JOIN norms n2 ON n2.user = d.neighbour),
neighbours AS (
  SELECT user, CAST(rank AS INTEGER) AS rank, neighbour, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY user ORDER BY round(similarity, 9) DESC, neighbour) AS rank
    FROM sims WHERE similarity > 0)
  WHERE rank <= 30)"""

SIMILAR_ATTENDEES_SQL = "WITH " + _SIMILAR_SQL + "\nSELECT * FROM neighbours"

_LOCS_SQL = """
uloc AS (""" + ATTENDEE_HOME_LOCATIONS_SQL.replace("WITH parts AS", "WITH parts3 AS").replace(
    "FROM parts", "FROM parts3") + """),
eloc AS (""" + LISTING_LOCATIONS_SQL.replace("WITH ev AS", "WITH ev3 AS").replace("FROM ev\n", "FROM ev3\n") + ")"

CF_RECOMMENDATIONS_SQL = "WITH " + _SIMILAR_SQL + "," + _LOCS_SQL + """,
contrib AS (SELECT n.user, w.event AS event_id, sum(n.similarity * w.weight) AS cf_score
            FROM neighbours n JOIN w ON w.user = n.neighbour GROUP BY n.user, w.event),
unseen AS (SELECT c.* FROM contrib c WHERE c.cf_score > 0
           AND NOT EXISTS (SELECT 1 FROM nw WHERE nw.user = c.user AND nw.event = c.event_id)),
cut AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user ORDER BY round(cf_score, 9) DESC, event_id) AS r
                       FROM unseen) WHERE r <= 10),
scored AS (
  SELECT c.user, c.event_id, c.cf_score,
         (CASE WHEN u.city = e.city AND u.city <> '' THEN 0.7 ELSE 0.0 END)
         + (CASE WHEN u.country = e.country AND u.country <> '' THEN 0.3 ELSE 0.0 END) AS location_score
  FROM cut c LEFT JOIN uloc u ON u.user_id = c.user LEFT JOIN eloc e ON e.event_id = c.event_id)
SELECT user, CAST(rank AS INTEGER) AS rank, event_id, predicted_interest, coalesce(location_score, 0.0) AS location_score
FROM (SELECT *, cf_score * (1 + 0.5 * coalesce(location_score, 0.0)) AS predicted_interest,
             row_number() OVER (PARTITION BY user ORDER BY round(cf_score * (1 + 0.5 * coalesce(location_score, 0.0)), 9) DESC,
                                event_id) AS rank
      FROM scored)
WHERE rank <= 5"""


def interaction_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sparse user × event interest weights."""
    return cf.interaction_weights(raw(spark, table_dir, "rsvps"))


def similar_attendees(spark: SparkSession, table_dir: str) -> DataFrame:
    """Thirty most similar users of every user by cosine of interest vectors."""
    return cf.similar_users(cf.interaction_weights(raw(spark, table_dir, "rsvps")), 30)


def cf_recommendations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Collaborative-filtering recommendations with a location boost."""
    return hybrid.cf_recs(inputs(spark, table_dir), 5)


# ---------------------------------------------------------------- content

_STOP_LIST_SQL = ", ".join("'" + w + "'" for w in content.ENGLISH_STOP_WORDS)

_TFIDF_SQL = r"""
ev AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1),
docs AS (SELECT event_id, coalesce(name, '') || ' ' || coalesce(description, '') AS text FROM ev),
toks AS (SELECT event_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}', 0)) AS term FROM docs),
counts AS (SELECT event_id, term, count(*) AS tf FROM toks WHERE term NOT IN (""" + _STOP_LIST_SQL + r""")
           GROUP BY event_id, term),
vocab AS (SELECT term FROM counts GROUP BY term ORDER BY sum(tf) DESC, term LIMIT 30),
iv AS (SELECT c.* FROM counts c JOIN vocab v ON v.term = c.term),
dfs AS (SELECT term, count(*) AS df FROM iv GROUP BY term),
rawv AS (SELECT iv.event_id, iv.term,
                iv.tf * (ln((1.0 + (SELECT count(*) FROM docs)) / (1.0 + dfs.df)) + 1) AS r
         FROM iv JOIN dfs ON dfs.term = iv.term),
tfidf AS (SELECT event_id, term, r / sqrt(sum(r * r) OVER (PARTITION BY event_id)) AS weight FROM rawv)"""

LISTING_TFIDF_SQL = "WITH " + _TFIDF_SQL + "\nSELECT event_id, term, weight FROM tfidf WHERE weight > 0"

_PROFILE_SQL = _TFIDF_SQL + """,
likes AS (SELECT user, event, seq FROM (
            SELECT user, event, seq, row_number() OVER (PARTITION BY user ORDER BY seq, event) AS r
            FROM (SELECT DISTINCT ON (seq) * FROM rsvps WHERE interested = 1 ORDER BY seq))
          WHERE r <= 10),
nlikes AS (SELECT user, count(*) AS c FROM likes GROUP BY user),
profile AS (SELECT l.user, t.term, sum(t.weight) / n.c AS weight
            FROM likes l JOIN tfidf t ON t.event_id = l.event JOIN nlikes n ON n.user = l.user
            GROUP BY l.user, t.term, n.c HAVING sum(t.weight) <> 0)"""

CONTENT_PROFILES_SQL = "WITH " + _PROFILE_SQL + "\nSELECT user, term, weight FROM profile"

_TEXT_MATCH_SQL = """,
pn AS (SELECT user, sqrt(sum(weight * weight)) AS n FROM profile GROUP BY user),
en AS (SELECT event_id, sqrt(sum(weight * weight)) AS n FROM tfidf GROUP BY event_id),
dots AS (SELECT p.user, t.event_id, sum(p.weight * t.weight) AS dot
         FROM profile p JOIN tfidf t ON t.term = p.term JOIN cands c ON c.event = t.event_id
         GROUP BY p.user, t.event_id),
sims AS (SELECT d.user, d.event_id, d.dot / (pn.n * en.n + 1e-8) AS sim
         FROM dots d JOIN pn ON pn.user = d.user JOIN en ON en.event_id = d.event_id
         WHERE NOT EXISTS (SELECT 1 FROM likes l WHERE l.user = d.user AND l.event = d.event_id)),
scored AS (
  SELECT s.user, s.event_id,
         coalesce((CASE WHEN u.city = e.city AND u.city <> '' THEN 0.7 ELSE 0.0 END)
                  + (CASE WHEN u.country = e.country AND u.country <> '' THEN 0.3 ELSE 0.0 END), 0.0)
           AS location_score, s.sim
  FROM sims s LEFT JOIN uloc u ON u.user_id = s.user LEFT JOIN eloc e ON e.event_id = s.event_id)
SELECT user, CAST(rank AS INTEGER) AS rank, event_id, predicted_interest, location_score FROM (
  SELECT *, sim * (1 + location_score) AS predicted_interest,
         row_number() OVER (PARTITION BY user ORDER BY round(sim * (1 + location_score), 9) DESC, event_id) AS rank
  FROM scored WHERE sim * (1 + location_score) > 0)
WHERE rank <= 5"""

CONTENT_RECOMMENDATIONS_SQL = "WITH " + _PROFILE_SQL + "," + _LOCS_SQL + """,
cands AS (SELECT event FROM rsvps GROUP BY event ORDER BY min(seq), event LIMIT 1000)""" + _TEXT_MATCH_SQL

CATALOG_RECOMMENDATIONS_SQL = "WITH " + _TFIDF_SQL + "," + _LOCS_SQL + """,
likes AS (SELECT user, event FROM (SELECT DISTINCT ON (seq) * FROM rsvps WHERE interested = 1 ORDER BY seq)),
nlikes AS (SELECT user, count(*) AS c FROM likes GROUP BY user),
profile AS (SELECT l.user, t.term, sum(t.weight) / n.c AS weight
            FROM likes l JOIN tfidf t ON t.event_id = l.event JOIN nlikes n ON n.user = l.user
            GROUP BY l.user, t.term, n.c),
cands AS (SELECT event_id AS event FROM ev)""" + _TEXT_MATCH_SQL


def listing_tfidf(spark: SparkSession, table_dir: str) -> DataFrame:
    """TF-IDF weights of each listing's text over a 30-term vocabulary."""
    return content.tfidf(events(spark, table_dir)).select("event_id", "term", "weight")


def listing_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Thirty-dimensional SVD embedding of every listing."""
    return content.embeddings(events(spark, table_dir))


def content_profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean TF-IDF vector of each user's first ten liked events."""
    prof = content.content_profiles(raw(spark, table_dir, "rsvps"), content.tfidf(events(spark, table_dir)))
    return prof.select("user", "term", "weight")


def content_recommendations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Content-based recommendations with a location boost."""
    return hybrid.content_recs(inputs(spark, table_dir), 5)


def catalog_recommendations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five events of the whole catalog closest in text to everything a user liked."""
    given = inputs(spark, table_dir)
    return content.catalog_recommendations(given.rsvps, given.vectors, given.user_locs, given.event_locs)


# ---------------------------------------------------------------- hybrid and location priority

def hybrid_recommendations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Collaborative recommendations filled from content ones."""
    return hybrid.hybrid_recommendations(inputs(spark, table_dir), 5)


def location_priority_recommendations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Recommendations with the user's own city first, then country."""
    return hybrid.location_priority_recommendations(inputs(spark, table_dir), 5)


def batch_recommendations(spark: SparkSession, table_dir: str, batches: int = 4,
                          out: str | None = None) -> DataFrame:
    """Ten events for every requested user, written as a header CSV of (user, event).

    Users are split into ``batches`` groups by a hash of the user id; each group is one job
    whose output is committed on its own, so a re-run with the same ``out`` folder skips the
    groups already written and never writes a user twice. Returns (user, rank, event).
    """
    out = out or fresh_output(spark, "batch_recommendations")
    targets = raw(spark, table_dir, "target_users").select("user").distinct()
    shared = inputs(spark, table_dir)
    for b in range(batches):
        part = targets.where(F.pmod(F.xxhash64("user"), F.lit(batches)) == b)
        ranked = f"{out}/ranked/batch={b}"
        if _committed(spark, ranked) is None:
            # Interest weights and text vectors are computed once; neighbours only for this group.
            inp = replace(shared, users=part, _weights=shared.weights, _vectors=shared.vectors, _neighbours=None)
            commit_write(hybrid.batch_recommendations(inp, part, 10), ranked, "parquet")
        written = spark.read.parquet(_committed(spark, ranked))
        write_csv(written.select("user", "event"), f"{out}/csv/batch={b}")
    return spark.read.parquet(*[_committed(spark, f"{out}/ranked/batch={b}") for b in range(batches)])


_TWO_SIGNALS_SQL = "WITH " + _SIMILAR_SQL + "," + _TFIDF_SQL + "," + _LOCS_SQL + """,
likes AS (SELECT user, event FROM (SELECT DISTINCT ON (seq) * FROM rsvps WHERE interested = 1 ORDER BY seq)),
nlikes AS (SELECT user, count(*) AS c FROM likes GROUP BY user),
profile AS (SELECT l.user, t.term, sum(t.weight) / n.c AS weight
            FROM likes l JOIN tfidf t ON t.event_id = l.event JOIN nlikes n ON n.user = l.user GROUP BY l.user, t.term, n.c),
pn AS (SELECT user, sqrt(sum(weight * weight)) AS pn FROM profile GROUP BY user),
en AS (SELECT event_id AS event, sqrt(sum(weight * weight)) AS en FROM tfidf GROUP BY event_id),
cf AS (SELECT n.user, w.event, sum(n.similarity * w.weight) AS score FROM neighbours n JOIN w ON w.user = n.neighbour
       WHERE n.user IN (SELECT user FROM target_users) GROUP BY n.user, w.event),
texts AS (SELECT p.user, t.event_id AS event, sum(p.weight * t.weight) AS dot FROM profile p JOIN tfidf t ON t.term = p.term
          WHERE p.user IN (SELECT user FROM target_users) GROUP BY p.user, t.event_id),
placed AS (
  SELECT c.user, c.event, coalesce((CASE WHEN u.city = e.city AND u.city <> '' THEN 0.7 ELSE 0 END)
                                   + (CASE WHEN u.country = e.country AND u.country <> '' THEN 0.3 ELSE 0 END), 0)::DOUBLE AS location_score
  FROM candidates c LEFT JOIN uloc u ON u.user_id = c.user LEFT JOIN eloc e ON e.event_id = c.event),
scored AS (
  SELECT user, event, location_score, CASE WHEN score > 0 THEN 'cf' ELSE 'content' END AS source,
         CASE WHEN score > 0 THEN score * (1 + 0.5 * location_score) * (1 + location_score)
              ELSE coalesce(dot / (pn * en + 1e-8), 0) * (1 + location_score) END AS predicted_interest
  FROM placed LEFT JOIN cf USING (user, event) LEFT JOIN texts USING (user, event) LEFT JOIN pn USING (user) LEFT JOIN en USING (event))"""
_RANKED_SQL = "row_number() OVER (PARTITION BY user ORDER BY source, round(predicted_interest, 9) DESC, event)"

SHOWN_EVENT_RANKING_SQL = _TWO_SIGNALS_SQL.replace(
    "placed AS", "candidates AS (SELECT DISTINCT user, event FROM target_users),\nplaced AS") + f"""
SELECT user, event, {_RANKED_SQL}::INT AS rank, predicted_interest, location_score, source FROM scored"""

NEW_EVENT_RECOMMENDATIONS_SQL = _TWO_SIGNALS_SQL.replace("placed AS", """candidates AS (
  SELECT user, event_id AS event FROM (SELECT DISTINCT user FROM target_users), ev
  EXCEPT SELECT user, event FROM target_users EXCEPT SELECT user, event FROM rsvps WHERE interested = 1),
placed AS""") + f""",
pool AS (SELECT *, {_RANKED_SQL} AS place FROM scored WHERE predicted_interest > 0 QUALIFY place <= 20)
SELECT user, rank::INT AS rank, event, predicted_interest, source FROM (
  SELECT *, row_number() OVER (PARTITION BY user ORDER BY CASE WHEN location_score >= 0.7 THEN 1 WHEN location_score > 0 THEN 2 ELSE 3 END,
                               place) AS rank FROM pool)
WHERE rank <= 10"""


def shown_event_ranking(spark: SparkSession, table_dir: str) -> DataFrame:
    """The events each requested user was shown, by likely interest."""
    shown = raw(spark, table_dir, "target_users")
    return new_events.rank_shown_events(replace(inputs(spark, table_dir), users=shown.select("user").distinct()), shown)


def new_event_recommendations(spark: SparkSession, table_dir: str, batches: int = 1, out: str | None = None) -> DataFrame:
    """Ten new events of the whole catalog for every requested user, written as a header CSV of (user, event).

    Users are split into ``batches`` groups. Each is committed on its own, so a re-run with the same
    ``out`` folder goes on where the last one stopped. Returns (user, rank, event, predicted_interest, source).
    """
    out = out or fresh_output(spark, "new_event_recommendations")
    shown = raw(spark, table_dir, "target_users")
    shared, catalog = inputs(spark, table_dir), events(spark, table_dir)
    for b in range(batches):
        part = shown.where(F.pmod(F.xxhash64("user"), F.lit(batches)) == b)
        ranked = f"{out}/ranked/batch={b}"
        if _committed(spark, ranked) is None:
            given = replace(shared, users=part.select("user").distinct(), _weights=shared.weights, _vectors=shared.vectors, _neighbours=None)
            commit_write(new_events.recommend_new_events(given, part, catalog), ranked, "parquet")
        write_csv(spark.read.parquet(_committed(spark, ranked)).select("user", "event"), f"{out}/csv/batch={b}")
    return spark.read.parquet(*(_committed(spark, f"{out}/ranked/batch={b}") for b in range(batches)))


EVENT_SCORECARD_SQL = r"""
WITH ev AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1),
answers AS (SELECT event, user, arg_max(coalesce(interested, 0), (responded_at, seq)) AS interested FROM rsvps GROUP BY event, user),
responses AS (SELECT event AS event_id, count(*) AS responded, count(*) FILTER (interested = 1) AS interested FROM answers GROUP BY event),
bookings AS (SELECT event_id, count(DISTINCT user_id) AS booked
             FROM (SELECT user_id, unnest(regexp_extract_all(booked_events, '[^\[\], '']+')) AS event_id FROM attendees) GROUP BY event_id),
rated AS (SELECT event_id, count(*) AS reviews, avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating, avg(sentiment_score) AS mean_sentiment
          FROM event_reviews GROUP BY event_id)
SELECT event_id, name, genre, coalesce(responded, 0) AS responded, coalesce(interested, 0) AS interested, coalesce(booked, 0) AS booked,
       coalesce(reviews, 0) AS reviews, mean_rating, mean_sentiment
FROM ev LEFT JOIN responses USING (event_id) LEFT JOIN bookings USING (event_id) LEFT JOIN rated USING (event_id)"""


def event_scorecard(spark: SparkSession, table_dir: str) -> DataFrame:
    """Responses, bookings, ratings and sentiment of every listed event."""
    return scorecards.event_scorecard(events(spark, table_dir), raw(spark, table_dir, "rsvps"), profiles(spark, table_dir),
                                      raw(spark, table_dir, "event_reviews"))


def _committed(spark: SparkSession, path: str) -> str:
    from encore.sources.sinks import committed_attempt
    return committed_attempt(spark, path)


def read_batch_csv(spark: SparkSession, out: str, batches: int = 4) -> DataFrame:
    """The (user, event) CSV rows of a batch run, all groups."""
    return read_csv(spark, [_committed(spark, f"{out}/csv/batch={b}") for b in range(batches)],
                    "user string, event string")


# ---------------------------------------------------------------- evaluation

def recommendation_hit_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hybrid recommender (n = k = 10) trained before 2026 against likes from 2026 on."""
    rsvps = raw(spark, table_dir, "rsvps")
    train, truth = hybrid.split_by_time(rsvps)
    recs = hybrid.hybrid_recommendations(inputs(spark, table_dir, train), 10)
    cohort = train.select("user").distinct()
    return hybrid.hit_rates(recs, truth, cohort, 10)


def recommender_comparison(spark: SparkSession, table_dir: str) -> DataFrame:
    """Standard against location-priority recommender (n = k = 5) on located users with later likes."""
    rsvps = raw(spark, table_dir, "rsvps")
    train, truth = hybrid.split_by_time(rsvps)
    inp = inputs(spark, table_dir, train)
    located = inp.user_locs.select(F.col("user_id").alias("user"))
    cohort = (train.select("user").distinct().join(located, "user", "left_semi")
                   .join(truth.select("user"), "user", "left_semi"))
    standard = hybrid.hit_rates(hybrid.hybrid_recommendations(inp, 5), truth, cohort, 5)
    priority = hybrid.hit_rates(hybrid.location_priority_recommendations(inp, 5), truth, cohort, 5)
    cols = ["approach", "users", "interest_rate", "location_rate"]
    return (standard.withColumn("approach", F.lit("standard")).select(*cols)
            .unionByName(priority.withColumn("approach", F.lit("location_priority")).select(*cols)))
