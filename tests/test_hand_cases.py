"""Hand-worked cases: small inputs whose answers were computed by hand from the formulas."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from encore.operators import articles, clickstream, market, sales, trends
from encore.sources.attendees import home_locations, parse_profiles, profile_quarantine


def _profiles(spark, rows):
    schema = ("user_id string, location string, home_town string, preferences string, bookings int, "
              "avg_distance double, social_connections string, booked_events string")
    return parse_profiles(spark.createDataFrame(rows, schema))


def _events(spark, rows):
    schema = ("event_id string, seq bigint, name string, event_date date, venue string, city string, country string, "
              "lat double, lon double, genre string, popularity double, bookings int, description string")
    return spark.createDataFrame(rows, schema)


def test_literal_parsing_and_quarantine(spark):
    rows = [("u1", "(1.5, -2)", None, "['Rock', 'Hip Hop', 'Rock']", 1, 1.0, "[]", "['E1']"),
            ("u2", "(1.5 -2", None, "['Rock', Jazz]", 1, 1.0, None, "[]"),       # malformed on purpose
            ("u3", None, None, None, None, None, None, None)]
    schema = ("user_id string, location string, home_town string, preferences string, bookings int, "
              "avg_distance double, social_connections string, booked_events string")
    raw = spark.createDataFrame(rows, schema)
    got = {r.user_id: r for r in parse_profiles(raw).collect()}
    assert (got["u1"].lat, got["u1"].lon) == (1.5, -2.0)
    assert got["u1"].preferences == ["Rock", "Hip Hop", "Rock"]
    assert got["u1"].social_connections == []
    assert got["u2"].lat is None and got["u2"].preferences is None
    assert got["u3"].preferences is None
    bad = {r.user_id: r.failed_columns for r in profile_quarantine(raw).collect()}
    assert bad == {"u2": ["location", "preferences"]}


def test_home_town_normalisation(spark):
    rows = [("a", "  Belmi ,Orum "), ("b", "A, State X, B"), ("c", "Solo"), ("d", " \t "), ("e", None),
            ("f", "Tab\tCity,\tLand\n")]
    df = spark.createDataFrame(rows, "user_id string, home_town string")
    got = {r.user_id: (r.city, r.country) for r in home_locations(df).collect()}
    assert got == {"a": ("belmi", "orum"), "b": ("a", "b"), "c": ("solo", ""), "f": ("tab\tcity", "land")}


def test_fastest_growing_terms(spark):
    rows = ([("a", dt.date(2025, 1, 5))] * 2 + [("b", dt.date(2025, 1, 6))] * 4 + [("c", dt.date(2025, 2, 1))]
            + [("a", dt.date(2025, 3, 1))] * 5 + [("c", dt.date(2025, 3, 2))] * 9)
    df = spark.createDataFrame(rows, "search_term string, search_date date")
    got = {r.search_term: r.growth for r in trends.fastest_growing_terms(df, 5).collect()}
    assert got == {"a": 1.5, "b": -1.0}


def test_distinctive_genres_and_regional_idea(spark):
    from encore.operators import ideas
    rows = [("X", "Rock", 0.9), ("Y", "Rock", 0.3), ("Y", "Jazz", 0.6), ("Z", "Jazz", 0.2)]
    listings = spark.createDataFrame(rows, "city string, genre string, popularity double")
    lifts = {(r.city, r.genre): r.lift for r in market.distinctive_genres(listings, 3).collect()}
    assert lifts[("X", "Rock")] == pytest.approx(0.75)
    assert lifts[("X", "Jazz")] == pytest.approx(-0.4)
    idea = {r.city: r for r in ideas.ideas_regional(market.distinctive_genres(listings, 3)).collect()}
    assert idea["X"].name == "X Rock meets Jazz Festival"
    assert idea["X"].score == pytest.approx(0.8125)


def test_unmet_demand_and_premium_idea(spark):
    from encore.operators import ideas
    listings = spark.createDataFrame([("Rock", 1, "X", 0.5), ("Rock", 2, "X", 0.5), ("Jazz", 3, "Y", 0.4)],
                                     "genre string, seq bigint, city string, popularity double")
    searches = spark.createDataFrame([("rock night",)] * 5 + [("yoga",)] * 2, "search_term string")
    got = {r.genre: r.ratio for r in market.unmet_demand(searches, listings, 5).collect()}
    assert got == {"other": 20.0, "Rock": 2.5, "Jazz": 0.0}
    premium = ideas.ideas_unmet_demand(market.unmet_demand(searches, listings, 5), market.top_genre_by_city(listings))
    row = premium.collect()
    assert [(r.name, r.score, r.target_regions) for r in row] == [("Premium Rock Experience", 0.85, ["X"])]


def _sales(spark, rows):
    return spark.createDataFrame(rows, "event_id string, event_category string, ticket_price double, tickets_sold int, "
                                       "event_date date, sentiment_score double, is_anomaly int")


def test_pricing_and_price_curve(spark):
    df = _sales(spark, [("e1", "c", 100.0, 200, dt.date(2025, 1, 1), 0.0, 1)])
    strat = {r.strategy: (r.price, r.attendance, r.revenue) for r in sales.pricing_strategies(df).collect()}
    assert strat["revenue_maximizing"] == pytest.approx((120, 180, 21600))
    assert strat["attendance_maximizing"] == pytest.approx((80, 240, 19200))
    curve = {r.step: r for r in sales.price_response_curve(df).collect()}
    assert (curve[0].price, curve[0].attendance) == pytest.approx((50, 270))
    assert (curve[19].price, curve[19].attendance) == pytest.approx((150, 130))
    best = max(curve.values(), key=lambda r: r.revenue)
    assert best.step == 14 and best.revenue == pytest.approx(20635.73, abs=0.01)


def test_sentiment_buckets_and_rolling(spark):
    scores = [-1.0, -0.5, 0.0, 0.5, 1.0, 1.1]
    df = _sales(spark, [(f"e{i}", "c", 1.0, 1, dt.date(2025, 1, 1 + i), s, 1) for i, s in enumerate(scores)])
    got = [r.bucket for r in sales.sentiment_buckets(df).orderBy("event_id").collect()]
    assert got == [None, "very negative", "negative", "neutral", "positive", None]
    seq = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, None, 8.0]
    df = _sales(spark, [(f"e{i}", "c", 1.0, 1, dt.date(2025, 1, 1 + i), s, 1) for i, s in enumerate(seq)])
    rolled = [r.rolling for r in sales.rolling_sentiment(df).orderBy("event_date").collect()]
    assert rolled == [None, None, None, None, 3.0, 4.0, None, None]


def test_anomaly_months_and_thresholds(spark):
    df = _sales(spark, [("a", "c", 1.0, 1, dt.date(2024, 1, 10), 0.0, -1), ("b", "c", 1.0, 1, dt.date(2024, 3, 3), 0.0, 1)])
    got = {r.month_end: r.anomaly_pct for r in sales.anomaly_rate_by_month(df).collect()}
    assert got == {dt.date(2024, 1, 31): 100.0, dt.date(2024, 2, 29): None, dt.date(2024, 3, 31): 0.0}
    from encore.functions.quantiles import exact_percentiles
    t = spark.createDataFrame([(v,) for v in [1, 2, 4, 8, 100]], "v int")
    row = exact_percentiles(t, "v", [0.1, 0.9]).first()
    assert (row.p0, row.p1) == pytest.approx((1.4, 63.2))


def test_article_similarity_values(spark):
    arts = spark.createDataFrame([(1, 1, 0, 100), (2, 1, 1, 50), (3, 2, 2, 100)],
                                 "article_id bigint, category_id int, seq bigint, words_count int")
    got = {(r.article_id, r.neighbour_id): r.similarity for r in articles.similar_articles(arts, 10).collect()}
    assert got[(1, 2)] == pytest.approx(0.9487, abs=1e-4)
    assert got[(2, 3)] == pytest.approx(0.3162, abs=1e-4)


def test_recency_popularity_weights(spark):
    latest = 1_700_000_000_000
    hour = 3_600_000
    rows = [(1, 7, latest), (1, 7, latest - 23 * hour), (1, 7, latest - 25 * hour)]
    clicks = spark.createDataFrame(rows, "user_id bigint, click_article_id bigint, click_timestamp bigint")
    arts = spark.createDataFrame([(7, 3)], "article_id bigint, category_id int")
    got = clickstream.recency_popularity(clicks, arts, 100).first()
    assert got.score == pytest.approx(2.5) and got.confidence == 1.0 and got.category_id == 3
