"""Neighbour search, reading times, new events and the anomaly model on small skewed made-up rows."""

from __future__ import annotations

import math
import os
import random
import statistics
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from encore.functions.quantiles import group_medians
from encore.functions.ranking import next_in_group
from encore.operators import anomaly_model, new_events, reading
from encore.plans import recommend
from encore.tables import SCHEMAS, read_table


def _all_pairs(rows: list[tuple], k: int) -> dict:
    """The k best neighbours of each item by comparing all vectors."""
    vectors: dict = defaultdict(dict)
    for item, feature, weight in rows:
        if weight:
            vectors[item][feature] = weight
    length = {item: math.sqrt(sum(w * w for w in vector.values())) for item, vector in vectors.items()}
    best = {}
    for item, own in vectors.items():
        scored = [(-round(sum(own[f] * other[f] for f in own.keys() & other.keys()) / length[item] / length[name], 9), name, len(own.keys() & other.keys()))
                  for name, other in vectors.items() if name != item and own.keys() & other.keys()]
        best |= {(item, rank): (name, shared, -score) for rank, (score, name, shared) in enumerate(sorted(scored)[:k], 1)}
    return best


def _clicks(spark, rows):
    """Made-up clicks of (user, session, article, milliseconds)."""
    return spark.createDataFrame([(user, session, 0, 1, article, at, 4, 1, None, None, 0) for user, session, article, at in rows], SCHEMAS["click_log"])


def test_articles_of_a_very_long_session(spark):
    rng = random.Random(2)
    rows = [(5, 1, article, article) for article in range(80)] + [(5, 2, article, article) for article in range(0, 80, 2)]
    rows += [(user, 1, article, at) for user in range(10, 60) for at, article in enumerate([7, *rng.choices(range(100), k=2)])]
    got = {(r.article_id, r["rank"]): (r.neighbour_id, r.shared_sessions) for r in reading.co_read_articles(_clicks(spark, rows), 3).collect()}
    pairs = sorted({(article, (user, session), 1) for user, session, article, _ in rows})
    assert got == {key: value[:2] for key, value in _all_pairs(pairs, 3).items()}


def test_next_row_across_tasks(spark):
    rng = random.Random(3)
    rows = [(group, rng.randint(0, 1000)) for group in ["hot"] * 300 + ["a", "b", "b", "c"]]
    df = spark.createDataFrame(rows, "of string, at int").repartition(7)
    got = sorted((r["of"], r["at"], -1 if r.following is None else r.following) for r in next_in_group(df, ["of"], ["at"], "at", "following").collect())
    want = []
    for group in ("hot", "a", "b", "c"):
        places = sorted(at for of, at in rows if of == group)
        want += [(group, at, after) for at, after in zip(places, [*places[1:], -1])]
    assert got == sorted(want)
    medians = {r["of"]: r["median"] for r in group_medians(df, "of", "at").collect()}
    assert medians == {group: statistics.median(at for of, at in rows if of == group) for group in ("hot", "a", "b", "c")}


def test_exits_are_as_many_as_sessions(spark, sf001):
    clicks = read_table(spark, sf001, "click_log")
    exits = reading.article_engagement(clicks).agg(F.sum("exits")).first()[0]
    assert exits == clicks.select("user_id", "session_id").distinct().count()


def test_front_page_after_days_without_clicks(spark):
    day = 86_400_000
    clicks = _clicks(spark, [(1, 1, 3, 10 * day), (1, 1, 3, 10 * day + 1), (1, 1, 1, 10 * day), (2, 1, 99, 13 * day), (2, 1, 99, 13 * day),
                             (2, 1, 99, 13 * day), (2, 1, 2, 14 * day)])
    articles = spark.createDataFrame([(1, 9, 5, 1, 1), (2, 8, 5, 2, 1), (3, 7, 6, 11 * day, 1)], SCHEMAS["article_meta"])
    got = defaultdict(list)
    for r in reading.front_page_by_day(clicks, articles, 2).orderBy("day", "rank").collect():
        got[r.day.day, r.source].append(r.article_id)
    # Article 99 is not in the catalog, so it takes a place of the last page without being shown.
    assert got == {(11, "newest"): [2, 1], (12, "popular"): [3, 1], (13, "popular"): [3, 1], (14, "popular"): [3, 1], (15, "popular"): [3]}


def test_search_by_blocks_finds_the_same_events(spark, sf001):
    given = recommend.inputs(spark, sf001)
    users = given.rsvps.where("interested = 1").select("user").distinct()
    liked = given.rsvps.where("interested = 1").select("user", "event").distinct()
    whole, blocks = (sorted((r.user, r.event, round(r.predicted_interest, 9)) for r in new_events.best_by_text(
        given, users, liked, 5, size=size).collect()) for size in (10_000, 25))
    assert whole == blocks and len(whole) > 1000


def test_anomalous_sales_come_first(spark):
    sales = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "box_office")
    scored = {r.event_id: r.anomaly_probability for r in anomaly_model.anomaly_scores(sales).collect()}
    later = F.col("event_date") >= F.lit(anomaly_model.CUTOFF)
    labels = {r.event_id: r.is_anomaly for r in sales.where(later).collect()}
    assert scored.keys() == labels.keys() and all(0 <= p <= 1 for p in scored.values())
    odd, usual = ([scored[event] for event, label in labels.items() if label == kind] for kind in (-1, 1))
    assert sum((a > b) + 0.5 * (a == b) for a in odd for b in usual) >= 0.85 * len(odd) * len(usual)
    hidden = sales.withColumn("anomaly_score", F.lit(0.0)).withColumn("is_anomaly", F.when(~later, F.col("is_anomaly")))
    assert {r.event_id: r.anomaly_probability for r in anomaly_model.anomaly_scores(hidden).collect()} == pytest.approx(scored)


def test_anomaly_scores_without_examples(spark, odd):
    sales = read_table(spark, odd, "box_office")
    usual = anomaly_model.anomaly_scores(sales.where("is_anomaly = 1 or event_date >= '2026-01-01'"))
    assert [r[0] for r in usual.select("anomaly_probability").distinct().collect()] == [0.0]
    unpriced = anomaly_model.anomaly_scores(sales.withColumn("ticket_price", F.lit(None).cast("double")))
    assert unpriced.where("anomaly_probability is null").count() == 0 < unpriced.count()
    assert anomaly_model.anomaly_scores(sales.limit(0)).count() == 0


def test_shown_events_without_any_signal_come_last(spark, sf0001):
    given = recommend.inputs(spark, sf0001)
    shown = spark.createDataFrame([("nobody", "E1"), ("nobody", "E0"), ("nobody", "E1")], "user string, event string")
    got = new_events.rank_shown_events(replace(given, users=shown.select("user").distinct()), shown).orderBy("rank").collect()
    assert [(r.event, r.predicted_interest, r.source) for r in got] == [("E0", 0.0, "content"), ("E1", 0.0, "content")]
