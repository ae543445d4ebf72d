"""Properties checked against brute force on generated inputs with skew and odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.functions.quantiles import exact_percentiles
from encore.functions.ranking import global_rank
from encore.operators import articles, clickstream, collaborative, sales, segments
from encore.plans import clicks as click_jobs
from encore.plans import recommend


def _vincenty_py(lat1, lon1, lat2, lon2):
    a, f = 6378137.0, 1 / 298.257223563
    b = a * (1 - f)
    big_l = math.radians(lon2 - lon1)
    u1, u2 = math.atan((1 - f) * math.tan(math.radians(lat1))), math.atan((1 - f) * math.tan(math.radians(lat2)))
    su1, cu1, su2, cu2 = math.sin(u1), math.cos(u1), math.sin(u2), math.cos(u2)
    lam = big_l
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
        if ss == 0:
            return 0.0
        cs = su1 * su2 + cu1 * cu2 * cl
        sig = math.atan2(ss, cs)
        sa = cu1 * cu2 * sl / ss
        c2a = 1 - sa * sa
        c2m = cs - 2 * su1 * su2 / c2a if c2a else 0.0
        c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev, lam = lam, big_l + (1 - c) * f * sa * (sig + c * ss * (c2m + c * cs * (-1 + 2 * c2m * c2m)))
        if abs(lam - prev) < 1e-14:
            break
    usq = c2a * (a * a - b * b) / (b * b)
    aa = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
    bb = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
    ds = bb * ss * (c2m + bb / 4 * (cs * (-1 + 2 * c2m * c2m) - bb / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    return b * aa * (sig - ds) / 1609.344


def test_equal_articles_are_ranked_by_id(spark):
    from encore.operators import clickstream
    from encore.tables import SCHEMAS
    day = 86_400_000
    # Made-up clicks: every article is read once on each of the same days, in another order.
    rows = [(1, 1, 0, 1, article, at * day, 4, 1, 1, 1, 0) for article in range(60) for at in random.Random(article).sample(range(30), 30)]
    clicks = spark.createDataFrame(rows, SCHEMAS["click_log"]).repartition(9)
    articles = spark.createDataFrame([], SCHEMAS["article_meta"])
    assert [r.article_id for r in clickstream.recency_popularity(clicks, articles, 60).orderBy("rank").collect()] == list(range(60))


def _rsvps_with_hot_event(spark, seed=5):
    rng = random.Random(seed)
    rows, seq = [], 0
    for u in range(60):
        for e in rng.sample(range(40), rng.randint(1, 6)):
            seq += 1
            rows.append((f"u{u}", f"e{e}", rng.choice([1, 1, 0, None]), seq))
        for hot in ("HOT", "WARM"):
            if rng.random() < (0.8 if hot == "HOT" else 0.5):
                seq += 1
                rows.append((f"u{u}", hot, rng.choice([1, 1, 1, 0]), seq))
        if rng.random() < 0.2:           # the same answer delivered twice
            rows.append(rows[-1])
    return spark.createDataFrame(rows, "user string, event string, interested int, seq bigint")


def test_tied_neighbours_of_a_hot_event_come_by_id(spark):
    rows = [(f"{first}{i}", "HOT", 1, i) for i in range(6) for first in "za"]
    weights = collaborative.interaction_weights(spark.createDataFrame(rows, "user string, event string, interested int, seq bigint"))
    got = collaborative.similar_users(weights, 3).where("user = 'z5'").orderBy("rank").collect()
    assert [r.neighbour for r in got] == ["a0", "a1", "a2"]


def test_report_for_readers_with_and_without_clicks(spark):
    from encore.operators import clickstream
    from encore.tables import SCHEMAS
    hour = 3_600_000
    # Made-up clicks: reader 1 reads article 10 twice, reader 2 article 11 once, without a known place.
    clicks = spark.createDataFrame([(1, 1, 0, 2, 10, 0, 4, 1, 7, 8, 0), (1, 1, 0, 2, 10, hour, 4, 1, 7, 8, 1),
                                    (2, 2, 0, 5, 11, 49 * hour, 4, 3, None, None, 49)], SCHEMAS["click_log"])
    articles = spark.createDataFrame([(10, 1, 5, 0, 100), (11, 2, 6, 1, 100)],
                                     "article_id bigint, seq bigint, category_id int, created_at_ts bigint, words_count int")
    assert clickstream.least_active_reader(clicks) == 2
    for reader in (2, 99):
        row = clickstream.reader_report(clicks, articles, reader).first()
        assert row.user_id == reader and row.recommended_articles == [10, 11]
        assert [tuple(place) for place in row.locations] == [(7, 8, 2)]
        assert row.peak_days[:2] == ["Thursday", "Saturday"] and row.device == 1 and row.popular_categories == [5, 6]
    assert clickstream.reader_report(clicks.limit(0), articles, 1).first().recommended_articles == [11, 10]


def test_cf_never_recommends_seen_events(spark):
    rs = _rsvps_with_hot_event(spark, 9)
    weights = collaborative.interaction_weights(rs)
    locs = spark.createDataFrame([], "user_id string, city string, country string")
    evl = spark.createDataFrame([], "event_id string, city string, country string")
    recs = collaborative.cf_recommendations(weights, locs, evl, 5)
    seen = weights.where("weight != 0").select("user", F.col("event").alias("event_id"))
    assert recs.join(seen, ["user", "event_id"], "left_semi").count() == 0
    assert recs.count() > 0


def test_similar_articles_equals_all_pairs(spark):
    rng = random.Random(11)
    rows = []
    for i in range(260):
        cat = rng.choice([1] * 12 + [2] * 5 + [3, 4, 5])       # one hot category and tiny ones
        rows.append((i, cat, i, rng.choice([0, 10, 20, 20, 30, 40, 50, 50, 50, 100])))
    arts = spark.createDataFrame(rows, "article_id bigint, category_id int, seq bigint, words_count int")
    got = sorted((r.article_id, r.rank, r.neighbour_id) for r in articles.similar_articles(arts, 10).collect())
    top = max(w for *_, w in rows)
    want = []
    for a, ca, _, wa in rows:
        xa = wa / top
        cand = []
        for b, cb, _, wb in rows:
            if a == b:
                continue
            xb = wb / top
            s = ((1.0 if ca == cb else 0.0) + xa * xb) / math.sqrt((1 + xa * xa) * (1 + xb * xb))
            if s > 0:
                cand.append((-round(s, 12), b))
        for rank, (_, b) in enumerate(sorted(cand)[:10], 1):
            want.append((a, rank, b))
    assert got == sorted(want)


def test_global_rank_and_percentiles(spark):
    rng = np.random.default_rng(1)
    vals = [int(x) for x in rng.integers(0, 50, 500)] + [None] * 7
    df = spark.createDataFrame([(v,) for v in vals], "v int").repartition(7)
    ranked = global_rank(df.where("v is not null"), [F.col("v")], "r").collect()
    assert sorted(r.r for r in ranked) == list(range(1, 501))
    assert all(a.v <= b.v for a, b in zip(sorted(ranked, key=lambda r: r.r), sorted(ranked, key=lambda r: r.r)[1:]))
    got = exact_percentiles(df, "v", [0.1, 0.5, 0.9]).first()
    clean = np.array([v for v in vals if v is not None], dtype=float)
    assert [got.p0, got.p1, got.p2] == pytest.approx(list(np.percentile(clean, [10, 50, 90])))


def test_user_category_shares_sum_to_one(spark, sf001):
    shares = click_jobs.user_category_shares(spark, sf001)
    sums = shares.groupBy("user_id").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)


def test_samples(spark, sf001):
    log = spark.read.parquet(f"{sf001}/click_log.parquet")
    small = clickstream.sample_users(log, 20, 5)
    users = [r.user_id for r in small.select("user_id").distinct().collect()]
    assert len(users) == 20
    whole = log.where(F.col("user_id").isin(users))
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, whole.collect()))
    again = clickstream.sample_users(log, 20, 5).select("user_id").distinct().collect()
    assert sorted(users) == sorted(r.user_id for r in again)
    rows = clickstream.sample_rows(log, 1000, 3)
    got = rows.collect()
    assert len(got) == 1000
    assert rows.exceptAll(log).count() == 0
    assert clickstream.sample_rows(log, 10 ** 7, 3).count() == log.count()
    other_split = clickstream.sample_rows(log.repartition(7), 1000, 3)
    assert sorted(map(str, other_split.collect())) == sorted(map(str, got))


def test_very_long_list_literal(spark):
    from encore.functions.text import parse_list_literal
    # Made-up literals: one of 50,000 elements, and one that is cut off.
    literal = "[" + ", ".join(["'Rock'"] * 50_000) + "]"
    df = spark.createDataFrame([(literal,), (literal[:-1],), ("[ ]",)], "t string")
    assert [None if r.n is None else len(r.n) for r in df.select(parse_list_literal("t").alias("n")).collect()] == [50_000, None, 0]


def test_report_bodies_must_be_whole_json(spark):
    from encore.sources.reports import valid_json
    bodies = ['{"a":1}', "[1]", '{"a":1} x', '{"a":1}}', '{"a":', "", None]  # made up for the test
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    assert [r.ok for r in df.select(valid_json(F.col("b")).alias("ok")).collect()] == [True, True] + [False] * 5


def test_approximations_within_bounds(spark, sf001):
    bo = spark.read.parquet(f"{sf001}/box_office.parquet")
    approx = sales.approx_sales_quantiles(bo).collect()
    pdf = bo.toPandas()
    for r in approx:
        vals = np.sort(pdf.loc[pdf.event_category == r.event_category, r.measure].dropna().to_numpy(dtype=float))
        assert r.n == len(vals)
        for q, v in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            ranks = np.nonzero(vals == v)[0]
            assert len(ranks) and min(abs(ranks - q * len(vals))) <= 0.01 * len(vals) + 1
    log = spark.read.parquet(f"{sf001}/click_log.parquet")
    exact = {r.day: r.n for r in log.groupBy(F.to_date(F.timestamp_millis("click_timestamp")).alias("day"))
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    for r in clickstream.daily_readers(log).collect():
        assert abs(r.readers - exact[r.day]) <= 0.05 * exact[r.day]


def test_segments_partition(spark, sf001):
    prof = recommend_profiles(spark, sf001)
    labels = segments.audience_segments(prof, 5, 42)
    feats = segments.feature_vectors(segments.audience_features(prof)).join(labels, "user_id").collect()
    x = np.array([r.z for r in feats])
    lab = np.array([r.cluster for r in feats])
    assert set(lab) == set(range(5))
    means = np.array([x[lab == c].mean(axis=0) for c in range(5)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), lab]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-9)


def recommend_profiles(spark, table_dir):
    from encore.plans.common import profiles
    return profiles(spark, table_dir)


def test_batch_recommendations_resume(spark, sf0001, tmp_path):
    out = str(tmp_path / "batch")
    first = recommend.batch_recommendations(spark, sf0001, batches=3, out=out)
    rows = sorted(map(tuple, first.collect()))
    again = recommend.batch_recommendations(spark, sf0001, batches=3, out=out)
    assert sorted(map(tuple, again.collect())) == rows
    csv = recommend.read_batch_csv(spark, out, 3)
    assert sorted(map(tuple, csv.collect())) == sorted((u, e) for u, _, e in rows)
    per_user = first.groupBy("user").agg(F.count(F.lit(1)).alias("c"), F.max("rank").alias("m")).collect()
    assert all(r.c == r.m and r.c <= 10 for r in per_user)


def test_audience_report_general_and_personal(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/click_log.parquet")
    arts = spark.read.parquet(f"{sf0001}/article_meta.parquet")
    general = clickstream.audience_report(log, arts).collect()
    assert len(general) == 1 and general[0].user_id is None
    assert [r.rank for r in general[0].recommendations] == list(range(1, len(general[0].recommendations) + 1))
    reader = log.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first().user_id
    mine = clickstream.audience_report(log, arts, reader).first()
    assert mine.user_id == reader
    own = (log.where(F.col("user_id") == reader).where("click_country is not null and click_region is not null")
              .groupBy("click_country", "click_region").count().orderBy(F.desc("count"), "click_country", "click_region")
              .limit(5).collect())
    assert [(r.click_country, r.click_region) for r in sorted(mine.locations, key=lambda x: x.rank)] == \
        [(r.click_country, r.click_region) for r in own]
    assert len(mine.recommendations) == 5


def test_hourly_scan_caps_each_file(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/click_log.parquet")
    got = clickstream.hourly_scan(log, 4, 3).toPandas()
    pdf = log.toPandas()
    hours = sorted(pdf.file_hour.dropna().unique())[:4]
    order = ["click_timestamp", "user_id", "click_article_id", "session_id", "click_country", "click_region"]
    want = (pdf[pdf.file_hour.isin(hours)].sort_values(["file_hour"] + order, na_position="first")
            .groupby("file_hour").head(3))
    cols = ["file_hour", "user_id", "click_article_id", "click_timestamp", "click_country", "click_region"]

    def norm(df):
        rows = df[cols].astype(object).itertuples(index=False)
        clean = [tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in rows]
        return sorted(clean, key=repr)

    assert norm(got) == norm(want) and len(got) == 12
