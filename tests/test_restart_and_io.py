"""Re-runs, merges, streams and file round trips."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from encore.plans import ingest
from encore.sources import rsvps as rsvp_state
from encore.streaming import clicks as streaming
from encore.tables import SCHEMAS


def test_rsvp_ingest_rerun_is_identical(spark, sf0001, tmp_path):
    out = str(tmp_path / "interactions")
    first = sorted(map(tuple, ingest.rsvp_ingest(spark, sf0001, out).collect()))
    second = sorted(map(tuple, ingest.rsvp_ingest(spark, sf0001, out).collect()))
    assert first == second
    assert len({r[0] for r in first}) == len(first)


def test_upsert_is_order_free_and_idempotent(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/rsvps.parquet")
    whole = rsvp_state.current_answers(rsvp_state.merge_latest(None, raw))
    a = raw.where("seq % 2 = 0")
    b = raw.where("seq % 2 = 1")
    state = rsvp_state.merge_latest(None, b)
    state = rsvp_state.merge_latest(state, a)
    state = rsvp_state.merge_latest(state, a)          # the same batch delivered again
    assert sorted(map(tuple, rsvp_state.current_answers(state).collect())) == sorted(map(tuple, whole.collect()))


def test_upsert_resumes_from_committed_state(spark, sf0001, tmp_path):
    out = str(tmp_path / "state")
    first = sorted(map(tuple, ingest.rsvp_latest_upsert(spark, sf0001, 3, out).collect()))
    second = sorted(map(tuple, ingest.rsvp_latest_upsert(spark, sf0001, 3, out).collect()))
    assert first == second


def test_csv_scan_selects_by_name(spark, tmp_path):
    from encore.sources.csv import csv_scan
    # Made-up sales rows in the export layout, one with a quoted comma and doubled quotes.
    text = ('event_id,artist_name,ticket_price,x_text\n'
            '001,A,10.5,"said ""hi"", left"\n'
            '002,B,0,\n'
            '003,C,7,plain\n')
    path = tmp_path / "sales.csv"
    path.write_text(text)
    schema = "event_id string, artist_name string, ticket_price double, x_text string"
    rows = csv_scan(spark, str(path), schema, ["x_text", "event_id"]).collect()
    assert [tuple(r) for r in rows] == [('said "hi", left', "001"), (None, "002"), ("plain", "003")]


def _hour_files(spark, folder, hours):
    """Made-up click rows: each hourly file holds its own clicks, a re-delivered copy of one
    earlier click, a click from 30 hours before the file and, from the 40th file on, one from 39 hours before."""
    base = 1_772_323_200_000
    hour = 3_600_000
    for h in hours:
        rows = [(1, 10, base, 3, 100 + h, base + h * hour + 60_000, 1, 2, 3, 4, h),
                (2, 11, base, 2, 200, base + h * hour + 120_000, 1, None, 3, None, h)]
        if h >= 1:
            rows.append((1, 10, base, 3, 100 + h - 1, base + (h - 1) * hour + 60_000, 1, 2, 3, 4, h - 1))
        if h >= 30:
            rows.append((9, 99, base, 1, 999, base + (h - 30) * hour + 5_000, 0, 1, 1, 1, h))
        if h >= 39:
            rows.append((8, 98, base, 1, 998, base + (h - 39) * hour + 5_000, 0, 1, 1, 1, h))
        df = spark.createDataFrame(rows, SCHEMAS["click_log"])
        path = os.path.join(folder, f"hour={h:03d}")
        df.coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_000_000 + h * 60, 1_000_000 + h * 60))


def test_stream_ingest_restarts_without_loss_or_duplicates(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(src)
    _hour_files(spark, src, range(0, 20))
    streaming.start_click_ingest(spark, src, out, ckpt, files_per_trigger=4).awaitTermination()
    _hour_files(spark, src, range(20, 40))            # more files arrive after a stop
    streaming.start_click_ingest(spark, src, out, ckpt, files_per_trigger=4).awaitTermination()
    got = spark.read.parquet(out)
    raw = spark.read.schema(SCHEMAS["click_log"]).option("recursiveFileLookup", "true").parquet(src)
    assert got.count() == raw.distinct().count()
    assert got.where("session_id = 99").count() == 10          # every 30-hour-late click kept
    assert got.where("session_id = 98").count() == 1           # later than any usual delivery
    assert got.select("click_date").distinct().count() >= 1


def test_hourly_counts_stream(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(src)
    _hour_files(spark, src, range(0, 36))
    streaming.start_hourly_article_counts(spark, src, out, ckpt, files_per_trigger=5).awaitTermination()
    got = {(r.window_start, r.click_article_id): r.clicks for r in streaming.current_hourly_counts(spark, out).collect()}
    raw = spark.read.schema(SCHEMAS["click_log"]).option("recursiveFileLookup", "true").parquet(src).distinct()
    want = (raw.groupBy(F.date_trunc("hour", F.timestamp_millis("click_timestamp")).alias("w"), "click_article_id")
               .count().collect())
    assert got == {(r.w, r.click_article_id): r["count"] for r in want}


def test_report_quarantine(spark):
    # Made-up report bodies: one valid, one cut off, one without pricing.
    rows = [(1, "o", '{"pricing_strategies": {"Rock": {"cheap": {"price": 10, "estimated_attendance": null}}},'
                     ' "anomalies": {"total": 3}}'),
            (2, "o", '{"pricing_strategies": {"Rock": '),
            (3, "o", '{"summary": {}}')]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["report_id", "organizer", "body"]))
    from encore.sources.reports import flatten_pricing, report_quarantine
    flat = flatten_pricing(df).collect()
    assert [(r.report_id, r.category, r.strategy, r.price, r.attendance, r.anomaly_total) for r in flat] == \
        [(1, "Rock", "cheap", 10.0, 0.0, 3)]
    assert [r.report_id for r in report_quarantine(df).collect()] == [2]
