"""Jobs: typed ingest of the raw exports into the tables the analyses read.

Each job writes its tables (and any quarantine or validation output) under a fresh folder and
returns the main table read back from storage. Jobs that must survive a stop take an ``out``
folder: re-running with the same folder reuses what was committed and writes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.common import raw
from encore.plans.geo import PARSED_INPUTS_SQL
from encore.session import fresh_output
from encore.sources import attendees, listings, reports, rsvps
from encore.sources.sinks import commit_write, committed_attempt, write_table

ATTENDEE_PROFILE_INGEST_SQL = "WITH " + PARSED_INPUTS_SQL + """
SELECT a.user_id, a.lat, a.lon, a.preferences, a.bookings, r.avg_distance, a.social_connections, a.booked_events
FROM att a JOIN attendees r ON r.user_id = a.user_id"""


def attendee_profile_ingest(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Typed attendee table plus a quarantine of rows with unparsable literals."""
    out = out or fresh_output(spark, "attendees")
    src = raw(spark, table_dir, "attendees")
    commit_write(attendees.profile_quarantine(src), f"{out}/quarantine")
    return write_table(attendees.parse_profiles(src), f"{out}/profiles")


LISTING_INGEST_SQL = """
SELECT event_id, seq, name, event_date, venue, city, country, lat, lon, genre, popularity, bookings, description
FROM listings QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1"""


def listing_ingest(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """The catalog (one row per event) plus a validation report of unusable rows."""
    out = out or fresh_output(spark, "catalog")
    catalog = write_table(listings.catalog(raw(spark, table_dir, "listings")), f"{out}/catalog")
    commit_write(listings.validation_report(catalog), f"{out}/validation")
    return catalog


RSVP_INGEST_SQL = """
SELECT DISTINCT seq, user, event, CAST(coalesce(interested, 0) AS INTEGER) AS interested, responded_at FROM rsvps"""


def rsvp_ingest(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Interactions without re-delivered rows; safe to re-run after a stop with the same ``out``."""
    out = out or fresh_output(spark, "interactions")
    return write_table(rsvps.interactions(raw(spark, table_dir, "rsvps")), out)


RSVP_LATEST_UPSERT_SQL = """
SELECT user, event, arg_max_null(interested, (responded_at, seq)) AS interested, max(responded_at) AS responded_at,
       arg_max(seq, (responded_at, seq)) AS seq, count(DISTINCT seq) AS responses
FROM rsvps GROUP BY user, event"""


def rsvp_latest_upsert(spark: SparkSession, table_dir: str, batches: int = 3, out: str | None = None) -> DataFrame:
    """Merge the responses into a keyed state in ``batches`` arrival batches (by seq range).

    Each merged state is committed before the next batch is merged, so a stopped run resumes
    from the last committed state; merging is idempotent, so a replayed batch changes nothing.
    """
    out = out or fresh_output(spark, "rsvp_state")
    src = raw(spark, table_dir, "rsvps")
    bounds = src.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
    step = (hi - lo) // batches + 1
    state = None
    for b in range(batches):
        path = f"{out}/state={b}"
        done = committed_attempt(spark, path)
        if done is None:
            part = src.where((F.col("seq") >= lo + b * step) & (F.col("seq") < lo + (b + 1) * step))
            done = commit_write(rsvps.merge_latest(state, part), path)
        state = spark.read.parquet(done)
    return rsvps.current_answers(state)


ORGANIZER_REPORT_FLATTEN_SQL = """
WITH ok AS (SELECT * FROM organizer_reports WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
cats AS (SELECT report_id, organizer, body, unnest(json_keys(body, '$.pricing_strategies')) AS category
         FROM ok WHERE json_type(body, '$.pricing_strategies') = 'OBJECT'),
strats AS (SELECT *, json_extract(json_extract(body, '$.pricing_strategies'), '$."' || category || '"') AS cat_obj
           FROM cats),
rows AS (SELECT *, unnest(json_keys(cat_obj)) AS strategy FROM strats WHERE json_type(cat_obj) = 'OBJECT'),
vals AS (SELECT *, json_extract(cat_obj, '$."' || strategy || '"') AS v FROM rows)
SELECT report_id, organizer, category, strategy,
       coalesce(TRY_CAST(json_extract_string(v, '$.price') AS DOUBLE), 0.0) AS price,
       coalesce(TRY_CAST(json_extract_string(v, '$.estimated_attendance') AS DOUBLE), 0.0) AS attendance,
       coalesce(TRY_CAST(json_extract_string(v, '$.estimated_revenue') AS DOUBLE), 0.0) AS revenue,
       coalesce(TRY_CAST(json_extract_string(body, '$.sentiment.average') AS DOUBLE), 0.0) AS sentiment_average,
       coalesce(CAST(TRY_CAST(json_extract_string(body, '$.anomalies.total') AS DOUBLE) AS BIGINT), 0) AS anomaly_total,
       coalesce(TRY_CAST(json_extract_string(body, '$.anomalies.percentage') AS DOUBLE), 0.0) AS anomaly_pct
FROM vals WHERE json_type(v) = 'OBJECT'"""


def organizer_report_flatten(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Flat pricing strategies of the organizer reports; invalid bodies go to a quarantine."""
    out = out or fresh_output(spark, "organizer_reports")
    src = raw(spark, table_dir, "organizer_reports")
    commit_write(reports.report_quarantine(src), f"{out}/quarantine")
    return write_table(reports.flatten_pricing(src), f"{out}/pricing")
