"""Declared schemas of the raw input tables and a typed reader.

Each table is one Parquet file (or folder) named ``<table>.parquet`` under a table folder.
Reading with a declared schema keeps column pruning and filter pushdown at the scan and makes
a drifted file fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "listings": (
        "event_id STRING, seq BIGINT, name STRING, event_date DATE, venue STRING, city STRING, "
        "country STRING, lat DOUBLE, lon DOUBLE, genre STRING, popularity DOUBLE, bookings INT, "
        "description STRING"
    ),
    "attendees": (
        "user_id STRING, location STRING, home_town STRING, preferences STRING, bookings INT, "
        "avg_distance DOUBLE, social_connections STRING, booked_events STRING"
    ),
    "friend_lists": "user STRING, friends STRING",
    "rsvps": "user STRING, event STRING, interested INT, seq BIGINT, responded_at TIMESTAMP",
    "target_users": "user STRING, event STRING, listed_at TIMESTAMP",
    "search_log": (
        "search_id BIGINT, user_id STRING, search_term STRING, city STRING, search_date DATE, "
        "converted_to_booking INT"
    ),
    "event_reviews": (
        "review_id BIGINT, event_id STRING, user_id STRING, rating INT, sentiment_score DOUBLE, "
        "review_date DATE, review_text STRING"
    ),
    "social_posts": (
        "mention_id BIGINT, platform STRING, genre STRING, mention_date DATE, engagement_score DOUBLE, "
        "sentiment_score DOUBLE, region STRING, trending_hashtags STRING"
    ),
    "box_office": (
        "event_id STRING, artist_name STRING, event_date DATE, event_category STRING, tickets_sold INT, "
        "ticket_price DOUBLE, days_to_event INT, x_text STRING, sentiment_score DOUBLE, is_anomaly INT, "
        "anomaly_score DOUBLE"
    ),
    "article_meta": "article_id BIGINT, seq BIGINT, category_id INT, created_at_ts BIGINT, words_count INT",
    "click_log": (
        "user_id BIGINT, session_id BIGINT, session_start BIGINT, session_size INT, click_article_id BIGINT, "
        "click_timestamp BIGINT, click_environment INT, click_deviceGroup INT, click_country INT, "
        "click_region INT, file_hour INT"
    ),
    "organizer_reports": "report_id BIGINT, organizer STRING, generated_at TIMESTAMP, body STRING",
}


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(table_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, dir).rsvps``."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.table_dir = table_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.table_dir, name)
        raise AttributeError(name)
