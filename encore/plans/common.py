"""Shared inputs of the ready-made jobs: typed tables derived once from the raw ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import ensure_utc
from encore.sources.attendees import home_locations, parse_profiles
from encore.sources.listings import catalog, event_locations
from encore.tables import read_table


def raw(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, table_dir, name)


def profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    return parse_profiles(raw(spark, table_dir, "attendees"))


def events(spark: SparkSession, table_dir: str) -> DataFrame:
    return catalog(raw(spark, table_dir, "listings"))


def user_locations(spark: SparkSession, table_dir: str) -> DataFrame:
    return home_locations(raw(spark, table_dir, "attendees"))


def listing_locations(spark: SparkSession, table_dir: str) -> DataFrame:
    return event_locations(events(spark, table_dir))
