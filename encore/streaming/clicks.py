"""Structured Streaming over hourly click files as they arrive.

Both jobs read a folder of click files (raw ``click_log`` columns) in arrival order and keep each
re-delivered click once, however late it comes: a batch is compared with the table's partitions
of the same click dates, so no click is dropped for its age and no state has to be held. Every batch
writes partitions of its own, which a repeated batch replaces; a stopped job therefore restarts
where it left off and the tables never hold a row twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.sources.sinks import path_exists
from encore.tables import SCHEMAS

OUTPUT_COLUMNS = ["user_id", "session_id", "session_start", "session_size", "click_article_id", "click_time",
                  "click_date", "click_environment", "click_deviceGroup", "click_country", "click_region",
                  "file_hour"]


def click_files(spark: SparkSession, source_dir: str, files_per_trigger: int = 24) -> DataFrame:
    """A stream of raw click rows from the files of ``source_dir`` in arrival order."""
    return (spark.readStream.schema(SCHEMAS["click_log"])
                 .option("maxFilesPerTrigger", files_per_trigger)
                 .option("latestFirst", "false")
                 .option("recursiveFileLookup", "true")
                 .parquet(source_dir))


def _replace_batch(rows: DataFrame, path: str, *partitions: str) -> None:
    """Write the partitions of one batch, in place of those that an interrupted attempt left."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions, "batch_id").parquet(path))


def add_new_clicks(batch: DataFrame, batch_id: int, table: str) -> DataFrame:
    """Append the clicks of a batch that no earlier batch brought to ``table``; returns those clicks.

    Only partitions of the batch's own click dates are read.
    """
    spark = batch.sparkSession
    clicks = (batch.withColumn("click_time", F.timestamp_millis("click_timestamp"))
                   .withColumn("click_date", F.to_date("click_time")).select(*OUTPUT_COLUMNS).distinct().persist())
    schema = clicks.withColumn("batch_id", F.lit(batch_id).cast("long")).schema
    new = clicks
    if path_exists(spark, table):
        dates = [row.click_date for row in clicks.select("click_date").distinct().collect()]
        known = (spark.read.schema(schema).parquet(table).where(F.col("batch_id") < batch_id)
                      .where(F.col("click_date").isin([d for d in dates if d]) | F.col("click_date").isNull()).alias("k"))
        same = [F.col(f"n.{c}").eqNullSafe(F.col(f"k.{c}")) for c in OUTPUT_COLUMNS]
        new = clicks.alias("n").join(known, same, "left_anti")
    _replace_batch(new.withColumn("batch_id", F.lit(batch_id).cast("long")), table, "click_date")
    clicks.unpersist()
    return spark.read.schema(schema).parquet(table).where(F.col("batch_id") == batch_id)


def _start(stream: DataFrame, publish: Callable[[DataFrame, int], None], checkpoint_dir: str,
           available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_click_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       files_per_trigger: int = 24, available_now: bool = True) -> StreamingQuery:
    """Append the de-duplicated clicks to a Parquet table partitioned by click_date (and batch_id)."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        add_new_clicks(batch, batch_id, out_dir)

    return _start(click_files(spark, source_dir, files_per_trigger), publish, checkpoint_dir, available_now)


def start_hourly_article_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                                files_per_trigger: int = 24, available_now: bool = True) -> StreamingQuery:
    """Maintain clicks per (event hour, article) from the arriving files.

    Each batch adds its new clicks to ``out_dir``/clicks and their counts to ``out_dir``/counts; the
    current count of an hour is the sum over batches (see ``current_hourly_counts``).
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = (add_new_clicks(batch, batch_id, f"{out_dir}/clicks")
                  .groupBy(F.date_trunc("hour", "click_time").alias("window_start"), "click_article_id", "batch_id")
                  .agg(F.count(F.lit(1)).alias("clicks")))
        _replace_batch(counts, f"{out_dir}/counts")

    return _start(click_files(spark, source_dir, files_per_trigger), publish, checkpoint_dir, available_now)


def current_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(window_start, click_article_id, clicks) over all batches so far."""
    return (spark.read.parquet(f"{out_dir}/counts").groupBy("window_start", "click_article_id")
                 .agg(F.sum("clicks").alias("clicks")))
