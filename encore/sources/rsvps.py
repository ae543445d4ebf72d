"""RSVP responses: the de-duplicated interactions table and the keyed latest-answer state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATE_COLUMNS = ["user", "event", "interested", "responded_at", "seq", "responses"]


def interactions(rsvps: DataFrame) -> DataFrame:
    """One row per distinct seq (re-deliveries carry the same seq and equal values); a missing
    interest answer becomes 0."""
    return (rsvps.dropDuplicates(["seq"])
                 .select("seq", "user", "event", F.coalesce("interested", F.lit(0)).cast("int").alias("interested"),
                         "responded_at"))


def _fold(rows: DataFrame) -> DataFrame:
    """Collapse (user, event, cur, seqs) rows into one per key: the answer with the latest
    (responded_at, seq) and the union of seqs seen."""
    return (rows.groupBy("user", "event")
                .agg(F.max_by("cur", F.struct(F.col("cur.responded_at"), F.col("cur.seq"))).alias("cur"),
                     F.array_sort(F.array_distinct(F.flatten(F.collect_list("seqs")))).alias("seqs")))


def batch_state(batch: DataFrame) -> DataFrame:
    """A batch of raw responses in state form."""
    rows = batch.select("user", "event",
                        F.struct("interested", "responded_at", "seq").alias("cur"),
                        F.array("seq").alias("seqs"))
    return _fold(rows)


def merge_latest(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch into the keyed state. Order-independent and idempotent: merging rows again,
    in any split or order, gives the same state (the latest answer wins, ties to the larger seq;
    the seen seqs are a set)."""
    incoming = batch_state(batch)
    if state is None:
        return incoming
    return _fold(state.select("user", "event", "cur", "seqs").unionByName(incoming))


def current_answers(state: DataFrame) -> DataFrame:
    """The public view of the state: one current answer per (user, event)."""
    return state.select("user", "event", "cur.interested", "cur.responded_at", "cur.seq",
                        F.size("seqs").cast("bigint").alias("responses"))
