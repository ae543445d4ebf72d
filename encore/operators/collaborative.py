"""User-based collaborative filtering over RSVP interest, with location boosts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.ranking import global_rank, group_top_k
from encore.functions.text import split_whitespace
from encore.operators.neighbours import cosine_neighbours
from encore.session import cut_lineage

# ---------------------------------------------------------------- friends

def friend_edges(friends: DataFrame, max_friends: int = 50) -> DataFrame:
    """Directed (user, friend) edges from whitespace-separated lists: first tokens, then distinct."""
    tokens = F.array_distinct(F.slice(split_whitespace("friends"), 1, max_friends))
    return (friends.where(F.col("friends").isNotNull())
                   .select("user", F.explode(tokens).alias("friend"))
                   .distinct())


def friend_liked_events(edges: DataFrame, rsvps: DataFrame) -> DataFrame:
    """Distinct (user, event) where some friend answered interested = 1.

    Friends' likes are de-duplicated first, so the join carries one row per (friend, event).
    """
    liked = rsvps.where(F.col("interested") == 1).select(F.col("user").alias("friend"), "event").distinct()
    return edges.join(liked, "friend").select("user", "event").distinct()


# ---------------------------------------------------------------- interest matrix

def interaction_weights(rsvps: DataFrame) -> DataFrame:
    """(user, event, weight): the sum of interested per pair, NULL as 0, every row counting."""
    return (rsvps.groupBy("user", "event")
                 .agg(F.coalesce(F.sum(F.coalesce("interested", F.lit(0))), F.lit(0)).cast("bigint").alias("weight")))


def similar_users(weights: DataFrame, k: int = 30, users: DataFrame | None = None) -> DataFrame:
    """(user, rank, neighbour, similarity): the k users with the most similar interest, positive only.

    ``users`` optionally restricts the left side (the users to find neighbours for).
    """
    vectors = weights.select(F.col("user").alias("item"), F.col("event").alias("feature"), "weight")
    seekers = None if users is None else users.select(F.col("user").alias("item"))
    return cosine_neighbours(vectors, k, seekers).select(F.col("item").alias("user"), "rank", "neighbour", "similarity")


# ---------------------------------------------------------------- location match

def location_scores(pairs: DataFrame, user_locs: DataFrame, event_locs: DataFrame,
                    user_col: str = "user", event_col: str = "event_id") -> DataFrame:
    """Adds ``location_score``: 0.7 for an equal non-empty city plus 0.3 for an equal non-empty
    country; 0 when either side has no location."""
    u = user_locs.select(F.col("user_id").alias(user_col), F.col("city").alias("_uc"), F.col("country").alias("_uk"))
    e = event_locs.select(F.col("event_id").alias(event_col), F.col("city").alias("_ec"),
                          F.col("country").alias("_ek"))
    j = pairs.join(u, user_col, "left").join(e, event_col, "left")
    city = F.when((F.col("_uc") == F.col("_ec")) & (F.col("_uc") != ""), F.lit(0.7)).otherwise(F.lit(0.0))
    country = F.when((F.col("_uk") == F.col("_ek")) & (F.col("_uk") != ""), F.lit(0.3)).otherwise(F.lit(0.0))
    return j.withColumn("location_score", city + country).drop("_uc", "_uk", "_ec", "_ek")


def _best_unseen(rows: pa.Table, k: int) -> pa.RecordBatch:
    """Each user's ``k`` best events among those of their neighbours, without the ones of their own."""
    rows = rows.combine_chunks()
    users = rows["user"].chunk(0).dictionary_encode()
    lists, similarity = rows["numbers"].chunk(0), rows["similarity"].to_numpy()
    lengths = pc.list_value_length(lists).to_numpy()
    user, similarity = (np.repeat(values, lengths) for values in (users.indices.to_numpy(), similarity))
    number, weight = lists.flatten().to_numpy(), rows["weights"].chunk(0).flatten().to_numpy()
    own = np.isnan(similarity)
    order = np.lexsort((number, user))
    user, number = user[order], number[order]
    starts = np.flatnonzero((np.diff(user, prepend=-1) != 0) | (np.diff(number, prepend=-1) != 0))
    score = np.add.reduceat(np.where(own | (weight < 0), 0.0, similarity * weight)[order], starts)
    seen = np.logical_or.reduceat(own[order] & (number > 0), starts)
    new = ~seen & (score > 0)
    user, number, score = user[starts][new], number[starts][new], score[new]
    order = np.lexsort((number, -np.round(score, 9), user))
    user = user[order]
    first = np.arange(len(user)) - np.searchsorted(user, user) < k
    order = order[first]
    return pa.RecordBatch.from_arrays([users.dictionary.take(pa.array(user[first])), pa.array(number[order]), pa.array(score[order])],
                                      ["user", "number", "cf_score"])


def _best_of_sorted(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """``_best_unseen`` for rows sorted by user; the last user of a batch may go on in the next one."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        last = pc.index(rows["user"], rows["user"][-1]).as_py()
        if last:
            yield _best_unseen(rows.slice(0, last), k)
        rest = rows.slice(last)
    if rest is not None:
        yield _best_unseen(rest, k)


def cf_candidates(weights: DataFrame, neighbours: DataFrame, n: int = 5) -> DataFrame:
    """(user, event_id, cf_score): Σ similarity × neighbour weight over unseen events, best 2n.

    Weights are non-negative. Each neighbour's events travel to the user as one row of numbers, and the
    task that has all rows of a user returns only the best events, so sums per user and event never do.
    """
    known = weights.where("user is not null and weight <> 0")
    # Numbers are in the order of the events, so that they decide between equal scores. A null event has number 0.
    events = global_rank(known.where("event is not null").select("event").distinct(), ["event"], "number")
    liked = cut_lineage(known.join(events, "event", "left").groupBy("user").agg(
        F.collect_list(F.coalesce("number", F.lit(0))).alias("numbers"), F.collect_list(F.col("weight").cast("double")).alias("weights")))
    theirs = neighbours.select("user", "neighbour", "similarity").join(liked.withColumnRenamed("user", "neighbour"), "neighbour").drop("neighbour")
    own = liked.withColumn("similarity", F.lit(None).cast("double"))
    kind = neighbours.schema["user"].dataType.simpleString()
    best = (theirs.unionByName(own).repartition("user").sortWithinPartitions("user")
            .mapInArrow(lambda batches: _best_of_sorted(batches, 2 * n), f"user {kind}, number long, cf_score double"))
    return best.join(events, "number", "left").select("user", F.col("event").alias("event_id"), "cf_score")


def cf_recommendations(weights: DataFrame, user_locs: DataFrame, event_locs: DataFrame, n: int = 5,
                       boost: float = 0.5, k: int = 30,
                       neighbours: DataFrame | None = None) -> DataFrame:
    """(user, rank, event_id, predicted_interest, location_score): cf_score·(1 + boost·loc), best n."""
    if neighbours is None:
        neighbours = similar_users(weights, k)
    cands = location_scores(cf_candidates(weights, neighbours, n), user_locs, event_locs)
    scored = cands.withColumn("predicted_interest", F.col("cf_score") * (F.lit(1.0) + F.lit(boost) * F.col("location_score")))
    best = group_top_k(scored, ["user"], n, [F.round("predicted_interest", 9).desc(), F.col("event_id")])
    return best.select("user", "rank", "event_id", "predicted_interest", "location_score")


def local_event_counts(user_locs: DataFrame, event_locs: DataFrame) -> DataFrame:
    """Events in each located user's city, and in their country but another city."""
    by_city = event_locs.groupBy("city").agg(F.count(F.lit(1)).alias("_c"))
    by_country = event_locs.groupBy("country").agg(F.count(F.lit(1)).alias("_k"))
    by_both = event_locs.groupBy("city", "country").agg(F.count(F.lit(1)).alias("_b"))
    j = (user_locs.join(by_city, "city", "left").join(by_country, "country", "left")
                  .join(by_both, ["city", "country"], "left"))
    same_city = F.when(F.col("city") != "", F.coalesce("_c", F.lit(0))).otherwise(F.lit(0))
    same_country = F.when(F.col("country") != "",
                          F.coalesce("_k", F.lit(0)) - F.coalesce("_b", F.lit(0))).otherwise(F.lit(0))
    return j.select("user_id", same_city.cast("bigint").alias("same_city"),
                    same_country.cast("bigint").alias("same_country"))


def friend_event_interest(friend_lists: DataFrame, rsvps: DataFrame) -> DataFrame:
    """Events that any friend of a user is interested in, with the number of those friends.

    Friend lists count in full, however long they are.
    """
    edges = friend_lists.select("user", F.explode(F.array_distinct(split_whitespace("friends"))).alias("friend")).distinct()
    liked = rsvps.where("interested = 1").select(F.col("user").alias("friend"), "event").distinct()
    return edges.join(liked, "friend").groupBy("user", "event").agg(F.count(F.lit(1)).alias("friends"))
