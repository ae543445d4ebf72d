"""Interest of users in given events, and the best new events of the whole catalog for each user.

Both rest on two signals: what similar users like and, where they like nothing of an event, how
close its text is to the user's likes. Collaborative scores exist for few events and always come
first; text closeness exists for most of the catalog. The catalog is therefore sorted by place and
text into blocks, and each block has an upper bound of the score that any of its events can
have for a user. The most promising block gives every user a first list; further blocks are
searched only for users whom they could still give something better.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.ranking import global_rank, group_top_k
from encore.operators import content
from encore.operators.collaborative import location_scores
from encore.operators.hybrid import RecommenderInputs
from encore.session import cut_lineage

#: Users, and at least so many events, that meet in one task.
USERS, EVENTS = 4096, 1000
#: Scores that differ by less are equal.
EQUAL = 1e-9

SCORED = ["user", "event", "predicted_interest", "location_score", "source"]


def _order(*first: Column) -> list[Column]:
    return [*first, F.col("source") == "content", F.round("predicted_interest", 9).desc(), F.col("event")]


def _collaborative(score: str) -> Column:
    near = F.col("location_score")
    return F.col(score) * (1 + 0.5 * near) * (1 + near)


def rank_shown_events(inp: RecommenderInputs, shown: DataFrame) -> DataFrame:
    """(user, event, rank, predicted_interest, location_score, source) of each distinct pair in ``shown``.

    ``inp.users`` should name the users of ``shown``. Pairs are scored even if the user answered the event;
    a pair without any signal has an interest of 0 and comes last.
    """
    pairs = cut_lineage(shown.select("user", "event").distinct())
    liked = inp.weights.where("weight > 0").select(F.col("user").alias("neighbour"), "event", "weight")
    by_others = (pairs.join(inp.neighbours.select("user", "neighbour", "similarity"), "user").join(liked, ["neighbour", "event"])
                 .groupBy("user", "event").agg(F.sum(F.col("similarity") * F.col("weight")).alias("cf_score")))
    tastes, _ = content.taste_profiles(inp.rsvps.join(pairs.select("user").distinct(), "user", "left_semi"), inp.vectors)
    texts = inp.vectors.select(F.col("event_id").alias("event"), "idx", F.col("weight").alias("own"))
    squares = F.sqrt(F.sum(F.col("weight") * F.col("weight")))
    lengths = tastes.groupBy("user").agg(squares.alias("taste"))
    sizes = inp.vectors.groupBy(F.col("event_id").alias("event")).agg(squares.alias("size"))
    by_text = (pairs.join(tastes, "user").join(texts, ["event", "idx"]).groupBy("user", "event").agg(F.sum(F.col("weight") * F.col("own")).alias("dot"))
               .join(lengths, "user").join(sizes, "event").select("user", "event", (F.col("dot") / (F.col("taste") * F.col("size") + 1e-8)).alias("sim")))
    scored = location_scores(pairs.join(by_others, ["user", "event"], "left").join(by_text, ["user", "event"], "left"),
                             inp.user_locs, inp.event_locs, event_col="event")
    known = F.col("cf_score") > 0
    interest = F.when(known, _collaborative("cf_score")).otherwise(F.coalesce("sim", F.lit(0.0)) * (1 + F.col("location_score")))
    ranked = scored.withColumn("source", F.when(known, "cf").otherwise("content")).withColumn("predicted_interest", interest)
    return group_top_k(ranked, ["user"], 2**31 - 1, _order()).select("user", "event", "rank", "predicted_interest", "location_score", "source")


def _by_others(inp: RecommenderInputs, catalog: DataFrame, excluded: DataFrame) -> DataFrame:
    """All catalog events that similar users like, without the excluded ones."""
    liked = inp.weights.where("weight > 0").select(F.col("user").alias("neighbour"), "event", "weight")
    scores = (inp.neighbours.select("user", "neighbour", "similarity").join(liked, "neighbour").groupBy("user", "event")
              .agg(F.sum(F.col("similarity") * F.col("weight")).alias("cf_score")).where("cf_score > 0"))
    new = scores.join(catalog.select(F.col("event_id").alias("event")), "event", "left_semi").join(excluded, ["user", "event"], "left_anti")
    return (location_scores(new, inp.user_locs, inp.event_locs, event_col="event").withColumn("source", F.lit("cf"))
            .withColumn("predicted_interest", _collaborative("cf_score")).select(*SCORED))


def _catalog_blocks(inp: RecommenderInputs, dims: int, size: int) -> DataFrame:
    """Events with their dense text vectors, dealt into blocks of ``size`` by country, city and main term."""
    main = inp.vectors.groupBy("event_id").agg(F.max_by("idx", "weight").alias("main"))
    events = (content.dense_vectors(inp.vectors, "event_id", dims).join(main, "event_id")
              .join(inp.event_locs.select("event_id", "city", "country"), "event_id", "left"))
    numbered = global_rank(events, ["country", "city", "main", "event_id"], "_at")
    return cut_lineage(numbered.withColumn("block", F.floor((F.col("_at") - 1) / size).cast("int")).drop("_at", "main"))


def _bounds(users: DataFrame, blocks: DataFrame, dims: int) -> DataFrame:
    """(user, block, most): no event of the block can have a higher interest for the user."""
    tops = F.array(*(F.max(F.get("vec", F.lit(i))) for i in range(dims)))
    summary = blocks.groupBy("block").agg(tops.alias("tops"), F.collect_set("city").alias("cities"), F.collect_set("country").alias("countries"))

    def among(place: str, places: str) -> Column:
        return F.coalesce((F.col(place) != "") & F.array_contains(places, F.col(place)), F.lit(False)).cast("int")

    length = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda total, x: total + x * x))
    dot = F.aggregate(F.zip_with("vec", "tops", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    near = 0.7 * among("city", "cities") + 0.3 * among("country", "countries")
    # A block stands for at least EVENTS events, so there are far fewer pairs than users and events have.
    return users.crossJoin(summary).select("user", "block", (F.least(F.lit(1.0), dot / length) * (1 + near)).alias("most"))


def _search(visits: DataFrame, users: DataFrame, blocks: DataFrame, excluded: DataFrame, n: int) -> DataFrame:
    """Each user's best ``n`` events by text in each of the blocks that ``visits`` (user, block) names."""
    # Visitors of a block are dealt into groups, each of which meets the whole block.
    groups = visits.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / USERS).cast("int").alias("groups"))
    left = (visits.join(groups, "block").join(users, "user").join(excluded, ["user", "block"], "left")
            .withColumn("part", F.pmod(F.xxhash64("user"), F.col("groups")).cast("int")).drop("groups"))
    right = blocks.join(groups, "block").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))).drop("groups")
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(
        lambda some, events: content.best_of_block(some, events, n), content.SCORED_SCHEMA)
    return found.select("user", F.col("event_id").alias("event"), "predicted_interest", "location_score", F.lit("content").alias("source"))


def best_by_text(inp: RecommenderInputs, users: DataFrame, excluded: DataFrame, n: int, dims: int = 30, size: int | None = None) -> DataFrame:
    """The ``n`` catalog events closest in text to what each of ``users`` likes, boosted by place.

    ``excluded`` (user, event) names events that a user must not get. Blocks hold ``size`` events, by
    default as many as there are blocks in a large catalog.
    """
    size = size or max(EVENTS, isqrt(inp.event_locs.count()))
    tastes, _ = content.taste_profiles(inp.rsvps.join(users, "user", "left_semi"), inp.vectors)
    places = inp.user_locs.select(F.col("user_id").alias("user"), "city", "country")
    users = cut_lineage(content.dense_vectors(tastes, "user", dims).join(places, "user", "left"))
    blocks = _catalog_blocks(inp, dims, size)
    dropped = cut_lineage(excluded.join(blocks.select(F.col("event_id").alias("event"), "block"), "event")
                          .groupBy("user", "block").agg(F.collect_set("event").alias("liked")))
    bounds = cut_lineage(_bounds(users, blocks, dims))
    first = group_top_k(bounds, ["user"], 1, [F.desc("most"), "block"]).select("user", "block")
    found = cut_lineage(_search(first, users, blocks, dropped, n))
    least = found.groupBy("user").agg(F.count(F.lit(1)).alias("events"), F.min("predicted_interest").alias("least")).where(F.col("events") == n)
    further = (bounds.join(first, ["user", "block"], "left_anti").join(least, "user", "left")
               .where(F.col("least").isNull() | (F.col("most") >= F.col("least") - EQUAL)).select("user", "block"))
    return group_top_k(found.unionByName(_search(further, users, blocks, dropped, n)), ["user"], n, _order()).select(*SCORED)


def recommend_new_events(inp: RecommenderInputs, shown: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """(user, rank, event, predicted_interest, source): new events for ``inp.users``, local ones first.

    Events that a user likes or was shown (``shown``: user, event) are left out. The best 2n are
    put in order of place (the user's city, then the country, then the rest), and n returned.
    """
    users = inp.users.select("user").distinct()
    liked = inp.rsvps.where("interested = 1").select("user", "event")
    excluded = cut_lineage(liked.unionByName(shown.select("user", "event")).join(users, "user", "left_semi").distinct())
    others = cut_lineage(_by_others(inp, catalog, excluded))
    enough = others.groupBy("user").agg(F.count(F.lit(1)).alias("events")).where(F.col("events") >= 2 * n)
    short = cut_lineage(users.join(enough, "user", "left_anti"))
    texts = best_by_text(inp, short, excluded.unionByName(others.select("user", "event")).join(short, "user", "left_semi"), 2 * n)
    pool = group_top_k(others.unionByName(texts), ["user"], 2 * n, _order(), "place")
    # An equal city alone scores 0.7, an equal country alone 0.3.
    tier = F.when(F.col("location_score") >= 0.7, 1).when(F.col("location_score") > 0, 2).otherwise(3)
    return group_top_k(pool, ["user"], n, [tier, F.col("place")]).select("user", "rank", "event", "predicted_interest", "source")
