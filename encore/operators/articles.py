"""Article neighbours by category and length, exact without comparing all pairs.

Features are a one-hot category plus ``w = words_count / max(words_count)`` (0 ≤ w ≤ 1). With
``θ = atan(w)`` the cosine of two articles is ``cos(θ1 − θ2) ≥ 0.707`` in the same category and
``sin θ1 · sin θ2 ≤ 0.5`` across categories, so:

* neighbours come from the article's own category while it has enough members, and there they
  are the articles of closest length; among equal lengths the smallest ids win. So each
  distinct (category, length) keeps its k + 1 smallest ids, and each length only meets the k
  nearest distinct lengths on either side;
* an article of a category with at most k members is filled up from the longest articles of
  other categories (a global top-2k list), the only ones that can rank next.

Every article meets at most (2k + 1)(k + 1) + 2k candidates, whatever the skew of categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.ranking import group_top_k


def article_features(articles: DataFrame) -> DataFrame:
    """article_id, category_id, words_count and w = words_count / max (0 when the max is 0)."""
    top = articles.agg(F.max("words_count").alias("_max"))
    w = F.when(F.col("_max") > 0, F.col("words_count") / F.col("_max").cast("double")).otherwise(F.lit(0.0))
    return (articles.crossJoin(F.broadcast(top))
                    .select("article_id", "category_id", "words_count", w.alias("w")))


def cosine(w1, w2, same):
    return ((F.when(same, F.lit(1.0)).otherwise(F.lit(0.0)) + w1 * w2)
            / F.sqrt((F.lit(1.0) + w1 * w1) * (F.lit(1.0) + w2 * w2)))


def similar_articles(articles: DataFrame, k: int = 10) -> DataFrame:
    feats = article_features(articles)
    # Distinct lengths of each category, numbered in length order.
    lengths = feats.select("category_id", "words_count").distinct()
    lengths = lengths.withColumn(
        "pos", F.dense_rank().over(Window.partitionBy("category_id").orderBy("words_count")))
    # Representatives: the k + 1 smallest ids of each (category, length).
    reps = group_top_k(feats, ["category_id", "words_count"], k + 1, [F.col("article_id")], "_r")
    reps = reps.select("category_id", F.col("words_count").alias("n_words"),
                       F.col("article_id").alias("neighbour_id"), F.col("w").alias("n_w"))
    # Each length meets the k nearest distinct lengths on both sides (and itself).
    reach = (lengths.select("category_id", "words_count", "pos",
                            F.explode(F.sequence(F.lit(-k), F.lit(k))).alias("_o"))
                    .select("category_id", "words_count", (F.col("pos") + F.col("_o")).alias("pos")))
    near = (reach.join(lengths.select("category_id", F.col("pos"), F.col("words_count").alias("n_words")),
                       ["category_id", "pos"])
                 .select("category_id", "words_count", "n_words"))
    same = (feats.join(near, ["category_id", "words_count"])
                 .join(reps, ["category_id", "n_words"])
                 .where(F.col("neighbour_id") != F.col("article_id"))
                 .select("article_id", "w", "neighbour_id", "n_w", F.lit(True).alias("same")))
    # Small categories (at most k members) are filled from the longest articles elsewhere.
    sizes = feats.groupBy("category_id").agg(F.count(F.lit(1)).alias("_size"))
    small = feats.join(sizes.where(F.col("_size") <= k), "category_id")
    longest = (feats.orderBy(F.col("w").desc(), "article_id").limit(2 * k)
                    .select(F.col("article_id").alias("neighbour_id"), F.col("category_id").alias("n_cat"),
                            F.col("w").alias("n_w")))
    cross = (small.crossJoin(F.broadcast(longest))
                  .where(F.col("n_cat") != F.col("category_id"))
                  .select("article_id", "w", "neighbour_id", "n_w", F.lit(False).alias("same")))
    cand = same.unionByName(cross).withColumn("similarity", cosine(F.col("w"), F.col("n_w"), F.col("same")))
    best = group_top_k(cand.where(F.col("similarity") > 0), ["article_id"], k,
                       [F.col("similarity").desc(), F.col("neighbour_id")])
    return best.select("article_id", "rank", "neighbour_id", "similarity")
