"""License notices in documents by an exact set-similarity join.

Templates are joined with blocks of text: every 32 words a block of 64 words begins, so a notice
of up to 33 words lies whole in some block. Words are ordered by how often they occur in the
corpus. A block that contains enough of a template must contain one of its rarest words (prefix
filter), must have enough words (length filter), and must have enough of them after the first
one that matches (positional filter); only then are the word sets compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import read_table, staged

#: Phrases that count wherever their words stand in a row.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
#: Openings of license notices, found where a block contains most of their words.
NOTICES = {
    "apache": "licensed under the apache license version 2 0",
    "mit": "released under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "mozilla": "subject to the terms of the mozilla public license",
    "gpl-notice": "this work is licensed under the gnu general public license version",
    "cc-by-nc": "licensed under cc by nc 4 0",
}
THRESHOLD = 0.8
STEP = 32
#: Between words: ASCII characters that are neither letters nor digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """Words of a text in order; the split leaves an empty string where the text begins or ends in a gap."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda word: word != "")


def ordered_templates(docs: DataFrame, text_col: str, templates: dict[str, str], phrases: frozenset[str],
                      threshold: float) -> list[dict]:
    """Templates with their distinct words from rare to frequent in the corpus, and the prefix length."""
    vocabulary = sorted({word for text in templates.values() for word in text.split()})
    found = (docs.select(F.explode(F.split(F.coalesce(F.col(text_col), F.lit("")), GAP)).alias("word"))
             .select(F.lower("word").alias("word")).where(F.col("word").isin(vocabulary)).groupBy("word").count())
    counts = {row["word"]: row["count"] for row in found.collect()}  # at most one row for each template word
    ordered = []
    for label, text in templates.items():
        words = sorted(set(text.split()), key=lambda word: (counts.get(word, 0), word))
        needed = -(-len(words) * (1 if label in phrases else threshold) // 1)
        ordered.append({"label": label, "words": words, "needed": int(needed), "phrase": text.split(),
                        "prefix": len(words) - int(needed) + 1, "exact": label in phrases})
    return ordered


def scan(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
         threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find license phrases and notices in whole texts.

    Returns one row per input row: doc_id, n_words, n_base (places of all phrases), first_word and
    last_word (smallest and largest start of a place, null without one), base_labels, labels
    (phrases and notices; sorted, comma-joined), score (largest share of a template's words found
    in one block, 0 where no template meets the threshold). Null texts count as empty; repeated
    rows are scanned each.
    """
    phrases = PHRASES if phrases is None else phrases
    notices = NOTICES if notices is None else notices
    spark = docs.sparkSession
    templates = ordered_templates(docs, text_col, phrases | notices, frozenset(phrases), threshold)
    rare = sorted({word for t in templates for word in t["words"][:t["prefix"]]})

    # One pass over the texts keeps the number of words and the blocks around rare template words.
    words = docs.select(F.col(id_col).alias("doc_id"), _words(F.col(text_col)).alias("words"))
    hits = F.filter(F.transform("words", lambda word, i: F.when(F.lower(word).isin(rare), i)), F.isnotnull)
    starts = F.array_distinct(F.flatten(F.transform(hits, lambda i: F.array(
        F.floor(i / STEP), F.greatest(F.floor(i / STEP) - 1, F.lit(0))))))
    blocks = F.transform(starts, lambda k: F.struct(
        (k * STEP).alias("start"), F.slice("words", (k * STEP + 1).cast("int"), 2 * STEP).alias("words")))
    rows = staged(words.select("doc_id", F.monotonically_increasing_id().alias("row"),
                               F.size("words").cast("long").alias("n_words"), blocks.alias("blocks")), "license_blocks")

    prefixes = spark.createDataFrame(
        [(word, i, t["label"], t["words"], t["phrase"], t["needed"], t["exact"])
         for t in templates for i, word in enumerate(t["words"][:t["prefix"]])],
        "word string, place int, label string, tokens array<string>, phrase array<string>, needed int, exact boolean")
    block = (rows.select("row", F.explode("blocks").alias("block")).select("row", "block.start", F.transform(
        "block.words", lambda word: F.translate(word, UPPER, LOWER)).alias("words")))
    tokens = block.select("*", F.explode(F.array_distinct("words")).alias("word"))
    # The templates are a fixed list, so the broadcast side is small whatever the corpus.
    candidates = (tokens.join(F.broadcast(prefixes), "word")
                  .where(F.size("words") >= F.col("needed"))
                  .groupBy("row", "start", "label").agg(F.min("place").alias("place"),
                                                        F.first("words").alias("words"), F.first("tokens").alias("tokens"),
                                                        F.first("phrase").alias("phrase"), F.first("needed").alias("needed"),
                                                        F.first("exact").alias("exact"))
                  .where(F.size("tokens") - F.col("place") >= F.col("needed")))
    common = F.size(F.array_intersect("tokens", "words"))
    matched = candidates.select("*", common.alias("common")).where(F.col("common") >= F.col("needed"))
    # A place belongs to the block in whose first half it begins.
    places = F.filter(F.transform("words", lambda _, i: F.when(
        (i < STEP) & (F.slice("words", i + 1, F.size("phrase")) == F.col("phrase")), F.col("start") + i)), F.isnotnull)
    found = (matched.select("row", "label", "exact", (F.col("common") / F.size("tokens")).alias("share"),
                            F.when(F.col("exact"), places).alias("places"))
             .where(~F.col("exact") | (F.size("places") > 0)))
    base = F.collect_set(F.when(F.col("exact"), F.col("label")))
    by_row = found.groupBy("row").agg(
        F.sum(F.when(F.col("exact"), F.size("places")).otherwise(0)).alias("n_base"),
        F.min(F.array_min("places")).alias("first_word"), F.max(F.array_max("places")).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"))
    empty = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return rows.select("doc_id", "row", "n_words").join(by_row, "row", "left").fillna(empty).select(
        "doc_id", "n_words", F.col("n_base").cast("long"), F.col("first_word").cast("long"),
        F.col("last_word").cast("long"), "base_labels", "labels", "score")


def document_licenses(spark: SparkSession, table_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan(read_table(spark, table_dir, "documents"))
