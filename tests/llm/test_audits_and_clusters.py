"""Benchmark passages, clusters and source comparison on small made-up rows, against brute force and SQL."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from encore.llm import centroid_search, common, source_divergence
from oracle import assert_same, run_sql

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _shouted(text: str) -> str:
    return "".join(c.upper() if c.isascii() else c for c in text)


def _hits(docs, items, containment=1.0):
    """Expected (n_words, hit places, items) of each document by comparing every place with every window."""
    expected = []
    for _, text in docs:
        words, hit, found = _words(text), set(), set()
        for item, item_text in items:
            own = _words(item_text)
            size = min(10, len(own))
            shingle = min(5, size)
            for i in range(len(own) - size + 1 if own else 0):
                for j in range(len(words) - size + 1):
                    equal = sum(own[i + k:i + k + shingle] == words[j + k:j + k + shingle] for k in range(size - shingle + 1))
                    if equal >= max(1, containment * (size - shingle + 1) - 1e-9):
                        hit.update(range(j, j + size))
                        found.add("" if item is None else str(item))
        expected.append((len(words), len(hit), ",".join(sorted(found))))
    return expected


def test_words_of_a_very_long_text_are_whole():
    table = common.word_bytes("abcdefghijklmnopqrstuvwxyz")
    text = "Ünï Ab-c1 " * 300_000
    assert [word for part in common.words_in_parts(text, table) for word in part] == ["Ünï".encode(), b"ab", b"c"] * 300_000


def _clusters(vectors: dict[int, np.ndarray], count: int, rounds: int) -> dict[int, tuple]:
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    whole = np.array([np.floor(256 * vectors[i]) for i in ids]).astype(int)
    centroids = whole[:count].copy()
    for last in range(rounds + 1):
        distances = ((whole[:, None] - centroids) ** 2).sum(axis=2)
        cluster = distances.argmin(axis=1)
        for k in range(len(centroids)) if last < rounds else ():
            if (cluster == k).any():
                centroids[k] = whole[cluster == k].sum(axis=0) // (cluster == k).sum()
    least = distances.min(axis=1)
    return {i: (k, least[n], least[cluster == k].sum(), least.sum(), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
            for n, (i, k) in enumerate(zip(ids, cluster))}


def test_clusters_equal_a_full_search(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.standard_normal(64) + 3 * (i % 3) for i in range(300)}
    vectors |= {i: vectors[i % 7] for i in range(300, 420)}  # many equal vectors, so equal centroids and empty clusters
    vectors[500], vectors[501] = np.zeros(64), np.full(64, -4000.5)
    unusable = [(900, None), (901, []), (902, [1.0] * 63), (903, [None] + [1.0] * 63), (904, [float("nan")] * 64), (905, [float("inf")] * 64)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + unusable, "vec_id long, embedding array<double>")
    got = {r.vec_id: tuple(r)[1:] for r in centroid_search.cluster_vectors(rows.withColumn("cluster", F.lit("clash")), 25, 4).collect()}
    assert got == _clusters(vectors, 25, 4)
    few = centroid_search.cluster_vectors(rows.where("vec_id < 3 or vec_id > 800")).collect()
    assert len(few) == 3 and all(r.distance == 0 == r.inertia for r in few)


def test_progressive_search_prefers_the_smaller_of_equal_centroids():
    rng = np.random.default_rng(5)
    centroids, vectors = rng.integers(-3, 4, (30, 64)), rng.integers(-3, 4, (500, 64))
    centroids[20:] = centroids[:10]
    cluster, distance = centroid_search.nearest(vectors @ centroid_search.HADAMARD.T, centroids @ centroid_search.HADAMARD.T)
    full = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (cluster == full.argmin(axis=1)).all() and (distance == 64 * full.min(axis=1)).all()


def test_source_divergences_agree_with_sql(spark, sf0001, odd):
    for tables in (sf0001, odd):
        assert_same(source_divergence.source_divergences(spark, tables), run_sql(tables, source_divergence.SOURCE_DIVERGENCES_SQL))


def test_source_divergences_of_a_hot_source(spark, tmp_path):
    """One source with most rows, equal rows, ties, and sources and languages without terms."""
    rng = random.Random(6)
    words = ["Ab", "ab", "c", "dé", "e", "f", "g", "once"]
    rows = [(i, "en", "hot" if i % 3 else f"s{i % 5}", " ".join(rng.choices(words, k=rng.randint(0, 12)))) for i in range(90)]
    rows += [(100 + i, "fr", f"t{i}", "rare") for i in range(2)] + [(200, "en", None, None), (201, None, "s1", "a 1 b"), (202, "en", "void", "12")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    docs.withColumn("term", F.lit("clash")).coalesce(1).write.parquet(str(tmp_path / "out"))
    part = next((tmp_path / "out").glob("*.parquet"))
    (tmp_path / "documents.parquet").write_bytes(part.read_bytes())
    assert_same(source_divergence.source_divergences(spark, str(tmp_path)), run_sql(str(tmp_path), source_divergence.SOURCE_DIVERGENCES_SQL))


def test_terms_counted_and_corrected_in_small_parts(monkeypatch):
    rng = random.Random(7)
    texts = pd.DataFrame({"lang": "en", "source": [f"s{i % 3}" for i in range(40)],
                          "text": [" ".join(rng.choices("abcdef", k=5)) for _ in range(40)]})
    paths = pd.DataFrame([("en", [{"source": source, "p": rng.randint(60, 63), "zero": 50} for source in "abc" if rng.random() < 0.7], i + 1)
                          for i in range(60)], columns=["lang", "path", "terms"])

    def totals() -> list[pd.DataFrame]:
        counts, corrections = (pd.concat(part(iter([rows]))) for part, rows in (
            (source_divergence._count, texts), (source_divergence._correct, paths)))
        return [counts.groupby(["source", "term"])[["places", "holders"]].sum(), corrections.groupby(["source", "item"])["value"].sum()]

    whole = totals()
    monkeypatch.setattr(source_divergence, "HELD", 4)
    assert all(one.equals(other) for one, other in zip(whole, totals()))
