"""Bigram language model by deleted interpolation.

The chance of a word mixes three maximum-likelihood estimates: given the word before, by itself,
and equal for all words. The weights depend on how often the word before was seen. They are
learned by expectation-maximisation on a tenth of the training texts, whose own counts are
deleted from the estimates meanwhile.

Texts are dealt into parts. A part asks once for every distinct n-gram it holds: its hash values,
sorted, go to the counting tasks and the totals come back in the same order. So no n-gram, however
frequent, has more rows than there are parts, and nothing that grows with the corpus is broadcast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import read_table, staged

#: Characters of text in one part.
PART_SIZE = 16_000_000
#: Classes of context frequency: 0, 1, 2-3, 4-7 and so on.
CLASSES = 24
_START, _END = np.uint64(0x1234567), np.uint64(0x89ABCDE)
_MIX = np.uint64(0x9E3779B97F4A7C15)

REQUESTS = "part long, tuning boolean, size long, slice long, ngrams binary, seen binary"
TOTALS = "part long, size long, slice long, all binary, rest binary, tokens long, words long"


def tokens(text: str) -> np.ndarray:
    """Hash values of a text's words (ASCII letters lower-cased, split at ASCII white space) and of its end."""
    words = np.array(text.encode().lower().split(), dtype=object)
    return np.append(pd.util.hash_array(words, categorize=False) if len(words) else np.zeros(0, np.uint64), _END)


def bigrams(words: np.ndarray) -> np.ndarray:
    mixed = (np.append(_START, words[:-1]) * _MIX) ^ words
    return (mixed ^ (mixed >> np.uint64(29))) * _MIX


def _part_ngrams(texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    """Tokens of each text, and the part's distinct words (with the start) and bigrams, sorted."""
    words = [tokens(text) for text in texts]
    return words, [np.unique(np.concatenate([[_START], *words]).astype(np.uint64)),
                   np.unique(np.concatenate([bigrams(w) for w in words]))]


def _requests(slices: int):
    def run(table: pa.Table) -> pa.Table:
        words, distinct = _part_ngrams(table["text"].to_pylist())
        learned = [w for w, held_out in zip(words, table["held_out"].to_pylist()) if not held_out]
        part, tuning = table["part"][0].as_py(), table["tuning"][0].as_py()
        rows = []
        for size, keys in zip((1, 2), distinct):
            seen = np.zeros(len(keys), np.uint32)
            if learned:
                of = np.concatenate(learned if size == 1 else [bigrams(w) for w in learned])
                seen += np.bincount(np.searchsorted(keys, of), minlength=len(keys)).astype(np.uint32)
                if size == 1:
                    seen[np.searchsorted(keys, _START)] = len(learned)
            to = keys % np.uint64(slices)
            for number in range(slices):
                at = to == number
                if at.any():
                    rows.append((part, tuning, size, number, keys[at].tobytes(), seen[at].tobytes()))
        return pa.Table.from_pandas(pd.DataFrame(rows, columns=["part", "tuning", "size", "slice", "ngrams", "seen"]),
                                    preserve_index=False)
    return run


def _count(table: pa.Table) -> pa.Table:
    """Total counts of a slice's n-grams, one row for each request and in its order."""
    rows = table.to_pandas()
    keys = [np.frombuffer(blob, np.uint64) for blob in rows["ngrams"]]
    seen = [np.frombuffer(blob, np.uint32) for blob in rows["seen"]]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    tuned = np.repeat(rows["tuning"].to_numpy(), [len(k) for k in keys])
    counts = np.concatenate(seen)
    total = np.bincount(place, counts, len(distinct)).astype(np.uint32)
    rest = total - np.bincount(place, counts * tuned, len(distinct)).astype(np.uint32)
    ends = np.cumsum([0, *map(len, keys)])
    real = distinct != _START
    rows["all"] = [total[place[a:b]].tobytes() for a, b in zip(ends, ends[1:])]
    rows["rest"] = [rest[place[a:b]].tobytes() if tuning else b"" for a, b, tuning in zip(ends, ends[1:], rows["tuning"])]
    rows["tokens"], rows["words"] = 0, 0
    if rows["size"].iloc[0] == 1:
        rows.loc[rows.index[0], ["tokens", "words"]] = int(total[real].sum(dtype=np.int64)), int((total[real] > 0).sum())
    return pa.Table.from_pandas(rows[["part", "size", "slice", "all", "rest", "tokens", "words"]], preserve_index=False)


def _looked_up(table: pa.Table, totals: pa.Table, slices: int, column: str):
    """For each text: its words' counts, the counts of the words before them, and of the bigrams."""
    words, distinct = _part_ngrams(table["text"].to_pylist())
    counts = [np.zeros(len(keys)) for keys in distinct]
    to = [keys % np.uint64(slices) for keys in distinct]
    for size, number, blob in zip(totals["size"].to_pylist(), totals["slice"].to_pylist(), totals[column].to_pylist()):
        counts[size - 1][to[size - 1] == number] = np.frombuffer(blob, np.uint32)
    for w in words:
        single = counts[0][np.searchsorted(distinct[0], np.append(_START, w))]
        yield single[1:], single[:-1], counts[1][np.searchsorted(distinct[1], bigrams(w))]


def _frequency_class(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(before + 1)), CLASSES - 1).astype(int)


def _estimates(single: np.ndarray, before: np.ndarray, pair: np.ndarray, total: float, words: float) -> np.ndarray:
    """Chance of each word given the word before, by itself, and equal for all (also unknown) words."""
    return np.stack([pair / np.maximum(before, 1), single / max(total, 1), np.full(len(single), 1 / (words + 1))], axis=1)


def learn_weights(table: pd.DataFrame, rounds: int = 50) -> np.ndarray:
    """Mixture weights of each frequency class from counted estimates (columns class, p2, p1, p0, n)."""
    weights = np.full((CLASSES, 3), 1 / 3)
    classes, chances, n = table["class"].to_numpy(int), table[["p2", "p1", "p0"]].to_numpy(float), table["n"].to_numpy(float)
    for _ in range(rounds):
        shares = weights[classes] * chances
        shares *= (n / shares.sum(axis=1))[:, None]
        # One token's worth for each estimate keeps every weight above zero.
        sums = np.stack([np.bincount(classes, share, CLASSES) for share in shares.T], axis=1) + 1
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, held_out: Column, tuning: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Learn from the texts that are not ``held_out`` and score all of them.

    Returns one row per input row: doc_id, held_out, n_tokens (words and the end), n_known (seen in
    training), train_tokens, base_score (log10 chance by smoothed single words), score (log10
    chance by this model). Null and empty texts are an end alone.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), held_out.alias("held_out"),
                       (tuning & ~held_out).alias("tuning"))
    slices = int((rows.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_SIZE) + 1
    # Tuning texts have parts of their own, so that learning the weights reads only these.
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices)) * 2 + F.col("tuning").cast("int")
    rows = rows.withColumn("part", part)
    requests = rows.groupBy("part").applyInArrow(_requests(slices), REQUESTS)
    totals = staged(requests.groupBy("size", "slice").applyInArrow(_count, TOTALS), "ngram_totals")
    total, words = (value or 0 for value in totals.agg(F.sum("tokens"), F.sum("words")).first())

    def observe(table: pa.Table, found: pa.Table) -> pa.Table:
        seen = [np.zeros((0, 4))]
        for single, before, pair in _looked_up(table, found, slices, "rest") if len(table) else ():
            chances = _estimates(single, before, pair, total, words)
            steps = np.rint(4 * np.log2(np.maximum(chances, 1e-30)))  # quarters of a power of two
            seen.append(np.c_[_frequency_class(before), steps])
        distinct, n = np.unique(np.concatenate(seen), axis=0, return_counts=True)
        return pa.table({name: distinct[:, i].astype(np.int64) for i, name in enumerate(("class", "p2", "p1", "p0"))} | {"n": n})

    tuned = (rows.where("tuning").groupBy("part").cogroup(totals.where("part % 2 = 1").groupBy("part"))
             .applyInArrow(observe, "class long, p2 long, p1 long, p0 long, n long"))
    # The rounded estimates have a bounded number of combinations, whatever the corpus.
    observed = tuned.groupBy("class", "p2", "p1", "p0").agg(F.sum("n").alias("n")).toPandas()
    for name in ("p2", "p1", "p0"):
        observed[name] = np.where(observed[name] < -390, 0.0, 2.0 ** (observed[name] / 4))
    weights = learn_weights(observed)

    def score(table: pa.Table, found: pa.Table) -> pa.Table:
        out = []
        for single, before, pair in _looked_up(table, found, slices, "all") if len(table) else ():
            chances = (weights[_frequency_class(before)] * _estimates(single, before, pair, total, words)).sum(axis=1)
            base = np.log10((single + 0.1) / (total + 0.1 * (words + 1)))
            out.append((len(single), int((single > 0).sum()), total, float(base.sum()), float(np.log10(chances).sum())))
        names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
        kinds = [pa.int64()] * 3 + [pa.float64()] * 2
        return pa.table([table["doc_id"], table["held_out"], *(
            pa.array(values, kind) for values, kind in zip(zip(*out) if out else [()] * 5, kinds))], ["doc_id", "held_out", *names])

    return rows.groupBy("part").cogroup(totals.groupBy("part")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Log-probability of every document; a tenth of the documents is held out from training."""
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10
    return score_texts(read_table(spark, table_dir, "documents"), remainder == 0, remainder == 1)
