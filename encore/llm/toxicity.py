"""Toxic text by compression distance.

Two zstandard dictionaries are learned from labelled text. Both hold ordinary text; the toxic one
also holds the word beginnings that are typical of toxic lines. A text is cut into windows of a
few words, and a window that the toxic dictionary makes shorter speaks for toxicity. How much
shorter, and in how many windows, is weighed by thresholds calibrated on other labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import read_table

#: Labelled texts to learn from, at most: toxic and ordinary ones for the dictionaries, and any for
#: the calibration.
TOXIC_SAMPLE, ORDINARY_SAMPLE, CALIBRATION_SAMPLE = 3000, 6000, 10000
WINDOW_WORDS = 16
#: Bytes of ordinary text that both dictionaries share.
SHARED_BYTES = 32_000
#: A word beginning is typical of toxic lines if it is this many times as frequent there.
TYPICAL = 10
#: Bytes saved in a window that count as a sign, from weak to strong.
SAVED = (1, 2, 3, 5)


@dataclass(frozen=True)
class Model:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


@lru_cache(maxsize=2)
def _compressors(ordinary: bytes, toxic: bytes):
    import zstandard
    parameters = zstandard.ZstdCompressionParameters(
        compression_level=3, min_match=3, strategy=zstandard.STRATEGY_BTOPT, write_content_size=0,
        write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    made = []
    for content in (ordinary, toxic):
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=parameters)
        made.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters).compress)
    return made


def signs(text: str, ordinary: bytes, toxic: bytes) -> list[float]:
    """What the windows of a text say: largest and mean saving, and the share of windows per step of SAVED."""
    plain, marked = _compressors(ordinary, toxic)
    words = text.lower().split()
    windows = [(" " + " ".join(words[i:i + WINDOW_WORDS])).encode() for i in range(0, len(words), WINDOW_WORDS)]
    if not windows:
        return [0.0] * (2 + 2 * len(SAVED))
    saved = np.array([len(plain(window)) - len(marked(window)) for window in windows])
    shares = [float((saved >= least).mean()) for least in SAVED]
    return [min(float(saved.max()), 12.0), float(saved.mean()), *shares, *(float(np.sqrt(s)) for s in shares)]


def _signs(text: Column, ordinary: bytes, toxic: bytes) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: signs(text, ordinary, toxic))
    return of(F.coalesce(text, F.lit("")))


def _sample(labels: DataFrame, size: int) -> DataFrame:
    """At most ``size`` labelled ids, the same ones each time."""
    return labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def learn_dictionaries(lines: DataFrame) -> tuple[bytes, bytes]:
    """Ordinary and toxic dictionary from distinct labelled lines (columns line, toxic).

    Counting distinct lines rather than documents keeps copies from making rare words typical.
    """
    beginnings = F.flatten(F.transform(F.array_distinct(F.split(F.lower("line"), r"\s+")), lambda word: F.transform(
        F.sequence(F.lit(4), F.greatest(F.lit(4), F.least(F.length(word), F.lit(12)))), lambda n: F.left(word, n))))
    toxic, ordinary = (F.count_if(F.col("toxic") == value) for value in (1, 0))
    totals = lines.agg(toxic.alias("toxic"), ordinary.alias("ordinary")).first()
    ratio = ((F.col("toxic_lines") + 0.5) / (totals["toxic"] + 1)) / ((F.col("ordinary_lines") + 0.5) / (totals["ordinary"] + 1))
    counted = (lines.select("toxic", F.explode(F.array_distinct(beginnings)).alias("beginning"))
               .where(F.length("beginning") >= 4)
               .groupBy("beginning").agg(toxic.alias("toxic_lines"), ordinary.alias("ordinary_lines"))
               .where((F.col("toxic_lines") >= max(4, totals["toxic"] / 500)) & (ratio >= TYPICAL))
               .orderBy(F.desc("toxic_lines"), F.desc(F.length("beginning")), "beginning").limit(2000))
    typical: list[str] = []
    for row in counted.collect():
        if not any(row["beginning"].startswith(other) or other.startswith(row["beginning"]) for other in typical):
            typical.append(row["beginning"])
    shared = (lines.where("toxic = 0").select(F.left(F.lower("line"), F.lit(400)).alias("line"))
              .orderBy(F.xxhash64("line"), "line").limit(SHARED_BYTES // 40).collect())
    ordinary_text = " ".join(" ".join(row["line"].split()) for row in shared).encode()[:SHARED_BYTES]
    # The shared text comes last in both, so that ordinary windows compress alike.
    return ordinary_text, " ".join(["", *reversed(typical), ""]).encode() + ordinary_text


def logistic(signs_: np.ndarray, toxic: np.ndarray, ridge: float = 1.0) -> tuple[float, ...]:
    """Weights (constant first) of a logistic regression, by Newton's method."""
    scale = np.r_[1.0, signs_.std(axis=0) + 1e-9] if len(signs_) else np.ones(signs_.shape[1] + 1)
    inputs = np.c_[np.ones(len(signs_)), signs_] / scale
    weights, penalty = np.zeros(inputs.shape[1]), ridge * np.eye(inputs.shape[1])
    penalty[0, 0] = 1e-3
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        step = np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty,
                               inputs.T @ (toxic - chance) - penalty @ weights)
        weights += np.clip(step, -5, 5)
    return tuple(float(weight) for weight in weights / scale)


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from labelled documents (labels: doc_id, toxic), at most the sample sizes above.

    Half of the ids serve the dictionaries, the other half the calibration. Null labels are left
    out; of contradicting labels of one id the largest counts. Without labels nothing is toxic.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2))
    first, second = known.where(half == 0), known.where(half == 1)
    chosen = _sample(first.where("toxic = 1"), TOXIC_SAMPLE).union(_sample(first.where("toxic = 0"), ORDINARY_SAMPLE))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The samples are bounded, so broadcasting their ids is safe at any size of the corpus.
    lines = (texts.join(F.broadcast(chosen), "doc_id").select("toxic", F.explode(F.split("text", "\n")).alias("line"))
             .where(F.length("line") > 0).dropDuplicates(["toxic", "line"])).persist()
    ordinary, toxic = learn_dictionaries(lines)
    lines.unpersist()
    judged = (texts.join(F.broadcast(_sample(second, CALIBRATION_SAMPLE)), "doc_id")
              .select("toxic", _signs(F.col("text"), ordinary, toxic).alias("signs"))).toPandas()
    inputs = np.array(judged["signs"].tolist(), dtype=float).reshape(len(judged), 2 + 2 * len(SAVED))
    return Model(ordinary, toxic, logistic(inputs, judged["toxic"].to_numpy(dtype=float)))


def score(text: Column, model: Model) -> Column:
    """Chance from 0 to 1 that a text is toxic; null and empty texts get the chance of a text without signs."""
    first, *rest = model.weights
    weighted = F.aggregate(F.zip_with(_signs(text, model.ordinary, model.toxic), F.array(*map(F.lit, rest)),
                                      lambda sign, weight: sign * weight), F.lit(first), lambda total, part: total + part)
    return 1 / (1 + F.exp(-weighted))


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones.

    Returns one row per input row: doc_id, held_out (not learned from), score, predicted.
    """
    docs = read_table(spark, table_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = fit(docs, read_table(spark, table_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
