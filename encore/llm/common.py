"""Inputs and staged intermediates shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import fresh_output


#: Strings whose values a task remembers.
REMEMBERED = 500_000


class Remembered(dict):
    """Values of a function of strings, each computed once; forgets all when it grows too large."""

    def __init__(self, compute: Callable[[str], bytes], most: int = REMEMBERED):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key: str) -> bytes:
        if len(self) > self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    """Content of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``.

    The file is read where the plan is built and travels with the task code, so executors
    need no copy of the folder. Vocabulary files are a few megabytes at most.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and several later
    uses share one computation.
    """
    path = fresh_output(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left join of ``rows`` with one row per ``key``, for keys that may hold most of the rows.

    Groups with more than a thousandth of all grouped rows are fewer than a thousand, so they
    are broadcast; no key of the remaining shuffled join is large.
    """
    total = groups.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    large = groups.where(F.col(size) > total / 1000)
    small = groups.where(F.col(size) <= total / 1000)
    hot = rows.join(F.broadcast(large), key)
    rest = rows.join(F.broadcast(large.select(key)), key, "left_anti").join(small, key, "left")
    return hot.unionByName(rest)


#: Rows of two numbers that may be sent to every executor: some eight megabytes.
BROADCAST_ROWS = 500_000


def among(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows whose ``on`` is among ``keys`` (distinct, one column), without a shuffle while they are few."""
    if keys.count() <= BROADCAST_ROWS:
        keys = F.broadcast(keys)
    return rows.join(keys, on, "left_semi")


def spread(rows: DataFrame) -> DataFrame:
    """Deal rows out evenly before costly work on each; small inputs too use every core."""
    spark = rows.sparkSession
    return rows.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism))


#: Bytes of a text that are split into words at once.
PART = 1 << 20


def word_bytes(kept: str) -> bytes:
    """Translation table: A-Z in lower case, ``kept`` and the bytes of non-ASCII characters as they are, else a space."""
    lower = {ord(letter): ord(letter.lower()) for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    return bytes(byte if byte >= 0x80 or chr(byte) in kept else lower.get(byte, 32) for byte in range(256))


def words_in_parts(text: str, table: bytes) -> Iterator[list[bytes]]:
    """Words of a text after translating its bytes by ``table``, a bounded part of it at a time."""
    letters, start = text.encode().translate(table), 0
    while start < len(letters):
        end = letters.find(b" ", start + PART)  # a part ends between words
        end = len(letters) if end < 0 else end
        yield letters[start:end].split()
        start = end
