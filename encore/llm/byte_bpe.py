"""Byte-level BPE encoding and decoding with a local rank file.

Texts are split before encoding where no match of the pattern can reach across: between a
character that is not white space and one that is. The parts are encoded on their own, so a very
long text never reaches the encoder in one piece and repeated parts are encoded once.
"""

from __future__ import annotations

import base64
import hashlib
import re
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import Remembered, read_table, tokenizer_file

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern's \s understands it (Python's own \s also takes \x1c to \x1f).
SPACE = "\t-\r \x85\xa0  -     　"
PART, BLANK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"), re.compile(f"[{SPACE}]*")


#: A task remembers the ids of so many parts, none of them longer than this.
REMEMBERED, LONGEST = 100_000, 64


class ByteBpe:
    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(a): int(b) for a, b in pairs}
        self.encoding = self._encoding(PATTERN)
        self.parts = Remembered(self._part, REMEMBERED)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={}, mergeable_ranks=self.ranks)

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        """Takes a text as one match of the pattern."""
        return self._encoding("(?s).+")

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return b"".join(self.parts[part] if len(part) <= LONGEST else self._part(part) for part in PART.findall(text))

    def _part(self, part: str) -> bytes:
        ids: list[int] = []
        start = BLANK.match(part).end()
        if start > LONGEST:
            # White space before a word is one match without its last character. On a very long
            # run the pattern's look-ahead would overflow the stack, so that match is made here.
            start -= start < len(part)
            ids, part = self.unsplit.encode_ordinary(part[:start]), part[start:]
        return np.array(ids + self.encoding.encode_ordinary(part), "<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return self.encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=2)
def _byte_bpe(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def encoded(text: Column, ranks: bytes) -> Column:
    """Binary column with the ids of a text (null: empty), four bytes each, little-endian."""
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(_byte_bpe(ranks).encode)
    return encode(F.coalesce(text, F.lit("")))


def decoded(ids: Column, ranks: bytes) -> Column:
    """Binary column with the raw bytes of encoded ids; the bytes need not be valid UTF-8."""
    @F.pandas_udf("binary")
    def decode(column: pd.Series) -> pd.Series:
        return column.map(_byte_bpe(ranks).decode)
    return decode(F.coalesce(ids, F.lit(b"")))


def round_trip(text: Column, ranks: bytes) -> Column:
    """Number of ids of a text, and SHA-256 digests of the ids and of the bytes they decode to.

    One function for both ways, so that a task holds one vocabulary and no ids leave it.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def check(texts: pd.Series) -> pd.DataFrame:
        bpe, rows = _byte_bpe(ranks), []
        for whole in texts:
            ids = bpe.encode(whole)
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"], index=texts.index)
    return check(F.coalesce(text, F.lit("")))


def encoded_documents(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, with digests of the ids and of the bytes.

    One row per input row; null and empty texts have no ids.
    """
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    docs = read_table(spark, table_dir, "documents")
    return docs.select("doc_id", round_trip(F.col("text"), ranks).alias("found")).select("doc_id", "found.*")
