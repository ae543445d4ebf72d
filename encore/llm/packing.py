"""Packing of tokenized documents into training sequences.

Vector bin packing: an example has three sizes (tokens, one segment, loss-bearing tokens) and a
sequence has a limit on each. An open sequence takes the fitting example whose size vector has
the largest dot product with the room that is left; when none fits whole, one is cut to fill it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import Remembered, read_table, tokenizer_file

PIECES = ("doc_id long, start long, length long, tokens binary, doc_tokens long, "
          "sequence_id long, offset long")
#: Examples a task holds while it looks for the best one.
POOL = 1024


#: Words of these characters alone (Latin-1 letters, and ASCII punctuation but the apostrophe) fall
#: into runs of letters and runs of punctuation, which the vocabulary encodes one by one.
PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ!-&(-/:-@\[-`{-~]+")
RUNS = re.compile(r"[a-zß-öø-ÿ]+|[!-&(-/:-@\[-`{-~]+")


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte: itself if printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(rest)}


class WordIds:
    """Ids of whole texts as little-endian unsigned 32-bit integers.

    The vocabulary drops white space and never merges across it, so a text is encoded word by
    word, and words and runs met before are looked up instead of encoded again.
    """

    def __init__(self, vocabulary: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.tokenize = self.tokenizer.model.tokenize
        self.letters = byte_letters()
        self.ids = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.words, self.runs = Remembered(self._word), Remembered(self._run)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self.runs[word.lower()]
        if PLAIN.fullmatch(word):
            return b"".join(map(self.runs.__getitem__, RUNS.findall(word.lower())))
        return b"".join([self.ids[i] for i in self.tokenizer.encode(word, add_special_tokens=False).ids])

    def _run(self, run: str) -> bytes:
        mapped = run if run.isascii() else "".join(map(self.letters.__getitem__, run.encode()))
        return b"".join([self.ids[token.id] for token in self.tokenize(mapped)])


@lru_cache(maxsize=1)
def _word_ids(vocabulary: bytes) -> WordIds:
    return WordIds(vocabulary)


class Packer:
    """Fills one sequence after another from a bounded pool of examples."""

    def __init__(self, first_id: int, max_tokens: int, max_segments: int, max_loss: int):
        self.limits = max_tokens, max_segments, max_loss
        self.next_id = first_id
        self.examples: list = [None] * POOL
        self.free = list(range(POOL))
        self.tokens = np.zeros(POOL)
        self.loss = np.zeros(POOL)
        self.out: list[tuple] = []

    def add(self, doc_id, ids: bytes, prompt: int) -> None:
        """Take an example in; ``prompt`` leading tokens of it bear no loss."""
        while not self.free:
            self.fill()
        slot = self.free.pop()
        self.examples[slot] = doc_id, ids, prompt, 0
        self._measure(slot)
        while self.tokens[slot] >= self.limits[0]:
            self.fill(slot)

    def _measure(self, slot: int) -> None:
        _, ids, prompt, start = self.examples[slot]
        count = len(ids) // 4
        self.tokens[slot] = count - start
        self.loss[slot] = count - max(start, prompt)

    def fill(self, first: int | None = None) -> None:
        """Close one sequence, beginning with the example in slot ``first`` if given."""
        room, segments, loss = self.limits
        pieces = []
        while room and segments and loss and len(self.free) < POOL:
            fits = (self.tokens > 0) & (self.tokens <= room) & (self.loss <= loss)
            if first is not None:
                slot, first = first, None
            elif segments > 1 and fits.any():
                product = self.tokens * (room / self.limits[0] ** 2) + self.loss * (loss / self.limits[2] ** 2)
                slot = int(np.where(fits, product, -1).argmax())
            else:  # none fits whole, or this is the last segment: cut the longest
                slot = int(self.tokens.argmax())
            doc_id, ids, prompt, start = self.examples[slot]
            length = int(min(self.tokens[slot], room, max(prompt - start, 0) + loss))
            pieces.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4))
            room, segments = room - length, segments - 1
            loss -= max(0, start + length - max(start, prompt))
            if length == self.tokens[slot]:
                self.examples[slot] = None
                self.tokens[slot] = self.loss[slot] = 0
                self.free.append(slot)
            else:
                self.examples[slot] = doc_id, ids, prompt, start + length
                self._measure(slot)
        self._write(pieces, self.limits[0] - room)

    def _write(self, pieces: list[tuple], total: int) -> None:
        """Number a sequence; one that is not full is cut where its parts are powers of two."""
        queue = pieces[::-1]
        while total:
            size = self.limits[0] if total == self.limits[0] else 1 << (total.bit_length() - 1)
            offset = 0
            while offset < size:
                doc_id, start, length, ids, whole = queue.pop()
                taken = min(length, size - offset)
                self.out.append((doc_id, start, taken, ids[:4 * taken], whole, self.next_id, offset))
                if taken < length:
                    queue.append((doc_id, start + taken, length - taken, ids[4 * taken:], whole))
                offset += taken
            self.next_id += 1
            total -= size

    def finish(self) -> None:
        while len(self.free) < POOL:
            self.fill()


def pack(docs: DataFrame, vocabulary: bytes, end_id: int = 1, max_tokens: int = 2048,
         max_segments: int = 256, max_loss: int | None = None, id_col: str = "doc_id",
         text_col: str = "text", prompt_col: str | None = None) -> DataFrame:
    """Tokenize every text, add ``end_id`` and pack all ids into sequences.

    Returns one row per piece: doc_id, start (ids of the document before the piece), length,
    tokens (its ids as little-endian unsigned 32-bit integers), doc_tokens, sequence_id, offset.
    ``prompt_col`` may name a column with the number of leading tokens that bear no loss.

    A null or empty text is a document of the end id alone; a null id is carried along; repeated
    rows are packed each. Every task packs its own partition, so nothing is shuffled and a task
    holds one batch of rows and ``POOL`` examples. The ids of a sequence are in one partition.
    """
    end = int(end_id).to_bytes(4, "little")
    limits = max_tokens, max_segments, max_loss or max_tokens
    prompt = F.coalesce(F.col(prompt_col).cast("long"), F.lit(0)) if prompt_col else F.lit(0).cast("long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_ids(vocabulary)
        packer = Packer(TaskContext.get().partitionId() << 32, *limits)
        names = [part.split()[0] for part in PIECES.split(", ")]
        types = [pa.binary() if name == "tokens" else pa.int64() for name in names]

        def written() -> pa.RecordBatch:
            columns = list(zip(*packer.out)) or [()] * len(names)
            packer.out = []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for doc_id, text, skipped in zip(*(batch.column(i) for i in range(3))):
                packer.add(doc_id.as_py(), encoder.encode(text.as_py()) + end, skipped.as_py())
                if len(packer.out) >= 5000:
                    yield written()
        packer.finish()
        yield written()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"), prompt.alias("prompt"))
    return rows.mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack(read_table(spark, table_dir, "documents"),
                  tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
