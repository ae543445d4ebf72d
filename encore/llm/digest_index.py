"""Exact de-duplication against a persistent digest index.

The index is a table bucketed and sorted by text digest. A new batch is reduced to one row per
digest, merged against the index with a sort-merge anti-join that shuffles only the batch, and
what is new is appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import attach_groups, read_table, staged

BUCKETS = 32

#: What exact_copies returns, over the table documents.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, row (a number of its own for each row), text_sha256."""
    return docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                       F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256"))


def append_unseen(groups: DataFrame, index: str, batch: str, buckets: int = BUCKETS) -> None:
    """Add the digests of ``groups`` (text_sha256, keep) that the index table lacks; the table is made if missing.

    ``batch`` names them in the index. Running a batch again adds nothing.
    """
    spark = groups.sparkSession
    if spark.catalog.tableExists(index):
        groups = groups.hint("merge").join(spark.table(index).select("text_sha256"), "text_sha256", "left_anti")
    (groups.select("text_sha256", F.col("keep.doc_id").alias("keep_id"), F.lit(batch).alias("batch"))
     .repartition(buckets, "text_sha256")
     .write.mode("append").bucketBy(buckets, "text_sha256").sortBy("text_sha256").saveAsTable(index))


def deduplicate(docs: DataFrame, index: str, batch: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Match a batch of documents against the index and add its new texts there.

    Returns one row per input row: doc_id, keep_id (the document that stands for the text, of
    this or an earlier batch), group_size (copies in this batch), kept, text_sha256. Of equal texts
    in a batch the largest id stands for them, a null id only if there is no other. Texts are
    compared unchanged and null counts as empty. Of a row repeated in full only one is kept. A
    batch that runs again keeps the same documents, however its rows are split.
    """
    rows = staged(digests(docs, id_col, text_col), "digests")
    groups = staged(rows.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                                    F.count(F.lit(1)).alias("group_size")), "digest_groups")
    append_unseen(groups, index, batch)
    known = groups.hint("merge").join(docs.sparkSession.table(index), "text_sha256")
    kept = (F.col("batch") == batch) & (F.col("row") == F.col("keep.row"))
    return attach_groups(rows, known, "text_sha256", "group_size").select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which document stands for each text, over all documents.

    They enter a new index in two batches, the larger ids first, so that a text of the second
    batch that is in the index belongs to a larger id.
    """
    index = f"digest_index_{uuid.uuid4().hex[:12]}"
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    ends = docs.agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).first()
    middle = 0 if ends["least"] is None else (ends["least"] + ends["most"]) // 2
    upper = F.coalesce(F.col("doc_id") > middle, F.lit(False))
    found = staged(deduplicate(docs.where(upper), index, "upper").unionByName(deduplicate(docs.where(~upper), index, "lower")), "copies")
    sizes = found.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("group_size"))
    return attach_groups(found.drop("group_size"), staged(sizes, "sizes"), "text_sha256", "group_size").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
