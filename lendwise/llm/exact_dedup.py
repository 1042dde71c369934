"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, one row per distinct text
ever kept.  A new batch is reduced to one row per text, compared with the
index by a sort-merge anti join and the new texts are appended, so earlier
batches are never read as text again.

Two texts are equal when they agree after lower-casing A to Z.  A null text
counts as empty.  Of the equal texts of one batch the row with the largest
doc_id stays; a text that an earlier batch brought stays with that batch.
Rows repeated with the same doc_id are copies of one document and are judged
alike.  An empty batch leaves the index as it is.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.work import written
from lendwise.session import new_work_dir


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z in lower case, as 32 bytes."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(folded, 256))


def open_index(spark: SparkSession, path: str, buckets: int = 64) -> str:
    """Register the digest index stored at ``path`` (created when missing); returns its table name.

    ``buckets`` belongs to the stored layout: give the same number each time.
    """
    name = f"text_digests_{uuid.uuid4().hex}"
    spark.sql(f"""
        CREATE TABLE {name} (digest BINARY, keep_id BIGINT, copies BIGINT) USING parquet
        CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'""")
    return name


def deduplicate(docs: DataFrame, index: str, buckets: int = 64) -> DataFrame:
    """Append the batch's new texts to ``index``; one row per document with its verdict.

    Returns doc_id, keep_id (the document that stays for this text), group_size
    (documents with this text in the batch that brought it), kept and
    text_sha256.  Running a batch again gives the same verdicts.
    """
    spark = docs.sparkSession
    digests = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                  text_digest(F.col("text")).alias("digest")), "text-digests")
    batch = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                          F.count(F.lit(1)).alias("copies"))
    new = batch.join(spark.table(index).select("digest").hint("merge"), "digest", "left_anti")
    new.repartition(buckets, "digest").write.insertInto(index)
    known = spark.table(index)
    return (digests.join(known.hint("merge"), "digest")
            .select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def deduplicate_once(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` among themselves, against a new index of their own."""
    spark = docs.sparkSession
    return deduplicate(docs, open_index(spark, new_work_dir(spark, "text-index")))
