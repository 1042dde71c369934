"""The corpus jobs over a folder of tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.clustering import cluster_vectors
from lendwise.llm.exact_dedup import deduplicate_once
from lendwise.llm.mixing import curriculum
from lendwise.llm.near_vectors import near_vectors
from lendwise.llm.packing import pack, write_buckets
from lendwise.llm.page_text import page_texts
from lendwise.llm.quality import score_quality
from lendwise.llm.repeated_text import repeated_text
from lendwise.llm.token_files import read_token_files, write_token_files
from lendwise.llm.tokenization import read_tokenizer
from lendwise.llm.toxicity import score_toxicity
from lendwise.sources.tables import read_table

#: A document counts as toxic from this probability on.
TOXIC_FROM = 0.3


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")
    return score_quality(read_table(spark, tables_dir, "documents"), good)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the long strings of earlier ones."""
    return repeated_text(read_table(spark, tables_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a quarter, by checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the labels held out for testing."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return (score_toxicity(read_table(spark, tables_dir, "documents"), labels)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))


def duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings grouped by links of cosine 0.95 or more."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"), 0.95)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix weighted 5, 2, 1 by source takes, in training order."""
    mix = curriculum(read_table(spark, tables_dir, "documents"), weights=(5, 2, 1), share=1.5, max_repeats=2)
    return (mix.drop("source").withColumn("position", F.get("positions", F.lit(0))["position"])
            .orderBy("position", "doc_id"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by equal text."""
    return deduplicate_once(read_table(spark, tables_dir, "documents"))


def token_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in the corpus's token files, read back from them."""
    files = write_token_files(read_table(spark, tables_dir, "documents"),
                              read_tokenizer("byte_bpe_50k.json"), end_id=0)
    return read_token_files(files)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus as training sequences in buckets of equal length, without their ids."""
    pieces = write_buckets(pack(read_table(spark, tables_dir, "documents"),
                                read_tokenizer("word_bpe_49k.json"), end_id=2, longest=4096))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster around one of 40 centroids."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"), clusters=40, rounds=5)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page's main text."""
    return page_texts(read_table(spark, tables_dir, "pages"))
