"""The operators applied to the tables of a data folder, as functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.ann import nearest
from sensorlake.llm.bin_packing import pack_whole
from sensorlake.llm.embedding_dedup import near_duplicate_vectors
from sensorlake.llm.html_text import extract_main_text
from sensorlake.llm.licenses import scan_licenses
from sensorlake.llm.line_dedup import drop_repeated_lines
from sensorlake.llm.minhash_dedup import near_duplicates
from sensorlake.llm.mixing import mix_sources
from sensorlake.llm.packing import pack
from sensorlake.llm.quality import fit, score_quality, texts_to_learn
from sensorlake.llm.substring_dedup import remove_repeated_passages
from sensorlake.sources.tables import read_table

QUALITY_LIMIT = 0.7
"""Documents that score less are rejected."""


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as ids of the word vocabulary, packed into sequences of 4096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, data_dir, "documents"), tokenizer, end_id=2)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings for every one whose id is divisible by 20."""
    vectors = _vectors(spark, data_dir)
    return nearest(vectors, vectors.where("id % 20 = 0"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every appearance of the documents in a mixture that repeats small sources up to 4 times."""
    plan = mix_sources(read_table(spark, data_dir, "documents"))
    return plan.select(F.col("id").alias("doc_id"), "source", "n_tokens", "epoch", "block", "turn")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten documents share."""
    docs = drop_repeated_lines(read_table(spark, data_dir, "documents"), min_docs=10, min_chars=1, keep=0)
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur again."""
    docs = remove_repeated_passages(read_table(spark, data_dir, "documents"), length=35)
    return docs.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known licences and licence notices in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that are linked by a cosine of 0.9 or more."""
    return near_duplicate_vectors(_vectors(spark, data_dir), 0.9).withColumnRenamed("id", "vec_id")


def held_out(id_column: str = "doc_id") -> Column:
    """The fold that no label is learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(4)) == 2, F.lit(False))


def quality_scores(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add a quality score to documents, learned from the labels outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    labels = labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    texts = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return score_quality(docs, fit(texts_to_learn(labels, texts)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document, and whether it belongs to the held-out fold.

    Without any labels to learn from, every score is 0.5.
    """
    docs = quality_scores(spark, read_table(spark, data_dir, "documents").select("doc_id", "text"), data_dir)
    docs = docs.withColumn("score", F.coalesce("score", F.lit(0.5)))
    return docs.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= QUALITY_LIMIT).cast("int").alias("predicted"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their pairs of neighbouring words."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2, percent=80)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def whole_documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as ids of the word vocabulary, packed into sequences of 2048, cut only if longer."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_whole(read_table(spark, data_dir, "documents"), tokenizer, end_id=0)
