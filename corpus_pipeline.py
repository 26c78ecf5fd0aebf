"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before left, and all but the last return
documents with the same columns. Run it with ``run(spark, data_dir)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.line_dedup import drop_repeated_lines
from sensorlake.llm.minhash_dedup import drop_near_duplicates
from sensorlake.llm.mixing import mixed_documents
from sensorlake.llm.packing import pack
from sensorlake.llm.queries import QUALITY_LIMIT, quality_scores
from sensorlake.llm.tables import stored
from sensorlake.sources.tables import read_table


def apart(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in ``rest``, where no stage's own columns can clash with them."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*rest).alias("rest"))


def together(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of what ``apart`` has taken apart."""
    return docs.select(*(c if c in ("doc_id", "text") else F.col("rest")[c].alias(c) for c in columns))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents of low quality. Without any labels, all stay."""
    scored = quality_scores(spark, apart(docs), sf_dir)
    return together(scored.where(F.coalesce(F.col("score") >= QUALITY_LIMIT, F.lit(True))), docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first of the lines that ten documents share.

    Documents of which nothing is left are copies of others and go.
    """
    found = drop_repeated_lines(apart(docs), min_docs=10, keep=1)
    found = found.where((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(" \t\n\x0b\f\r")) != ""))
    length = F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col("rest.n_chars"))
    rest = F.col("rest").withField("n_chars", length.cast("long"))
    return together(found.withColumn("rest", rest), docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat small sources up to twice and shuffle all sources together at their weights.

    Every stretch of a file then has these weights, so packing may read the files in any order.
    """
    return mixed_documents(docs, repeats=2.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 4096."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality", keep_good),
    ("lines", drop_boilerplate),
    ("near duplicates", drop_copies),
    ("mixture", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
