"""Removing lines that many documents repeat.

Only hashes of lines move between tasks, never their text: lines that enough documents
share are dealt by ranges of their hash and sorted by document and position, so that first
occurrences stream by. The result is a compressed bitmap of dropped lines per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.tables import row_key

SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SLOTS = 64
"""Parts into which the occurrences of each line are split, so that no task gets all."""


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _hashes(text: str, min_chars: int) -> Column:
    """A hash per line, NULL where the line is too short to count."""
    keys = F.transform(_lines(text), lambda x: F.translate(F.btrim(x, F.lit(SPACE)), UPPER, LOWER))
    return F.transform(keys, lambda x: F.when(F.char_length(x) >= min_chars, F.xxhash64(x)))


def repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_docs: int = 10,
    min_chars: int = 1,
    keep: int = 1,
) -> DataFrame:
    """Which lines of each document go, as ``(doc, dropped)``, for documents that lose any.

    A line is compared without the ASCII white space around it and with A-Z as a-z. Lines
    of at least ``min_chars`` characters that occur in ``min_docs`` documents or more are
    dropped, but for the first ``keep`` (0 or 1) occurrences in the order of ids and
    positions; rows that repeat id and text all keep theirs. ``doc`` is the row key of id and text; ``dropped`` maps the number of a
    group of 63 lines to its bits, without groups that lose nothing.
    """
    docs = docs.select(F.col(id_column).alias("id"), row_key(id_column, text_column).alias("doc"), _hashes(text_column, min_chars).alias("lines"))
    common = docs.select(F.explode(F.array_distinct("lines")).alias("line")).where("line is not null")
    common = common.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).select("line")
    found = docs.select("id", "doc", F.posexplode("lines").alias("at", "line")).join(common, "line")
    found = found.withColumn("slot", F.pmod("doc", F.lit(SLOTS))).repartitionByRange("line", "slot")
    order = [F.col("id").asc_nulls_last(), "doc", "at"]
    # Repeated rows have the same rank, and all keep a line that one of them has first.
    found = found.withColumn("nth", F.rank().over(Window.partitionBy("line", "slot").orderBy(*order)))
    first = found.where("nth = 1").distinct().withColumn("nth", F.row_number().over(Window.partitionBy("line").orderBy(*order)))
    found = first.where(F.col("nth") > keep).unionByName(found.where("nth > 1"))
    words = found.groupBy("doc", F.expr("at div 63").alias("word")).agg(F.expr("bit_or(shiftleft(1L, at % 63))").alias("bits"))
    return words.groupBy("doc").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def _is_kept(_: Column, at: Column) -> Column:
    bits = F.element_at("dropped", F.floor(at / 63))
    return F.coalesce(F.getbit(bits, at % 63), F.lit(0)) == 0


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options: int) -> DataFrame:
    """The documents without repeated lines, with ``n_lines`` (before) and ``n_dropped``.

    See ``repeated_lines`` for what is dropped and the options. Columns keep their order;
    existing columns called ``n_lines`` or ``n_dropped`` are replaced. A NULL or empty text
    is one empty line, and stays as it is. Rows that repeat id and text count as documents
    of their own, but share the lines they lose, so that repeated rows stay alike.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    found = repeated_lines(docs, id_column, text_column, **options)
    rows = docs.select(F.struct(*names).alias("row"), row_key(id_column, text_column).alias("doc"))
    rows = rows.join(found.hint("shuffle_hash"), "doc", "left").select("row", "dropped", _lines(f"row.{text_column}").alias("lines"))
    kept = F.filter("lines", _is_kept)
    rows = rows.withColumn("kept", F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept))
    text = F.when(F.col("dropped").isNull(), F.col(f"row.{text_column}")).otherwise(F.array_join("kept", "\n"))
    return rows.select(
        *(text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in names),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
    )
