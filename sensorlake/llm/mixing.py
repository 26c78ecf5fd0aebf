"""Mixing sources to target weights by temperature.

The token share of each source is raised to an exponent between 0 (all sources alike) and
1 (as they are). The exponent is found by bisection, to meet a target entropy of the weights
or a limit on how often the smallest source repeats. The weights are then realised as
permutations of each source, cut into blocks in which every source has its weight.
Within a block the sources are shuffled together, so that any long enough stretch of the
mixture has the target weights, wherever it is cut and in whatever order its parts are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.tables import row_key, stored

CELL = 2000
"""Documents between two stored sums of tokens, about."""


def word_count(text: str) -> Column:
    """The number of words, as a measure of tokens that needs no tokenizer."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def exponent(sources: DataFrame, entropy: float | None = None, repeats: float | None = None) -> float:
    """The largest exponent whose weights reach ``entropy`` (in nats), or else the smallest
    one with which no source repeats more than ``repeats`` times as often as the largest.

    ``sources`` has a row per source with its ``tokens``. Each pass over it cuts the range
    sixteenfold. Where the target can't be reached, the nearest end of the range is taken.
    """
    sources = sources.where("tokens > 0").select(F.log("tokens").alias("log"))
    top = sources.agg(F.max("log").alias("most"), F.min("log").alias("least")).first()
    if top.most is None:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(5):
        steps = F.array(*(F.lit(low + (high - low) * i / 16) for i in range(17)))
        power = F.exp(F.col("a") * (F.col("log") - top.most))
        sums = sources.select(F.explode(steps).alias("a"), "log").groupBy("a").agg(
            F.sum(power).alias("total"), F.sum(power * (F.col("log") - top.most)).alias("logs")
        )
        found = sums.select(
            "a",
            (F.log("total") - F.col("a") * F.col("logs") / F.col("total")).alias("entropy"),
            F.exp((1 - F.col("a")) * (top.most - top.least)).alias("repeats"),
        ).collect()
        below = [x.a for x in found if (x.repeats > repeats if entropy is None else x.entropy >= entropy)]
        if not below:
            return low
        low = max(below)
        high = min((x.a for x in found if x.a > low), default=low)
    return high if entropy is None else low


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    entropy: float | None = None,
    repeats: float | None = 4.0,
    block_tokens: int = 1_000_000,
) -> DataFrame:
    """Plan a mixture in which every document appears at least once.

    Returns a row per appearance: ``(doc, id, source, n_tokens, epoch, block, turn)``; ``doc`` is
    the row key of id and text. The order of ``(block, turn)`` is that of the mixture. The budget is the least
    one that holds all of the largest source once; sources with a larger weight than share
    are repeated, each epoch in another order, the last one as far as the budget goes.
    Each block of about ``block_tokens`` holds every source in proportion to its weight.
    No source repeats more than ``repeats`` times as often as the largest, even where the
    target ``entropy`` would need that; None sets no such limit.

    Documents with a NULL source form a source of their own. A source without any words
    appears once, in the first block. Repeated rows appear each by themselves.
    """
    docs = docs.select(
        row_key(id_column, text_column).alias("doc"),
        F.col(id_column).alias("id"),
        F.col(source_column).cast("string").alias("source"),
        F.xxhash64(source_column).alias("group"),
        word_count(text_column).alias("n_tokens"),
    )
    docs = stored(docs)
    sources = stored(docs.groupBy("group").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n_docs")))
    powers = [exponent(sources, repeats=repeats)] if repeats is not None else []
    powers += [exponent(sources, entropy)] if entropy is not None else []
    power = max(powers, default=1.0)
    most = sources.agg(F.max("tokens").alias("t")).first().t or 1
    times = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / F.lit(most), F.lit(power - 1))).otherwise(1.0)
    sources = stored(sources.withColumn("times", times))
    budget = sources.agg(F.sum(F.col("tokens") * F.col("times")).alias("t")).first().t or 1
    blocks = max(1, round(budget / block_tokens))

    rows = docs.join(sources, "group").withColumn("epoch", F.explode(F.sequence(F.lit(1), F.ceil("times").cast("int"))))
    turn = F.xxhash64("epoch", "doc")
    cell = F.floor((turn / F.lit(2.0**64) + 0.5) * F.ceil(F.col("n_docs") / CELL))
    rows = rows.withColumn("turn", turn).withColumn("cell", cell)
    place = ["group", "epoch", "cell"]
    sums = rows.groupBy(*place).agg(F.sum("n_tokens").alias("in_cell"))
    earlier = Window.partitionBy("group", "epoch").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*place, F.coalesce(F.sum("in_cell").over(earlier), F.lit(0)).alias("before_cell"))
    earlier = Window.partitionBy(*place).orderBy("turn", "id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)) + F.col("before_cell") + (F.col("epoch") - 1) * F.col("tokens")
    share = F.when(F.col("tokens") > 0, before / (F.col("tokens") * F.col("times"))).otherwise(0.0)
    rows = rows.join(sums, place).withColumn("share", share).where("epoch = 1 or share < 1")
    block = F.least(F.floor(F.col("share") * blocks), F.lit(blocks - 1))
    # The turn has dealt the source into blocks; another hash of it shuffles each block.
    return rows.select("doc", "id", "source", "n_tokens", "epoch", block.alias("block"), F.xxhash64("turn").alias("turn"))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents themselves, repeated and ordered as ``mix_sources`` plans it.

    Repeated rows all stand at the first place that the plan gives one of them.
    """
    plan = mix_sources(docs, id_column, text_column=text_column, **options)
    plan = plan.groupBy("doc", "epoch").agg(F.min(F.struct("block", "turn")).alias("at")).select("doc", "at.*")
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_key(id_column, text_column).alias("doc"))
    rows = rows.join(plan.hint("shuffle_hash"), "doc").repartitionByRange("block", "turn")
    return rows.sortWithinPartitions("block", "turn").select("row.*")
