"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its distinct word shingles; two documents are linked when the
Jaccard similarity of their sets reaches a threshold. Candidates share a table key. Instead
of computing separate minhashes for every table, two small collections of ``bands`` keys
are computed, and each pair of a key from the first with one from the second is the key
of one of ``bands**2`` tables, so that the number of minhashes is about the square root of
what separate tables need.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.graph import joined
from sensorlake.llm.tables import stored, row_key
from sensorlake.llm.text import mix, shingle_sets, slices
from sensorlake.session import ship_package

HUBS = 16
"""Growth of the number of members that are compared with all others, by round."""

PARITY = 8
"""Numbers of 64 bits that tell, for each of as many bins, if it holds an odd number of shingles."""


def _signatures(batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Each text's set as a number, its size, and its two collections of band keys."""
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64))
    for batch in (s for b in batches for s in slices(b, "text")):
        shingles, offsets = shingle_sets(batch.column("text"), size)
        counts = np.diff(offsets)
        filled = np.flatnonzero(counts)
        starts = offsets[:-1][filled]
        keys = np.zeros((len(counts), 2 * bands), np.uint64)
        whole = np.zeros(len(counts), np.uint64)
        if len(filled):
            whole[filled] = mix(np.add.reduceat(mix(shingles), starts) + counts[filled].astype(np.uint64))
            for i, seed in enumerate(seeds):
                lowest = np.minimum.reduceat((shingles ^ seed) * (seed | np.uint64(1)), starts)
                keys[filled, i // rows] = mix(keys[filled, i // rows] + lowest)
        bins = np.repeat(np.arange(len(counts)), counts) * (64 * PARITY) + (shingles % np.uint64(64 * PARITY)).astype(np.int64)
        odd = np.packbits(np.bincount(bins, minlength=len(counts) * 64 * PARITY) & 1).view(np.int64).reshape(-1, PARITY)
        lists = [
            pa.ListArray.from_arrays(
                pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)), pa.array(np.ascontiguousarray(x).view(np.int64).ravel())
            )
            for x in (keys[:, :bands], keys[:, bands:], odd)
        ]
        yield pa.record_batch(
            [batch.column("id"), batch.column("doc"), pa.array(whole.view(np.int64), mask=counts == 0), pa.array(counts), *lists],
            ["id", "doc", "node", "n_shingles", "left", "right", "odd"],
        )


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The sorted shingles of each text."""
    for batch in (s for b in batches for s in slices(b, "text")):
        shingles, offsets = shingle_sets(batch.column("text"), size)
        sets = [shingles[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.record_batch([batch.column("node"), pa.array(sets, pa.binary())], ["node", "shingles"])


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets are similar enough."""
    for batch in batches:
        keep = np.zeros(len(batch), bool)
        pairs = zip(batch.column("a_shingles"), batch.column("b_shingles"), strict=True)
        for i, (a, b) in enumerate(pairs):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = np.sort(np.concatenate((a, b)))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            keep[i] = 100 * shared >= percent * (len(both) - shared)
        yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep))


def _candidates(live: DataFrame, above: float, upto: float, percent: int) -> DataFrame:
    """Pairs of a hub with members of other components that are still to be compared with it.

    Hubs are the members whose place lies within the bounds, and for keys with ``few`` members
    outside their main component all of these.

    Bins whose parity differs are at most as many as the shingles that only one of the two
    sets has. Pairs with too many of them can't be similar enough, and are left out.
    """
    hub = live.where(F.when(F.col("few"), ~F.col("main")).otherwise((F.col("place") > above) & (F.col("place") <= upto)))
    hub = hub.select("key", *(F.col(c).alias(f"hub_{c}") for c in ("node", "place", "component", "n_shingles", "odd")))
    differ = " + ".join(f"bit_count(odd[{i}] ^ hub_odd[{i}])" for i in range(PARITY))
    near = f"({differ}) * {100 + percent} <= (n_shingles + hub_n_shingles) * {100 - percent}"
    pairs = live.join(hub, "key").where(f"(few or place > hub_place) and component <> hub_component and {near}")
    return pairs.select(F.least("node", "hub_node").alias("a"), F.greatest("node", "hub_node").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = 10,
    rows: int = 3,
) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Two documents are linked when ``100 * intersection >= percent * union`` of their sets
    of distinct shingles; A-Z count as a-z. A text with fewer than ``shingle_words`` words
    is one shingle. A pair at similarity s becomes a candidate with probability
    ``(1 - (1 - s**rows)**bands)**2``: 0.998 at 0.8 and 0.9999 at 0.85 for the defaults.
    Larger corpora take more ``rows`` (and ``bands``) to keep chance candidates rare.

    Returns, for each row, ``(id, n_shingles, component_id, kept)``. ``component_id`` is the
    smallest id of the group, and ``kept`` marks the row that stays. Texts that are NULL or
    without words have no shingles and are linked with nothing. A row without an id gets
    NULL as its component only if no row of its group has an id; one of these rows is then
    kept. If whole rows repeat, one of them is kept.

    Equal sets are one node from the start. Within a table key, members are compared with
    a hub rather than with each other; members in the hub's component are settled. Later
    rounds take more hubs for the keys that still hold several components, until every
    pair has been compared or connected. If no more members than that lie outside a key's
    main component, they are its hubs, and the key is done. So a key shared by very many
    documents stays cheap where they are copies, and nothing is left out where they aren't.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).alias("text"),
        row_key(id_column, text_column).alias("doc"),
    )
    signed = stored(
        texts.mapInArrow(
            partial(_signatures, size=shingle_words, bands=bands, rows=rows),
            "id long, doc long, node long, n_shingles long, left array<long>, right array<long>, odd array<long>",
        )
    )
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min("doc").alias("doc"), *(F.min(c).alias(c) for c in ("n_shingles", "left", "right", "odd"))
    )
    found = _linked(texts, nodes, shingle_words, percent)
    rows_ = signed.select("id", "doc", "node", "n_shingles").join(found, "node", "left")
    rows_ = rows_.withColumn("component", F.coalesce("component", "node"))
    groups = rows_.where("node is not null").groupBy("component").agg(
        F.min("id").alias("component_id"), F.min(F.struct(F.col("id").isNull(), "id", "doc")).alias("first")
    )
    rows_ = rows_.join(groups, "component", "left")
    alone = F.col("node").isNull()
    return rows_.select(
        "id",
        "doc",
        "n_shingles",
        F.when(alone, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        (alone | (F.col("first.id").eqNullSafe(F.col("id")) & (F.col("first.doc") == F.col("doc")))).alias("kept"),
    )


def _linked(texts: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """``(node, component)`` of the nodes that are linked with another one."""
    members = nodes.select("node", F.posexplode("left").alias("i", "l"), "right")
    members = members.select("node", "i", "l", F.posexplode("right").alias("j", "r"))
    members = members.select(F.xxhash64("i", "j", "l", "r").alias("key"), "node")
    members = members.withColumn("turn", F.xxhash64("node") / F.lit(2.0**64))
    keys = members.groupBy("key").agg(F.count("*").alias("n"), F.min("turn").alias("first")).where("n > 1")
    live = members.join(keys, "key").withColumn("place", (F.col("turn") - F.col("first")) * F.col("n"))
    live = live.join(nodes.select("node", "n_shingles", "odd"), "node")
    kept = ["key", "node", "n", "place", "n_shingles", "odd", "component", "main", "few"]
    live = stored(live.withColumns({"component": F.col("node"), "main": F.lit(False), "few": F.lit(False)}).select(kept))

    needed = nodes.select("node", "doc").join(live.select("node").distinct(), "node")
    sets = texts.select("doc", "text").join(needed.hint("shuffle_hash"), "doc").select("node", "text")
    sets = stored(sets.mapInArrow(partial(_sets, size=size), "node long, shingles binary"))
    a, b = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"{x}_shingles")) for x in "ab")

    above, upto = -1.0, 0.0
    found = live.select("node", "component").limit(0)
    while not live.isEmpty():
        pairs = _candidates(live, above, upto, percent).join(a, "a").join(b, "b")
        links = stored(pairs.mapInArrow(partial(_links, percent=percent), "a long, b long"))
        if not links.isEmpty():
            found = joined(found, links)
        live = live.drop("component").join(found, "node", "left")
        live = live.withColumn("component", F.coalesce("component", "node")).where(~F.col("few") & (F.col("n") > upto))
        above, upto = upto, max(1, upto) * HUBS
        sizes = live.groupBy("key", "component").agg(F.count("*").alias("size"))
        open_keys = sizes.groupBy("key").agg(F.max(F.struct("size", "component")).alias("largest"), F.sum("size").alias("members"))
        open_keys = open_keys.withColumn("others", F.col("members") - F.col("largest.size")).where("others > 0")
        live = live.drop("main", "few").join(open_keys, "key")
        live = stored(live.withColumns({"main": F.col("component") == F.col("largest.component"), "few": F.col("others") <= upto}).select(kept))
    return found


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options: int) -> DataFrame:
    """The documents with one of each group left; see ``near_duplicates``.

    Of rows that repeat id and text, the one that sorts first by its columns stays.
    """
    kept = near_duplicates(docs, id_column, text_column, **options).where("kept").select("doc").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_key(id_column, text_column).alias("doc"))
    rows = rows.join(kept.hint("shuffle_hash"), "doc", "left_semi")
    return rows.groupBy("doc").agg(F.min("row").alias("row")).select("row.*")
