"""A trie of conversations by their turns: which beginnings are shared, and what caching them saves.

A prefix is named by a digest that adds up over its turns, so all prefixes of
all conversations come from running sums. Conversations are then grouped by
whole blocks of turns: each distinct block is kept once, with the number of
conversations that pass through it. Only where a prefix continues with several
distinct blocks do these share some of their turns, so only such blocks are
taken apart and grouped turn by turn.

Sums over subtrees need no walk up the trie. The smallest conversation of a
node owns it, and then also owns all nodes that follow on its own path. So
each conversation carries the sum of its own nodes to every node it passes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgflow.operators.ordering import global_row_number
from msgflow.session import run_path

_SUMS = ["s0", "s1", "s2", "s3"]
# Turns, or conversation numbers, that one task handles together in a long group.
_SEGMENT = 1 << 16


def _running_sums(rows: DataFrame, place: str, values: list[str], backwards: bool = False) -> DataFrame:
    """Replace ``values`` by their sums up to (or from) each row of a conversation.

    Long conversations are summed segment by segment, so they spread over many tasks.
    """
    rows = rows.withColumn("segment", F.floor(F.col(place) / _SEGMENT))
    order = (lambda c: F.col(c).desc()) if backwards else (lambda c: F.col(c).asc())
    totals = rows.groupBy("conv_id", "segment").agg(*[F.sum(v).alias(v) for v in values])
    before = Window.partitionBy("conv_id").orderBy(order("segment")).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("conv_id", "segment", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"{v}_start") for v in values])
    here = Window.partitionBy("conv_id", "segment").orderBy(order(place)).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.join(starts, ["conv_id", "segment"]).withColumns({v: F.sum(v).over(here) + F.col(f"{v}_start") for v in values})
    return summed.drop("segment", *[f"{v}_start" for v in values])


def _prefixes(turns: DataFrame, conversations: DataFrame | None, order: list[str], role: str, text: str) -> DataFrame:
    """``conv_id, depth, node, parent, n_bytes``: every prefix of every conversation, the empty one included."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    content = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        F.lit(1).alias("depth"),
        F.struct(*order).alias("turn"),
        content.alias("content"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    starts = ids.where("conv_id IS NOT NULL").distinct().select("conv_id", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("n_bytes"))
    rows = said.unionByName(starts, allowMissingColumns=True)
    numbered = global_row_number(rows, [F.col(c).asc_nulls_first() for c in ("conv_id", "depth", "turn", "content")], "number")
    placed = _running_sums(numbered.drop("turn"), "number", ["depth"])

    # Two 64-bit hashes of the turn and its place, in halves, as their sums must not overflow.
    wide = [F.xxhash64(F.lit(k), "content", "depth") for k in (0, 1)]
    halves = [half for h in wide for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(0xFFFFFFFF))]
    own = {f"own{k}": F.when(F.col("depth") > 0, half).otherwise(0) for k, half in enumerate(halves)}
    hashed = placed.withColumns(own).withColumns({s: F.col(f"own{k}") for k, s in enumerate(_SUMS)})
    summed = _running_sums(hashed, "number", _SUMS)
    name = lambda depth, sums: F.unhex(F.md5(F.concat_ws(",", depth, *sums).cast("binary")))
    before = [F.col(s) - F.col(f"own{k}") for k, s in enumerate(_SUMS)]
    return summed.select(
        "conv_id",
        "depth",
        name(F.col("depth"), _SUMS).alias("node"),
        F.when(F.col("depth") > 0, name(F.col("depth") - 1, before)).alias("parent"),
        "n_bytes",
    )


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = run_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    order: list[str] = ["turn"],
    role_col: str = "role",
    text_col: str = "text",
    block: int = 4,
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends.

    ``turns`` has one row per turn with its ``conv_id``; a NULL role or text
    counts as empty. Turns go by ``order``, NULL first, ties by content, so
    repeated rows are turns of their own. ``conversations`` may name
    conversations without turns, which end at the root. Rows without a
    ``conv_id`` belong to no conversation. Without conversations there are no
    nodes. Conversations and texts may have any length.

    Nodes: ``node, depth, parent, conv_id`` (smallest member),
    ``parent_conv_id, n_convs, n_children, n_leaves, saved_bytes``. The last two
    cover the subtree; ``saved_bytes`` is what is not processed again when every
    shared turn is processed once. Ends: ``conv_id, node``.
    """
    steps = _written(_prefixes(turns, conversations, order, role_col, text_col), "prefixes")
    last = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last"))
    ends = _written(last.select("conv_id", "last.node"), "ends")

    # Equal conversations go on as one, with their number. Each block that follows a prefix is kept once.
    distinct = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    steps = steps.withColumn("block", F.floor(F.col("depth") / block))
    passes = steps.join(distinct.drop("node"), "conv_id").groupBy("conv_id", "block").agg(
        F.max(F.struct("depth", "node")).node.alias("key"),
        F.min(F.struct("depth", "parent")).parent.alias("before"),
        F.max("copies").alias("copies"),
    )
    passes = _written(passes, "blocks")
    blocks = passes.groupBy("key", "before", "block").agg(F.min("conv_id").alias("conv_id"), F.sum("copies").alias("n_convs"))
    siblings = blocks.groupBy("before").agg(F.count("*").alias("n"), F.max("key").alias("key"))
    alone = siblings.where("n = 1").select("key", F.lit(True).alias("alone"))
    inside = _written(blocks.drop("before").join(alone, "key", "left").join(steps, ["conv_id", "block"]), "turns")

    def by_turn(rows: DataFrame, keys: list[str], **values: Callable[[str], Column]) -> DataFrame:
        """Turns of blocks without siblings are nodes already; those of diverging blocks are grouped first."""
        grouped = rows.where("alone IS NULL").groupBy(*keys).agg(*[total(v).alias(v) for v, total in values.items()])
        return rows.where("alone").select(*keys, *values).union(grouped)

    nodes = _written(by_turn(inside, ["node", "depth", "parent", "n_bytes"], conv_id=F.min, n_convs=F.sum), "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    valued = nodes.join(children, "node", "left").withColumn("saved", (F.col("n_convs") - 1) * F.col("n_bytes"))

    # What each conversation owns, carried to all nodes on its path. Its own nodes above a node don't belong to that subtree.
    owned = valued.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children").isNull()).alias("n_leaves"))
    carried = passes.join(owned, "conv_id").groupBy("key").agg(F.sum("saved").alias("saved"), F.sum("n_leaves").alias("n_leaves"))
    below = by_turn(inside.select("key", "node", "alone").join(carried, "key"), ["node"], saved=F.sum, n_leaves=F.sum)
    above = _running_sums(valued.withColumn("above", F.col("saved")), "depth", ["above"])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = above.join(below.withColumnRenamed("saved", "carried"), "node").join(parents, "parent", "left")
    return trie.select(
        "node",
        "depth",
        "parent",
        "conv_id",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        (F.col("carried") - F.col("above") + F.col("saved")).alias("saved_bytes"),
    ), ends


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the lists of each node, which follow each other and may be too long to hold together."""
    node = digest = None
    for lists in batches:
        done = []
        for at, ids in zip(lists["node"], lists["ids"]):
            if at != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: a digest of the numbers of all conversations that end at a node, in order."""
    segment = F.floor(F.col("conv_id") / _SEGMENT).alias("segment")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    lists = ends.groupBy("node", segment).agg(ids).repartition("node").sortWithinPartitions("node", "segment")
    return lists.mapInPandas(_digests, "node binary, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie, with a digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    longs = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"]
    return nodes.join(end_digests(ends), "node", "left").select(
        *[F.col(c).cast("long").alias(c) for c in longs],
        F.col("saved_bytes").cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
