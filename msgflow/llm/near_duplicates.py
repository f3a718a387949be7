"""Near duplicates: documents whose word shingles have a high Jaccard similarity.

Shingles that occur in one place only can't be shared, so a document with too
many of them has no partner and is done. The others are indexed by prefixes of
their shingles, rarest first. A rare shingle is an index entry of its own.
Frequent shingles are dealt into classes and enter as combinations of two of a
class; the prefix is extended until similar documents must share an entry.
Documents that share entries are compared, cluster by cluster or entry by entry,
whichever takes fewer comparisons. Common phrases bring a document into many such
groups, so only a short outline of its set goes there, which rules out most
partners and never a similar one. What remains is verified on the whole sets,
which are sent once. Large groups are compared in blocks of bounded size, so none
has to fit one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.llm import spread
from msgflow.llm.components import components
from msgflow.session import run_path

_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_ODD = 0x9E3779B97F4A7C15
_TURN = np.array([pow(_ODD, k, 1 << 64) for k in range(1 << 10)], np.uint64)
_FREQUENT = 16  # shingles in more places than this are indexed in pairs
_CELL = 2048  # documents verified together
_SENT = np.uint64(0xFFFFFFFFFF000000)  # bits that tell if a shingle is repeated; a false match only costs work
_ROWS, _COLUMNS = 256, 512  # of these, documents and shingles in one piece of the comparison


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(_ODD)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """A hash of every word of a text, A-Z taken as small letters."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    edge = np.diff(np.concatenate([[True], _SPACE[data], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(np.append(starts, len(data)), np.diff(np.concatenate([[0], starts[1:], [len(data)], [len(data)]])))
    values = np.where(_SPACE[data], np.uint64(0), _BYTES[data] * _TURN[place & (len(_TURN) - 1)] + (place >> 10).astype(np.uint64))
    return _mix(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))


def shingles(text: str, width: int = 5) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``width`` words, or of the whole text if it has fewer words."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = _mix(total + words[k : len(words) - width + 1 + k])
    return np.unique(total)


def _class_pairs(tokens: np.ndarray, size: int) -> np.ndarray:
    """Index entries for pairs of frequent shingles of the same class, for sets of about ``size``."""
    classes = max(1, size // 10)
    group = _mix(tokens) % np.uint64(classes)
    order = np.lexsort((tokens, group))
    tokens, group = tokens[order], group[order]
    out, step = [], 1
    while step < len(tokens) and (same := group[step:] == group[:-step]).any():
        out.append(_mix(_mix(tokens[:-step][same] + np.uint64(size)) + tokens[step:][same]))
        step += 1
    return np.concatenate(out) if out else tokens[:0]


def index_entries(shared: np.ndarray, places: np.ndarray, count: int, percent: int) -> np.ndarray:
    """Index entries of a set of ``count`` shingles, of which ``shared`` occur in several ``places``.

    Two sets whose similarity reaches ``percent`` have at least one entry in common.
    """
    spare = count - -(-percent * count // 100)  # how many shingles a partner may lack
    need = spare + 1 - (count - len(shared))
    if need <= 0:
        return shared[:0]
    often = places > _FREQUENT
    order = np.lexsort((shared, often))
    shared, often = shared[order], often[order]
    rare = int((~often).sum())
    entries = [shared[: min(rare, need)]]
    if rare < need:
        common = shared[rare:]
        # Partners may differ in size by a factor, so both use the size class of the smaller.
        for size in {1 << int(count).bit_length(), 1 << int(-(-percent * count // 100)).bit_length()}:
            group = _mix(common) % np.uint64(max(1, size // 10))
            new_class = np.zeros(len(common), bool)
            new_class[np.unique(group, return_index=True)[1]] = True
            enough = np.searchsorted(np.cumsum(~new_class), need - rare) + 1
            entries.append(_class_pairs(common[:enough], size))
            if enough > len(common):  # too few for pairs: such sets meet in single shingles
                entries.append(_mix(shared[:need] + np.uint64(1)))
    return np.unique(np.concatenate(entries))


def outline_cells(count: int) -> int:
    """The length of the outline of a set of ``count`` shingles."""
    return max(128, (1 << int(count).bit_length()) // 2)


def outline(shared: np.ndarray, cells: int) -> np.ndarray:
    """How many shingles fall into each cell. The smaller counts of two sets add up to at least what they share."""
    return np.minimum(np.bincount((shared & np.uint64(cells - 1)).astype(np.int64), minlength=cells), 255).astype(np.uint8)


def from_outlines(outlines: list[bytes]) -> list[np.ndarray]:
    """Sets that have as many elements in common as the outlines allow, all folded to the shortest."""
    cells, out = min(map(len, outlines)), []
    for packed in outlines:
        counts = np.frombuffer(packed, np.uint8).reshape(-1, cells).sum(0, dtype=np.int64)
        turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        out.append((turn * cells + np.repeat(np.arange(cells), counts)).astype(np.uint64))
    return out


def from_tokens(tokens: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(t, np.uint64) for t in tokens]


def linked(sets: list[np.ndarray], counts: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets are similar; ``sets`` hold what others may share, ``counts`` the full sizes."""
    tokens, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    often = np.bincount(column, minlength=len(tokens)) > 1
    column, row = (np.cumsum(often) - 1)[column[keep := often[column]]], row[keep]
    order = column.argsort(kind="stable")
    column, row = column[order], row[order]
    similar = np.zeros((len(sets), len(sets)), bool)
    for top in range(0, len(sets), _ROWS):
        common = np.zeros((min(_ROWS, len(sets) - top), len(sets) - top), np.float32)
        for start in range(0, int(often.sum()), _COLUMNS):
            a, b = np.searchsorted(column, [start, start + _COLUMNS])
            block = np.zeros((len(sets), _COLUMNS), np.float32)
            block[row[a:b], column[a:b] - start] = 1
            common += block[top : top + _ROWS] @ block[top:].T
        both = counts[top : top + _ROWS, None] + counts[None, top:]
        similar[top : top + _ROWS, top:] = (100 + percent) * common.astype(float) >= percent * both
        similar[top:, top : top + _ROWS] = similar[top : top + _ROWS, top:].T
    return similar


def _verify(part: pd.DataFrame, percent: int, read: Callable) -> pd.DataFrame:
    """Link every document to the smallest one it reaches within its cell."""
    out = []
    for _, cell in part.groupby(["group", "low", "high"]):
        if len(cell) > 1:
            ids = cell["rep"].to_numpy(np.int64)
            link = linked(read(cell["held"].to_list()), cell["n_shingles"].to_numpy(float), percent)
            np.fill_diagonal(link, True)
            label, before = ids, None
            while before is None or (label != before).any():
                before = label
                pieces = (link[top : top + _ROWS] for top in range(0, len(link), _ROWS))
                label = np.concatenate([np.where(piece, label, np.iinfo(np.int64).max).min(1) for piece in pieces])
            out.append(pd.DataFrame({"a": ids, "b": label}))
    return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []})


def groups_to_verify(entries: DataFrame) -> DataFrame:
    """``rep, group``: every two documents that share an index entry meet in a group, where they are compared.

    ``entries`` has ``rep, entry``. Documents connected by entries form a
    cluster. Copies share many entries, so their cluster is compared as a whole.
    Where common phrases chain unlike documents into a long cluster, comparing
    entry by entry takes fewer pairs, so each entry is a group there.
    """
    hubs = entries.groupBy("entry").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).where("n > 1")
    clusters = components(entries.join(hubs, "entry").select("rep", "hub")).toDF("rep", "cluster").checkpoint()
    clusters = clusters.union(clusters.select("cluster", "cluster").distinct())
    pairs = lambda n: F.sum(F.col(n).cast("double") * F.col(n))
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n"))
    by_entry = hubs.join(clusters.withColumnRenamed("rep", "hub"), "hub").groupBy("cluster").agg(pairs("n").alias("pairs"))
    long = sizes.join(by_entry, "cluster").where("double(n) * n > pairs").select("cluster").checkpoint()
    apart = entries.join(hubs.select("entry"), "entry").join(clusters.join(long, "cluster"), "rep")
    return clusters.join(long, "cluster", "left_anti").select("rep", F.xxhash64("cluster").alias("group")).union(
        apart.select("rep", F.xxhash64("entry", F.lit("entry")).alias("group"))
    )


def links_within(groups: DataFrame, sets: DataFrame, read: Callable, percent: int, tasks: int) -> DataFrame:
    """``a, b``: links that connect the similar documents of each group.

    ``groups`` has ``rep, group`` and ``sets`` has ``rep, n_shingles, held``, where ``read`` turns ``held`` into sets.
    """
    parts = groups.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    cells = (
        groups.join(parts.select("group", F.ceil(F.col("n") / F.lit(_CELL)).cast("int").alias("parts")), "group")
        .withColumn("own", F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .select("rep", "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .join(sets, "rep")
        .withColumn("task", F.pmod(F.xxhash64("group", "low", "high"), F.lit(tasks)).cast("int"))
    )
    return cells.groupBy("task").applyInPandas(lambda part: _verify(part, percent, read), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    block_bytes: int = 12_000_000,
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Documents are linked when the Jaccard similarity of their shingle sets
    reaches ``percent``; ``component_id`` is the smallest identifier reachable
    by links. Texts without words have no shingles and no links. A row without
    an identifier, or a repeated row, counts as one more copy of its text.
    """
    spark = docs.sparkSession
    blocks, count = spread.in_blocks(docs, id_col, text_col, block_bytes)

    def send(part: pd.DataFrame) -> pd.DataFrame:
        return spread.pack(int(part["block"].iloc[0]), np.concatenate([shingles(t, width) for t in part["text"]]) & _SENT, count)

    def index(part: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        hashes, counts, _ = spread.unpack(answers)
        repeated = spread.Known(hashes)
        sets = [shingles(t, width) for t in part["text"]]
        ends = np.cumsum([len(s) for s in sets])
        every = np.concatenate([*sets, np.zeros(0, np.uint64)])
        places = np.ones(len(every), np.uint8)
        at, which = repeated.find(every & _SENT)
        places[at] = counts[which]
        out = []
        for doc_id, own, end in zip(part["doc_id"], sets, ends, strict=True):
            spread_of = places[end - len(own) : end]
            shared = own[spread_of > 1]
            entries = index_entries(shared, spread_of[spread_of > 1], len(own), percent)
            may_link = len(entries) > 0
            digest = hashlib.sha1(own.tobytes()).digest() if may_link else None
            # Partners may differ in size by a factor, so they meet under the outline length of the smaller.
            cells = sorted({outline_cells(len(own)), outline_cells(-(-percent * len(own) // 100))})
            held = (shared.tobytes(), outline(shared, cells[-1]).tobytes()) if may_link else (None, None)
            out.append((doc_id, len(own), digest, *held, cells, entries.astype(np.int64)))
        return pd.DataFrame(out, columns=["doc_id", "n_shingles", "same", "tokens", "outline", "cells", "entries"])

    path = run_path(spark, "shingles")
    sent = blocks.groupBy("block").applyInPandas(send, spread.SENT)
    schema = "doc_id string, n_shingles long, same binary, tokens binary, outline binary, cells array<int>, entries array<long>"
    spread.with_answers(blocks, spread.repeated(sent), index, schema).withColumn(
        "doc_id", F.col("doc_id").cast("long")
    ).write.parquet(path)
    rows = spark.read.parquet(path)

    # Equal sets are one document from here on, named by its smallest identifier.
    same = rows.where("same IS NOT NULL").groupBy("same").agg(F.min("doc_id").alias("rep")).where("rep IS NOT NULL")
    reps = rows.join(same.withColumnRenamed("rep", "doc_id"), ["same", "doc_id"]).dropDuplicates(["doc_id"])
    reps = reps.withColumnRenamed("doc_id", "rep")
    groups = groups_to_verify(reps.select("rep", F.explode("entries").alias("entry")))
    by_size = groups.join(reps.select("rep", F.explode("cells").alias("cells")), "rep")
    by_size = by_size.select("rep", F.xxhash64("group", "cells").alias("group")).checkpoint()
    outlines = reps.select("rep", "n_shingles", F.col("outline").alias("held"))
    likely = components(links_within(by_size, outlines, from_outlines, percent, 8 * count)).toDF("rep", "group")
    likely = likely.union(likely.select("group", "group").distinct())
    sets = reps.select("rep", "n_shingles", F.col("tokens").alias("held"))
    links = links_within(likely, sets, from_tokens, percent, 8 * count)
    found = components(links)
    alone = rows.where("same IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return alone.union(
        rows.where("same IS NOT NULL")
        .select("doc_id", "n_shingles", "same")
        .join(same, "same", "left")
        .join(found.withColumnRenamed("node", "rep"), "rep", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "rep", "doc_id").alias("component_id"))
    )
