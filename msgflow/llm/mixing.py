"""Mix sources to target weights by cutting a random order at exact budgets.

Each document gets a hash-random key. Within its source, documents are sorted
by key, and a distributed prefix sum of their sizes says where each begins. A
source's budget then cuts that order: whole passes over the source first, then
the part of one more pass that is still missing. Keys are uniform, so equal
ranges of keys hold about equal numbers of rows, and a source of any size
spreads over ``ranges`` tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgflow.llm.text import word_count


def source_targets(totals: DataFrame, weights: Sequence[float], max_passes: int) -> DataFrame:
    """Add ``target`` to one row per source (``source, source_size``).

    Sources in code point order, NULL last, take the weights in turn and share
    the whole size. No target passes ``max_passes`` times its source; what that
    leaves over goes to the others by weight. All uncapped targets are then the
    same multiple of their weight, so the cap binds for the sources with the
    smallest room per weight, and running sums in that order find the multiple.
    The window holds one row per source.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    room = F.col("source_size") * F.lit(float(max_passes))
    ranked = totals.withColumn("weight", weight).withColumn("room", room)
    everything = Window.partitionBy()
    here_on = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    before = here_on.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(here_on)
    fits = F.when(level * F.col("weight") <= F.col("room"), level)
    return (
        ranked.withColumn("fits", fits)
        .withColumn("level", F.max("fits").over(everything))
        .select(
            "source",
            "source_size",
            F.least(F.col("room"), F.coalesce(F.col("level") * F.col("weight"), F.col("room"))).alias("target"),
        )
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    size: Column | None = None,
    weights: Sequence[float] = (1, 2, 3),
    max_passes: int = 3,
    seed: int = 0,
    ranges: int = 4096,
    with_row: bool = False,
) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken, copies``.

    ``size`` defaults to the number of words of ``text``; NULL counts as 0.
    ``taken`` is how much of the document the mix takes, repeats counted; per
    source it sums to the target, rounded. ``copies`` is the same in whole
    documents: the one document that the budget cuts counts if at least half of
    it is inside. Documents without a size are never taken. The result depends
    only on the rows and ``seed``. Repeated rows are mixed as separate
    documents; an empty table gives an empty result. With ``with_row`` the
    whole input row is added as the struct ``row``.
    """
    size = word_count(F.col("text")) if size is None else size
    key = F.shiftrightunsigned(F.xxhash64(F.col(id_col).cast("string"), F.lit(seed)), 1)
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        key.alias("key"),
        F.floor(key / F.lit(float(2**63)) * ranges).cast("int").alias("range"),
        *([F.struct("*").alias("row")] if with_row else []),
    )
    by_range = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_range.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    targets = source_targets(by_range.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, max_passes)
    plan = starts.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select(
        F.col("s.source").alias("plan_source"), F.col("range").alias("plan_range"), "range_start", "source_size", "target"
    )

    upto = Window.partitionBy("plan_source", "plan_range").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    placed = rows.join(plan, F.expr("source <=> plan_source AND range = plan_range")).withColumn(
        "start", F.col("range_start") + F.sum("size").over(upto) - F.col("size")
    )
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as bigint) div source_size")).otherwise(0)
    rest = F.greatest(F.lit(0), F.least(F.col("size"), budget - F.col("passes") * F.col("source_size") - F.col("start")))
    return (
        placed.withColumn("passes", passes)
        .withColumn("rest", rest)
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("passes") * F.col("size") + F.col("rest")).alias("taken"),
            F.when(F.col("size") == 0, 0)
            .otherwise(F.col("passes") + (F.col("rest") * 2 >= F.col("size")).cast("long"))
            .cast("int")
            .alias("copies"),
            *(["row"] if with_row else []),
        )
    )
