"""Exact duplicates by a tree merge of sorted digest runs.

Every text becomes a digest. The rows are dealt into runs, and each run first
keeps one entry per digest. Rounds then merge ``fanout`` neighbouring runs at a
time, sorted by digest, and keep the best identifier of each until one run is
left. A merge sees at most ``fanout`` entries of a digest however many copies
its text has, so a text that makes up a third of the corpus is no hot key. The
way back follows the tree: each row looks its keeper up within its own run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Texts count as equal when digest, length and a second, independent hash agree.
_SAME = ["sha", "n_bytes", "probe"]


def exact_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "largest",
    runs: int = 64,
    fanout: int = 8,
    with_row: bool = False,
) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Rows with the same text form a group; its largest (or smallest) identifier
    stays. A NULL text counts as empty. Rows without an identifier stay only
    when no row of their group has one. A repeated row shares the decision of
    its identifier. An empty table gives an empty result. With ``with_row`` the
    whole input row is added as the struct ``row``, so other columns may have
    any name.
    """
    best = {"largest": F.max, "smallest": F.min}[keep]
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.sha2(text, 256).alias("sha"),
        F.octet_length(text).alias("n_bytes"),
        F.xxhash64(text).alias("probe"),
        F.pmod(F.xxhash64(F.col(id_col), F.lit("run")), F.lit(runs)).cast("int").alias("run"),
        *([F.struct("*").alias("row")] if with_row else []),
    )
    first = rows.groupBy("run", *_SAME).agg(best("doc_id").alias("keep_id"), F.count("*").alias("copies"))

    order = F.col("keep_id").desc_nulls_last() if keep == "largest" else F.col("keep_id").asc_nulls_last()
    merged, left = first, runs
    while left > 1:
        merged = merged.withColumn("run", F.floor(F.col("run") / fanout).cast("int"))
        same = Window.partitionBy("run", *_SAME)
        merged = (
            merged.withColumn("place", F.row_number().over(same.orderBy(order)))
            .withColumn("copies", F.sum("copies").over(same))
            .where("place = 1")
            .drop("place")
        )
        left = -(-left // fanout)

    keepers = merged.select(*_SAME, "keep_id", F.col("copies").alias("group_size"))
    by_run = first.select("run", *_SAME).join(keepers, _SAME)
    return rows.join(by_run, ["run", *_SAME]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"),
        *(["row"] if with_row else []),
    )
