"""Large CSV files with line breaks in quoted cells, read by many tasks.

Such a file can't be cut at any line break: it may stand inside a cell. But a
line begins a record exactly if the number of quotes before it is even, as a
quote within a cell is doubled. So the quotes of every part of a file are
counted first, and their running sum says which parts begin inside a cell. Then
each task puts the records of its part together. Only a record that crosses
into another part is passed on in pieces, of which there are few.

Cells that hold a quote have to be quoted, as the CSV standard demands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_RECORDS = "file string, start long, piece int, text string"
_WHOLE, _END, _BEGINNING = 0, 1, 2  # a record, the end of one from the part before, the beginning of one that goes on


def _records(batches: Iterator[pd.DataFrame], inside: set[tuple[str, int]]) -> Iterator[pd.DataFrame]:
    """Join lines to records, leaving out the first record of each file, its header."""
    part = None
    for lines in batches:
        out = []
        for at, section in lines.groupby(["file", "start"], sort=False):
            if at != part:
                if part is not None:
                    out += _last(part, held, piece, odd)
                part, held, odd = at, [], at in inside
                piece = _END if odd else None if at[1] == 0 else _WHOLE
            # Quotes up to each line decide whether it begins a record.
            after = np.logical_xor.accumulate(np.append(odd, section["odd"].to_numpy(bool)))
            odd = bool(after[-1])
            for text, within in zip(section["line"], after[:-1].tolist()):
                if not within and held:
                    if piece is not None:
                        out.append((*part, piece, "\n".join(held)))
                    held, piece = [], _WHOLE
                held.append(text)
        yield pd.DataFrame(out, columns=["file", "start", "piece", "text"])
    if part is not None:
        yield pd.DataFrame(_last(part, held, piece, odd), columns=["file", "start", "piece", "text"])


def _last(part: tuple[str, int], held: list[str], piece: int | None, odd: bool) -> list[tuple]:
    """The last record of a part, which may go on in the next one."""
    if piece is None and odd:
        raise ValueError(f"the header of {part[0]} doesn't end in the file's first part")
    return [] if piece is None or not held else [(*part, _BEGINNING if odd and piece == _WHOLE else piece, "\n".join(held))]


def read_quoted(spark: SparkSession, path: str, schema: StructType, options: dict[str, str]) -> DataFrame:
    """The rows of headed CSV files, bound to ``schema`` by position. Empty lines are no rows."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line")
    )
    lines = lines.withColumn("odd", (F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))) % 2 == 1)
    # One row per part of a file; of these, only parts that begin inside a cell are kept.
    parts = lines.groupBy("file", "start").agg((F.count_if("odd") % 2).alias("odd"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.withColumn("inside", F.sum("odd").over(earlier) % 2 == 1)
    inside = {(r.file, r.start) for r in begins.where("inside").collect()}

    records = lines.mapInPandas(lambda batches: _records(batches, inside), _RECORDS)
    texts = records.where(F.col("piece") == _WHOLE).select("text")
    if inside:
        pieces = records.where(F.col("piece") != _WHOLE)
        in_order = Window.partitionBy("file").orderBy("start", "piece")
        crossing = pieces.withColumn("record", F.count_if(F.col("piece") == _BEGINNING).over(in_order)).groupBy("file", "record")
        joined = F.array_join(F.sort_array(F.collect_list(F.struct("start", "piece", "text"))).text, "\n")
        texts = texts.union(crossing.agg(joined.alias("text")).select("text"))
    rows = texts.select(F.regexp_replace("text", r"\r\z", "").alias("text")).where("text <> ''")
    return rows.select(F.from_csv("text", schema.toDDL(), {**options, "multiLine": "true"}).alias("row")).select("row.*")
