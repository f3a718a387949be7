"""Tables that are updated in part: only the buckets that a change touches are written again.

A column expression deals the rows out to buckets, each in a folder of its own.
Folders are never changed. An update writes new ones for the buckets it touches
and lists them in place of the old ones, and the list becomes current as a part
of the next version of a :class:`VersionedTable`. So several tables switch
together, and a failed or repeated update leaves readers where they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from msgflow.sources import fs
from msgflow.sources.versioned import VersionedTable

_BUCKET = "_bucket"


def hashed(key: str, buckets: int = 16) -> Column:
    """Deal rows out by a hash of ``key``. Choose ``buckets`` so that one holds a few hundred MB."""
    return F.pmod(F.xxhash64(key), F.lit(buckets))


class BucketedTable:
    """A table stored as the part ``name`` of ``store``. Changes show after ``store`` is written with ``listed()``."""

    def __init__(self, store: VersionedTable, name: str, schema: StructType, bucket: Column):
        self.spark, self.root, self.schema = store.spark, f"{store.root}/{name}", schema
        self.bucket = bucket.cast("long")
        listed = store.read(part=name)
        # One entry per bucket.
        self.folders = {} if listed is None else {r.bucket: r.folder for r in listed.collect()}

    def listed(self) -> DataFrame:
        lines = F.explode(F.split(F.lit("\n".join(f"{b} {f}" for b, f in self.folders.items())), "\n")).alias("line")
        cut = F.split("line", " ", 2)
        entries = self.spark.range(0, 1, 1, 1).select(lines).where("line <> ''")
        return entries.select(cut[0].cast("long").alias("bucket"), cut[1].alias("folder"))

    def buckets_of(self, rows: DataFrame) -> list[int]:
        return [r[0] for r in rows.select(self.bucket).distinct().collect()]

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        folders = [f for b, f in self.folders.items() if buckets is None or b in set(buckets)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, buckets: list[int], rows: DataFrame) -> None:
        """Put ``rows`` in the place of all rows of ``buckets``; they may not belong to other buckets."""
        folder = f"{self.root}/{uuid.uuid4().hex}"
        dealt = rows.select(*self.schema.names).withColumn(_BUCKET, self.bucket).hint("rebalance", _BUCKET)
        dealt.write.partitionBy(_BUCKET).parquet(folder)
        names = [n for n in fs.list_names(self.spark, folder) if n.startswith(f"{_BUCKET}=")]
        kept = {b: f for b, f in self.folders.items() if b not in set(buckets)}
        self.folders = kept | {int(n.split("=")[1]): f"{folder}/{n}" for n in names}

    def upsert(self, rows: DataFrame, key: str, gone: DataFrame | None = None) -> None:
        """Replace all rows that share a ``key`` with ``rows`` or with ``gone``; NULL keys are equal.

        ``rows`` and ``gone`` are read several times, so pass stored ones.
        """
        keys = rows.select(key) if gone is None else rows.select(key).union(gone.select(key))
        keys = keys.distinct()
        if touched := self.buckets_of(keys):
            old, new = self.read(touched).alias("old"), keys.alias("new")
            kept = old.join(new, F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")), "left_anti")
            self.replace(touched, kept.unionByName(rows.select(*self.schema.names)))
