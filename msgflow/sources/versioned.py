"""Versioned tables on plain Parquet (or CSV) folders.

Spark's Parquet tables cannot delete rows in place or overwrite a table that
the same job reads. A versioned table therefore never changes a written file:

    <root>/v-<key>-<tag>/     one complete version of the data
    <root>/_versions/<key>.<tag>   commit marker, created after the data

A write goes to a fresh data folder and becomes visible only when its marker is
created, so readers never see a half-written version. The current version is
the one with the greatest key. Keys sort as text: a UTC time stamp for batch
jobs, or a zero-padded batch number for streams, where the marker also makes a
replayed batch a no-op.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from msgflow.sources import fs

_MARKERS = "_versions"


def time_key() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def batch_key(batch_id: int) -> str:
    return f"b{int(batch_id):015d}"


class VersionedTable:
    """A table folder whose readers always see the last committed version."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", options: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})

    def _markers(self) -> list[tuple[str, str]]:
        out = []
        for name in fs.list_names(self.spark, f"{self.root}/{_MARKERS}"):
            if "." in name and not name.startswith("."):
                key, tag = name.split(".", 1)
                out.append((key, tag))
        return sorted(out)

    def current_path(self) -> str | None:
        markers = self._markers()
        if not markers:
            return None
        key, tag = markers[-1]
        return f"{self.root}/v-{key}-{tag}"

    def has_version(self, key: str) -> bool:
        return any(k == key for k, _ in self._markers())

    def write(self, df: DataFrame, key: str | None = None, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version and make it current; returns its path."""
        path = self.stage(df, key, partition_by)
        self.publish(path)
        return path

    def stage(self, df: DataFrame, key: str | None = None, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a version that readers don't see yet; returns its path."""
        path = f"{self.root}/v-{key or time_key()}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists").format(self.fmt).options(**self.options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path

    def publish(self, path: str) -> None:
        """Make a staged version the current one."""
        key, tag = path.removeprefix(f"{self.root}/v-").rsplit("-", 1)
        fs.touch(self.spark, f"{self.root}/{_MARKERS}/{key}.{tag}")

    def read(self, schema=None, part: str | None = None) -> DataFrame | None:
        path = self.current_path()
        if path is None:
            return None
        if part is not None:
            path = f"{path}/{part}"
        reader = self.spark.read.format(self.fmt).options(**self.options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)

    def write_parts(self, parts: dict[str, DataFrame], key: str | None = None) -> str:
        """Write several tables as one version (one commit marker for all)."""
        path = self.stage_parts(parts, key)
        self.publish(path)
        return path

    def stage_parts(self, parts: dict[str, DataFrame], key: str | None = None) -> str:
        """Write several tables as a version that readers don't see yet; returns its path."""
        path = f"{self.root}/v-{key or time_key()}-{uuid.uuid4().hex[:8]}"
        for name, df in parts.items():
            df.write.mode("errorifexists").format(self.fmt).options(**self.options).save(f"{path}/{name}")
        return path


class AppendOnlyTable:
    """A table that only grows: each append is its own folder, visible once its
    commit marker exists, and an append under an existing key is skipped, so a
    replayed batch adds nothing."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def _parts(self) -> list[str]:
        out = []
        for name in fs.list_names(self.spark, f"{self.root}/{_MARKERS}"):
            if "." in name and not name.startswith("."):
                key, tag = name.split(".", 1)
                out.append(f"{self.root}/p-{key}-{tag}")
        return sorted(out)

    def has_key(self, key: str) -> bool:
        return any(n.split(".", 1)[0] == key for n in fs.list_names(self.spark, f"{self.root}/{_MARKERS}"))

    def append(self, df: DataFrame, key: str) -> bool:
        if self.has_key(key):
            return False
        tag = uuid.uuid4().hex[:8]
        df.write.mode("errorifexists").format(self.fmt).save(f"{self.root}/p-{key}-{tag}")
        fs.touch(self.spark, f"{self.root}/{_MARKERS}/{key}.{tag}")
        return True

    def read(self, schema) -> DataFrame:
        parts = self._parts()
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(self.fmt).schema(schema).load(parts)
