"""Small file-system helpers over the Hadoop FileSystem of the session.

They work on every store Spark can write to (local disk, HDFS, object stores),
unlike Python's ``os`` functions, which only see the local machine.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path``; empty when it is absent."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file; fails if it already exists."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, False).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(full path, modification time in ms) of the files directly below ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        if st.isFile():
            out.append((str(st.getPath().toString()), int(st.getModificationTime())))
    return sorted(out)


def list_entries(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(full path, modification time in ms) of the files and folders directly below ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted((str(st.getPath().toString()), int(st.getModificationTime())) for st in fs.listStatus(hpath))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of every file (path, size, modification time) below ``paths``.

    Equal fingerprints mean the inputs have not changed, so a table derived
    from them can be reused. If all paths are single files, their status is enough;
    else Spark lists the files, in parallel where there are many, and reads none
    of them.
    """
    found = [fs.getFileStatus(hpath) for fs, hpath in (_fs_and_path(spark, path) for path in paths)]
    if all(status.isFile() for status in found):
        named = [f"{s.getPath().toString()} {s.getLen()} {s.getModificationTime()}" for s in found]
        return f"{len(found)}-{hashlib.sha256(chr(10).join(named).encode()).hexdigest()[:16]}"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    entry = F.xxhash64("path", "length", "modificationTime")
    count, total = files.agg(F.count("*"), F.coalesce(F.sum(entry.cast("decimal(38,0)")), F.lit(0))).first()
    return f"{count}-{int(total) % (1 << 64):016x}"
