"""Quoted CSV files cut into many parts, against Python's own reader. The cells are made up to mislead a reader."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from msgflow.sources import landing
from msgflow.sources.quoted import read_quoted

SCHEMA = StructType([StructField(c, StringType()) for c in "abc"])
CELLS = ["x", "", '"', '""', "\n", '\n"\n', "two\nlines", "a,b", ' "padded" ', "cr\r\nlf", "é\n\n😀", "long " * 60 + "\n" * 3]


@pytest.fixture()
def small_parts(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("size", [40, 333, 10_000_000])
def test_parts_give_the_same_rows_as_the_whole_file(spark, scratch, small_parts, size, end):
    r = random.Random(size)
    want = []
    for name in ("one", "two"):
        rows = [[f"{name}{i}", r.choice(CELLS), r.choice(CELLS)] for i in range(120)]
        with open(f"{scratch}/{name}.csv", "w", newline="") as fh:
            csv.writer(fh, lineterminator=end).writerows([["a", "b", "c"], *rows])
        want += rows
    small_parts(size)
    assert size > 1000 or spark.read.text(scratch).rdd.getNumPartitions() > 20
    got = read_quoted(spark, scratch, SCHEMA, {"quote": '"', "escape": '"', "nullValue": "\0", "emptyValue": ""})
    assert sorted([v or "" for v in row] for row in got.collect()) == sorted(want)
    sheet = landing.read_headed_csv(spark, scratch)
    assert sheet.columns == ["a", "b", "c"] and sheet.count() == len(want)


def test_files_without_rows(spark, scratch):
    for name, text in {"empty": "", "header": "a,b,c", "one": "a,b,c\n1,2,3"}.items():
        with open(f"{scratch}/{name}.csv", "w") as fh:
            fh.write(text)
    assert [tuple(r) for r in read_quoted(spark, scratch, SCHEMA, {}).collect()] == [("1", "2", "3")]
