"""Table transforms and column functions."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from msgflow.functions import arith, geo, keys, urls


def test_surrogate_key_text_forms(spark):
    df = spark.createDataFrame([(1, "sent", 1e7, None)], "a long, b string, c double, d string")
    row = df.select(
        keys.surrogate_key("a", "b").alias("k1"),
        keys.surrogate_key("d", "b").alias("k2"),
        keys.surrogate_key("c").alias("k3"),
        keys.surrogate_key("d", null_as_empty=True).alias("k4"),
    ).first()
    assert row.k1 == hashlib.md5(b"1-sent").hexdigest()
    assert row.k2 == hashlib.md5(b"_dbt_utils_surrogate_key_null_-sent").hexdigest()
    assert row.k3 == hashlib.md5(b"1.0E7").hexdigest()
    assert row.k4 == hashlib.md5(b"").hexdigest()


def test_safe_arithmetic(spark):
    df = spark.createDataFrame([(7, 2, None), (1, 0, None)], "a int, b int, c int")
    rows = df.select(arith.safe_add("a", "b", "c").alias("s"), arith.safe_divide("a", "b").alias("q")).collect()
    assert [(r.s, r.q) for r in rows] == [(9, 3.5), (1, None)]


def test_width_bucket_edges(spark):
    df = spark.createDataFrame([(-25.0, 0.0, 10.0), (12.0, 0.0, 10.0), (3.0, 1.0, 11.0), (10.0, 0.0, 10.0)], "x double, lo double, hi double")
    got = [r.b for r in df.select(arith.width_bucket("x", F.col("lo"), F.col("hi"), 5).alias("b")).collect()]
    assert got == [0, 6, 2, 6]


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    row = df.select(
        geo.haversine_distance(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("mi"),
        geo.haversine_distance(F.col("a"), F.col("b"), F.col("c"), F.col("d"), unit="km").alias("km"),
    ).first()
    assert row.mi == pytest.approx(2 * 3961 * 0.0087266, rel=1e-4)
    assert row.km == pytest.approx(row.mi * 1.60934)
    with pytest.raises(ValueError):
        geo.haversine_distance(F.col("a"), F.col("b"), F.col("c"), F.col("d"), unit="ft")


def test_url_parts(spark):
    rows = [
        ("https://Example.com:8080/a/b?utm_source=x&xid=1#f",),
        ("example.com?utm_campaign=",),
        ("android-app://com.app/path",),
        ("bare.host",),
        ("http://h/p#frag?utm_medium=m",),
    ]
    df = spark.createDataFrame(rows, "url string")
    out = df.select(
        urls.url_host(F.col("url")).alias("h"),
        urls.url_path(F.col("url")).alias("p"),
        urls.url_parameter(F.col("url"), "utm_source").alias("s"),
        urls.url_parameter(F.col("url"), "utm_campaign").alias("c"),
        urls.url_parameter(F.col("url"), "id").alias("i"),
    ).collect()
    assert tuple(out[0]) == ("Example.com:8080", "a/b", "x", None, "1#f")
    assert tuple(out[1]) == ("example.com", "", None, None, None)
    assert (out[2].h, out[2].p) == ("com.app", "/com.app/path")
    assert (out[3].h, out[3].p) == ("bare.host", "bare.host")
    assert out[4].p == "p#frag"
