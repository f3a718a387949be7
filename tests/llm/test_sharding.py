"""The random order over row numbers, and the shards dealt from it."""

from __future__ import annotations

from zlib import crc32

import pytest
from pyspark.sql import functions as F

from msgflow.llm.sharding import number_at, permute, shard_and_slot, shuffle_into_shards

SCHEMA = "doc_id long, text string, shard string, number string"


@pytest.mark.parametrize("n", [1, 2, 3, 7, 100, 4097, 50_021])
def test_every_number_has_one_place_and_back(spark, n):
    places = spark.range(n).select("id", permute(F.col("id"), n, seed=3).alias("place"))
    rows = places.withColumn("back", permute(F.col("place"), n, seed=3, backwards=True)).collect()
    assert sorted(r.place for r in rows) == list(range(n))
    assert all(r.back == r.id for r in rows)


def test_order_is_scattered_and_depends_on_the_seed(spark):
    n = 10_000
    rows = spark.range(n).select("id", *[permute(F.col("id"), n, seed=s).alias(f"s{s}") for s in (0, 1)]).collect()
    assert sum(r.s0 == r.s1 for r in rows) < 10
    assert sum(abs(a.s0 - b.s0) == 1 for a, b in zip(rows, rows[1:])) < 20
    # Any tenth of the rows spreads evenly over ten stretches of the order.
    first = [0] * 10
    for r in rows[: n // 10]:
        first[r.s0 * 10 // n] += 1
    assert 60 < min(first) and max(first) < 140


def test_shards(spark):
    texts = ["a", "é", "", None, "x" * 70_000, *[f"text {i}" for i in range(40)]]
    rows = [(i, t, "s", "n") for i, t in enumerate(texts)]
    rows += [rows[5]] * 3 + [(None, "no identifier", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = shuffle_into_shards(docs.repartition(7), shards=4, with_row=True).collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.row.text or "") for r in got) == sorted(
        (i is not None, i or 0, t or "") for i, t, *_ in rows
    )
    slots: dict = {}
    for r in got:
        data = (r.row.text or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, crc32(data))
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {len(rows) // 4, len(rows) // 4 + 1}
    again = shuffle_into_shards(docs.orderBy(F.desc("text")).coalesce(1), shards=4).collect()
    assert sorted(map(str, again)) == sorted(str(r).split(", row=")[0] + ")" for r in got)


def test_a_reader_can_compute_what_lies_at_a_place(spark):
    n, shards = 1003, 16
    shard, slot = shard_and_slot(F.col("id"), n, shards)
    placed = spark.range(n).select("id", shard.alias("shard"), slot.alias("slot"))
    assert placed.where(number_at(F.col("shard"), F.col("slot"), n, shards) != F.col("id")).isEmpty()


def test_no_rows(spark):
    assert shuffle_into_shards(spark.createDataFrame([], SCHEMA)).collect() == []
