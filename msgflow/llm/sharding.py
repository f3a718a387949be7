"""Shuffle rows into shards by a permutation of their global row numbers.

Rows are numbered in order of their identifier. A Feistel network permutes the
numbers 0 to n - 1 at random but without a table: where a row goes, and which
row is at a place, can both be computed from the number of rows and the seed.
Dealing the permuted numbers out in turn gives shards whose sizes differ by one
row at most, each with gapless slots.

The network splits a number into a remainder and a quotient by about the square
root of n, so its domain is a little larger than n. Results beyond n are put
through it again until they fall inside (cycle walking).
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgflow.operators.ordering import global_row_number

ROUNDS = 6
# The domain exceeds n by fewer than isqrt(n - 1) + 1 numbers. Up to n = 4096 no
# walk can be longer than 64 steps; beyond, each step stays outside with a chance
# below 1 in 64, so 64 steps in a row never happen.
_STEPS = 64


def _network(value: Column, n: int, seed: int, backwards: bool) -> Column:
    """One pass of the network over a domain of at least ``n`` numbers, or its inverse."""
    low_size = isqrt(n - 1) + 1
    high_size = -(-n // low_size)
    low, high = value % low_size, F.floor(value / low_size)
    for step in reversed(range(ROUNDS)) if backwards else range(ROUNDS):
        mix = lambda half, size: F.pmod(F.xxhash64(half, F.lit(step), F.lit(seed)), F.lit(size))
        turn = (lambda a, b, size: F.pmod(a - b, F.lit(size))) if backwards else (lambda a, b, size: (a + b) % size)
        if step % 2:
            high = turn(high, mix(low, high_size), high_size)
        else:
            low = turn(low, mix(high, low_size), low_size)
    return high * low_size + low


def permute(number: Column, n: int, seed: int = 0, backwards: bool = False) -> Column:
    """The place of ``number`` (0 to n - 1) in a random order of n numbers, or with ``backwards`` the number at a place."""
    once = _network(number.cast("long"), n, seed, backwards)
    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(_STEPS)),
        once,
        lambda at, _: F.when(at < n, at).otherwise(_network(at, n, seed, backwards)),
    )
    return F.when(once < n, once).otherwise(walk)


def shard_and_slot(number: Column, n: int, shards: int, seed: int = 0) -> tuple[Column, Column]:
    """Where row ``number`` of ``n`` rows goes."""
    place = permute(number, n, seed)
    return (place % shards).cast("int"), F.floor(place / shards)


def number_at(shard: Column, slot: Column, n: int, shards: int, seed: int = 0) -> Column:
    """Which row lies in ``slot`` of ``shard``: lets a reader fetch any place of the shuffle on its own."""
    return permute(slot * shards + shard, n, seed, backwards=True)


def shuffle_into_shards(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shards: int = 16,
    seed: int = 0,
    with_row: bool = False,
) -> DataFrame:
    """One row per input row: ``doc_id, number, size, text_crc32, shard, slot``.

    ``number`` counts the rows from 0 in order of identifier (NULL first), then
    size and content of the text; ``size`` is the text's length in bytes plus 1.
    A NULL text counts as empty. The result depends only on the rows and
    ``seed``, not on how files or partitions hold them; repeated rows are
    interchangeable. An empty table gives an empty result. Only identifiers,
    sizes and hashes are sorted; with ``with_row`` the whole input row goes with
    them as the struct ``row``, so other columns may have any name.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("content"),
        F.monotonically_increasing_id().alias("copy"),  # spreads repeated rows over the sorted runs
        *([F.struct("*").alias("row")] if with_row else []),
    )
    order = [F.col(c).asc_nulls_first() for c in ("doc_id", "size", "text_crc32", "content", "copy")]
    numbered = global_row_number(rows, order, "number").withColumn("number", F.col("number") - 1)
    shard, slot = shard_and_slot(F.col("number"), max(numbered.count(), 1), shards, seed)
    return numbered.select(
        "doc_id",
        "number",
        "size",
        "text_crc32",
        shard.alias("shard"),
        slot.alias("slot"),
        *(["row"] if with_row else []),
    )
