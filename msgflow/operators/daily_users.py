"""Exact weekly user counts that take in one day at a time.

Every address has a number, and each day keeps, per role, a bitmap of the
addresses seen. Bitmaps of several days combine to one, so a new or corrected
day changes its week without a look at the messages of other days, and nobody
is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgflow.functions.time import utc_date, week_start
from msgflow.operators.ordering import number_by_ranges, sort_key
from msgflow.session import run_path
from msgflow.sources.buckets import BucketedTable, hashed
from msgflow.sources.versioned import VersionedTable

_ADDRESSES = T.StructType([T.StructField("address", T.StringType()), T.StructField("number", T.LongType())])
_DAYS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("role", T.StringType()),
        T.StructField("part", T.LongType()),
        T.StructField("users", T.BinaryType()),
    ]
)


def _tables(root: VersionedTable) -> tuple[BucketedTable, BucketedTable]:
    by_day = F.datediff("day", F.lit("1970-01-01").cast("date"))
    return BucketedTable(root, "addresses", _ADDRESSES, hashed("address")), BucketedTable(root, "days", _DAYS, by_day)


def take_in_days(store: VersionedTable, lifecycle: DataFrame) -> None:
    """Put the given messages, all those of one or more days, in place of what is known of these days."""
    spark = lifecycle.sparkSession
    addresses, days = _tables(store)
    roles = {
        "sender": F.col("masked_sender"),
        "addressee": F.col("masked_addressees"),
        "active": F.when(F.col("direction") == "inbound", F.col("masked_sender")),
    }
    pairs = F.array(*[F.struct(F.lit(role).alias("role"), address.alias("address")) for role, address in roles.items()])
    path = run_path(spark, "day_users")
    lifecycle.where("message_created_at IS NOT NULL").select(
        utc_date(F.col("message_created_at")).alias("day"), F.inline(pairs)
    ).where("address IS NOT NULL").distinct().write.parquet(f"{path}/seen")
    seen = spark.read.parquet(f"{path}/seen")

    new = seen.select("address").distinct().join(addresses.read(), "address", "left_anti")
    known = addresses.read().agg(F.max("number")).first()[0] or 0
    hash_ = F.xxhash64("address")
    numbered = number_by_ranges(new, sort_key(hash_), [hash_, F.col("address")], "number")
    numbered.withColumn("number", F.col("number") + known).write.parquet(f"{path}/new")
    addresses.upsert(spark.read.schema(_ADDRESSES).parquet(f"{path}/new"), "address")

    bitmaps = (
        seen.join(addresses.read(), "address")
        .groupBy("day", "role", F.bitmap_bucket_number("number").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("users"))
    )
    days.replace(days.buckets_of(seen), bitmaps)
    store.write_parts({"addresses": addresses.listed(), "days": days.listed()})


def weekly_users(store: VersionedTable) -> DataFrame:
    """``week, total_users, active_users`` of all days taken in, as ``weekly_user_trends`` counts them."""
    parts = _tables(store)[1].read().groupBy(week_start(F.col("day")).alias("week"), "role", "part").agg(F.bitmap_or_agg("users").alias("users"))
    count = lambda *roles: F.coalesce(F.sum(F.when(F.col("role").isin(*roles), F.bitmap_count("users"))), F.lit(0))
    return parts.groupBy("week").agg(count("sender", "addressee").alias("total_users"), count("active").alias("active_users"))
