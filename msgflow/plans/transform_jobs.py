"""General transforms applied to the messaging tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.functions.arith import safe_add, safe_divide, width_bucket as bucket_of
from msgflow.functions.keys import surrogate_key as key_of
from msgflow.operators import transforms
from msgflow.operators.lifecycle import tie_breakers
from msgflow.schemas import STATUSES_SCHEMA
from msgflow.plans.common import lifecycle, table
from msgflow.sources import fs
from msgflow.sources.tables import table_path

# Status values that get their own count column in the per-number pivot.
PIVOT_VALUES = ["sent", "delivered", "read", "failed", "deleted", "enqueued"]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def select_except(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.select_except(table(spark, data_dir, "messages"), ["CONTENT", "Rendered_Content"], prefix="m_")


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.blank_to_null(table(spark, data_dir, "messages"))


def unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.unpivot(
        table(spark, data_dir, "contacts"),
        cast_to="string",
        exclude=["contact_id"],
        remove=["masked_addr", "lat", "lon", "registered_at"],
        field_name="field_name",
        value_name="value",
    )


def pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    out = transforms.pivot(table(spark, data_dir, "statuses"), ["number_id"], "status", PIVOT_VALUES)
    return out.select("number_id", *[F.col(v).cast("bigint") for v in PIVOT_VALUES])


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.deduplicate(
        table(spark, data_dir, "statuses"),
        ["message_id", "status"],
        [
            F.col("timestamp").desc_nulls_last(),
            F.col("id").desc_nulls_last(),
            F.col("inserted_at").desc_nulls_last(),
            *tie_breakers(STATUSES_SCHEMA.names, ["timestamp", "id", "inserted_at", "message_id", "status"]),
        ],
    )


def top_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.top_column_values(table(spark, data_dir, "messages"), "content", max_records=20)


def union_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.union_relations(
        [table(spark, data_dir, "contacts"), table(spark, data_dir, "facilities")], ["contacts", "facilities"]
    )


def union_by_pattern(spark: SparkSession, data_dir: str, pattern: str = "MESSAGE%") -> DataFrame:
    """Union every table of the folder whose name matches ``pattern`` (ignoring case)."""
    names = [n[: -len(".parquet")] for n in fs.list_names(spark, data_dir.rstrip("/")) if n.endswith(".parquet")]
    chosen = transforms.match_names(names, pattern)
    if not chosen:
        raise ValueError(f"no table matches {pattern!r}")
    rels = [spark.read.parquet(table_path(data_dir, n)) for n in chosen]
    return transforms.union_relations(rels, chosen)


def compare_to_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = table(spark, data_dir, "messages").select(F.max("inserted_at")).scalar()
    statuses = table(spark, data_dir, "statuses").select(
        F.col("id").alias("status_id"), "message_id", "status", "timestamp"
    )
    attached = transforms.compare_to_scalar(statuses, latest, "latest_message_at", default=EPOCH)
    return attached.filter(F.col("timestamp") > F.col("latest_message_at"))


def generate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    n = table(spark, data_dir, "statuses").agg(F.count_distinct("number_id")).first()[0]
    return transforms.generate_series(spark, n)


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    bounds = table(spark, data_dir, "messages").agg(
        F.to_date(F.min("external_timestamp")).alias("lo"), F.to_date(F.max("external_timestamp")).alias("hi")
    ).first()
    if bounds.lo is None:
        raise ValueError("messages have no external_timestamp")
    return transforms.date_spine(spark, "day", bounds.lo, bounds.hi + dt.timedelta(days=1))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "statuses").select(
        F.col("id").alias("status_id"), "message_id", "status", key_of("message_id", "status").alias("status_key")
    )


def safe_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = transforms.pivot(table(spark, data_dir, "statuses"), ["number_id"], "status", ["sent", "delivered", "read"])
    return counts.select(
        "number_id",
        safe_add("sent", "delivered", "read").cast("bigint").alias("total_events"),
        safe_divide("read", "delivered").alias("read_per_delivered"),
    )


def width_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle(spark, data_dir).select(
        "original_id", "seconds_to_read", bucket_of("seconds_to_read", 0, 86400, 24).alias("bucket")
    )
