"""Links placed in outbound messages: URL parts and campaign performance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.functions.urls import url_host, url_parameter, url_path

# Campaign parameters split out of every link.
CAMPAIGN_PARAMETERS = ("utm_source", "utm_medium", "utm_campaign")


def url_components(links: DataFrame, url_column: str = "url") -> DataFrame:
    """Every link with host, path and the campaign parameters as text."""
    url = F.col(url_column)
    return links.select(
        "link_id",
        url_column,
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        *[url_parameter(url, p).alias(p) for p in CAMPAIGN_PARAMETERS],
    )


def campaign_link_performance(links: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Per campaign: joined links, distinct linked messages and the share read."""
    tagged = links.select("message_id", url_parameter(F.col("url"), "utm_campaign").alias("campaign"))
    msgs = lifecycle.select(F.col("original_id").alias("message_id"), "read_at")
    joined = tagged.join(msgs, on="message_id", how="inner")
    agg = joined.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_distinct("message_id").alias("messages"),
        F.count_distinct(F.when(F.col("read_at").isNotNull(), F.col("message_id"))).alias("read_messages"),
    )
    return agg.withColumn(
        "read_share", F.try_divide(F.col("read_messages").cast("double"), F.col("messages").cast("double"))
    )
