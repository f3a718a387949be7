"""Contacts, facilities, consent and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msgflow.operators import approx, consent, geo, links
from msgflow.plans.common import lifecycle, table


def haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.facility_distance(table(spark, data_dir, "contacts"), table(spark, data_dir, "facilities"))


def nearest_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.nearest_facility(table(spark, data_dir, "contacts"), table(spark, data_dir, "facilities"))


def url_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.url_components(table(spark, data_dir, "message_links"))


def campaign_link_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.campaign_link_performance(table(spark, data_dir, "message_links"), lifecycle(spark, data_dir))


def contact_consent_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return consent.contact_consent_coverage(
        lifecycle(spark, data_dir), table(spark, data_dir, "contacts"), table(spark, data_dir, "consent_windows")
    )


def approx_weekly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_weekly_users(lifecycle(spark, data_dir))


def approx_time_to_read_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_time_to_read_quantiles(lifecycle(spark, data_dir))


def approx_distinct_contacts_per_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_contacts_per_number(table(spark, data_dir, "statuses"), table(spark, data_dir, "messages"))
