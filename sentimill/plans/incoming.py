"""Batch reports over the incoming tweet stream's table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import first_arrivals, tables

LATE_AFTER_SECONDS = 3600


def lag_micros(ingest: str = "ingest_ts", event: str = "event_ts"):
    return F.unix_micros(ingest) - F.unix_micros(event)


def late_incoming_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event day: rows, distinct tweets, redeliveries, late first
    arrivals (more than an hour after creation) and the largest lag."""
    (incoming,) = tables(spark, data_dir, "incoming_tweets")
    day = F.to_date(F.to_utc_timestamp("event_ts", F.current_timezone())).alias("day")
    volume = incoming.groupBy(day).agg(F.count(F.lit(1)).alias("rows"),
                                       F.countDistinct("tweet_id").alias("tweets"))
    first = first_arrivals(incoming).withColumn("lag", lag_micros())
    lateness = first.groupBy(day).agg(
        F.count_if(F.col("lag") > LATE_AFTER_SECONDS * 1_000_000).alias("late"),
        F.max(F.floor(F.col("lag") / 1_000_000)).cast("bigint").alias("max_lag_seconds"))
    return volume.join(lateness, "day", "left").select(
        "day", "rows", "tweets", (F.col("rows") - F.col("tweets")).alias("redelivered"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late"), "max_lag_seconds")
