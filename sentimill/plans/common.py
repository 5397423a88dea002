"""Helpers shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table, work_folder


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def written(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet under ``folder`` (replacing it) and return the
    table read back, so callers get a lineage-free result."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def scratch(spark: SparkSession, purpose: str) -> str:
    return work_folder(spark, purpose)


def first_arrivals(incoming: DataFrame) -> DataFrame:
    """One row per tweet_id: its row with the smallest ingest_ts.

    Rows equal in (tweet_id, ingest_ts) are copies, so the choice is unique.
    ``min_by`` combines map-side, so a tweet redelivered many times costs
    one row per partition in the shuffle.
    """
    cols = [c for c in incoming.columns if c != "tweet_id"]
    g = incoming.groupBy("tweet_id").agg(
        F.min_by(F.struct(*cols), F.col("ingest_ts")).alias("r"), F.count(F.lit(1)).alias("_n"))
    return g.select("tweet_id", *[F.col(f"r.{c}").alias(c) for c in cols],
                    (F.col("_n") - 1).alias("redeliveries"))
