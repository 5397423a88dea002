"""Lines of plain text files, with their file and line number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_folder


def plain_name(name: Column) -> Column:
    """A file's name or path without the percent signs of Spark's file listing."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def read_numbered_lines(spark: SparkSession, paths) -> DataFrame:
    """``file_name`` (the base name), ``line_no`` (from 1) and ``line`` of every line.

    A line ends with a line feed, a carriage return or both.  A file may be read by many tasks.  Each numbers the lines of its splits,
    and a small table with one row per split tells how many lines of the file
    come before.  The lines are stored once in between, so that both parts see
    the same splits.
    """
    folder = work_folder(spark, "lines")
    spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"), plain_name(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line")).write.parquet(folder)
    lines = spark.read.parquet(folder)
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("path", "split").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")) \
        .select("path", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(splits, ["path", "split"]) \
        .select("file_name", (F.col("row") + F.col("shift")).alias("line_no"), "line")
