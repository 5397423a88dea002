"""Saving and loading models: each model is a folder of Parquet tables.

A model folder holds one sub-folder per table plus ``options``, a one-row
table with the scalars and settings the model was trained with (document
count, vocabulary size, flags).  Loading never retrains; scoring from a loaded
folder uses only what was written.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPTIONS = "options"
BUCKET, BUCKETS = "bucket", 32


def save_tables(tables: dict[str, DataFrame], folder: str, options: dict | None = None,
                sort_by: dict[str, list[str]] | None = None, bucket_by: dict[str, str] | None = None) -> None:
    """Write every table under ``folder/<name>``, replacing older contents.

    ``sort_by`` optionally clusters a table by columns inside each file so
    Parquet min/max statistics let later lookups skip row groups.  ``bucket_by``
    names a column by which the table is dealt to folders, so that lookups of
    some of its values (:func:`rows_with`) open no others.
    """
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        cols, key = (sort_by or {}).get(name, []), (bucket_by or {}).get(name)
        if key:
            # Spark splits a bucket with a very frequent value over several tasks.
            df, cols = df.withColumn(BUCKET, bucket_of(key)).hint("rebalance", BUCKET), [BUCKET, *cols]
        if cols:
            df = df.sortWithinPartitions(*cols)
        writer = df.write.mode("overwrite")
        (writer.partitionBy(BUCKET) if key else writer).parquet(f"{folder}/{name}")
    if options is not None:
        write_options(spark, folder, options)


def bucket_of(value: str) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(BUCKETS)).cast("int")


def rows_with(table: DataFrame, wanted: DataFrame, value: str) -> DataFrame:
    """The buckets of a table saved with ``bucket_by`` that may hold the values in column ``value`` of ``wanted``.

    The numbers of the buckets, ``BUCKETS`` at most, are looked up first.
    """
    numbers = [r[0] for r in wanted.select(bucket_of(value)).distinct().collect()]
    return table.where(F.col(BUCKET).isin(numbers)).drop(BUCKET)


def _options_table(spark: SparkSession, options: dict) -> DataFrame:
    schema = T.StructType([T.StructField("options_json", T.StringType(), False)])
    return spark.createDataFrame([(json.dumps(options, sort_keys=True),)], schema).coalesce(1)


def write_options(spark: SparkSession, folder: str, options: dict) -> None:
    _options_table(spark, options).write.mode("overwrite").parquet(f"{folder}/{OPTIONS}")


def read_options(spark: SparkSession, folder: str) -> dict:
    row = spark.read.parquet(f"{folder}/{OPTIONS}").first()
    return json.loads(row["options_json"]) if row else {}


def folder_exists(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def read_pointer(spark: SparkSession, folder: str) -> dict | None:
    """What the newest complete pointer under ``folder`` says, or None before
    the first.  A pointer that cannot be read is an error."""
    number, options = _newest_pointer(spark, folder)
    return json.loads(options) if number else None


def write_pointer(spark: SparkSession, folder: str, options: dict) -> None:
    """Put a new pointer in force.  Older ones stay, so a stop while it is
    written leaves the one before it in force."""
    number, _ = _newest_pointer(spark, folder)
    _options_table(spark, options).write.mode("overwrite").parquet(f"{folder}/pointer={number + 1}")


def _newest_pointer(spark: SparkSession, folder: str) -> tuple[int, str]:
    if not folder_exists(spark, folder):
        return 0, ""
    row = spark.read.schema("options_json string, pointer int").parquet(folder) \
        .agg(F.max(F.struct("pointer", "options_json")).alias("newest")).first()
    return tuple(row["newest"]) if row["newest"] else (0, "")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}")
