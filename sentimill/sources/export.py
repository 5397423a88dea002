"""Delimited text export of result tables.

Files carry a header line; nulls are written as empty fields and read back as
nulls, and doubles are written in their shortest exact form, so reading the
files back with the same schema returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_delimited(df: DataFrame, folder: str, sep: str = "\t") -> None:
    df.write.mode("overwrite").option("header", True).option("sep", sep) \
        .option("escape", '"').csv(folder)


def read_delimited(spark: SparkSession, folder: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("sep", sep) \
        .option("escape", '"').option("mode", "FAILFAST").csv(folder)
