"""A table kept in ranges of ids, of which an update rewrites only those it touches.

Every range is a folder of Parquet files that never changes.  A pointer lists
the ranges in force with their lowest ids.  An update writes new folders for the
ranges that hold its ids, and one for ids above all others, and then moves the
pointer; a stopped update leaves the old state in force and is simply run again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .models import read_pointer, write_pointer

RANGES = 32
RANGE = "id_range"


def _range_of(lows: list[int | None], key: str) -> Column:
    """The number of the range that an id belongs to; null ids are in the first."""
    return F.size(F.filter(F.array(*[F.lit(low).cast("bigint") for low in lows[1:]] or [F.lit(None).cast("bigint")]),
                           lambda low: F.coalesce(low <= F.col(key), F.lit(False))))


def _write(table: DataFrame, folder: str, lows: list[int | None], key: str) -> list[str]:
    """Write the table by range; the folder of each."""
    name = f"ranges/{uuid.uuid4().hex}"
    table.withColumn(RANGE, _range_of(lows, key)).hint("rebalance", RANGE).write.partitionBy(RANGE).parquet(
        f"{folder}/{name}")
    return [f"{name}/{RANGE}={number}" for number in range(len(lows))]


def create(table: DataFrame, folder: str, key: str, ranges: int = RANGES) -> None:
    """Store a table in ranges of like size, and put it in force."""
    cuts = table.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 10_000), F.max(key)).first()
    lows = [None, *sorted(set(cuts[0] or []))]
    rows = table.groupBy(_range_of(lows, key).alias("n")).count().collect()  # a row per range
    folders = _write(table, folder, lows, key)
    kept = sorted(r["n"] for r in rows)
    write_pointer(table.sparkSession, folder + "/current", {
        "key": key, "lows": [lows[i] for i in kept], "folders": [folders[i] for i in kept], "highest": cuts[1],
        "schema": table.schema.json()})


def read(spark: SparkSession, folder: str, only: list[int] | None = None) -> DataFrame:
    """The table in force, or some of its ranges."""
    state = read_pointer(spark, folder + "/current")
    paths = [f"{folder}/{f}" for i, f in enumerate(state["folders"]) if only is None or i in only]
    schema = StructType.fromJson(json.loads(state["schema"]))
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def update(spark: SparkSession, folder: str, batch: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Replace the ranges that hold ids of ``batch`` by ``merge(rows, batch)``.

    ``merge`` gets the rows of those ranges and must return ids of the rows or
    the batch only.
    """
    state = read_pointer(spark, folder + "/current")
    key, lows, folders = state["key"], state["lows"], state["folders"]
    top = batch.agg(F.max(key)).first()[0]
    if top is None:
        return
    if state["highest"] is None or top > state["highest"]:  # newer ids than ever start a range of their own
        lows, folders = [*lows, (state["highest"] if state["highest"] is not None else top) + 1], [*folders, None]
        if state["highest"] is None:
            lows[-1] = None
    touched = sorted(r[0] for r in batch.select(_range_of(lows, key)).distinct().collect())
    old = read(spark, folder, [i for i in touched if folders[i]])
    written = _write(merge(old, batch), folder, lows, key)
    folders = [written[i] if i in touched else f for i, f in enumerate(folders)]
    write_pointer(spark, folder + "/current", dict(state, lows=lows, folders=folders, highest=max(
        top, state["highest"] if state["highest"] is not None else top)))
