"""Connected components of a link table, as joins and aggregates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forest(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of ``a[i]`` and ``b[i]`` for every i.

    ``root`` gives each node the smallest node of its group so far; so does the
    result.
    """
    root = root.copy()
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) for every
    node with a link.

    ``links`` has the columns ``a`` and ``b``.  In every round each node's
    larger neighbours, then its smaller ones, are tied to its smallest
    neighbour, until all links are stars.  Rounds are written under ``folder``,
    so a lost executor costs no earlier round.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    step, before = 0, None
    while True:
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, step = state, step + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        # a's smaller neighbours and a itself go to the smallest of them
        edges = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("a").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*") \
            .where("a > b").distinct()
