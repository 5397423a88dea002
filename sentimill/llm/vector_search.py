"""Exact search for the vectors with the largest inner products.

Queries are taken in tiles of bounded size.  Every task multiplies a tile with
its vectors block by block, keeps the best few per query as it goes, and the
lists of all tasks are merged in a tree, a few at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_folder

TILE_QUERIES = 2048
BLOCK_VECTORS = 2048
MERGE_LISTS = 16
EXACT = 2.0**53
HITS = "array<struct<under:bigint,vec_id:bigint>>"


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width))
    inside = column < width
    out[row[inside], column[inside]] = values[inside]
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered rows, exact; beyond 64 bits they stay at the limit.

    Rows with so large a number that a floating-point sum may be rounded are
    multiplied apart, as whole numbers of any length.
    """
    small = np.sqrt(EXACT / max(1, a.shape[1]))
    large_a, large_b = (np.abs(rows).max(axis=1, initial=0) >= small for rows in (a, b))
    if not large_a.any() and not large_b.any():
        return (a @ b.T).astype(np.int64)
    out = np.zeros((len(a), len(b)), np.int64)
    out[np.ix_(~large_a, ~large_b)] = a[~large_a] @ b[~large_b].T
    everything = np.ones(len(b), bool)
    for rows, columns in ((large_a, everything), (~large_a, large_b)):
        if rows.any() and columns.any():
            whole = [np.frompyfunc(int, 1, 1)(x) for x in (a[rows], b[columns].T)]
            out[np.ix_(rows, columns)] = np.clip(np.dot(*whole), -(2**63 - 1), 2**63 - 1).astype(np.int64)
    return out


class BestLists:
    """The k best (score, id) of every query so far; ties go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.score = np.full((queries, k), np.iinfo(np.int64).min)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, queries: np.ndarray | None = None) -> None:
        """``scores`` has a row per query (or per one of ``queries``) and a column per id."""
        held = slice(None) if queries is None else queries
        own_score, own_ids = self.score[held], self.ids[held]
        floor = own_score[:, -1]
        if scores.shape[1] > self.k:
            masked = np.where(allowed, scores, np.iinfo(np.int64).min)
            floor = np.maximum(floor, np.partition(masked, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero(allowed & (scores >= floor[:, None]))
        row = np.concatenate([np.repeat(np.arange(len(floor)), self.k), row])
        score = np.concatenate([own_score.ravel(), scores[row[own_score.size:], column]])
        found = np.concatenate([own_ids.ravel(), ids[column]])
        order = np.lexsort((found, ~score, row))
        first = np.searchsorted(row[order], np.arange(len(floor)))
        best = order[first[:, None] + np.arange(self.k)]
        self.score[held], self.ids[held] = score[best], found[best]


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's
    k largest inner products; fewer if there are fewer vectors.

    Both tables have ``vec_id`` and ``vector``, lists of whole numbers.  The
    vector with the query's own id is left out; ties go to the smaller id.
    Shorter vectors count as ending in zeros.  Null vectors, vectors with a null
    or non-finite component and rows without id take no part.
    """
    spark = vectors.sparkSession
    folder = work_folder(spark, "top-k")
    usable = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: F.abs(x) < float("inf"))
    queries, vectors = queries.where(usable), vectors.where(usable)
    tiles = max(1, -(-queries.count() // TILE_QUERIES))
    for tile in range(tiles):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(tiles)) == tile).toArrow()
        vectors.mapInArrow(tile_search(rows, k), f"part int, query_id bigint, best {HITS}") \
            .write.parquet(f"{folder}/0/tile={tile}")
    return merged(spark.read.parquet(f"{folder}/0").drop("tile"), ["query_id"], k)


def merged(lists: DataFrame, keys: list[str], k: int) -> DataFrame:
    """``keys``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k best hits in all tasks' lists.

    ``best`` lists hits as (-1 - score, vec_id), and ``part`` numbers the tasks.
    """
    parts, level = (lists.agg(F.max("part")).first()[0] or 0) + 1, 0
    while parts > 1 or level == 0:
        # Each merge reads a few short lists per key, however many tasks there were.
        lists = lists.groupBy(*keys, F.floor(F.col("part") / MERGE_LISTS).alias("part")) \
            .agg(F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
        parts, level = -(-parts // MERGE_LISTS), level + 1
    return lists.select(*keys, F.posexplode("best").alias("at", "hit")) \
        .select(*keys, (F.col("at") + 1).alias("rank"), "hit.vec_id", F.expr("-1 - hit.under").alias("score"))


def hit_lists(best: BestLists) -> pa.Array:
    """The lists in the form that ``merged`` reads."""
    real = best.ids < np.iinfo(np.int64).max
    ends = np.concatenate([[0], np.cumsum(real.sum(axis=1))]).astype(np.int32)
    # ~score sorts the largest score first, then the smallest id.
    hits = pa.StructArray.from_arrays([pa.array(~best.score[real]), pa.array(best.ids[real])], names=["under", "vec_id"])
    return pa.ListArray.from_arrays(pa.array(ends), hits)


def tile_search(tile: pa.Table, k: int):
    """Compare a tile of queries with all vectors of a task."""
    query_ids = tile.column("vec_id").to_numpy()
    lists = tile.column("vector").combine_chunks()
    width = int(np.diff(lists.offsets.to_numpy()).max(initial=1)) if len(lists) else 1
    asked = matrix(lists, width) if len(lists) else np.zeros((0, 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestLists(len(query_ids), k)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                block = batch.slice(start, BLOCK_VECTORS)
                ids = block.column("vec_id").to_numpy()
                best.add(products(asked, matrix(block.column("vector"), width)), ids, query_ids[:, None] != ids)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(query_ids), TaskContext.get().partitionId(), np.int32)), pa.array(query_ids, pa.int64()),
            hit_lists(best)], names=["part", "query_id", "best"])

    return search
