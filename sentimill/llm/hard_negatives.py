"""Hard negatives for contrastive training, by coordinate pruning.

Every task sorts its vectors by length into buckets, and each bucket keeps
sorted lists of its vectors' coordinates, scaled to length one.  A vector can
only reach an anchor's threshold if its coordinates lie near the anchor's
largest ones: how near follows from the angle that the threshold allows in this
bucket.  Those ranges are looked up in the sorted lists and intersected, and
only what is in all of them is multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_folder
from .vector_search import HITS, BestLists, hit_lists, matrix, merged, products

TILE_ANCHORS = 1024
BUCKET_VECTORS = 2048
FOCUS = 4
NO_SCORE = np.iinfo(np.int64).min
ROUNDING = 1e-9


class LengthBucket:
    """Vectors of similar length, with sorted lists of their coordinates."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.longest = lengths.max()
        self.directions = vectors / np.where(lengths > 0, lengths, 1)[:, None]

    @cached_property
    def places(self) -> np.ndarray:
        """Each vector's place in the sorted list of every coordinate."""
        return np.argsort(np.argsort(self.directions, axis=0, kind="stable"), axis=0, kind="stable")

    @cached_property
    def coordinates(self) -> np.ndarray:
        return np.sort(self.directions, axis=0)

    def feasible(self, anchors: Anchors, floor: np.ndarray) -> np.ndarray:
        """Which vectors may score ``floor`` or more: a row per anchor, a column per vector.

        Two directions with a cosine of at least c are at most arccos(c) apart,
        and so are the angles that they form with any axis.
        """
        reach = anchors.lengths * self.longest
        bounded = (floor > 0) & np.isfinite(reach)
        cosine = np.where(bounded, floor / np.where(reach > 0, reach, 1), -1) - ROUNDING
        may = np.ones((len(floor), len(self.ids)), bool)
        may[(cosine > 1) | bounded & (reach == 0) | np.isposinf(floor)] = False
        asking = np.flatnonzero((cosine <= 1) & (cosine > -1) & may.any(axis=1))
        angle = np.arccos(cosine[asking])
        for axis, value in zip(anchors.focus[asking].T, anchors.focus_values[asking].T):
            own = np.arccos(np.clip(value, -1, 1))
            low, high = np.cos(np.minimum(own + angle, np.pi)), np.cos(np.maximum(own - angle, 0))
            first, last = np.zeros(len(asking), np.int64), np.zeros(len(asking), np.int64)
            for one in np.unique(axis):
                at = axis == one
                first[at] = np.searchsorted(self.coordinates[:, one], low[at] - ROUNDING, side="left")
                last[at] = np.searchsorted(self.coordinates[:, one], high[at] + ROUNDING, side="right")
            prunes = np.flatnonzero(last - first < len(self.ids))
            places = self.places.T[axis[prunes]]
            may[asking[prunes]] &= (places >= first[prunes, None]) & (places < last[prunes, None])
        return may


class Anchors:
    """A tile of anchors; ``focus`` are the coordinates in which each is largest."""

    def __init__(self, rows: pa.Table):
        lists = rows.column("vector").combine_chunks()
        self.ids = rows.column("vec_id").to_numpy()
        self.labels = rows.column("label").to_numpy()
        self.width = int(np.diff(lists.offsets.to_numpy()).max(initial=1)) if len(lists) else 1
        self.vectors = matrix(lists, self.width) if len(lists) else np.zeros((0, 1))
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.focus = np.argsort(-np.abs(self.vectors), axis=1, kind="stable")[:, :FOCUS]
        self.focus_values = np.take_along_axis(self.vectors, self.focus, axis=1) / np.where(
            self.lengths > 0, self.lengths, 1)[:, None]


def first_copies(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, keep: int) -> np.ndarray:
    """Rows without those of which ``keep`` copies (label and vector) have smaller ids: they can be no result."""
    same = np.unique(np.column_stack([labels, vectors]), axis=0, return_inverse=True)[1].ravel()
    order = np.lexsort((ids, same))
    groups = np.flatnonzero(np.append(True, np.diff(same[order]) != 0))
    place = np.arange(len(order)) - np.repeat(groups, np.diff(np.append(groups, len(order))))
    return np.sort(order[place < keep])


def buckets(batches: Iterator[pa.RecordBatch], width: int, copies: int) -> Iterator[LengthBucket]:
    """The vectors of every batch, longest first; beyond ``width``, coordinates meet zeros only and are left out."""
    for batch in batches:
        ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
        vectors = matrix(batch.column("vector"), width)
        kept = first_copies(ids, labels, vectors, copies)
        lengths = np.linalg.norm(vectors[kept], axis=1)
        kept, lengths = kept[np.argsort(-lengths, kind="stable")], np.sort(lengths)[::-1]
        for i in range(0, len(kept), BUCKET_VECTORS):
            rows = kept[i:i + BUCKET_VECTORS]
            yield LengthBucket(ids[rows], labels[rows], vectors[rows], lengths[i:i + BUCKET_VECTORS])


def positive_search(rows: pa.Table, k: int):
    """The k best vectors of each anchor's own label in a task; the worst of them so far is the threshold."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(rows)
        best = BestLists(len(anchors.ids), k)
        for bucket in buckets(batches, anchors.width, k + 1):
            may = bucket.feasible(anchors, best.score[:, -1].astype(np.float64))
            may &= (anchors.labels[:, None] == bucket.labels) & (anchors.ids[:, None] != bucket.ids)
            asking, found = may.any(axis=1), may.any(axis=0)
            if asking.any():
                scores = np.full(may.shape, NO_SCORE)
                scores[np.ix_(asking, found)] = products(anchors.vectors[asking], bucket.vectors[found])
                best.add(scores, bucket.ids, may)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(anchors.ids), TaskContext.get().partitionId(), np.int32)),
            pa.array(anchors.ids, pa.int64()), hit_lists(best)], names=["part", "anchor_id", "best"])

    return search


def negative_search(rows: pa.Table, k: int, share: int):
    """The k best vectors of other labels for every anchor and positive of ``rows``, within the positive's range."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(rows)
        positives = rows.column("positives").combine_chunks()
        owner = np.repeat(np.arange(len(anchors.ids)), np.diff(positives.offsets.to_numpy()))
        positive = positives.flatten().field("vec_id").to_numpy()
        most = positives.flatten().field("score").to_numpy()
        # The least score allowed, share / 100 of the positive's, rounded up; a negative score allows none.
        least = np.array([-(-share * int(x) // 100) for x in most], np.int64)
        floor = np.full(len(anchors.ids), np.inf)
        np.minimum.at(floor, owner[most >= 0], least[most >= 0].astype(np.float64))
        best = BestLists(len(owner), k)
        for bucket in buckets(batches, anchors.width, k + 1):
            may = bucket.feasible(anchors, floor)
            may &= (anchors.labels[:, None] != bucket.labels) & (floor < np.inf)[:, None]
            asking, found = np.flatnonzero(may.any(axis=1)), np.flatnonzero(may.any(axis=0))
            if not len(asking):
                continue
            scores = products(anchors.vectors[asking], bucket.vectors[found])
            row = np.full(len(anchors.ids), -1)
            row[asking] = np.arange(len(asking))
            pairs = np.flatnonzero(row[owner] >= 0)
            for i in range(0, len(pairs), TILE_ANCHORS):
                some = pairs[i:i + TILE_ANCHORS]
                own = scores[row[owner[some]]]
                allowed = may[np.ix_(owner[some], found)] & (own <= most[some, None]) & (own >= least[some, None])
                best.add(own, bucket.ids[found], allowed, some)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(owner), TaskContext.get().partitionId(), np.int32)),
            pa.array(anchors.ids[owner], pa.int64()), pa.array(positive, pa.int64()), pa.array(most, pa.int64()),
            hit_lists(best)], names=["part", "anchor_id", "positive_id", "positive_score", "best"])

    return search


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   share: int = 80) -> DataFrame:
    """For each anchor and each of its ``positives`` best vectors of the same label: the best ``negatives``
    vectors of other labels that score between ``share`` percent of the positive's score and all of it.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, lists of whole
    numbers; the score is the inner product.  Higher scores come first, ties by
    the smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``; pairs without a
    negative give no rows.  Rows with a null id, label or vector, or a null or
    non-finite component take no part.  Shorter vectors count as ending in
    zeros.  Ids should be unique: of several anchors with one id only the
    smallest (label, vector) asks, and other repeated rows are vectors of their
    own, but no positives of their id.  Other columns are not used.
    """
    spark = vectors.sparkSession
    folder = work_folder(spark, "hard-negatives")
    vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                  & F.forall("vector", lambda x: F.abs(x) < float("inf"))) \
        .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
                F.col("vector").cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")) \
        .write.parquet(f"{folder}/vectors")
    stored = spark.read.parquet(f"{folder}/vectors")
    anchors = stored.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")) \
        .select("vec_id", "row.label", "row.vector")
    vectors = stored.drop("anchor")
    tiles = max(1, -(-anchors.count() // TILE_ANCHORS))

    def tile(table: DataFrame, number: int) -> pa.Table:
        return table.where(F.pmod(F.xxhash64("vec_id"), F.lit(tiles)) == number).toArrow()

    for number in range(tiles):
        vectors.mapInArrow(positive_search(tile(anchors, number), positives), f"part int, anchor_id bigint, best {HITS}") \
            .write.parquet(f"{folder}/positives/tile={number}")
    chosen = merged(spark.read.parquet(f"{folder}/positives").drop("tile"), ["anchor_id"], positives) \
        .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(
            F.struct("rank", "vec_id", "score"))).alias("positives"))
    anchors.join(chosen, "vec_id").write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")
    for number in range(tiles):
        vectors.mapInArrow(negative_search(tile(anchors, number), negatives, share),
                           f"part int, anchor_id bigint, positive_id bigint, positive_score bigint, best {HITS}") \
            .write.parquet(f"{folder}/negatives/tile={number}")
    return merged(spark.read.parquet(f"{folder}/negatives").drop("tile"),
                  ["anchor_id", "positive_id", "positive_score"], negatives) \
        .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score"))
