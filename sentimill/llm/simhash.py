"""SimHash fingerprints and exact search for near-equal ones.

Distinct fingerprints are dealt to shards by the upper levels of a
vantage-point tree: every node holds a fingerprint and a radius, and members go
inside or outside by their Hamming distance to it.  A fingerprint also visits
each shard that the triangle inequality cannot exclude, so every pair within
the link distance meets in one shard.  There the tree goes on, and small leaves
are compared directly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_folder
from .components import connected_components, forest

SEED = 42
SHARD_MEMBERS = 25_000
TREE_SAMPLE = 20_000
SHARD_SAMPLE = 16
LEAF_MEMBERS = 200
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z count as lower case and words are parted by ASCII white space.  Fewer
    words than a shingle needs are one shingle; no word gives 0.  A bit is 1
    where more than half of the shingles' XXH64 hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    ends = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    parts = map(joined.__getitem__, map(slice, starts[:len(ends)].tolist(), ends.tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64, len(ends))
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[i:i + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return sum(1 << i for i in np.flatnonzero(2 * counts > len(hashes)).tolist())


def with_fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` (the 64 bits as a signed integer) of every row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], names=[id_col, "fingerprint"])

    return docs.select(F.col(id_col).cast("bigint").alias(id_col), text_col) \
        .mapInArrow(hashed, f"`{id_col}` bigint, fingerprint bigint")


class VantageTree:
    """The upper levels of a vantage-point tree, grown from a sample.

    Node i has the children 2i (inside) and 2i + 1 (outside); the nodes of the
    last level are the shards.
    """

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.points = np.zeros(1 << depth, np.uint64)
        self.radii = np.full(1 << depth, 64, np.int64)
        members = {1: sample}
        for node in range(1, 1 << depth):
            here = members.pop(node, sample[:0])
            if len(here):
                self.points[node] = here[0]
                distance = np.bitwise_count(here ^ here[0]).astype(np.int64)
                self.radii[node] = np.median(distance)
                members[2 * node] = here[distance <= self.radii[node]]
                members[2 * node + 1] = here[distance > self.radii[node]]

    def visits(self, values: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(index into ``values``, shard, whether it is the value's own shard)
        for every shard that may hold a fingerprint within ``reach`` bits."""
        index, node, home = np.arange(len(values)), np.ones(len(values), np.int64), np.ones(len(values), bool)
        for _ in range(self.depth):
            distance = np.bitwise_count(values[index] ^ self.points[node]).astype(np.int64)
            inside = distance <= self.radii[node]
            goes_in, goes_out = distance - reach <= self.radii[node], distance + reach > self.radii[node]
            index, node, home = (np.concatenate(x) for x in (
                (index[goes_in], index[goes_out]), (2 * node[goes_in], 2 * node[goes_out] + 1),
                ((home & inside)[goes_in], (home & ~inside)[goes_out])))
        return index, node, home


def near_pairs(members: np.ndarray, guests: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All (guest, member) pairs within ``reach`` bits, a leaf at a time."""
    work = [(members, guests)]
    while work:
        own, asking = work.pop()
        if not len(own) or not len(asking):
            continue
        if len(own) > LEAF_MEMBERS:
            point = own[len(own) // 2]
            near, far = np.bitwise_count(own ^ point), np.bitwise_count(asking ^ point).astype(np.int64)
            radius = int(np.median(near))
            if (near > radius).any():
                work.append((own[near <= radius], asking[far - reach <= radius]))
                work.append((own[near > radius], asking[far + reach > radius]))
                continue
        rows = max(1, (1 << 20) // len(own))
        for i in range(0, len(asking), rows):
            a, b = np.nonzero(np.bitwise_count(asking[i:i + rows, None] ^ own[None, :]) <= reach)
            yield asking[i + a], own[b]


def links(fingerprints: DataFrame, reach: int, shard_members: int = SHARD_MEMBERS,
          sample: int = TREE_SAMPLE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within
    ``reach`` bits of one another: of each group found in a shard, every
    member is linked to the smallest.

    ``fingerprints`` holds distinct values in ``fingerprint``.  The tree is
    grown from ``sample`` of them, or from ``SHARD_SAMPLE`` for each shard where that is
    more, so that every node has some to split by; all are placed and compared.
    """
    count = fingerprints.count()
    depth = max(0, int(np.ceil(np.log2(max(1, count / shard_members)))))
    drawn = fingerprints.orderBy(F.xxhash64("fingerprint")).limit(max(sample, SHARD_SAMPLE << depth)) \
        .toPandas()["fingerprint"]
    tree = VantageTree(drawn.to_numpy(np.int64).view(np.uint64), depth)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            index, shard, home = tree.visits(values, reach)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard), pa.array(values[index].view(np.int64)), pa.array(home)],
                names=["shard", "fingerprint", "home"])

    return fingerprints.select("fingerprint").mapInArrow(placed, "shard bigint, fingerprint bigint, home boolean") \
        .groupBy("shard").applyInPandas(linked_in_shard(reach), "a bigint, b bigint")


def linked_in_shard(reach: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(rows["fingerprint"].to_numpy(np.int64))
        members = rows.loc[rows["home"], "fingerprint"].to_numpy(np.int64)
        root = np.arange(len(values))
        left, right, held = [], [], 0
        for a, b in near_pairs(members.view(np.uint64), values.view(np.uint64), reach):
            other = a != b
            left.append(np.searchsorted(values, a[other].view(np.int64)))
            right.append(np.searchsorted(values, b[other].view(np.int64)))
            held += len(left[-1])
            if held > 1 << 20:  # merge now and then, so that large groups need no room for all their pairs
                root = forest(root, np.concatenate(left), np.concatenate(right))
                left, right, held = [], [], 0
        if left:
            root = forest(root, np.concatenate(left), np.concatenate(right))
        moved = root != np.arange(len(root))
        return pd.DataFrame({"a": values[moved], "b": values[root[moved]]})

    return linked


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, reach: int = 2,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``: the
    smallest id that links of at most ``reach`` differing bits connect.

    Null and empty texts have the fingerprint 0 and are linked like any other.
    Rows with a null id take part; a group without any id has a null component.
    Repeated rows come back as often.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "simhash")
    with_fingerprints(docs, shingle, id_col, text_col).write.parquet(f"{folder}/documents")
    marked = spark.read.parquet(f"{folder}/documents")
    marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    links(distinct, reach).write.parquet(f"{folder}/links")
    groups = connected_components(spark.read.parquet(f"{folder}/links"), f"{folder}/components")
    rooted = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.select("fingerprint", "root").join(smallest, "root").drop("root")
    return marked.join(named, "fingerprint") \
        .select(id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
