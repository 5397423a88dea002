"""Best-fit packing of documents into fixed-length token sequences.

Documents longer than a sequence are cut into full pieces and a rest.  The
pieces are packed in parallel, one best-fit-decreasing run per partition, and
a lower bound from dual-feasible functions tells which partitions already use
as few sequences as possible.  Partitions with a gap give up their unfilled
sequences, all others their emptiest one; those pieces are dealt anew and packed
again, as long as that saves sequences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_folder
from .columns import unused_name
from .token_ids import documents_as_ids

SEQUENCE_TOKENS = 2048
PIECES_PER_RUN = 200_000
LEAST_SAVING = 1e-3


def document_pieces(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's token ids in pieces of at most ``length``: ``doc_id``,
    ``piece`` (from 0), ``start`` (ids of the document before it), ``length``
    and ``ids`` (little-endian unsigned 32-bit).

    Null and empty texts are one piece holding the end id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, flat, ends in documents_as_ids(batches, id_col, text_col, tokenizer_path):
            sizes = np.diff(ends, prepend=0)
            pieces = -(-sizes // length)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * length
            size = np.minimum(length, sizes[row] - start)
            at = (ends - sizes)[row] + start
            flat = flat.astype("<u4")
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_ids, pa.int64()).take(pa.array(row)), pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()), pa.array(size, pa.int64()),
                pa.array([flat[a:a + n].tobytes() for a, n in zip(at, size)], pa.binary()),
            ], names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(id_col).cast("bigint").alias(id_col), text_col) \
        .mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and the offset of every length.

    Bins are kept by free space; a bit mask of the non-empty spaces finds the
    tightest one that still holds a piece.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, opened = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, chosen = capacity, opened
            opened += 1
        bins[i], offsets[i] = chosen, capacity - space
        if space > size:
            by_space[space - size].append(chosen)
            spaces |= 1 << space - size
    return bins, offsets


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins any packing needs.

    For every threshold t up to half the capacity, the function that raises
    pieces over ``capacity - t`` to a whole bin, drops pieces under t and keeps
    the others is dual feasible: no bin's pieces sum to more than one bin.  So
    is rounding to multiples: x counts floor((k + 1) x / capacity) / k unless
    (k + 1) x is a multiple of the capacity, where it keeps its share.
    """
    return least_bins_for(np.bincount(lengths, minlength=capacity + 1).astype(np.int64), capacity)


def least_bins_for(count: np.ndarray, capacity: int) -> int:
    """The same, given how many pieces there are of every length from 0 to ``capacity``."""
    size = np.arange(capacity + 1)
    numbers, mass = np.cumsum(count[::-1])[::-1], np.cumsum(count * size)
    t = np.arange(capacity // 2 + 1)
    over = np.append(numbers, 0)[capacity - t + 1]
    between = mass[capacity - t] - np.where(t > 0, mass[t - 1], 0)
    bound = int(np.max(over - (-between // capacity)))
    for k in range(1, 33):
        scaled = (k + 1) * size
        # in units of 1 / (k * capacity)
        share = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)
        bound = max(bound, -int(-(count * share).sum() // (k * capacity)))
    return bound


def packing_run(capacity: int, level: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Pack the pieces of one run; ``open`` marks those that may be packed again."""
    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins, offsets = best_fit(lengths, capacity)
        used = np.bincount(bins, weights=lengths)
        gap = len(used) - least_bins(lengths, capacity)
        # A certified run gives up only its emptiest sequence, which may join another run's.
        again = used < capacity if gap > 0 else np.arange(len(used)) == np.argmin(used)
        number = (level * (1 << 20) + int(rows["run"].iloc[0])) * (1 << 32) + bins
        return pd.DataFrame({"row": rows["row"], "length": lengths, "sequence_id": number, "offset": offsets,
                             "open": again[bins]})

    return packed


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, per_run: int = PIECES_PER_RUN) -> DataFrame:
    """Give every piece a sequence and a place in it.

    ``pieces`` has a column ``length`` (1 to ``capacity``).  Returns its rows
    with ``sequence_id``, ``offset`` and ``least_sequences`` added or replaced.  The pieces
    of a sequence follow one another without gaps; no packing of the table has fewer
    sequences than ``least_sequences``.  An empty table gives an empty
    result.  Repeated rows, and rows without ids, are packed each for itself.
    """
    spark = pieces.sparkSession
    folder = work_folder(spark, "packing")
    # Rows are known by a number of their own, stored with them: ids may be null or repeated.
    pieces = pieces.drop("sequence_id", "offset", "least_sequences")
    row = unused_name(pieces, "row")
    pieces.withColumn(row, F.monotonically_increasing_id()).write.parquet(f"{folder}/pieces")
    stored = spark.read.parquet(f"{folder}/pieces")
    left = stored.select(F.col(row).alias("row"), F.col("length").cast("bigint").alias("length"))
    count = np.zeros(capacity + 1, np.int64)
    for length, n in left.groupBy("length").count().collect():  # a row per length, ``capacity`` at most
        count[length] = n
    runs, level, done, before = max(1, -(-int(count.sum()) // per_run)), 0, [], np.inf
    while True:
        # Lengths are dealt evenly: each run gets a like mixture of documents.
        left.withColumn("run", F.pmod(F.xxhash64("row", F.lit(level)), F.lit(runs)).cast("int")) \
            .groupBy("run").applyInPandas(
                packing_run(capacity, level),
                "row bigint, length bigint, sequence_id bigint, offset bigint, open boolean") \
            .write.parquet(f"{folder}/{level}")
        result = spark.read.parquet(f"{folder}/{level}")
        # Every sequence has one piece at its start.
        used, given_up, again = result.agg(*map(F.expr, (
            "count_if(offset = 0)", "count_if(open and offset = 0)", "count_if(open)"))).first()
        last = runs == 1 or used > before * (1 - LEAST_SAVING)
        done.append((result if last else result.where("not open")).select(F.col("row").alias(row), "sequence_id", "offset"))
        if last:
            break
        left, before = result.where("open").select("row", "length"), given_up
        runs, level = max(1, -(-again // per_run)), level + 1
    packed_all = done[0]
    for one in done[1:]:
        packed_all = packed_all.unionByName(one)
    return stored.join(packed_all, row).drop(row).withColumn("least_sequences", F.lit(least_bins_for(count, capacity)))
