"""Document fingerprints that tell how two versions of a text differ.

A text is cut into short passages, and a digest of each goes into the cells of
an invertible Bloom lookup table.  Subtracting the tables of two versions
cancels all passages they share; peeling the rest recovers the digests that
only one of them has.  Where too many differ for the table, both versions are
sketched again with larger ones.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import mix, slices, utf8

TABLES = 3
BASE_CELLS = 8  # in each of the tables
GROWTH = 4


def passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, digest) of the distinct passages of every text.

    A passage ends with a line, or at a blank chosen by the letters before it
    (one in four), so an edit changes only the passages around it.
    """
    data, starts = utf8(pa.array(texts, pa.string()))
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    ends = np.flatnonzero((data == 0x20) | (data == 0x0A))
    first = starts[np.searchsorted(starts, ends, side="right") - 1]  # letters of the text before do not count
    before = sum(np.where(ends - i >= first, data[np.maximum(ends - i, 0)], 0).astype(np.uint64) << np.uint64(8 * i)
                 for i in range(1, 5))
    ends = ends[(data[ends] == 0x0A) | (mix(before) & np.uint64(3) == 0)]
    marks = np.zeros(len(data) + 1, bool)
    marks[ends + 1] = True
    marks[starts] = True
    begins = np.flatnonzero(marks[:-1])
    parts = map(data.tobytes().__getitem__, map(slice, begins.tolist(), [*begins[1:].tolist(), len(data)]))
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(begins))
    owner = np.searchsorted(starts, begins, side="right") - 1
    order = np.lexsort((digests, owner))
    owner, digests = owner[order], digests[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (digests[1:] != digests[:-1]))
    return owner[new], digests[new]


class Cells:
    """Lookup tables of many texts: per cell a count, the xor of its digests
    and the xor of their checksums."""

    def __init__(self, texts: int, size: int):
        self.texts, self.size = texts, size
        shape = texts * TABLES * size
        self.count, self.keys, self.checks = np.zeros(shape, np.int32), np.zeros(shape, np.uint64), np.zeros(
            shape, np.uint64)

    def add(self, owner: np.ndarray, digests: np.ndarray, sign: np.ndarray | int = 1) -> None:
        for table in range(TABLES):
            # Other cells at every size: digests that met in all cells part when the table grows.
            cell = mix(digests + np.uint64(TABLES * self.size + table)) & np.uint64(self.size - 1)
            place = (owner * TABLES + table) * self.size + cell.astype(np.int64)
            np.add.at(self.count, place, sign)
            np.bitwise_xor.at(self.keys, place, digests)
            np.bitwise_xor.at(self.checks, place, checksum(digests))

    def minus(self, other: Cells) -> Cells:
        out = Cells(0, self.size)
        out.texts = self.texts
        out.count, out.keys, out.checks = (
            self.count - other.count, self.keys ^ other.keys, self.checks ^ other.checks)
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, digest, 1 or -1) of everything that can be recovered, and
        which texts' tables are empty afterwards.  Empties the cells."""
        found: list[tuple] = []
        look = np.flatnonzero(self.count)
        while True:
            look = look[(np.abs(self.count[look]) == 1) & (checksum(self.keys[look]) == self.checks[look])]
            if not len(look):
                break
            owner, digests, sign = look // (TABLES * self.size), self.keys[look], self.count[look]
            order = np.lexsort((digests, owner))
            owner, digests, sign = owner[order], digests[order], sign[order]
            new = np.append(True, (owner[1:] != owner[:-1]) | (digests[1:] != digests[:-1]))
            found.append((owner[new], digests[new], sign[new]))
            self.add(owner[new], digests[new], -sign[new])
            look = np.flatnonzero(self.count)
        left = (self.count != 0) | (self.keys != 0)
        done = ~left.reshape(self.texts, -1).any(axis=1)
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32), done
        return *(np.concatenate(x) for x in zip(*found)), done

    def strings(self) -> list[str]:
        """Each text's table in base64: counts, digests, then checksums (32 bits each)."""
        raw = np.concatenate([part.reshape(self.texts, -1).view(np.uint8) for part in (
            self.count.astype("<i4"), self.keys.astype("<u8"), self.checks.astype("<u4"))], axis=1)
        return [base64.b64encode(row).decode() for row in raw]


def checksum(digests: np.ndarray) -> np.ndarray:
    return mix(digests ^ np.uint64(0xA5A5A5A5A5A5A5A5)) & np.uint64(0xFFFFFFFF)


def sketches(texts: int, owner: np.ndarray, digests: np.ndarray, size: int = BASE_CELLS) -> Cells:
    cells = Cells(texts, size)
    cells.add(owner, digests)
    return cells


def likeness(texts: int, one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray],
             first: Cells, second: Cells) -> np.ndarray:
    """The share of passages that each pair of texts has in common, 0 to 1.

    ``first`` and ``second`` are the base tables of both sides.  Pairs whose
    difference cannot be peeled are sketched again, larger, until all can.
    """
    sizes = [np.bincount(side[0], minlength=texts) for side in (one, other)]
    shares = np.ones(texts)
    pairs = np.arange(texts)
    size = first.size
    while len(pairs):
        owner, _, sign, done = first.minus(second).peel()
        only = np.bincount(owner[sign > 0], minlength=len(pairs))
        common = sizes[0][pairs] - only
        union = sizes[1][pairs] + only
        shares[pairs[done]] = np.where(union > 0, common / np.maximum(union, 1), 1.0)[done]
        number = np.full(texts, -1)
        pairs = pairs[~done]
        number[pairs] = np.arange(len(pairs))
        size *= GROWTH
        first, second = (sketches(len(pairs), number[side[0]][number[side[0]] >= 0],
                                  side[1][number[side[0]] >= 0], size) for side in (one, other))
    return shares


def compare(texts: list[str], others: list[str]) -> tuple[list[str], list[str], np.ndarray]:
    """Both sides' fingerprints and the likeness of each pair."""
    one, other = passages(texts), passages(others)
    first, second = sketches(len(texts), *one), sketches(len(texts), *other)
    return first.strings(), second.strings(), likeness(len(texts), one, other, first, second)


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def with_following(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text``, ``part`` and ``guest``, laid out so that within a part
    every document is followed by the next one in descending order of ids.

    Ids are cut into ranges; the first document of the next range comes along
    as a guest, and the very first one follows the last.  Only the largest id
    of each range passes through the driver.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    cuts = docs.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.float64))

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.fillna(-np.inf).to_numpy(np.float64)))

    heads = sorted(tuple(r) for r in docs.select("id", part_of("id").alias("part"))
                   .groupBy("part").agg(F.max("id")).collect() if r[1] is not None)
    guests = [(heads[i][0], heads[i - 1][1]) for i in range(len(heads))]  # the lowest range gets the largest id
    guests = spark.createDataFrame(guests, "part int, id bigint")
    return docs.withColumn("part", part_of("id")).withColumn("guest", F.lit(False)) \
        .unionByName(docs.join(F.broadcast(guests), "id").withColumn("guest", F.lit(True))) \
        .repartitionByRange(len(cuts) + 1, "part").sortWithinPartitions("part", "guest", F.desc_nulls_last("id"))


def edit_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, its edited version (see ``edited``) and its
    follower, and tell how alike they are.

    Null text counts as empty; two empty texts are alike.  Null ids come after
    all others, and rows with the same id in any order.  A single document
    follows itself.
    """
    schema = (f"`{id_col}` bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")

    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None  # the last document, whose follower is in the next slice
        for part in slices(batches, "text"):
            rows = list(zip(*(part.column(c).to_pylist() for c in ("id", "text", "part", "guest"))))
            rows = [held, *rows] if held else rows
            held = rows[-1]
            pairs = [(a[0], a[1], b[1]) for a, b in zip(rows, rows[1:]) if not a[3] and a[2] == b[2]]
            if not pairs:
                continue
            ids, texts, following = zip(*pairs)
            changed = [edited(a, b) for a, b in zip(texts, following)]
            prints, changed_prints, near_edited = compare(list(texts), changed)
            near_next = compare(list(texts), list(following))[2]
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(map(len, texts), pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
                pa.array(prints), pa.array(changed_prints), pa.array(near_edited), pa.array(near_next),
            ], names=[id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited",
                      "near_next"])

    return with_following(docs, id_col, text_col).mapInArrow(fingerprinted, schema)
