"""Token ids of documents, and a compact table format to store them in.

``WordEncoder`` turns texts into ids with a ``tokenizers`` file, encoding each
distinct word once per worker process.  ``write_token_table`` stores the ids of
a corpus, in document order, as Parquet rows of concatenated ids with
Elias-Fano coded document boundaries; ``read_token_table`` gives every document
its place in the corpus-wide id array.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .arrays import BYTE_KEYS, STEP, mix, slices, utf8

END_ID = 0
BLOCK_IDS = 1 << 19
SELECT_SAMPLE = 64

_ASCII_SPACE = np.array([b < 0x80 and chr(b).isspace() for b in range(256)])
# First two bytes of the three-byte white space characters (and of some others).
_WIDE_SPACE = (0xE19A, 0xE280, 0xE281, 0xE380)
_MARK = " \x01"


class WordEncoder:
    """Encode texts with a ``tokenizers`` file whose tokens never span a blank.

    Texts are cut at the blanks that follow a word, and each distinct part is
    encoded once, with its blank.  Parts are found by a 64-bit hash and then
    compared byte by byte; one that shares its hash with another is encoded
    anew each time.  Beyond ``limit`` parts the memory starts afresh.
    """

    def __init__(self, path: str, limit: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self._remember(limit)

    def _remember(self, limit: int) -> None:
        self.limit = limit
        self._forget()

    def _forget(self, parts: int = 0) -> None:
        """Start afresh, with room for ``limit`` parts, or for more if one batch has them."""
        self.table_size = 1 << (2 * max(self.limit, parts) - 1).bit_length()
        self.keys = np.zeros(self.table_size, np.uint64)  # open addressing; 0 is free
        self.slots = np.zeros(self.table_size, np.int32)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1, np.int64)
        self.texts = np.zeros(1 << 16, np.uint8)
        self.text_ends = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text."""
        data, starts = utf8(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        begins = self._parts(data, starts)
        lengths = np.diff(np.append(begins, len(data)))
        powers = np.cumprod(np.full(lengths.max(), STEP))
        within = np.arange(len(data)) - np.repeat(begins, lengths)
        hashes = mix(np.add.reduceat(BYTE_KEYS[data] * powers[within], begins)) | np.uint64(1)
        slots = self._find(hashes)
        missing = np.flatnonzero(slots < 0)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            if len(self.ends) + len(new) > self.limit:
                self._forget(len(hashes))
                new, first = np.unique(hashes, return_index=True)
                missing = np.arange(len(hashes))
            at = missing[first]
            self._learn(new, data, begins[at], lengths[at])
            slots = self._find(hashes)
        ids, firsts, sizes = self.ids, self.ends[slots], self.ends[slots + 1] - self.ends[slots]
        strangers = self._strangers(slots, data, begins, lengths)
        if len(strangers):
            new, counts = self.encode_parts(*_joined(data, begins[strangers], lengths[strangers]))
            firsts[strangers], sizes[strangers] = len(ids) + np.cumsum(counts) - counts, counts
            ids = np.concatenate([ids, new])
        places = np.concatenate([[0], np.cumsum(sizes)])
        taken = np.repeat(firsts - places[:-1], sizes) + np.arange(places[-1])
        return ids[taken], np.diff(places[np.searchsorted(begins, starts)])

    def _strangers(self, slots: np.ndarray, data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The parts that are not the text stored in their slot."""
        first = self.text_ends[slots]
        at = np.repeat(first - begins, lengths) + np.arange(len(data))
        differ = self.texts.take(at, mode="clip") != data
        return np.flatnonzero((self.text_ends[slots + 1] - first != lengths) | np.logical_or.reduceat(differ, begins))

    @staticmethod
    def _parts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where parts begin: at texts, and at blanks that follow no white space.
        A blank after white space may belong to the token of the run."""
        blanks = np.flatnonzero(data == 0x20)
        blanks = blanks[blanks > 0]
        before = data[blanks - 1]
        two = data[np.maximum(blanks - 2, 0)].astype(np.int32) << 8
        three = data[np.maximum(blanks - 3, 0)].astype(np.int32) << 8 | two >> 8
        space = _ASCII_SPACE[before] | np.isin(two | before, (0xC285, 0xC2A0)) | np.isin(three, _WIDE_SPACE)
        marks = np.zeros(len(data) + 1, bool)
        marks[blanks[~space]] = True
        marks[starts] = True
        return np.flatnonzero(marks[:-1])

    def encode_parts(self, data: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the parts that end at ``stops``, and how many each has."""
        raw = data.tobytes()
        words = [raw[a:b].decode() for a, b in zip([0, *stops.tolist()], stops.tolist())]
        encoded: list = [None] * len(words)
        # Most parts start with their blank: they are encoded many at a time, with a mark between them.
        plain = [i for i, w in enumerate(words) if w[0] == " " and "\x01" not in w]
        for i in set(range(len(words))).difference(plain):
            encoded[i] = self.tokenizer.encode(words[i], add_special_tokens=False).ids
        for k in range(0, len(plain), 2000):
            group = plain[k:k + 2000]
            joined = self.tokenizer.encode_batch_fast(
                ["".join([words[i] + _MARK for i in group])], add_special_tokens=False)[0]
            ids = np.array(joined.ids, np.uint32)
            marks = np.flatnonzero(ids == self.mark[-1]) + 1
            for i, a, b in zip(group, [0, *marks.tolist()], marks.tolist()):
                encoded[i] = ids[a:b - len(self.mark)]
        return np.concatenate(encoded), np.fromiter(map(len, encoded), np.int64, len(encoded))

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of every hash, -1 where it is unknown."""
        found = np.full(len(hashes), -1, np.int64)
        left = np.arange(len(hashes))
        place = (hashes >> np.uint64(20)).astype(np.int64) & self.table_size - 1
        while len(left):
            keys = self.keys[place]
            hit = keys == hashes[left]
            found[left[hit]] = self.slots[place[hit]]
            on = ~hit & (keys != 0)
            left, place = left[on], place[on] + 1 & self.table_size - 1
        return found

    def _learn(self, hashes: np.ndarray, data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> None:
        joined, stops = _joined(data, begins, lengths)
        new, sizes = self.encode_parts(joined, stops)
        held = int(self.text_ends[-1])
        if held + len(joined) > len(self.texts):
            self.texts = np.concatenate([self.texts[:held], np.zeros(held + 2 * len(joined), np.uint8)])
        self.texts[held:held + len(joined)] = joined
        self.text_ends = np.concatenate([self.text_ends, held + stops])
        end, first = int(self.ends[-1]), len(self.ends) - 1
        if end + sizes.sum() > len(self.ids):
            self.ids = np.concatenate([self.ids[:end], np.zeros(end + 2 * sizes.sum(), np.uint32)])
        self.ids[end:end + sizes.sum()] = new
        self.ends = np.concatenate([self.ends, end + np.cumsum(sizes)])
        left = np.arange(len(hashes))
        place = (hashes >> np.uint64(20)).astype(np.int64) & self.table_size - 1
        while len(left):
            free = self.keys[place] == 0
            self.keys[place[free]] = hashes[left[free]]
            put = free & (self.keys[place] == hashes[left])
            self.slots[place[put]] = first + left[put]
            left, place = left[~put], place[~put] + 1 & self.table_size - 1


def _joined(data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some parts one after another, and where each ends."""
    stops = np.cumsum(lengths)
    return data[np.repeat(begins - (stops - lengths), lengths) + np.arange(stops[-1])], stops


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file; it outlives single tasks."""
    return WordEncoder(path)


def documents_as_ids(batches: Iterable[pa.RecordBatch], id_col: str, text_col: str,
                     tokenizer_path: str) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """(ids of the documents, token ids, ends of the documents in them) for
    slices of rows.  Every document ends with ``END_ID``."""
    encode = encoder(tokenizer_path).encode
    for part in slices(batches, text_col):
        ids, sizes = encode(part.column(text_col))
        ends = np.cumsum(sizes)
        yield part.column(id_col).to_pylist(), np.insert(ids, ends, END_ID), ends + np.arange(1, len(ends) + 1)


class EliasFano:
    """A rising sequence of n numbers up to u in about n * (2 + log2(u / n)) bits.

    The low bits are packed; the high bits are a bit vector in which the i-th
    one stands at its high part plus i.  Every ``SELECT_SAMPLE``-th one's
    position is kept, so ``select`` reads a short stretch.
    """

    def __init__(self, n: int, width: int, low: bytes, high: bytes, samples: bytes):
        self.n, self.width = n, width
        self.low = np.frombuffer(low, np.uint8)
        self.high = np.frombuffer(high, np.uint8)
        self.samples = np.frombuffer(samples, np.uint32)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        top = int(values[-1]) if n else 0
        width = max(0, (top // max(n, 1)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(width)) & 1
        places = (values >> width) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        return cls(n, width, np.packbits(bits.astype(np.uint8).ravel()).tobytes(),
                   np.packbits(high).tobytes(), places[::SELECT_SAMPLE].astype(np.uint32).tobytes())

    def select(self, i: int | np.ndarray) -> np.ndarray:
        """The i-th number, or those of several i, without decoding the others."""
        i = np.asarray(i, np.int64)
        if ((i < 0) | (i >= self.n)).any():
            raise IndexError(i)
        # From the sampled one before, go on byte by byte until the i-th one is reached.
        place = self.samples[i // SELECT_SAMPLE].astype(np.int64)
        byte, left = place // 8, i % SELECT_SAMPLE
        left = left + np.bitwise_count(self.high[byte] & ~(0xFF >> place % 8) & 0xFF)
        while (on := left >= (ones := np.bitwise_count(self.high[byte]))).any():
            left, byte = np.where(on, left - ones, left), np.where(on, byte + 1, byte)
        place = 8 * byte + _ONES[self.high[byte], left]
        bit = i[..., None] * self.width + np.arange(self.width)
        low = self.low[bit // 8] >> (7 - bit % 8).astype(np.uint8) & 1 if self.width else np.zeros(bit.shape, np.uint8)
        return (place - i << self.width) | (low.astype(np.int64) << np.arange(self.width)).sum(axis=-1)


# Where in each byte its k-th one is, counted from the highest bit.
_ONES = np.array([([i for i in range(8) if byte >> 7 - i & 1] + [0] * 8)[:8] for byte in range(256)])

BLOCK_SCHEMA = ("part int, block int, first_id bigint, n_docs int, doc_ids array<bigint>, n_ids bigint, "
                "id_bytes int, ids binary, low_width int, low_bits binary, high_bits binary, samples binary")


def write_token_table(docs: DataFrame, folder: str, tokenizer_path: str,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of every document, in ascending order of ``id_col``.

    Each Parquet row is a block of whole documents: their ids concatenated, two
    bytes each where the vocabulary allows it, and the boundaries as an
    Elias-Fano sequence.  ``first_id`` counts the ids before the block within
    its part; parts follow one another in document order.  Null text counts as
    empty, a null document id comes first, and an empty table gives no rows.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        part, block, before = TaskContext.get().partitionId(), 0, 0
        names, ids, ends, held = [], [], [np.zeros(1, np.int64)], 0

        def packed() -> pd.DataFrame:
            flat = np.concatenate(ids)
            fano = EliasFano.encode(np.concatenate(ends)[1:])
            kind = np.uint16 if flat.max() < 1 << 16 else np.uint32
            return pd.DataFrame([(part, block, before, len(names), names, len(flat), np.dtype(kind).itemsize,
                                  flat.astype(kind).tobytes(), fano.width, fano.low.tobytes(),
                                  fano.high.tobytes(), fano.samples.tobytes())],
                                columns=[c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

        for doc_ids, flat, stops in documents_as_ids(batches, id_col, text_col, tokenizer_path):
            names += doc_ids
            ids.append(flat)
            ends.append(stops + held)
            held += len(flat)
            if held >= BLOCK_IDS:
                yield packed()
                before, block = before + held, block + 1
                names, ids, ends, held = [], [], [np.zeros(1, np.int64)], 0
        if names:
            yield packed()

    schema = spark_schema(docs.sparkSession, BLOCK_SCHEMA)
    columns = schema.fieldNames()

    def arrow_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in blocks(batches):
            row = frame.iloc[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[c]], type=_ARROW[schema[c].dataType.simpleString()]) for c in columns], names=columns)

    docs.select(F.col(id_col).cast("bigint").alias(id_col), text_col) \
        .repartitionByRange(id_col).sortWithinPartitions(id_col) \
        .mapInArrow(arrow_blocks, schema).write.mode("overwrite").parquet(folder)


_ARROW = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}


def spark_schema(spark: SparkSession, ddl: str):
    from pyspark.sql.types import StructType

    return StructType.fromDDL(ddl)


def read_token_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    blocks = spark.read.parquet(folder)
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    bases = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("base"))

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fano = EliasFano(row["n_docs"], row["low_width"], row["low_bits"], row["high_bits"], row["samples"])
                ends = fano.select(np.arange(fano.n))
                flat = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["base"] + row["first_id"], pa.int64()),
                    pa.array(ends - starts, pa.int64()),
                    pa.array([flat[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    # One row per part, as many as the writing job had tasks: small enough to send to every task.
    return blocks.join(F.broadcast(bases), "part") \
        .mapInArrow(unpacked, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
