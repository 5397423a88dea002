"""Language identification with a bit-sliced n-gram filter.

The filter is a Bloom filter whose cells are bit masks, one bit per language,
in as many 64-bit words as the languages need.
Looking an n-gram up reads a few cells and combines them, which tells all
languages that have the n-gram at once.  A text's language is the one that has
most of its n-grams, after correcting for cells that are set by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .arrays import LOWER, WORD_BYTES, mix, slices, utf8
from .columns import unused_name

UNKNOWN = "und"
GRAM = 5
GRAMS_PER_LANGUAGE = 6000
TRAINING_DOCUMENTS = 1500
WORD_BITS = 64
CELLS = 1 << 18
PROBES = 4
LETTER = r"\p{L}"


def grams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every window of ``GRAM`` bytes, A-Z lower-cased and other ASCII signs as
    blanks, as one number, and where each text's windows start.  Windows of
    blanks only, and windows over the end of a text, are left out."""
    plain = np.where(WORD_BYTES[data] & ~((data >= 48) & (data < 58)), LOWER[data], np.uint8(32)).astype(np.uint64)
    if len(plain) < GRAM:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    n = len(plain) - GRAM + 1
    packed = np.zeros(n, np.uint64)
    for i in range(GRAM):
        packed = packed << np.uint64(8) | plain[i:i + n]
    whole = packed != np.uint64(int.from_bytes(b" " * GRAM, "big"))
    for i in range(1, GRAM):
        ends = starts[1:-1] - i
        whole[ends[(ends >= 0) & (ends < n)]] = False
    at = np.flatnonzero(whole)
    return packed[at], np.searchsorted(at, starts)


@dataclass
class LanguageFilter:
    """``cells[w]`` holds word w of every cell's mask; bit b of it stands for
    ``languages[64 * w + b]``."""

    languages: list[str]
    cells: np.ndarray

    @classmethod
    def build(cls, learned: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(learned)
        cells = np.zeros((-(-len(languages) // WORD_BITS), CELLS), np.uint64)
        for number, lang in enumerate(languages):
            word, bit = divmod(number, WORD_BITS)
            for place in cls._places(learned[lang].view(np.uint64)):
                cells[word][place] |= np.uint64(1 << bit)
        return cls(languages, cells)

    @staticmethod
    def _places(found: np.ndarray) -> Iterator[np.ndarray]:
        hashes = mix(found + np.uint64(1))
        for i in range(PROBES):
            yield (hashes >> np.uint64(16 * i) ^ hashes >> np.uint64(61 - 9 * i)).astype(np.int64) & CELLS - 1

    def shares(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For every text and language, the share of the text's n-grams that
        the language has, less what chance hits add."""
        found, begins = grams(data, starts)
        places = list(self._places(found))
        total = np.maximum(np.diff(begins), 1)
        shares = np.zeros((len(starts) - 1, len(self.languages)))
        for word, cells in enumerate(self.cells):
            masks = np.full(len(found), np.uint64(2**64 - 1))
            for place in places:
                masks &= cells[place]
            first = word * WORD_BITS
            for bit in range(min(WORD_BITS, len(self.languages) - first)):
                one = np.uint64(1 << bit)
                chance = np.mean(cells & one != 0) ** PROBES
                sums = np.concatenate([[0], np.cumsum(masks & one != 0)])
                shares[:, first + bit] = (np.diff(sums[begins]) / total - chance) / (1 - chance)
        return np.clip(shares, 0, 1)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents, never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def learn_filter(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                 per_language: int = TRAINING_DOCUMENTS) -> LanguageFilter:
    """Fit the filter on at most ``per_language`` documents of each language.

    Rows without text or language, and held-out ones, are not learned from.
    The most frequent ``GRAMS_PER_LANGUAGE`` n-grams of every language go into
    the filter.
    """
    usable = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")) \
        .where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.coalesce(~held_out("id"), F.lit(False)))
    # A language may have most of the documents: only about twice as many as wanted leave their tasks to be ranked.
    # The sizes have a row per language, for each of which every task later gets the n-grams as well.
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    order = F.xxhash64("id")
    picked = usable.select("id", "lang").join(F.broadcast(sizes), "lang") \
        .where((order / 2.0**64 + 0.5) * F.col("size") <= 2 * per_language + 20) \
        .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy(order, "id"))) \
        .where(F.col("n") <= per_language).select("id", "lang")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            names = np.array(part.column("lang").to_pylist(), dtype=object)
            data, starts = utf8(part.column("text"))
            found, begins = grams(data, starts)
            row = np.repeat(np.arange(len(names)), np.diff(begins))
            for lang in set(names):
                values, counts = np.unique(found[(names == lang)[row]], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(counts)],
                    names=["lang", "gram", "n"])

    counts = usable.join(picked, ["id", "lang"]).select("lang", "text") \
        .mapInArrow(counted, "lang string, gram bigint, n bigint") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))) \
        .where(F.col("rank") <= GRAMS_PER_LANGUAGE)
    learned = best.groupBy("lang").agg(F.collect_list("gram").alias("grams")).toArrow()
    return LanguageFilter.build({lang.as_py(): grams.values.to_numpy()
                                 for lang, grams in zip(learned.column("lang"), learned.column("grams"))})


def identify(docs: DataFrame, known: LanguageFilter, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the share of n-grams its language has).

    Texts that are null or have no letter get ``und`` and 0.  Ties go to the
    language that comes first in the alphabet.  Without any learned language
    all texts are ``und``.  Columns of these names are replaced.
    """
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    docs = docs.drop("lang_pred", "score")
    letters = unused_name(docs, "letters")
    fields = [*docs.schema.fields, StructField(letters, StringType()), StructField("lang_pred", StringType()),
              StructField("score", DoubleType())]
    names = np.array([*known.languages, UNKNOWN], dtype=object)

    def decided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            lettered = np.array(part.column(letters).to_pylist(), dtype=object) == "y"
            if known.languages:
                shares = known.shares(*utf8(part.column(text_col)))
                best = np.where(lettered, shares.argmax(axis=1), len(known.languages))
                score = np.where(lettered, shares.max(axis=1), 0.0)
            else:
                best, score = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names[best], pa.string()), pa.array(score)],
                                             names=[*part.schema.names, "lang_pred", "score"])

    return docs.withColumn(letters, F.when(F.col(text_col).rlike(LETTER), "y").otherwise("n")) \
        .mapInArrow(decided, StructType(fields)).drop(letters)
