"""Toxicity scores from logistic regression over hashed word n-grams.

Features are the hashed words, word pairs and pairs with one word between them
of a text.  FTRL-proximal learning gives each coordinate its own rate, and its
L1 term leaves most weights at exactly zero, so the model is a short list of
(feature, weight) that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .arrays import mix, slices, utf8, word_hashes

BITS = 20
TRAINING_DOCUMENTS = 12_000
EPOCHS = 3
THRESHOLD = 0.3
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 0.0


def features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of the words, neighbouring pairs and one-word skips."""
    words, begins = word_hashes(data, starts)
    row = np.repeat(np.arange(len(starts) - 1), np.diff(begins))
    rows, found = [row], [words]
    for gap in (1, 2):
        same = row[gap:] == row[:-gap]
        rows.append(row[gap:][same])
        found.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[same])
    return np.concatenate(rows), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass
class ToxicityModel:
    """The non-zero weights of the hashed features, and the intercept."""

    index: np.ndarray
    weight: np.ndarray
    intercept: float

    def scores(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The probability that each text is toxic; every feature counts once a text."""
        table = np.zeros(1 << BITS, np.float32)
        table[self.index] = self.weight
        row, found = features(data, starts)
        hit = np.flatnonzero(table[found])
        pairs = np.unique(row[hit].astype(np.int64) << BITS | found[hit])
        sums = np.bincount(pairs >> BITS, table[pairs & (1 << BITS) - 1], minlength=len(starts) - 1)
        return 1 / (1 + np.exp(-np.clip(sums + self.intercept, -35, 35)))


def ftrl(rows: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> ToxicityModel:
    """FTRL-proximal logistic regression, one document at a time.

    ``rows`` holds each document's distinct features.  The intercept learns
    without the L1 term.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    bias = 1 << BITS
    penalty = np.full(bias + 1, L1)
    penalty[bias] = 0.0

    def weights(at: np.ndarray) -> np.ndarray:
        own = z[at]
        shrunk = np.sign(own) * np.maximum(np.abs(own) - penalty[at], 0.0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    order = np.random.default_rng(11)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at = np.append(rows[i], bias)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            more = slope * slope
            z[at] += slope - (np.sqrt(n[at] + more) - np.sqrt(n[at])) / ALPHA * w
            n[at] += more
    final = weights(np.arange(bias + 1))
    index = np.flatnonzero(final[:bias])
    return ToxicityModel(index, final[index].astype(np.float32), float(final[bias]))


def learn_toxicity(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   documents: int = TRAINING_DOCUMENTS, labels: DataFrame | None = None) -> ToxicityModel:
    """Fit the model on at most ``documents`` labelled rows, drawn by a hash of the id.

    ``labels`` has the ids and labels if ``docs`` lacks them; only ids are then
    matched with the whole table.  The drawn rows, a bounded number, are sent to
    the texts.  Features are taken where the texts are; a single task then learns
    from that sample.  Rows with a null label are left out.  Without rows of both
    labels the model gives every text the same score.
    """
    asked = docs if labels is None else docs.select(id_col).join(labels, id_col)
    picked = F.broadcast(asked.where(F.col(label_col).isNotNull()).select(id_col)
                         .orderBy(F.xxhash64(id_col), id_col).limit(documents).distinct())
    if labels is None:
        drawn = docs.join(picked, id_col, "left_semi")
    else:
        drawn = docs.select(id_col, text_col).join(F.broadcast(labels.join(picked, id_col, "left_semi")), id_col)
    drawn = drawn.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"), F.col(text_col).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            row, found = features(*utf8(part.column("text")))
            pairs = np.unique(row.astype(np.int64) << BITS | found)
            cuts = np.searchsorted(pairs >> BITS, np.arange(part.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()),
                                             pa.array((pairs & (1 << BITS) - 1).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), lists],
                                             names=["id", "label", "features"])

    def trained(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", kind="stable")
        model = ftrl([np.asarray(x, np.int64) for x in rows["features"]], rows["label"].to_numpy(float))
        return pd.DataFrame({"i": np.append(model.index, -1), "w": np.append(model.weight, model.intercept)})

    sample = drawn.mapInArrow(hashed, "id bigint, label double, features array<int>")
    found = sample.groupBy().applyInPandas(trained, "i bigint, w double").toPandas()
    index, weight = found["i"].to_numpy(np.int64), found["w"].to_numpy(float)
    return ToxicityModel(index[index >= 0], weight[index >= 0].astype(np.float32), float(weight[index < 0].sum()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row; null and empty texts get the
    score of a text without words.  A column of that name is replaced."""
    docs = docs.drop("toxicity")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.scores(*utf8(part.column(text_col))))],
                                             names=[*part.schema.names, "toxicity"])

    return docs.mapInArrow(scored, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))
