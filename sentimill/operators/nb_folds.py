"""Judging every training document by Naive Bayes models that never saw it.

The documents form folds, and each fold is scored by the model of all others.
Those models are not trained one by one: one table counts every term by class
and fold, and a fold's model is the total less the fold's own counts.  So the
archive is read once, however many folds there are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import CLASSES, SCORE_PLACES
from ..session import work_folder
from .document_blocks import Block, DocumentBlocks, numbers, save_blocks
from .tokens import lowered_words, nb_tokens, training_documents

FOLDS = 5
LEAST_MARGIN = 1e-6


def contradicted_labels(tweets: DataFrame, stop_terms: DataFrame, folds: int = FOLDS, classes=CLASSES) -> DataFrame:
    """Training documents whose label the model of the other folds contradicts.

    Returns ``tweet_id``, ``label``, ``text``, ``predicted`` and ``margin``, by how much
    the predicted class's log score exceeds the label's own.  Folds go by
    ``tweet_id``.  Documents without a word that their model knows give no
    row.  A class that no other fold has is never predicted, and the margin of its
    own documents is null.
    """
    spark, folder = tweets.sparkSession, work_folder(tweets.sparkSession, "fold-counts")
    training_documents(tweets, classes).select(
        F.monotonically_increasing_id().alias("id"), "*", F.pmod("tweet_id", F.lit(folds)).cast("int").alias("fold")) \
        .write.parquet(f"{folder}/documents")
    docs = spark.read.parquet(f"{folder}/documents")
    cells = [(c, f) for c in classes for f in range(folds)]
    nb_tokens(docs, stop_terms, keys=("label", "fold")).groupBy("term").agg(*[
        F.count_if((F.col("label") == c) & (F.col("fold") == f)).alias(f"n_{c}_{f}") for c, f in cells]) \
        .select("term", *[F.array(*[f"n_{c}_{f}" for f in range(folds)]).alias(f"own_{c}") for c in classes]) \
        .write.parquet(f"{folder}/terms")
    # n_c: occurrences in the class in all folds but the row's own
    terms = spark.read.parquet(f"{folder}/terms")
    rest = {c: lambda f, c=c: F.aggregate(f"own_{c}", F.lit(0).cast("bigint"), lambda a, x: a + x)
            - F.element_at(f"own_{c}", f + 1) for c in classes}

    def known(f: Column) -> Column:
        return sum((rest[c](f) for c in classes), F.lit(0)) > 0

    sizes = terms.agg(*[F.count_if(known(F.lit(f))).alias(f"v_{f}") for f in range(folds)],
                      *[F.sum(rest[c](F.lit(f))).alias(f"t_{c}_{f}") for c, f in cells]).first()
    counted = {(r["label"], r["fold"]): r["count"] for r in docs.groupBy("label", "fold").count().collect()}
    trained = {(c, f): sum(counted.get((c, g), 0) for g in range(folds) if g != f) for c, f in cells}
    totals = [sum(trained[c, f] for c in classes) for f in range(folds)]

    # prior and weight: a row for each class, with a number for each fold
    prior = np.array([[math.log(trained[c, f] / totals[f]) if trained[c, f] else -np.inf for f in range(folds)] for c in classes])
    weight = np.array([[math.log((sizes[f"v_{f}"] or 0) + (sizes[f"t_{c}_{f}"] or 0) or 1) for f in range(folds)] for c in classes])

    def judged_block(block: pa.Table, rows: pa.Table) -> pa.Table:
        b, fold, number = Block(block, rows), numbers(block, "fold"), numbers(block, "id")
        own = [b.lists(f"own_{c}") for c in classes]
        others, found = [n.sum(axis=1, keepdims=True) - n for n in own], []
        for f in range(folds if len(rows) else 0):
            known = b.sums(sum(n[:, f] for n in others) > 0)
            asked = np.flatnonzero((fold == f) & (known > 0))
            scores = np.array([prior[row, f] + b.sums(np.log(n[:, f] + 1))[asked] - known[asked] * weight[row, f]
                               for row, n in enumerate(others)])
            best = np.rint(scores * 10**SCORE_PLACES).argmax(axis=0)  # ties go to the lowest class
            at = np.arange(len(asked))
            margin = scores[best, at] - scores[np.searchsorted(classes, b.label[asked]), at]
            told = margin > LEAST_MARGIN
            found.append(pa.table({"id": number[asked][told], "predicted": np.array(classes, np.int32)[best[told]],
                                   "margin": pa.array(margin[told], mask=np.isinf(margin[told]))}))
        return pa.concat_tables(found) if found else pa.table({"id": pa.array([], pa.int64()), "predicted": pa.array([], pa.int32()),
                                                              "margin": pa.array([], pa.float64())})

    save_blocks(docs.where("fold is not null").select("id", "label", "fold", lowered_words().alias("words")), f"{folder}/blocks")
    judged = DocumentBlocks.load(spark, f"{folder}/blocks").apply(terms, judged_block, "id bigint, predicted int, margin double")
    return docs.join(judged, "id").select("tweet_id", "label", "text", "predicted", "margin")
