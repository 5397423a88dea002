"""How well Naive Bayes models of each month judge the documents of later months.

The models are not trained one by one.  One table gives each term's occurrences
by class up to every month, so the archive is read once, however many months it
has.  The documents lie in blocks; each block gets the counts of its words once and
is judged by all models older than its documents.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import CLASSES, SCORE_PLACES
from ..session import work_folder
from .document_blocks import Block, DocumentBlocks, numbers, save_blocks
from .quality import ARCHIVE_DATE_PATTERN
from .tokens import lowered_words, nb_tokens

ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
REPORT = "trained_until date, tested_month date, documents bigint, unknown bigint, correct bigint, accuracy double"


def written_month(created_at: str) -> Column:
    """First day of the month as written, in the archive's form or as an ISO time; null for any other text."""
    text = F.col(created_at)
    return F.when(text.rlike(ARCHIVE_DATE_PATTERN),
                  F.try_to_date(F.concat_ws("-", F.right(text, F.lit(4)), F.substring(text, 5, 3), F.lit("01")), "yyyy-MMM-dd")) \
        .when(text.rlike(ISO_TIME_PATTERN), F.try_to_date(F.concat(F.left(text, F.lit(7)), F.lit("-01")), "yyyy-MM-dd"))


def _seen_until(month: Column, name: str) -> Column:
    return F.aggregate("seen", F.lit(0).cast("bigint"), lambda n, s: n + F.when(s["month"] <= month, s[name]).otherwise(0))


def monthly_accuracy(tweets: DataFrame, stop_terms: DataFrame, classes=CLASSES) -> DataFrame:
    """One row per month that a model is trained up to and each later month that it is tested on.

    Returns ``trained_until``, ``tested_month``, ``documents``, ``unknown`` (without
    a word that the model knows), ``correct`` and ``accuracy``.  Documents are
    distinct (tweet_id, label, text) rows of their earliest month; those without a
    readable date are left out.  A class without training documents is never chosen.
    """
    spark, folder = tweets.sparkSession, work_folder(tweets.sparkSession, "model-ageing")
    tweets.where(F.col("label").isin(list(classes))) \
        .groupBy("tweet_id", "label", F.coalesce("text", F.lit("")).alias("text")) \
        .agg(F.min(written_month("created_at")).alias("month")).where("month is not null") \
        .select(F.monotonically_increasing_id().alias("id"), "label", "text", "month").write.parquet(f"{folder}/documents")
    docs = spark.read.parquet(f"{folder}/documents")
    counted = {(r["month"], r["label"]): r["count"] for r in docs.groupBy("month", "label").count().collect()}
    months = sorted({month for month, _ in counted})
    if len(months) < 2:
        return spark.createDataFrame([], REPORT)

    # upto: for every month the occurrences by class in all documents up to it
    calendar = F.array(*map(F.lit, months))
    names = [f"n_{c}" for c in classes]
    nb_tokens(docs, stop_terms, keys=("label", "month")).groupBy("term", "month") \
        .agg(*[F.count_if(F.col("label") == c).alias(n) for c, n in zip(classes, names)]) \
        .groupBy("term").agg(F.collect_list(F.struct("month", *names)).alias("seen")) \
        .select("term", F.transform(calendar, lambda m: F.struct(*[_seen_until(m, n).alias(n) for n in names])).alias("upto")) \
        .write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    size = {r["model"]: r for r in terms.select(F.posexplode("upto").alias("model", "n")).groupBy("model").agg(
        F.count_if(sum(F.col(f"n.{n}") for n in names) > 0).alias("vocabulary"), *[F.sum(f"n.{n}").alias(n) for n in names])
        .collect()}

    # prior and weight: a row for each class, with a number for each model
    prior, weight = np.full((2, len(classes), len(months)), -np.inf)
    totals = list(accumulate(sum(counted.get((m, k), 0) for k in classes) for m in months))
    for row, (c, name) in enumerate(zip(classes, names)):
        for i, n in enumerate(accumulate(counted.get((m, c), 0) for m in months)):
            prior[row, i] = math.log(n / totals[i]) if n else -np.inf
            weight[row, i] = math.log((size[i]["vocabulary"] + size[i][name]) or 1) if i in size else 0.0

    def judged_block(block: pa.Table, rows: pa.Table) -> pa.Table:
        b, month = Block(block, rows), numbers(block, "month")
        upto, found = [b.lists(name) for name in names], []
        for model in range(len(months) - 1 if len(rows) else 0):
            known = b.sums(sum(n[:, model] for n in upto) > 0)
            scores = np.array([prior[row, model] + b.sums(np.log(n[:, model] + 1)) - known * weight[row, model]
                               for row, n in enumerate(upto)])
            best = np.array(classes)[np.rint(scores * 10**SCORE_PLACES).argmax(axis=0)]  # ties go to the lowest class
            tested = (month > model) & (known > 0)
            found.append([np.bincount(month[x], minlength=len(months)) for x in (tested, tested & (best == b.label))])
        known, correct = np.array(found, np.int64).reshape(-1, 2, len(months)).transpose(1, 0, 2)
        model, at = np.nonzero(known)
        return pa.table({"model": model.astype(np.int32), "at": at.astype(np.int32), "known": known[model, at],
                         "correct": correct[model, at]})

    position = (F.array_position(calendar, F.col("month")) - 1).cast("int").alias("month")
    save_blocks(docs.select("label", position, lowered_words().alias("words")), f"{folder}/blocks")
    judged = DocumentBlocks.load(spark, f"{folder}/blocks").apply(
        terms.select("term", *[F.col(f"upto.{n}").alias(n) for n in names]), judged_block,
        "model int, at int, known bigint, correct bigint") \
        .groupBy("model", "at").agg(F.sum("known").alias("known"), F.sum("correct").alias("correct"))

    pairs = spark.createDataFrame([
        (i, at, months[i], months[at], sum(counted.get((months[at], c), 0) for c in classes))
        for i in range(len(months)) for at in range(i + 1, len(months))],
        "model int, at int, trained_until date, tested_month date, documents bigint")
    correct = F.coalesce("correct", F.lit(0))
    return pairs.join(judged, ["model", "at"], "left").select(
        "trained_until", "tested_month", "documents", (F.col("documents") - F.coalesce("known", F.lit(0))).alias("unknown"),
        correct.alias("correct"), (correct / F.col("documents")).alias("accuracy"))
