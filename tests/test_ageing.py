"""Models of each month compared with models trained one by one."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from sentimill.operators import naive_bayes as nb
from sentimill.operators.nb_ageing import monthly_accuracy, written_month
from sentimill.operators.nb_folds import contradicted_labels
from sentimill.operators.tokens import text_query_terms

TWEETS = "tweet_id bigint, label int, created_at string, topic string, user_name string, text string"


def rows(df):
    return {(r.trained_until, r.tested_month): (r.documents, r.unknown, r.correct, round(r.accuracy, 12)) for r in df.collect()}


def test_month_as_written(spark):
    texts = {"Sun Aug 31 23:22:16 PDT 2025": date(2025, 8, 1), "Fri Feb 28 20:04:19 PST 2025": date(2025, 2, 1),
             "2025-09-01T06:22:16Z": date(2025, 9, 1), "2025-13-01T06:22:16Z": None, "yesterday": None, "": None, None: None}
    table = spark.createDataFrame([(t,) for t in texts], "created_at string")
    assert {r[0]: r[1] for r in table.select("created_at", written_month("created_at")).collect()} == texts


def test_small_archive_by_hand(spark):
    # Made-up tweets.  January has no positive document, so its model never answers 4.
    january, march, may = "2025-01-05T00:00:00Z", "Mon Mar 03 10:00:00 PST 2025", "2025-05-05T00:00:00Z"
    tweets = spark.createDataFrame([(i, label, at, "q", "u", text) for i, label, at, text in [
        (1, 0, january, "rain rain"), (1, 0, may, "rain rain"), (2, 2, january, "bus"),
        (3, 4, march, "sun"), (4, 0, march, "rain"), (4, 0, march, "rain"), (5, 4, march, "bus"),
        (6, 4, may, "sun"), (7, 2, may, None), (8, 4, "no date", "sun"), (9, 7, may, "sun")]], TWEETS)
    stop = spark.createDataFrame([("the",)], "term string")
    assert rows(monthly_accuracy(tweets, stop)) == {
        (date(2025, 1, 1), date(2025, 3, 1)): (3, 1, 1, round(1 / 3, 12)),
        (date(2025, 1, 1), date(2025, 5, 1)): (2, 2, 0, 0.0),
        (date(2025, 3, 1), date(2025, 5, 1)): (2, 1, 1, 0.5)}
    assert monthly_accuracy(tweets.where("tweet_id = 1"), stop).count() == 0
    assert monthly_accuracy(tweets.limit(0), stop).count() == 0


def test_words_of_judged_documents_are_not_sent_singly(spark):
    # Made-up tweets of two months and several folds.
    tweets = spark.createDataFrame([(i, 4 * (i % 2), f"2025-0{1 + i % 3}-05T00:00:00Z", "q", "u", "sun rain") for i in range(9)], TWEETS)
    stop = spark.createDataFrame([("the",)], "term string")
    for judged in (monthly_accuracy(tweets, stop), contradicted_labels(tweets, stop)):
        plan = judged._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(in_block#" in plan and "hashpartitioning(doc#" not in plan


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_equals_separate_trainings(spark, data_root, folder):
    tweets, stop = (spark.read.parquet(f"{data_root}/{folder}/{t}.parquet") for t in ("tweets", "stop_terms"))
    found = rows(monthly_accuracy(tweets, stop))
    docs = tweets.where("label in (0, 2, 4)").groupBy("tweet_id", "label", F.coalesce("text", F.lit("")).alias("text")) \
        .agg(F.min(written_month("created_at")).alias("month")).where("month is not null") \
        .withColumn("doc", F.struct("tweet_id", "label", "text")).cache()
    expected = {}
    for until in sorted({u for u, _ in found})[::2]:
        test = docs.where(F.col("month") > until)
        labels = nb.classify(nb.train(docs.where(F.col("month") <= until), stop), text_query_terms(test, "doc"), test, "doc")
        for r in labels.join(test.select("doc", "month"), "doc").groupBy("month").agg(
                F.count("*").alias("n"), F.count_if(F.col("label") == -1).alias("unknown"),
                F.count_if(F.col("label") == F.col("doc.label")).alias("correct")).collect():
            expected[until, r.month] = r.n, r.unknown, r.correct, round(r.correct / r.n, 12)
    docs.unpersist()
    assert expected and {k: v for k, v in found.items() if k in expected} == expected
