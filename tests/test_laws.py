"""Laws of the jobs whose output SQL cannot state exactly: sketch error
bounds against brute force, approximate kNN agreement, holdout sums, merge
idempotence, incremental training against retraining, export round trips."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sentimill.operators import naive_bayes as nb
from sentimill.operators.tokens import nb_tokens, training_documents
from sentimill.plans import archive, knn, lexicon, naive_bayes
from sentimill.plans.archive import new_training_documents


def _tables(spark, d):
    return (spark.read.parquet(f"{d}/tweets.parquet"), spark.read.parquet(f"{d}/stop_terms.parquet"))


def test_vocabulary_estimate_within_two_percent(spark, sf001, odd):
    for d in (sf001, odd):
        exact = naive_bayes.nb_class_stats(spark, d).first()["vocab_size"]
        est = naive_bayes.vocabulary_size_approx(spark, d).first()["terms_est"]
        assert abs(est - exact) <= 0.02 * exact
        tweets, stop = _tables(spark, d)
        doubled = nb_tokens(training_documents(tweets.unionByName(tweets)), stop)
        from sentimill.operators.approx import vocabulary_estimate
        assert vocabulary_estimate(doubled).first()["terms_est"] == est


def test_heavy_hitters_bounds(spark, sf001):
    tweets, stop = _tables(spark, sf001)
    tokens = nb_tokens(training_documents(tweets), stop)
    exact = {r["term"]: r["n"] for r in tokens.groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    got = {r["term"]: r["est_count"] for r in naive_bayes.frequent_terms_approx(spark, sf001).collect()}
    for term, n in exact.items():
        if n >= 0.001 * total:
            assert term in got
    for term, est in got.items():
        assert exact[term] >= 0.0005 * total
        assert abs(est - exact[term]) <= 0.0005 * total


def test_knn_approx_agrees_with_exact(spark, sf001, odd):
    for d in (sf001, odd):
        exact = {r["request_id"]: r["label"] for r in knn.knn_classify_requests(spark, d).collect()}
        approx = {r["request_id"]: r["label"] for r in knn.knn_classify_approx(spark, d).collect()}
        assert set(exact) == set(approx)
        assert all((exact[k] == -1) == (approx[k] == -1) for k in exact)
        same = sum(exact[k] == approx[k] for k in exact)
        assert same >= 0.95 * len(exact)


def test_lexicon_agreement_covers_training_documents(spark, sf001):
    tweets, _ = _tables(spark, sf001)
    rows = lexicon.lexicon_holdout_agreement(spark, sf001).collect()
    assert sum(r["n"] for r in rows) == training_documents(tweets).count()


def test_read_tweets_valid_rows_equal_ingest(spark, sf001):
    flagged = archive.read_tweets(spark, sf001).where(~F.col("corrupt")).drop("corrupt")
    ingest = archive.tweet_csv_ingest(spark, sf001).select(*flagged.columns)
    assert sorted(flagged.collect()) == sorted(ingest.collect())


def test_incremental_update_equals_retraining(spark, sf001):
    tweets, stop = _tables(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/tweet_lines.parquet")
    updated = naive_bayes.nb_incremental_update(spark, sf001)
    union = training_documents(tweets).unionByName(new_training_documents(lines))
    full = nb.train(union, stop).likelihoods
    key = ["term", "label"]
    a = {tuple(r[k] for k in key): (r["n"], round(r["prob"], 12)) for r in updated.collect()}
    b = {tuple(r[k] for k in key): (r["n"], round(r["prob"], 12)) for r in full.collect()}
    assert a == b


def test_export_round_trip(spark, odd):
    back = lexicon.results_export_delimited(spark, odd)
    direct = lexicon.lexicon_classify_requests(spark, odd)
    assert sorted(back.collect()) == sorted(direct.collect())


def test_family_agreement_is_consistent(spark, sf001):
    fam = {r["request_id"]: r for r in lexicon.family_agreement(spark, sf001).collect()}
    nbp = {r["request_id"]: r["label"] for r in naive_bayes.nb_classify_requests(spark, sf001).collect()}
    knp = {r["request_id"]: r["label"] for r in knn.knn_classify_requests(spark, sf001).collect()}
    names = {0: "negative", 2: "neutral", 4: "positive"}
    for rid, r in fam.items():
        assert r["nb_label"] == nbp[rid] and r["knn_label"] == knp[rid]
        expect = (nbp[rid] == knp[rid] and nbp[rid] in names and r["lexicon_sentiment"] == names[nbp[rid]])
        assert r["agree"] == expect
