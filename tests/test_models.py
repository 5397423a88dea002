"""Hand-computed expectations for each model family on tiny invented tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from sentimill.operators import knn
from sentimill.operators import naive_bayes as nb
from sentimill.operators.tokens import folded_query_terms, nb_query_terms

from .fixtures import as_dict, requests_df, stop_df, tweets_df


def test_naive_bayes_statistics(spark):
    model = nb.train(tweets_df(spark), stop_df(spark))
    stats = {r["label"]: r for r in model.class_stats.collect()}
    assert [(stats[c]["n_docs"], stats[c]["n_tokens"]) for c in (0, 2, 4)] == [(3, 7), (1, 3), (3, 8)]
    assert stats[0]["vocab_size"] == 7 and stats[0]["total_docs"] == 7
    assert stats[4]["prior"] == pytest.approx(3 / 7)
    lik = model.likelihoods
    assert lik.count() == 21
    sums = {r["label"]: r["s"] for r in lik.groupBy("label").agg(F.sum("prob").alias("s")).collect()}
    assert all(s == pytest.approx(1.0) for s in sums.values())
    bad0 = lik.where("term = 'bad' and label = 0").first()
    assert bad0["n"] == 4 and bad0["prob"] == pytest.approx(5 / 14)


def test_naive_bayes_case_kept_vocabulary(spark):
    model = nb.train(tweets_df(spark), stop_df(spark), lowercase=False)
    assert model.class_stats.first()["vocab_size"] == 8


def test_naive_bayes_scores_and_labels(spark):
    model = nb.train(tweets_df(spark), stop_df(spark))
    req = requests_df(spark)
    scores = {(r["request_id"], r["label"]): r["log_score"]
              for r in nb.scores(model, nb_query_terms(req)).collect()}
    expected = {1: (-4.739118, -6.551080, -3.778492), 2: (-3.822827, -5.857933, -5.570251),
                3: (-2.906537, -6.551080, -6.263398), 4: (-6.125413, -5.164786, -6.263398)}
    for rid, vals in expected.items():
        for c, v in zip((0, 2, 4), vals):
            assert scores[(rid, c)] == pytest.approx(v, abs=1e-6)
    assert not any(k[0] == 5 for k in scores)
    pred = as_dict(nb.classify(model, nb_query_terms(req), req), "request_id", "label")
    assert pred == {1: 4, 2: 0, 3: 0, 4: 2, 5: -1}


def test_naive_bayes_save_reload(spark, tmp_path):
    model = nb.train(tweets_df(spark), stop_df(spark))
    model.save(str(tmp_path / "m"))
    again = nb.NaiveBayesModel.load(spark, str(tmp_path / "m"))
    req = requests_df(spark)
    a = sorted(nb.classify(model, nb_query_terms(req), req).collect())
    b = sorted(nb.classify(again, nb_query_terms(req), req).collect())
    assert a == b


def test_knn_index_weights(spark):
    idx = knn.build_index(tweets_df(spark), stop_df(spark))
    assert idx.n_docs == 7 and idx.postings.count() == 16
    w = {(r["term"], r["tweet_id"]): r["tfidf"] for r in idx.postings.collect()}
    assert w[("good", 1)] == pytest.approx(0.783298, abs=1e-6)
    assert w[("good", 3)] == pytest.approx(0.602060, abs=1e-6)
    assert w[("Good", 2)] == pytest.approx(0.903090, abs=1e-6)
    assert w[("The", 4)] == pytest.approx(0.903090, abs=1e-6)
    assert w[("bad", 4)] == pytest.approx(0.889316, abs=1e-6)
    exact = knn.build_index(tweets_df(spark), stop_df(spark), integer_ratio=False)
    we = {(r["term"], r["tweet_id"]): r["tfidf"] for r in exact.postings.collect()}
    assert we[("good", 1)] == pytest.approx(0.849849, abs=1e-6)
    assert we[("day", 7)] == pytest.approx(0.522879, abs=1e-6)


def test_knn_neighbours_and_votes(spark):
    idx = knn.build_index(tweets_df(spark), stop_df(spark))
    req = requests_df(spark, [(1, ["good", "day"]), (2, ["GOOD ", "day", "good"]), (3, ["zzz"])])
    q = folded_query_terms(req)
    top = [(r["tweet_id"], round(r["score"], 6)) for r in
           knn.top_k_neighbours(idx, q).where("request_id = 1").orderBy("rank").collect()]
    assert top == [(1, 1.260419), (3, 1.079181), (2, 0.90309), (7, 0.477121)]
    v30 = {(r["request_id"], r["label"]): r["vote"] for r in knn.votes(knn.top_k_neighbours(idx, q)).collect()}
    assert v30[(1, 4)] == pytest.approx(2.640631, abs=1e-6)
    assert v30[(1, 0)] == pytest.approx(1.079181, abs=1e-6)
    assert v30[(2, 4)] == pytest.approx(v30[(1, 4)])
    v2 = {r["label"]: r["vote"] for r in knn.votes(knn.top_k_neighbours(idx, q, k=2))
          .where("request_id = 1").collect()}
    assert v2 == pytest.approx({4: 1.260419, 0: 1.079181}, abs=1e-6)
    pred = {r["request_id"]: (r["label"], r["sentiment"]) for r in knn.classify(idx, q, req).collect()}
    assert pred == {1: (4, "positive"), 2: (4, "positive"), 3: (-1, None)}


def test_indicative_terms(spark):
    model = nb.train(tweets_df(spark), stop_df(spark))
    rows = nb.indicative_terms(model, per_class=2).collect()
    top = {(r["label"], r["rank"]): r["term"] for r in rows}
    # 'bad' occurs only in negative tweets, 'best' only in positive ones,
    # '8' and 'tonight' only in the neutral one (tied, so by term).
    assert top[(0, 1)] == "bad"
    assert top[(4, 1)] == "best"
    assert (top[(2, 1)], top[(2, 2)]) == ("8", "tonight")
    assert all(r["n"] > 0 for r in rows) and len(rows) == 6


def test_rank_all_hits_matches_window_ranking(spark):
    from pyspark.sql import Window

    from sentimill.functions import rounded
    from sentimill.operators.search import rank_all_hits
    # One hot request with many hits and many tied scores, plus small ones.
    rows = [(1, f"f{i:04d}", float(i % 7) / 3) for i in range(600)]
    rows += [(2, "a", 1.0), (2, "b", 1.0), (3, "z", 0.5)]
    scores = spark.createDataFrame(rows, "request_id bigint, file_name string, score double").repartition(5)
    got = {(r["request_id"], r["file_name"]): r["rank"] for r in
           rank_all_hits(scores, "request_id", ["file_name"]).collect()}
    w = Window.partitionBy("request_id").orderBy(rounded("score").desc(), F.col("file_name"))
    want = {(r["request_id"], r["file_name"]): r["rank"] for r in
            scores.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want
