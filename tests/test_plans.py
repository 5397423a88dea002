"""Physical-plan checks: batch jobs stay in the JVM (no Python evaluation
nodes), top-k plans a partial limit before its shuffle, and index lookups
read only the columns they need."""

from __future__ import annotations

import contextlib
import io

import pytest

from sentimill.operators import naive_bayes as nb
from sentimill.plans import archive, knn, lexicon, naive_bayes


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    archive.clean_tweets, archive.tweet_csv_ingest, knn.knn_search_scores, knn.top_k_neighbours,
    naive_bayes.nb_scores, lexicon.lexicon_score_tweets, lexicon.match_lexicon,
    knn.stopword_candidates,
])
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_top_k_limits_before_shuffle(spark, sf001):
    text = plan_text(knn.top_k_neighbours(spark, sf001))
    first_limit = text.index("WindowGroupLimit")
    assert text.count("WindowGroupLimit") >= 2
    assert "Exchange" in text[first_limit:]


def test_saved_index_scan_prunes_columns(spark, sf001, tmp_path):
    from sentimill.operators import knn as knn_ops
    from sentimill.operators.tokens import folded_query_terms
    idx = knn.build_and_save_index(spark, f"{sf001}/tweets.parquet", f"{sf001}/stop_terms.parquet",
                                   str(tmp_path / "index"))
    requests = spark.read.parquet(f"{sf001}/search_requests.parquet")
    text = plan_text(knn_ops.top_k_neighbours(idx, folded_query_terms(requests)))
    assert "ReadSchema: struct<term_key:string,tweet_id:bigint,label:int,tfidf:double>" in text


def test_ranked_hits_are_sent_once(spark):
    from sentimill.operators.search import rank_all_hits
    scores = spark.range(1000).selectExpr("id % 3 AS request_id", "concat('f', id) AS file_name", "double(id % 7) AS score")
    ranked = rank_all_hits(scores, "request_id", ["file_name"])
    assert "hashpartitioning" not in plan_text(ranked)
    assert sorted(r["rank"] for r in ranked.where("request_id = 0").collect()) == list(range(1, 335))


def test_archive_is_searched_for_repeats_once(spark):
    # Made-up tweets, one of them a copy.
    tweets = spark.createDataFrame([(1, 0, "rain"), (1, 0, "rain"), (2, 4, None)], "tweet_id bigint, label int, text string")
    docs = nb.train(tweets, spark.createDataFrame([("the",)], "term string")).documents
    assert "Exchange" not in plan_text(docs)
    assert {tuple(r) for r in docs.collect()} == {(1, 0, "rain"), (2, 4, "")}
