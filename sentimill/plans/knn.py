"""Jobs of the TF-IDF nearest-neighbour family: the labelled-tweet index,
its statistics, search scores, neighbours, votes and classifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import evaluation, knn
from ..operators.file_search import build_index as build_file_index
from ..operators.knn_blocks import (blocked, classify_many, classify_pruned, neighbours_of_many, requested,
                                    saved_blocks)
from ..operators.tfidf import document_frequency, idf, tfidf_postings, with_log_tf
from ..operators.tokens import (folded_query_terms, space_tokenize, text_query_terms,
                                training_documents)
from .common import first_arrivals, scratch, tables, written


def _index(spark: SparkSession, data_dir: str, **kw) -> knn.KnnIndex:
    tweets, stop = tables(spark, data_dir, "tweets", "stop_terms")
    return knn.build_index(tweets, stop, **kw)


# ------------------------------------------------------------ entry points


def build_and_save_index(spark: SparkSession, tweets_path: str, stop_path: str,
                         index_folder: str) -> knn.KnnIndex:
    """Build the labelled-tweet index from an archive and stop list (Parquet
    paths) and save it, with N, under ``index_folder``."""
    idx = knn.build_index(spark.read.parquet(tweets_path), spark.read.parquet(stop_path))
    idx.save(index_folder)
    return knn.KnnIndex.load(spark, index_folder)


def classify_saved(spark: SparkSession, index_folder: str, requests_path: str, k: int,
                   out_folder: str) -> DataFrame:
    """Classify every request against a saved index and write the predictions."""
    idx = knn.KnnIndex.load(spark, index_folder)
    requests = spark.read.parquet(requests_path)
    pred = classify_pruned(idx, folded_query_terms(requests), requests, "request_id", k)
    return written(pred, out_folder)


# ------------------------------------------------------------------- jobs


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets, stop = tables(spark, data_dir, "tweets", "stop_terms")
    _, counts = knn.knn_term_counts(tweets, stop)
    return counts.select("tweet_id", "label", "term", "tf")


def log_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets, stop = tables(spark, data_dir, "tweets", "stop_terms")
    _, counts = knn.knn_term_counts(tweets, stop)
    return with_log_tf(counts).select("tweet_id", "label", "term", "tf", "log_tf")


def knn_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and reload the index; the rows returned are the saved ones."""
    folder = scratch(spark, "knn-index")
    idx = build_and_save_index(spark, f"{data_dir}/tweets.parquet", f"{data_dir}/stop_terms.parquet", folder)
    return idx.postings.select("term", "tweet_id", "label", "tf", "df", "tfidf")


def idf_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets, stop = tables(spark, data_dir, "tweets", "stop_terms")
    n, counts = knn.knn_term_counts(tweets, stop)
    return document_frequency(counts).select("term", "df", idf(n, "df").alias("idf"))


def idf_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets, stop = tables(spark, data_dir, "tweets", "stop_terms")
    n, counts = knn.knn_term_counts(tweets, stop)
    return tfidf_postings(counts, n, integer_ratio=False) \
        .select("term", "tweet_id", "label", "tfidf")


def knn_index_max_df(spark: SparkSession, data_dir: str) -> DataFrame:
    idx = _index(spark, data_dir, max_df_share=0.5)
    return idx.postings.select("term", "tweet_id", "label", "tf", "df", "tfidf")


def term_df_top(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` terms in most documents: a top-k report, so the limit is the
    feature.  ``orderBy().limit()`` plans a per-partition top-k before one
    small merge (TakeOrderedAndProject)."""
    tweets, stop = tables(spark, data_dir, "tweets", "stop_terms")
    n, counts = knn.knn_term_counts(tweets, stop)
    top = document_frequency(counts).orderBy(F.col("df").desc(), F.col("term").asc()).limit(k)
    # At most k rows reach this window, by the limit above.
    w = Window.orderBy(F.col("df").desc(), F.col("term").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "df",
                      (F.col("df") / F.lit(n)).alias("share"))


def stopword_candidates(spark: SparkSession, data_dir: str, min_share: float = 0.1) -> DataFrame:
    """Lower-cased words in at least ``min_share`` of training documents that
    the stop list lacks."""
    tweets, stop = tables(spark, data_dir, "tweets", "stop_terms")
    docs = training_documents(tweets)
    n = docs.count()
    toks = space_tokenize(docs, ["tweet_id", "label"], lowercase=True)
    df = toks.distinct().groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    frequent = df.where(F.col("df") >= F.lit(min_share) * F.lit(n))
    stops = stop.select(F.lower("term").alias("term")).distinct()
    return frequent.join(stops, "term", "left_anti") \
        .select("term", "df", (F.col("df") / F.lit(n)).alias("share"))


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets, stop, files = tables(spark, data_dir, "tweets", "stop_terms", "corpus_files")
    idx = knn.build_index(tweets, stop)
    fidx = build_file_index(files)
    rows = [("tweets", idx.n_docs, idx.postings.count()),
            ("files", fidx.n_docs, fidx.postings.count())]
    return spark.createDataFrame(rows, "corpus string, n_docs bigint, n_postings bigint")


def match_postings_nocase(spark: SparkSession, data_dir: str) -> DataFrame:
    (requests,) = tables(spark, data_dir, "search_requests")
    return knn.neighbour_matches(_index(spark, data_dir), folded_query_terms(requests))


def knn_search_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    (requests,) = tables(spark, data_dir, "search_requests")
    return knn.neighbour_scores(_index(spark, data_dir), folded_query_terms(requests))


def top_k_neighbours(spark: SparkSession, data_dir: str, k: int = knn.DEFAULT_K) -> DataFrame:
    (requests,) = tables(spark, data_dir, "search_requests")
    qterms = folded_query_terms(requests)
    return neighbours_of_many(blocked(requested(_index(spark, data_dir), qterms)), qterms, k=k)


def knn_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return knn.votes(top_k_neighbours(spark, data_dir))


def knn_classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the index, then classify the requests from the saved
    index and write the predictions."""
    folder = scratch(spark, "knn")
    build_and_save_index(spark, f"{data_dir}/tweets.parquet", f"{data_dir}/stop_terms.parquet",
                         f"{folder}/index")
    return classify_saved(spark, f"{folder}/index", f"{data_dir}/search_requests.parquet",
                          knn.DEFAULT_K, f"{folder}/predictions")


def _incoming_queries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """First arrivals and their query terms, keyed by ``query_id`` (the index has a tweet_id of its own)."""
    (incoming,) = tables(spark, data_dir, "incoming_tweets")
    first = first_arrivals(incoming).select(F.col("tweet_id").alias("query_id"), "text")
    return first, text_query_terms(first, "query_id", distinct=True)


def knn_classify_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every incoming tweet by its nearest labelled tweets."""
    first, qterms = _incoming_queries(spark, data_dir)
    pred = classify_many(blocked(_index(spark, data_dir)), qterms, first, "query_id")
    return pred.select(F.col("query_id").alias("tweet_id"), "label", "vote")


def knn_classify_incoming_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same from a saved index, telling which tweets needed the full search.

    Predictions and a one-row report with the share of such tweets are written
    beside the index.
    """
    folder = scratch(spark, "knn-incoming")
    build_and_save_index(spark, f"{data_dir}/tweets.parquet", f"{data_dir}/stop_terms.parquet", f"{folder}/index")
    first, qterms = _incoming_queries(spark, data_dir)
    pred = written(classify_many(saved_blocks(spark, f"{folder}/index"), qterms, first, "query_id")
                   .withColumnRenamed("query_id", "tweet_id"), f"{folder}/predictions")
    written(full_search_report(pred), f"{folder}/report")
    return pred.select("tweet_id", "label", "vote", "full_search")


def full_search_report(predictions: DataFrame) -> DataFrame:
    """(tweets, full_searches, share) of a table of predictions."""
    return predictions.agg(F.count(F.lit(1)).alias("tweets"), F.count_if("full_search").alias("full_searches")) \
        .withColumn("share", F.try_divide("full_searches", "tweets"))


def holdout_documents(tweets: DataFrame):
    """(train tweets, test documents keyed by ``doc``) of the archive split."""
    docs = training_documents(tweets)
    train, test = evaluation.holdout_split(docs)
    test = test.withColumn("doc", F.struct("tweet_id", "label", F.xxhash64("text").alias("h")))
    return train, test


def knn_holdout_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets, stop = tables(spark, data_dir, "tweets", "stop_terms")
    train, test = holdout_documents(tweets)
    idx = knn.build_index(train, stop)
    qterms = text_query_terms(test, "doc", distinct=True)
    pred = classify_many(blocked(idx), qterms, test, "doc")
    pairs = test.select("doc", F.col("label").alias("actual")).join(pred.select("doc", "label"), "doc")
    return evaluation.confusion(pairs, "actual", "label")


def knn_classify_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """kNN with pruned candidate search: candidates come only from a request's
    rarer terms.  Which terms are common enough to bring in no candidates follows
    from each request's floor, so no label changes.  See
    :mod:`sentimill.operators.knn_blocks`."""
    (requests,) = tables(spark, data_dir, "search_requests")
    return classify_pruned(_index(spark, data_dir), folded_query_terms(requests), requests).select("request_id", "label")
