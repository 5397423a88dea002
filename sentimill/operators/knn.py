"""TF-IDF nearest-neighbour classification of tweets.

The index is the table of weighted postings of the labelled archive, with the
document key (tweet_id, label) and a folded ``term_key`` column so that
case-insensitive lookups are plain equality joins that reach the Parquet scan.
Classification joins request terms to the postings, sums each document's
score, keeps the best ``k`` per request and lets the classes vote with their
neighbours' scores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import NO_LABEL, best_by_score, sentiment_name
from ..session import work_folder
from ..sources.models import BUCKET, load_table, read_options, rows_with, save_tables
from .search import match_postings, rank_hits, search_scores
from .tfidf import tfidf_postings
from .tokens import document_words, remove_stopwords

DOC_KEYS = ["tweet_id", "label"]
DEFAULT_K = 30


@dataclass
class KnnIndex:
    postings: DataFrame  # term, term_key, tweet_id, label, tf, df, tfidf
    n_docs: int
    integer_ratio: bool = True
    stored: DataFrame | None = None  # the postings as saved, in buckets of terms

    def save(self, folder: str) -> None:
        save_tables({"postings": self.postings}, folder,
                    options={"kind": "knn_index", "n_docs": self.n_docs,
                             "integer_ratio": self.integer_ratio},
                    sort_by={"postings": ["term_key"]}, bucket_by={"postings": "term_key"})

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "KnnIndex":
        opts = read_options(spark, folder)
        stored = load_table(spark, folder, "postings")
        return KnnIndex(stored.drop(BUCKET), int(opts["n_docs"]), bool(opts.get("integer_ratio", True)), stored)


def knn_term_counts(tweets: DataFrame, stop_terms: DataFrame) -> tuple[int, DataFrame]:
    """The number of training documents, and their (tweet_id, label, term, tf) counts."""
    docs = document_words(tweets, work_folder(tweets.sparkSession, "document-words"))
    counts = remove_stopwords(docs.select(*DOC_KEYS, F.inline("words")), stop_terms, case_sensitive=True)
    return docs.agg(F.sum("texts")).first()[0] or 0, counts


def build_index(tweets: DataFrame, stop_terms: DataFrame, integer_ratio: bool = True,
                max_df_share: float | None = None) -> KnnIndex:
    """Build the labelled-tweet index.

    N counts training documents, those left without tokens included.  With
    ``max_df_share`` terms found in more than that share of documents are
    left out (N and every remaining weight are unchanged).
    """
    n_docs, counts = knn_term_counts(tweets, stop_terms)
    postings = tfidf_postings(counts, n_docs, integer_ratio)
    if max_df_share is not None:
        postings = postings.where(F.col("df") <= F.lit(max_df_share) * F.lit(n_docs))
    postings = postings.select("term", F.lower("term").alias("term_key"), "tweet_id", "label",
                               "tf", "df", "tfidf")
    return KnnIndex(postings, n_docs, integer_ratio)


def neighbour_matches(index: KnnIndex, qterms: DataFrame, key: str = "request_id") -> DataFrame:
    """(key, tweet_id, label, term, tfidf) for postings whose folded term is a
    (folded) query term.  Of a saved index only the requested terms' buckets are read."""
    postings = index.postings if index.stored is None else rows_with(index.stored, qterms, "term")
    m = match_postings(postings, qterms, DOC_KEYS, key, index_term="term_key")
    return m.select(key, "tweet_id", "label", "term", "tfidf")


def neighbour_scores(index: KnnIndex, qterms: DataFrame, key: str = "request_id") -> DataFrame:
    return search_scores(neighbour_matches(index, qterms, key), key, DOC_KEYS)


def top_k_neighbours(index: KnnIndex, qterms: DataFrame, key: str = "request_id",
                     k: int = DEFAULT_K) -> DataFrame:
    """(key, rank, tweet_id, label, score) of the ``k`` best documents."""
    ranked = rank_hits(neighbour_scores(index, qterms, key), key, DOC_KEYS, k)
    return ranked.select(key, F.col("rank").cast("int").alias("rank"), "tweet_id", "label", "score")


def votes(neighbours: DataFrame, key: str = "request_id") -> DataFrame:
    """(key, label, vote): each class's summed neighbour scores."""
    return neighbours.groupBy(key, "label").agg(F.sum("score").alias("vote"))


def decide(vote_table: DataFrame, keys: DataFrame, key: str = "request_id") -> DataFrame:
    """(key, label, sentiment, vote) for every row of ``keys``: the class with
    the largest vote (rounded, ties to the lowest class), -1 when none."""
    best = vote_table.groupBy(key).agg(best_by_score("label", "vote").alias("best"))
    out = keys.select(key).join(best, key, "left")
    label = F.coalesce(F.col("best.label"), F.lit(NO_LABEL)).cast("int")
    return out.select(key, label.alias("label"), sentiment_name(label).alias("sentiment"),
                      F.col("best.score").alias("vote"))


def classify(index: KnnIndex, qterms: DataFrame, keys: DataFrame, key: str = "request_id",
             k: int = DEFAULT_K) -> DataFrame:
    """Full kNN decision for every row of ``keys`` given its query terms."""
    return decide(votes(top_k_neighbours(index, qterms, key, k), key), keys, key)
