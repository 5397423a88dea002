"""Jobs over the tweet archive and its landed CSV lines: cleaning,
tokenizing, request terms, ingest with quarantine, merges and quality reports.

Every job takes the session and a folder of Parquet tables (``tweets``,
``stop_terms``, ``tweet_lines``, ``search_requests``, ``corpus_files`` ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import clean_text
from ..operators import quality
from ..operators.tokens import (boundary_tokenize, exact_query_terms, folded_query_terms,
                                knn_tokens, nb_query_terms, nb_tokens, space_tokenize,
                                training_documents)
from ..sources import id_ranges
from ..sources.text_lines import read_numbered_lines
from ..sources.tweet_lines import flagged_tweets, judge_lines, parse_tweet_lines
from .common import scratch, tables, written

# ------------------------------------------------------------------ text


def clean_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive row with its cleaned text (links, mentions and non-ASCII
    characters removed; case kept)."""
    (tweets,) = tables(spark, data_dir, "tweets")
    return tweets.select("tweet_id", "label", clean_text("text").alias("clean"))


def tokenize_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences of the training documents, split at spaces."""
    (tweets,) = tables(spark, data_dir, "tweets")
    return space_tokenize(training_documents(tweets), ["tweet_id", "label"])


def tokenize_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and punctuation-run tokens of every corpus file's raw content."""
    (files,) = tables(spark, data_dir, "corpus_files")
    return boundary_tokenize(files, ["path", "file_name"], "content")


def remove_stopwords_nocase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training tokens without stop words (ignoring case), lower-cased."""
    tweets, stop = tables(spark, data_dir, "tweets", "stop_terms")
    return nb_tokens(training_documents(tweets), stop)


def remove_stopwords_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training tokens without exact-case stop words, case kept."""
    tweets, stop = tables(spark, data_dir, "tweets", "stop_terms")
    return knn_tokens(training_documents(tweets), stop)


def query_terms_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    (requests,) = tables(spark, data_dir, "search_requests")
    return nb_query_terms(requests)


def query_terms_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    (requests,) = tables(spark, data_dir, "search_requests")
    return folded_query_terms(requests)


def query_terms_search(spark: SparkSession, data_dir: str) -> DataFrame:
    (requests,) = tables(spark, data_dir, "search_requests")
    return exact_query_terms(requests)


def query_terms_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    (requests,) = tables(spark, data_dir, "search_requests")
    return folded_query_terms(requests)


# ---------------------------------------------------------------- ingest


def ingest_lines(lines: DataFrame, out_folder: str) -> tuple[DataFrame, DataFrame]:
    """Parse landed lines and write ``valid`` and ``quarantine`` tables under
    ``out_folder``.  Both are overwritten, so a rerun over the same lines
    leaves them unchanged.  Returns both tables read back."""
    valid, quarantine = parse_tweet_lines(lines)
    return written(valid, f"{out_folder}/valid"), written(quarantine, f"{out_folder}/quarantine")


def ingest_files(spark: SparkSession, csv_paths, out_folder: str) -> tuple[DataFrame, DataFrame]:
    """Parse archive CSV files (a folder, a glob or a list of paths) like landed
    lines.  ``out_folder/valid`` then is an archive to train models on."""
    return ingest_lines(read_numbered_lines(spark, csv_paths), out_folder)


def tweet_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tweet rows of the valid landed lines (quarantine written beside)."""
    (lines,) = tables(spark, data_dir, "tweet_lines")
    valid, _ = ingest_lines(lines, scratch(spark, "ingest"))
    return valid


def read_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank landed line parsed, with a corrupt flag."""
    (lines,) = tables(spark, data_dir, "tweet_lines")
    return flagged_tweets(lines)


def ingest_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landed lines per file and first failing reason."""
    (lines,) = tables(spark, data_dir, "tweet_lines")
    return quality.reject_summary(judge_lines(lines))


def merge_lines(spark: SparkSession, archive_folder: str, lines: DataFrame) -> None:
    """Merge the valid landed lines into a stored archive (see ``id_ranges``), rewriting only the ranges of
    tweet ids that they touch.  A stopped merge is simply run again."""
    valid, _ = parse_tweet_lines(lines)
    id_ranges.update(spark, archive_folder, valid, quality.upsert_archive)


def tweet_corpus_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive, merge the landed lines into it and read it back."""
    tweets, lines = tables(spark, data_dir, "tweets", "tweet_lines")
    folder = scratch(spark, "archive")
    id_ranges.create(tweets.select(*quality.TWEET_COLUMNS), folder, "tweet_id")
    merge_lines(spark, folder, lines)
    return id_ranges.read(spark, folder)


def tweet_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    (tweets,) = tables(spark, data_dir, "tweets")
    return quality.tweet_quality(tweets)


def sentiment_share_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    (tweets,) = tables(spark, data_dir, "tweets")
    return quality.topic_share(tweets)


def new_training_documents(lines: DataFrame) -> DataFrame:
    """Distinct (tweet_id, label, text) of valid landed lines of the classes."""
    valid, _ = parse_tweet_lines(lines)
    return training_documents(valid.select("tweet_id", "label", "text"))

