"""Jobs of the valence-lexicon family, plus the side-by-side comparison of
all three classifiers and the delimited export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import CLASSES, sentiment_code
from ..operators import knn
from ..operators import lexicon as lx
from ..operators import naive_bayes as nb
from ..operators.knn_blocks import classify_pruned
from ..operators.tokens import folded_query_terms, nb_query_terms, training_documents
from ..sources.export import read_delimited, write_delimited
from ..sources.lexicon_lines import parse_lexicon_lines
from ..sources.text_lines import read_numbered_lines
from .common import first_arrivals, scratch, tables, written


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    (lines,) = tables(spark, data_dir, "lexicon_lines")
    return lx.build_lexicon(lines)[0]


# ------------------------------------------------------------ entry points


def build_and_save(spark: SparkSession, lines_path: str, lexicon_folder: str) -> DataFrame:
    """Build the merged lexicon from a table of raw list lines and write it,
    with the rejected lines, under ``lexicon_folder``."""
    return save_lexicon(spark.read.parquet(lines_path), lexicon_folder)


def build_from_files(spark: SparkSession, list_paths, lexicon_folder: str) -> DataFrame:
    """Build and write the lexicon from tab-separated list files (a folder, a
    glob or a list of paths); each list is named by its file."""
    lines = read_numbered_lines(spark, list_paths).withColumnRenamed("file_name", "list_name")
    return save_lexicon(lines, lexicon_folder)


def save_lexicon(lines: DataFrame, lexicon_folder: str) -> DataFrame:
    """Write the lexicon of raw list lines and, beside it, the rejected lines."""
    lexicon, rejected = lx.build_lexicon(lines)
    written(rejected, f"{lexicon_folder}/rejected")
    return written(lexicon, f"{lexicon_folder}/lexicon")


def load_lexicon(spark: SparkSession, lexicon_folder: str) -> DataFrame:
    return spark.read.parquet(f"{lexicon_folder}/lexicon")


def classify_saved(spark: SparkSession, lexicon_folder: str, requests_path: str,
                   out_folder: str) -> DataFrame:
    """Label every request from a saved lexicon and write the results."""
    requests = spark.read.parquet(requests_path)
    out = lx.classify_terms(load_lexicon(spark, lexicon_folder), folded_query_terms(requests), requests)
    return written(out, out_folder)


def write_word_list(terms: DataFrame, folder: str) -> None:
    """Write (term, valence) as a list that :func:`build_from_files` reads."""
    terms.select(F.format_string("%s\t%.9f", "term", "valence").alias("value")).write.text(folder)


# ------------------------------------------------------------------- jobs


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    (lines,) = tables(spark, data_dir, "lexicon_lines")
    return parse_lexicon_lines(lines).select("list_name", "line_no", "term", "score", "error")


def lexicon_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_and_save(spark, f"{data_dir}/lexicon_lines.parquet", scratch(spark, "lexicon"))


def match_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    (requests,) = tables(spark, data_dir, "search_requests")
    return lx.match_lexicon(_lexicon(spark, data_dir), folded_query_terms(requests))


def lexicon_classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = scratch(spark, "lexicon-requests")
    build_and_save(spark, f"{data_dir}/lexicon_lines.parquet", f"{folder}/lexicon")
    return classify_saved(spark, f"{folder}/lexicon", f"{data_dir}/search_requests.parquet",
                          f"{folder}/results")


def lexicon_score_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    (tweets,) = tables(spark, data_dir, "tweets")
    docs = tweets.select("tweet_id", "text").distinct()
    scored = lx.score_texts(_lexicon(spark, data_dir), docs, ["tweet_id", "text"])
    return scored.select("tweet_id", "text", "n_matches", "mean_score", "sentiment")


def lexicon_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose valences for words of archived and incoming tweets that the lexicon lacks, also as a word list."""
    folder = scratch(spark, "lexicon-expansion")
    tweets, incoming = (t.select("tweet_id", "text") for t in tables(spark, data_dir, "tweets", "incoming_tweets"))
    messages = written(tweets.union(incoming).where("text is not null").distinct(), f"{folder}/messages")
    proposals = written(lx.propose_terms(_lexicon(spark, data_dir), messages), f"{folder}/proposals")
    write_word_list(proposals, f"{folder}/list")
    return proposals


def lexicon_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lx.conflicts(_lexicon(spark, data_dir))


def scored_first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incoming tweet's first arrival with its lexicon score."""
    (incoming,) = tables(spark, data_dir, "incoming_tweets")
    first = first_arrivals(incoming)
    scored = lx.score_texts(_lexicon(spark, data_dir), first.select("tweet_id", "text"), ["tweet_id"])
    return first.join(scored, "tweet_id")


def user_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_first_arrivals(spark, data_dir)
    return s.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count_if(F.col("n_matches") > 0).alias("scored"),
        F.avg(F.when(F.col("n_matches") > 0, F.col("mean_score"))).alias("mean_score"),
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"))


def lexicon_holdout_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    (tweets,) = tables(spark, data_dir, "tweets")
    docs = training_documents(tweets)
    scored = lx.score_texts(_lexicon(spark, data_dir), docs, ["tweet_id", "label", "text"])
    return scored.groupBy("label", F.coalesce("sentiment", F.lit("none")).alias("sentiment")) \
        .agg(F.count(F.lit(1)).alias("n"))


def results_export_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write request sentiment as tab-separated files with a header and read
    them back with the same schema."""
    result = lexicon_classify_requests(spark, data_dir)
    folder = scratch(spark, "export")
    write_delimited(result, folder, sep="\t")
    return read_delimited(spark, folder, result.schema, sep="\t")


def family_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """NB, kNN and lexicon verdicts per request, and whether all agree."""
    tweets, stop, requests = tables(spark, data_dir, "tweets", "stop_terms", "search_requests")
    nb_pred = nb.classify(nb.train(tweets, stop), nb_query_terms(requests), requests)
    knn_pred = classify_pruned(knn.build_index(tweets, stop), folded_query_terms(requests), requests)
    lex_pred = lx.classify_terms(_lexicon(spark, data_dir), folded_query_terms(requests), requests)
    j = (requests.select("request_id")
         .join(nb_pred.select("request_id", F.col("label").alias("nb_label")), "request_id", "left")
         .join(knn_pred.select("request_id", F.col("label").alias("knn_label")), "request_id", "left")
         .join(lex_pred.select("request_id", F.col("sentiment").alias("lexicon_sentiment")),
               "request_id", "left"))
    agree = ((F.col("nb_label") == F.col("knn_label")) & F.col("nb_label").isin(list(CLASSES))
             & (sentiment_code("lexicon_sentiment") == F.col("nb_label")))
    return j.select("request_id", "nb_label", "knn_label", "lexicon_sentiment",
                    F.coalesce(agree, F.lit(False)).alias("agree"))
