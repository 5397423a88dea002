"""Jobs of the Naive Bayes family: training, statistics, scoring, holdout
evaluation, saving and reloading, incremental updates and sketches over the
training tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import CLASSES
from ..operators import approx, evaluation
from ..operators import naive_bayes as nb
from ..operators.tokens import nb_query_terms, nb_tokens, text_query_terms, training_documents
from ..sources.models import load_table, read_options
from .archive import new_training_documents
from .common import first_arrivals, scratch, tables, written
from .knn import holdout_documents


def _model(spark: SparkSession, data_dir: str, lowercase: bool = True) -> nb.NaiveBayesModel:
    tweets, stop = tables(spark, data_dir, "tweets", "stop_terms")
    return nb.train(tweets, stop, lowercase=lowercase)


# ------------------------------------------------------------ entry points

DOC_KEY_TABLE = "doc_keys"


def train_and_save(spark: SparkSession, tweets_path: str, stop_path: str,
                   model_folder: str) -> nb.NaiveBayesModel:
    """Train on an archive and stop list (Parquet paths) and save likelihoods,
    class statistics, options and the training document keys (used by
    incremental updates) to ``model_folder``."""
    tweets, stop = spark.read.parquet(tweets_path), spark.read.parquet(stop_path)
    model = nb.train(tweets, stop)
    model.save(model_folder, extra={DOC_KEY_TABLE: document_keys(model.documents)})
    return nb.NaiveBayesModel.load(spark, model_folder)


def document_keys(docs: DataFrame) -> DataFrame:
    """Compact identity of each training document: id, label and a SHA-256
    digest of its text, so updates can skip documents already counted."""
    return docs.select("tweet_id", "label", F.sha2("text", 256).alias("text_sha256"))


def classify_saved(spark: SparkSession, model_folder: str, requests_path: str,
                   out_folder: str) -> DataFrame:
    """Score every request from a saved model and write the predictions."""
    model = nb.NaiveBayesModel.load(spark, model_folder)
    requests = spark.read.parquet(requests_path)
    return written(nb.classify(model, nb_query_terms(requests), requests), out_folder)


def update_saved(spark: SparkSession, model_folder: str, new_docs: DataFrame,
                 stop_terms: DataFrame, out_folder: str) -> nb.NaiveBayesModel:
    """Fold new labelled documents into a saved model without recounting the
    archive.

    Only documents not already counted (by id, label and text digest) are
    tokenized; their counts are added to the saved counts, class statistics
    and vocabulary size are updated from the merged counts, and every
    likelihood is recomputed (its denominator changes with V).  The merged
    model is written to ``out_folder``.
    """
    old = nb.NaiveBayesModel.load(spark, model_folder)
    opts = read_options(spark, model_folder)
    old_keys = load_table(spark, model_folder, DOC_KEY_TABLE)
    # Written once: words, documents and keys are all taken from them.
    fresh = written(new_docs.withColumn("text_sha256", F.sha2("text", 256))
                    .join(old_keys, ["tweet_id", "label", "text_sha256"], "left_anti").drop("text_sha256"),
                    scratch(spark, "new-documents"))
    tokens = nb_tokens(fresh, stop_terms, lowercase=opts.get("lowercase", True))
    add = nb.word_counts(tokens)
    merged = (old.likelihoods.select("term", "label", "n").unionByName(add)
              .groupBy("term", "label").agg(F.sum("n").cast("bigint").alias("n")))
    vocab = merged.where(F.col("n") > 0).select("term").distinct().count()
    old_stats = {r["label"]: r for r in old.class_stats.collect()}
    add_docs = {r["label"]: r["n"] for r in fresh.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    add_tok = {r["label"]: r["n"] for r in tokens.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    classes = [int(c) for c in opts.get("classes", CLASSES)]
    n_docs = {c: int(old_stats[c]["n_docs"]) + int(add_docs.get(c, 0)) for c in classes}
    total = sum(n_docs.values())
    rows = [(c, n_docs[c], int(old_stats[c]["n_tokens"]) + int(add_tok.get(c, 0)), total, vocab,
             n_docs[c] / total if total else None) for c in classes]
    stats = spark.createDataFrame(rows, nb.CLASS_STATS_SCHEMA)
    alpha = float(opts.get("alpha", 1.0))
    new_opts = dict(opts, vocab_size=vocab)
    model = nb.NaiveBayesModel(nb.likelihoods(merged, stats, alpha), stats, new_opts)
    keys = old_keys.unionByName(document_keys(fresh)).distinct()
    model.save(out_folder, extra={DOC_KEY_TABLE: keys})
    return nb.NaiveBayesModel.load(spark, out_folder)


# ------------------------------------------------------------------- jobs


def nb_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save the model folder and return the saved likelihoods."""
    model = train_and_save(spark, f"{data_dir}/tweets.parquet", f"{data_dir}/stop_terms.parquet",
                           scratch(spark, "nb-model"))
    return model.likelihoods


def nb_class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).class_stats


def nb_likelihoods_cased(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir, lowercase=False).likelihoods


def match_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    (requests,) = tables(spark, data_dir, "search_requests")
    return nb.match_likelihoods(_model(spark, data_dir), nb_query_terms(requests))


def nb_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    (requests,) = tables(spark, data_dir, "search_requests")
    return nb.scores(_model(spark, data_dir), nb_query_terms(requests))


def nb_classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save, then score the requests from the saved model."""
    folder = scratch(spark, "nb")
    train_and_save(spark, f"{data_dir}/tweets.parquet", f"{data_dir}/stop_terms.parquet", f"{folder}/model")
    return classify_saved(spark, f"{folder}/model", f"{data_dir}/search_requests.parquet",
                          f"{folder}/predictions")


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every model table, reload them in a new read and score from the
    reloaded tables only."""
    folder = scratch(spark, "nb-reload")
    _model(spark, data_dir).save(f"{folder}/model")
    reloaded = nb.NaiveBayesModel.load(spark, f"{folder}/model")
    (requests,) = tables(spark, data_dir, "search_requests")
    return nb.classify(reloaded, nb_query_terms(requests), requests)


def nb_classify_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    (incoming,) = tables(spark, data_dir, "incoming_tweets")
    first = first_arrivals(incoming)
    return nb.classify(_model(spark, data_dir), text_query_terms(first, "tweet_id"), first, "tweet_id")


def nb_holdout_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets, stop = tables(spark, data_dir, "tweets", "stop_terms")
    train, test = holdout_documents(tweets)
    model = nb.train(train, stop)
    pred = nb.classify(model, text_query_terms(test, "doc"), test, "doc")
    pairs = test.select("doc", F.col("label").alias("actual")).join(pred.select("doc", "label"), "doc")
    return evaluation.confusion(pairs, "actual", "label")


def nb_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the archive, save, then fold in the valid landed lines."""
    tweets, lines, stop = tables(spark, data_dir, "tweets", "tweet_lines", "stop_terms")
    folder = scratch(spark, "nb-incremental")
    train_and_save(spark, f"{data_dir}/tweets.parquet", f"{data_dir}/stop_terms.parquet", f"{folder}/v1")
    model = update_saved(spark, f"{folder}/v1", new_training_documents(lines), stop, f"{folder}/v2")
    return model.likelihoods


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets, stop = tables(spark, data_dir, "tweets", "stop_terms")
    return approx.vocabulary_estimate(nb_tokens(training_documents(tweets), stop))


def frequent_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets, stop = tables(spark, data_dir, "tweets", "stop_terms")
    return approx.heavy_hitters(nb_tokens(training_documents(tweets), stop))


def class_indicative_terms(spark: SparkSession, data_dir: str, per_class: int = 20) -> DataFrame:
    """Per class, the twenty words that most raise the Naive Bayes score of
    that class against the others: what drives the model's verdicts."""
    return nb.indicative_terms(_model(spark, data_dir), per_class)
