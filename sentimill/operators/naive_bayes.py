"""Three-class multinomial Naive Bayes with add-one smoothing.

The model is two tables: likelihoods (term, label, n, prob), with an explicit
row for every vocabulary term and class, and class statistics (label, n_docs,
n_tokens, total_docs, vocab_size, prior).  Scoring is an equi-join of query
terms to the likelihoods and a sum of logs per (query, class); the class table
has one row per class, so broadcasting it is always safe.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import CLASSES, NO_LABEL, best_by_score
from ..session import work_folder
from ..sources.models import load_table, read_options, save_tables
from .tokens import nb_tokens, training_documents


@dataclass
class NaiveBayesModel:
    likelihoods: DataFrame  # term, label, n, prob
    class_stats: DataFrame  # label, n_docs, n_tokens, total_docs, vocab_size, prior
    options: dict
    documents: DataFrame | None = None  # those it was just trained on: tweet_id, label, text

    def save(self, folder: str, extra: dict[str, DataFrame] | None = None) -> None:
        tables = {"likelihoods": self.likelihoods, "class_stats": self.class_stats}
        tables.update(extra or {})
        save_tables(tables, folder, options=self.options, sort_by={"likelihoods": ["term"]})

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "NaiveBayesModel":
        return NaiveBayesModel(load_table(spark, folder, "likelihoods"),
                               load_table(spark, folder, "class_stats"),
                               read_options(spark, folder))


def wide_counts(tokens: DataFrame, classes=CLASSES) -> DataFrame:
    """(term, n_<class>...): one aggregate by term with a conditional count
    per class.  Vocabulary-sized, and the only pass over the tokens that
    training needs: vocabulary size and token totals derive from it."""
    aggs = [F.count_if(F.col("label") == c).alias(f"n_{c}") for c in classes]
    return tokens.groupBy("term").agg(*aggs)


def unpivot_counts(wide: DataFrame, classes=CLASSES) -> DataFrame:
    """(term, label, n) with zeros for every vocabulary term and class; no
    join with a class list and no cross product."""
    return wide.unpivot("term", [f"n_{c}" for c in classes], "class_col", "n") \
        .select("term", F.substring("class_col", 3, 10).cast("int").alias("label"),
                F.col("n").cast("bigint").alias("n"))


def word_counts(tokens: DataFrame, classes=CLASSES) -> DataFrame:
    """(term, label, n) with zeros for every vocabulary term and class."""
    return unpivot_counts(wide_counts(tokens, classes), classes)


def class_statistics(docs: DataFrame, wide: DataFrame, classes=CLASSES) -> DataFrame:
    """(label, n_docs, n_tokens, total_docs, vocab_size, prior) per class.

    Token totals and vocabulary size come from the per-term counts; document
    counts from one aggregate over the documents.  The result has one row per
    class, so it is gathered and rebuilt as a small local table that later
    joins broadcast for free.
    """
    spark = docs.sparkSession
    totals = wide.agg(F.count(F.lit(1)).alias("v"),
                      *[F.sum(f"n_{c}").alias(f"t_{c}") for c in classes]).first()
    n_docs = {r["label"]: r["n"] for r in
              docs.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(n_docs.get(c, 0) for c in classes)
    rows = [(int(c), int(n_docs.get(c, 0)), int(totals[f"t_{c}"] or 0), int(total), int(totals["v"]),
             (n_docs.get(c, 0) / total) if total else None) for c in classes]
    return spark.createDataFrame(rows, CLASS_STATS_SCHEMA)


CLASS_STATS_SCHEMA = T.StructType([
    T.StructField("label", T.IntegerType(), False),
    T.StructField("n_docs", T.LongType(), False),
    T.StructField("n_tokens", T.LongType(), False),
    T.StructField("total_docs", T.LongType(), False),
    T.StructField("vocab_size", T.LongType(), False),
    T.StructField("prior", T.DoubleType(), True),
])


def likelihoods(counts: DataFrame, stats: DataFrame, alpha: float = 1.0) -> DataFrame:
    """(term, label, n, prob) with ``prob = (n + a) / (a * V + n_tokens)``."""
    s = F.broadcast(stats.select("label", "n_tokens", "vocab_size"))
    prob = (F.col("n") + F.lit(alpha)) / (F.lit(alpha) * F.col("vocab_size") + F.col("n_tokens"))
    return counts.join(s, "label").select("term", "label", "n", prob.alias("prob"))


def train_from_tokens(docs: DataFrame, tokens: DataFrame, classes=CLASSES, alpha: float = 1.0,
                      options: dict | None = None) -> NaiveBayesModel:
    """Model from documents and their tokens.

    The per-term counts are written once, because the statistics and the
    likelihoods both read them; the tokens themselves are produced once.
    """
    folder = work_folder(tokens.sparkSession, "term-counts")
    wide_counts(tokens, classes).write.parquet(folder)
    wide = tokens.sparkSession.read.parquet(folder)
    stats = class_statistics(docs, wide, classes)
    vocab = stats.first()["vocab_size"]
    opts = {"kind": "naive_bayes", "alpha": alpha, "classes": list(classes), "vocab_size": vocab}
    opts.update(options or {})
    return NaiveBayesModel(likelihoods(unpivot_counts(wide, classes), stats, alpha), stats, opts)


def train(tweets: DataFrame, stop_terms: DataFrame, lowercase: bool = True,
          classes=CLASSES, alpha: float = 1.0) -> NaiveBayesModel:
    """Train on the labelled archive.

    Documents are distinct (tweet_id, label, text) rows of the given classes;
    tokens are cleaned, split at spaces and stop words removed ignoring case.
    ``lowercase=False`` keeps the case of surviving tokens ('Good' and 'good'
    are then separate terms).  The documents are written first, so the archive
    is searched for repeats once.
    """
    folder = work_folder(tweets.sparkSession, "training-documents")
    training_documents(tweets, classes).write.parquet(folder)
    docs = tweets.sparkSession.read.parquet(folder)
    tokens = nb_tokens(docs, stop_terms, lowercase=lowercase)
    model = train_from_tokens(docs, tokens, classes, alpha, {"lowercase": lowercase})
    model.documents = docs
    return model


def match_likelihoods(model: NaiveBayesModel, qterms: DataFrame, key: str = "request_id") -> DataFrame:
    """(key, label, term, qtf, prob) for query terms in the vocabulary."""
    return qterms.join(model.likelihoods, "term").select(key, "label", "term", "qtf", "prob")


def scores(model: NaiveBayesModel, qterms: DataFrame, key: str = "request_id") -> DataFrame:
    """(key, label, log_score) = ln prior + sum of qtf * ln prob over known
    terms.  Keys without a known term give no rows.  Classes with no training
    documents (prior 0) cannot win and are left out."""
    m = match_likelihoods(model, qterms, key)
    summed = m.groupBy(key, "label").agg(F.sum(F.col("qtf") * F.log(F.col("prob"))).alias("ll"))
    priors = F.broadcast(model.class_stats.where(F.col("prior") > 0).select("label", "prior"))
    return summed.join(priors, "label").select(
        key, "label", (F.log(F.col("prior")) + F.col("ll")).alias("log_score"))


def predict(score_table: DataFrame, keys: DataFrame, key: str = "request_id") -> DataFrame:
    """(key, label, log_score) for every key: best class (rounded score, ties
    to the lowest class), or -1 with a null score when nothing was known."""
    best = score_table.groupBy(key).agg(best_by_score("label", "log_score").alias("best"))
    out = keys.select(key).join(best, key, "left")
    return out.select(key, F.coalesce(F.col("best.label"), F.lit(NO_LABEL)).cast("int").alias("label"),
                      F.col("best.score").alias("log_score"))


def classify(model: NaiveBayesModel, qterms: DataFrame, keys: DataFrame,
             key: str = "request_id") -> DataFrame:
    return predict(scores(model, qterms, key), keys, key)


def indicative_terms(model: NaiveBayesModel, per_class: int = 20, classes=CLASSES) -> DataFrame:
    """(label, rank, term, n, lift): per class, the terms whose smoothed
    likelihood most exceeds their mean likelihood in the other classes,
    ``lift = ln prob(t, c) - ln mean_{c' != c} prob(t, c')``.  Only terms seen
    in the class count.  The per-class top list is a window limit, which
    Spark applies per partition before the shuffle, so no task holds a
    whole class's vocabulary."""
    lik = model.likelihoods
    wide = lik.groupBy("term").agg(*[F.max(F.when(F.col("label") == c, F.col("prob"))).alias(f"p_{c}")
                                     for c in classes])
    rows = lik.where(F.col("n") > 0).join(wide, "term")
    others = {c: [o for o in classes if o != c] for c in classes}
    other_mean = F.lit(None).cast("double")
    for c in classes:
        mean_c = sum((F.col(f"p_{o}") for o in others[c]), F.lit(0.0)) / F.lit(len(others[c]))
        other_mean = F.when(F.col("label") == c, mean_c).otherwise(other_mean)
    scored = rows.select("label", "term", "n", (F.log("prob") - F.log(other_mean)).alias("lift"))
    w = Window.partitionBy("label").orderBy(F.col("lift").desc(), F.col("term").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= per_class)
    return ranked.select("label", F.col("rank").cast("int").alias("rank"), "term", "n", "lift")
