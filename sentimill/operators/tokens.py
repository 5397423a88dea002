"""Training documents, tokens, stop words and request terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import CLASSES, boundary_tokens, clean_text, space_tokens, trim_white


def training_documents(tweets: DataFrame, classes=CLASSES) -> DataFrame:
    """Distinct (tweet_id, label, text) rows whose label is one of ``classes``.

    Null text counts as empty.  Exact repeats collapse to one document while a
    tweet annotated with two labels stays two documents.  Rows with any other
    or a null label are left out, so they add to no count or vocabulary.
    """
    return (tweets.where(F.col("label").isin(list(classes)))
            .select("tweet_id", "label", F.coalesce(F.col("text"), F.lit("")).alias("text"))
            .distinct())


def merged_documents(tweets: DataFrame, classes=CLASSES) -> DataFrame:
    """(tweet_id, label, texts, text): training documents, those sharing id and label merged.

    ``texts`` says how many documents were merged, ``text`` has their texts on
    lines of their own.  Rows of one document are then in one place, so its
    words can be counted without sending them anywhere.
    """
    return (tweets.where(F.col("label").isin(list(classes)))
            .groupBy("tweet_id", "label").agg(F.collect_set(F.coalesce(F.col("text"), F.lit(""))).alias("texts"))
            .select("tweet_id", "label", F.size("texts").alias("texts"), F.array_join("texts", "\n").alias("text")))


def counted_words(text: str = "text", lowercase: bool = False) -> Column:
    """Array of (term, tf): the words of cleaned text with their occurrences.  Null text has none."""
    cleaned = F.lower(clean_text(text)) if lowercase else clean_text(text)

    def runs(words: Column) -> Column:
        # Equal words stand together in the sorted array; a run ends where the next begins.
        starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1),
                          lambda i: (i == 0) | (F.get(words, i) != F.get(words, i - 1)))
        return F.element_at(F.transform(F.array(starts), lambda starts: F.transform(starts, lambda i, n: F.struct(
            F.get(words, i).alias("term"),
            (F.coalesce(F.get(starts, n + 1), F.size(words)) - i).cast("bigint").alias("tf")))), 1)

    # The one-element arrays keep what is computed once from being repeated for every word.
    return F.flatten(F.transform(F.filter(F.array(F.sort_array(space_tokens(cleaned))), lambda words: F.size(words) > 0), runs))


def lowered_words(text: str = "text") -> Column:
    """The words of cleaned, lower-cased text with one blank between them."""
    return F.array_join(space_tokens(F.lower(clean_text(text))), " ")


def space_tokenize(docs: DataFrame, keys: list[str], text: str = "text",
                   lowercase: bool = False) -> DataFrame:
    """One row per token occurrence of cleaned text split at spaces."""
    term = F.explode(space_tokens(clean_text(text))).alias("term")
    out = docs.select(*keys, term)
    if lowercase:
        out = out.withColumn("term", F.lower("term"))
    return out


def boundary_tokenize(docs: DataFrame, keys: list[str], text: str = "content") -> DataFrame:
    """One row per word or punctuation-run token of raw text."""
    return docs.select(*keys, F.explode(boundary_tokens(text)).alias("term"))


def stop_values(stop_terms: DataFrame, case_sensitive: bool) -> DataFrame:
    """Distinct stop keys: the terms as written, or lower-cased."""
    key = F.col("term") if case_sensitive else F.lower("term")
    return stop_terms.select(key.alias("stop")).where(F.col("stop").isNotNull()).distinct()


def remove_stopwords(tokens: DataFrame, stop_terms: DataFrame, case_sensitive: bool,
                     term: str = "term") -> DataFrame:
    """Drop tokens found in the stop list, by exact case or ignoring case.

    Repeated tokens stay repeated (unlike ``array_except``).  Spark sends a
    small stop list to every task and merges a large one.
    """
    stops = stop_values(stop_terms, case_sensitive)
    key: Column = F.col(term) if case_sensitive else F.lower(term)
    return tokens.join(stops, key == F.col("stop"), "left_anti")


def document_words(tweets: DataFrame, folder: str, lowercase: bool = False) -> DataFrame:
    """(tweet_id, label, texts, words) of :func:`merged_documents`, written to ``folder``: archives are cleaned once,
    however often their words are read."""
    merged_documents(tweets).select("tweet_id", "label", "texts", counted_words(lowercase=lowercase).alias("words")) \
        .write.parquet(folder)
    return tweets.sparkSession.read.parquet(folder)


def nb_tokens(docs: DataFrame, stop_terms: DataFrame, keys=("tweet_id", "label"),
              lowercase: bool = True) -> DataFrame:
    """Naive Bayes tokens: cleaned, split, stop words removed ignoring case,
    lower-cased unless ``lowercase`` is false (then case is kept)."""
    tokens = space_tokenize(docs, list(keys))
    tokens = remove_stopwords(tokens, stop_terms, case_sensitive=False)
    return tokens.withColumn("term", F.lower("term")) if lowercase else tokens


def knn_tokens(docs: DataFrame, stop_terms: DataFrame, keys=("tweet_id", "label")) -> DataFrame:
    """Nearest-neighbour index tokens: cleaned, split, exact-case stop words out."""
    return remove_stopwords(space_tokenize(docs, list(keys)), stop_terms, case_sensitive=True)


# ---------------------------------------------------------------- requests

def _args_terms(requests: DataFrame, key: str, args: str) -> DataFrame:
    return requests.select(key, F.explode(args).alias("term"))


def nb_query_terms(requests: DataFrame, key: str = "request_id", args: str = "args") -> DataFrame:
    """(key, term, qtf): args joined by spaces, cleaned, lower-cased, split."""
    joined = F.array_join(F.col(args), " ")
    tokens = requests.select(key, F.explode(space_tokens(clean_text(joined))).alias("term"))
    return (tokens.withColumn("term", F.lower("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("qtf")))


def text_query_terms(docs: DataFrame, key: str, text: str = "text", distinct: bool = False) -> DataFrame:
    """Query terms of free text: cleaned, split at spaces, lower-cased.

    With ``distinct`` each term appears once per key; otherwise ``qtf``
    counts repeats.
    """
    tokens = docs.select(key, F.explode(space_tokens(clean_text(text))).alias("term"))
    tokens = tokens.withColumn("term", F.lower("term"))
    if distinct:
        return tokens.distinct()
    return tokens.groupBy(key, "term").agg(F.count(F.lit(1)).alias("qtf"))


def folded_query_terms(requests: DataFrame, key: str = "request_id", args: str = "args") -> DataFrame:
    """(key, term): each element trimmed and lower-cased, empties dropped,
    distinct.  Phrases and punctuation stay inside one term."""
    t = _args_terms(requests, key, args)
    t = t.select(key, F.lower(trim_white("term")).alias("term"))
    return t.where(F.col("term") != "").distinct()


def exact_query_terms(requests: DataFrame, key: str = "request_id", args: str = "args") -> DataFrame:
    """(key, term): each element as written, empty strings dropped, distinct."""
    t = _args_terms(requests, key, args)
    return t.where(F.col("term") != "").distinct()
