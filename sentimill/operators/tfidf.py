"""Term frequencies, document frequencies and TF-IDF postings.

Weights are ``(1 + log10 tf) * log10(1 + N div df)`` with no length
normalisation; ``integer_ratio=False`` replaces the integer division by an
exact one.  Document frequency is an aggregate joined back to the postings,
never a window over the term: a window would put every posting of a frequent
term into one task, while the aggregate combines map-side and the join is
split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def term_counts(tokens: DataFrame, doc_keys: list[str]) -> DataFrame:
    """(doc keys, term, tf): occurrences of each term in each document."""
    return tokens.groupBy(*doc_keys, "term").agg(F.count(F.lit(1)).alias("tf"))


def log_tf(tf) -> Column:
    c = F.col(tf) if isinstance(tf, str) else tf
    return F.lit(1.0) + F.log10(c)


def with_log_tf(counts: DataFrame) -> DataFrame:
    return counts.withColumn("log_tf", log_tf("tf"))


def document_frequency(counts: DataFrame) -> DataFrame:
    """(term, df) from per-document counts (one row per document and term)."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def idf(n_docs: int, df="df", integer_ratio: bool = True) -> Column:
    """``log10(1 + N div df)``, or with the exact ratio."""
    d = F.col(df) if isinstance(df, str) else df
    n = F.lit(int(n_docs)).cast("bigint")
    ratio = F.floor(n / d) if integer_ratio else n / d
    return F.log10(F.lit(1.0) + ratio)


def tfidf_postings(counts: DataFrame, n_docs: int, integer_ratio: bool = True) -> DataFrame:
    """Join document frequencies to the counts and weight every posting.

    Returns the count columns plus ``df`` and ``tfidf``.
    """
    dfs = document_frequency(counts)
    out = counts.join(dfs, "term")
    return out.withColumn("tfidf", log_tf("tf") * idf(n_docs, "df", integer_ratio))
