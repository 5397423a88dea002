"""Matching request terms to postings, summing scores and ranking hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rounded
from ..session import work_folder

MATCHES_PER_TASK = 1_000_000


def match_postings(index: DataFrame, qterms: DataFrame, doc_keys: list[str], key: str = "request_id",
                   index_term: str = "term") -> DataFrame:
    """Postings whose ``index_term`` equals a request term.

    ``qterms`` holds (key, term).  For case-insensitive search pass an index
    column that holds the folded term (``term_key``) and folded request terms;
    every case variant in the index then matches once.

    Only postings with a requested term are sent, once and by document.  Each
    then meets the list of requests for its term, so frequent terms are
    spread over all tasks and a document's matches are already together when
    they are summed.  The matches are counted first, so that no task has to sum
    many more than ``MATCHES_PER_TASK``.  The lists are written first: knowing
    their size, Spark brings them to the postings while they are small.
    """
    spark = qterms.sparkSession
    folder = work_folder(spark, "requested-terms")
    qterms.groupBy(F.col("term").alias("_qterm")).agg(F.collect_list(key).alias("_asked")).write.parquet(folder)
    asked = spark.read.parquet(folder)
    requested = index[index_term] == asked["_qterm"]
    matches = index.join(asked, requested).agg(F.sum(F.size("_asked"))).first()[0] or 0
    found = index.join(asked, requested, "left_semi").repartition(1 + matches // MATCHES_PER_TASK, *doc_keys)
    return found.join(asked, F.col(index_term) == F.col("_qterm")) \
        .select(*index.columns, F.explode("_asked").alias(key))


def search_scores(matches: DataFrame, key: str, doc_keys: list[str]) -> DataFrame:
    """(key, doc keys, score): sum of matched weights (not a cosine)."""
    return matches.groupBy(key, *doc_keys).agg(F.sum("tfidf").alias("score"))


def rank_hits(scores: DataFrame, key: str, doc_keys: list[str], k: int | None = None) -> DataFrame:
    """Number each key's hits from 1: rounded score descending, then the
    document keys ascending.  With ``k`` only the first ``k`` stay.

    With ``k`` set, Spark plans a per-partition limit before the shuffle
    (WindowGroupLimit), so a request matching much of the corpus still sends
    only ``k`` rows per partition to its final task; without ``k`` the
    ranking is range-partitioned (:func:`rank_all_hits`).
    """
    if k is None:
        return rank_all_hits(scores, key, doc_keys)
    order = [rounded("score").desc()] + [F.col(c).asc() for c in doc_keys]
    w = Window.partitionBy(key).orderBy(*order)
    return scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def rank_all_hits(scores: DataFrame, key: str, doc_keys: list[str]) -> DataFrame:
    """Rank every hit of every key without gathering a key's hits in one task.

    The hits are range-partitioned on (key, rounded score descending, document
    keys), so a key matching much of the corpus spreads over many ordered
    partitions.  They are written in that order with their place in it, and a
    small table of runs, one row per partition and key, says where a key's hits
    start in a partition and how many it has in earlier ones.
    """
    spark, folder = scores.sparkSession, work_folder(scores.sparkSession, "ordered-hits")
    order = [F.col(key).asc(), F.col("_r").desc()] + [F.col(c).asc() for c in doc_keys]
    scores.withColumn("_r", rounded("score")).repartitionByRange(*order).sortWithinPartitions(*order).drop("_r") \
        .withColumn("_place", F.monotonically_increasing_id()).write.parquet(f"{folder}/hits")
    # The upper bits of a place are the number of its partition.
    ordered = spark.read.parquet(f"{folder}/hits").withColumn("_part", F.shiftright("_place", 33))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ordered.groupBy("_part", key).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n")) \
        .select("_part", key, (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1 - F.col("_first")).alias("_shift")) \
        .write.parquet(f"{folder}/runs")
    return ordered.join(spark.read.parquet(f"{folder}/runs"), ["_part", key]) \
        .withColumn("rank", F.col("_place") + F.col("_shift")).drop("_part", "_place", "_shift")
