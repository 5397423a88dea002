"""From raw documents to packed training sequences, in five stages.

Every stage is a function of (spark, docs, data_dir) over all documents that
the stage before it kept; all but the last return the columns of the
``documents`` table.  ``run`` writes each stage's result as Parquet in the
shared folder and hands the written table to the next, so lost executors cost
one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.llm import jobs, language_id, line_dedup, simhash, toxicity
from sentimill.llm.columns import unused_name
from sentimill.session import read_table, work_folder


def beside(docs: DataFrame, added: tuple[str, ...], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a stage that adds the columns ``added``, and return the columns of ``docs``: its own of those names too."""
    own, apart = {}, docs
    for name in [c for c in docs.columns if c.lower() in added]:
        own[name] = unused_name(apart, name + "_")
        apart = apart.withColumnRenamed(name, own[name])
    return stage(apart).select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null or has no letter; others without ``lang`` get the language found."""
    known = language_id.learn_filter(docs)
    if not known.languages:
        return docs.where(F.col("text").rlike(language_id.LETTER))
    return beside(docs, ("lang_pred", "score"), lambda rows: language_id.identify(rows, known)
                  .where(F.col("lang_pred") != language_id.UNKNOWN)
                  .withColumn("lang", F.coalesce("lang", "lang_pred")))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model marks."""
    model = jobs.toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return beside(docs, ("toxicity",), lambda rows: toxicity.score_toxicity(rows, model)
                  .where(F.col("toxicity") < toxicity.THRESHOLD))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document has; ``n_chars`` follows the text."""
    return beside(docs, ("n_lines", "n_dropped"), lambda rows: line_dedup.drop_repeated_lines(rows)
                  .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    One row of each group stays, also where ids are repeated or null; null ids come last.
    """
    folder, row = work_folder(spark, "numbered-documents"), unused_name(docs, "row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = simhash.near_duplicate_groups(rows, id_col=row).join(rows.select(row, "doc_id"), row) \
        .groupBy("component_id").agg(F.min_by(row, order).alias(row))
    return rows.join(kept, row, "left_semi").drop(row)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return jobs.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", identify_language),
    ("toxicity", drop_toxic),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    folder = work_folder(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
