"""Dropping lines that an earlier document already has.

The hashes of all lines seen so far are kept in sorted runs: bucketed tables,
each holding lines that no older run has.  A new batch of documents is
merge-joined against the runs, keeps what is new, and adds it as a run of its
own.  When a level has several runs they are compacted into one of the next,
so a batch meets few runs however many came before.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_folder
from .columns import unused_name

MIN_KEY_LENGTH = 10
BATCHES = 4
FAN_IN = 3
BLANKS = " \t\n\x0b\x0c\r"
HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The line without surrounding ASCII white space, A-Z lower-cased."""
    key = F.btrim(line, F.lit(BLANKS))
    # For text without other characters than ASCII, lower() changes just A-Z, and is faster.
    return F.when(F.length(key) == F.octet_length(key), F.lower(key)) \
        .otherwise(F.translate(key, string.ascii_uppercase, string.ascii_lowercase))


def line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    """``id``, ``row``, ``line`` (from 0) and a 128-bit hash of the key, for
    every line whose key has at least ``min_length`` characters."""
    return docs.select("id", "row", F.posexplode(F.split("text", "\n")).alias("line", "text")) \
        .select("id", "row", "line", line_key(F.col("text")).alias("key")).where(F.length("key") >= min_length) \
        .select("id", "row", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


class LineRuns:
    """The levelled runs: distinct line hashes with the smallest document that has each."""

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = FAN_IN):
        self.spark, self.folder, self.fan_in = spark, folder, fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def add(self, rows: DataFrame, level: int = 0) -> DataFrame:
        """Write a run, sorted by hash within buckets, and return it."""
        name = f"line_run_{uuid.uuid4().hex}"
        rows.repartition(self.buckets, *HASH).write.bucketBy(self.buckets, *HASH).sortBy(*HASH) \
            .option("path", f"{self.folder}/{name}").saveAsTable(name)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)
        return self.spark.table(name)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """The rows whose hash no run has."""
        for name in (n for level in self.levels for n in level):
            rows = rows.join(self.spark.table(name).select(*HASH).hint("merge"), HASH, "left_anti")
        return rows

    def compact(self) -> None:
        """Merge each level that is full into one run of the next."""
        for level in range(len(self.levels)):
            names = self.levels[level]
            if len(names) >= self.fan_in:
                merged = self.spark.table(names[0])
                for name in names[1:]:
                    merged = merged.unionByName(self.spark.table(name))
                self.add(merged, level + 1)
                self.levels[level] = []
                self._forget(names)

    def close(self) -> None:
        """Take the runs' names out of the catalog; their files stay."""
        self._forget([n for level in self.levels for n in level])

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_length: int = MIN_KEY_LENGTH, batches: int = BATCHES) -> DataFrame:
    """Keep each repeated line only in the document with the smallest id.

    All columns stay.  ``text_col`` holds the remaining lines, joined by line
    feeds, and ``n_lines`` (before dropping) and ``n_dropped`` are added or
    replaced.  Lines are the same if their keys are (see ``line_key``); lines
    with shorter keys always stay, and so do repeats within the document that
    keeps the line.  Null text counts as one empty line.  Rows with the same id
    are one document, whose texts may differ; rows with a null id are documents of
    their own and come after all others.  Documents are taken in
    ``batches`` id ranges of like size, in ascending order.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "line-dedup")
    # Lines are dropped by a number stored with each row: ids may be null or repeated.
    docs = docs.drop("n_lines", "n_dropped")
    row, gone = unused_name(docs, "row"), unused_name(docs, "gone")
    docs.withColumn(text_col, F.coalesce(text_col, F.lit(""))).withColumn(row, F.monotonically_increasing_id()) \
        .write.parquet(f"{folder}/documents")
    docs = spark.read.parquet(f"{folder}/documents")
    texts = docs.select(F.col(id_col).alias("id"), F.col(row).alias("row"), F.col(text_col).alias("text"))
    runs = LineRuns(spark, f"{folder}/runs")
    try:
        drop_seen_lines(texts, runs, folder, min_length, batches)
    finally:
        runs.close()
    dropped = spark.read.parquet(f"{folder}/dropped").select(F.col("row").alias(row), F.col("gone").alias(gone))
    lines = F.split(text_col, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    split = unused_name(docs, "lines")
    rest = F.array_join(F.transform(kept, lambda i: F.get(F.col(split), i)), "\n")
    # Merged at every size: with a broadcast, small inputs would say nothing about what large ones move.
    return docs.join(dropped.hint("merge"), row, "left") \
        .withColumn(split, F.when(F.col(gone).isNotNull(), lines)) \
        .withColumn("n_lines", F.size(lines).cast("bigint")) \
        .withColumn("n_dropped", F.coalesce(F.size(gone), F.lit(0)).cast("bigint")) \
        .withColumn(text_col, F.when(F.col(gone).isNotNull(), rest).otherwise(F.col(text_col))) \
        .drop(row, gone, split)


def drop_seen_lines(texts: DataFrame, runs: LineRuns, folder: str, min_length: int, batches: int) -> None:
    """Write the numbers of the lines that each row of ``id``, ``row`` and ``text`` loses to ``folder/dropped``."""
    spark = texts.sparkSession
    unnamed = F.when(F.col("id").isNull(), F.col("row"))
    shares = [i / batches for i in range(1, batches)]
    bounds = (texts.agg(F.percentile_approx("id", shares, 1000)).first()[0] or []) if shares else []
    bounds = sorted(set(bounds))
    for number in range(len(bounds) + 1):
        low = F.col("id") > bounds[number - 1] if number else F.lit(True)
        high = F.col("id") <= bounds[number] if number < len(bounds) else F.lit(True)
        within = (low & high) | F.col("id").isNull() if number == len(bounds) else low & high
        place = f"{folder}/{number}"
        line_hashes(texts.where(within), min_length).write.parquet(f"{place}/lines")
        lines = spark.read.parquet(f"{place}/lines")
        runs.compact()
        first = lines.groupBy(*HASH).agg(F.min("id").alias("owner"), F.min(unnamed).alias("owner_row"))
        new = runs.add(runs.unseen(first))
        # A line stays in the document that brought it; joined with the owner, a line of many documents is no hot key.
        new = new.select(F.col("h1").alias("o1"), F.col("h2").alias("o2"), "owner",
                         F.when(F.col("owner").isNull(), F.col("owner_row")).alias("owner_row"))
        lines.join(new, (F.col("h1") == F.col("o1")) & (F.col("h2") == F.col("o2"))
                   & F.col("id").eqNullSafe(F.col("owner")) & unnamed.eqNullSafe(F.col("owner_row")), "left_anti") \
            .groupBy("row").agg(F.collect_set("line").alias("gone")).write.parquet(f"{folder}/dropped/batch={number}")
