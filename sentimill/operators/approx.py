"""Bounded-memory estimates: vocabulary size and heavy-hitter terms.

Both run as ordinary Spark aggregates whose partial states are fixed-size
sketches, so the memory per task does not grow with the data and partial
results merge across partitions before one small final step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation for vocabulary estimates: 0.5%
# (2^16 registers), so a 2% error is four standard deviations away.
VOCAB_RSD = 0.005
# Frequent-items sketch size.  The sketch's error bound is 3.5 / size of the
# total count, here 5.3e-5 of all tokens.
TOP_K_TRACKED = 65_536


def vocabulary_estimate(tokens: DataFrame, term: str = "term", rsd: float = VOCAB_RSD) -> DataFrame:
    """One row (terms_est): HyperLogLog++ estimate of distinct terms.

    Order- and duplicate-insensitive by construction.
    """
    return tokens.agg(F.approx_count_distinct(term, rsd).cast("bigint").alias("terms_est"))


def heavy_hitters(tokens: DataFrame, support: float = 0.001, term: str = "term",
                  tracked: int = TOP_K_TRACKED) -> DataFrame:
    """(term, est_count) for terms whose share of all tokens is about
    ``support`` or more, from one pass with a frequent-items sketch.

    Terms at or above ``support`` are always reported and terms below half
    of it never are: the sketch error is far below ``support / 4``, and the
    cut-off sits at ``0.75 * support``.  At most ``1 / (0.75 * support)``
    terms can pass, which bounds the reported list.
    """
    max_report = int(1.0 / (0.75 * support)) + 1
    agg = tokens.agg(F.count(F.lit(1)).alias("total"),
                     F.expr(f"approx_top_k({term}, {max_report}, {int(tracked)})").alias("top"))
    items = agg.select("total", F.explode("top").alias("x"))
    return (items.where(F.col("x.count") >= F.lit(0.75 * support) * F.col("total"))
            .select(F.col("x.item").alias("term"), F.col("x.count").cast("bigint").alias("est_count")))
