"""Class codes, sentiment names and tie-safe comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class codes of the tweet archive: 0 negative, 2 neutral, 4 positive.
CLASSES = (0, 2, 4)
CLASS_NAMES = {0: "negative", 2: "neutral", 4: "positive"}
# Label given when a document has no evidence at all (no known word, no neighbour).
NO_LABEL = -1
# Scores are compared after rounding to this many places so that floating
# point noise never decides a ranking or a class.
SCORE_PLACES = 9


def sentiment_name(label) -> Column:
    """'negative' / 'neutral' / 'positive' for 0 / 2 / 4, else null."""
    c = F.col(label) if isinstance(label, str) else label
    expr = F.lit(None).cast("string")
    for code, name in CLASS_NAMES.items():
        expr = F.when(c == code, F.lit(name)).otherwise(expr)
    return expr


def mean_sentiment(mean_score, threshold: float = 1.0) -> Column:
    """Valence label: above ``threshold`` positive, below ``-threshold``
    negative, otherwise neutral; null when there is no score."""
    c = F.col(mean_score) if isinstance(mean_score, str) else mean_score
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c > threshold, "positive")
            .when(c < -threshold, "negative")
            .otherwise("neutral"))


def sentiment_code(name) -> Column:
    """Inverse of :func:`sentiment_name`."""
    c = F.col(name) if isinstance(name, str) else name
    return (F.when(c == "negative", 0).when(c == "neutral", 2)
            .when(c == "positive", 4).otherwise(F.lit(None).cast("int")))


def rounded(c) -> Column:
    return F.round(F.col(c) if isinstance(c, str) else c, SCORE_PLACES)


def best_by_score(label: str, score: str) -> Column:
    """Aggregate picking the struct(label, score) with the largest rounded
    score, ties to the lowest label.  Use inside ``groupBy().agg``."""
    return F.max_by(F.struct(F.col(label).alias("label"), F.col(score).alias("score")),
                    F.struct(rounded(score), -F.col(label)))
