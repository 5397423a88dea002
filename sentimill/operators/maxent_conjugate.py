"""Maximum-entropy training until the log-likelihood has settled.

Iterative scaling divides every step by the token total of the longest
document, so one long document makes all gains small and says nothing about how
far the weights are from settled.  Here the weights move along conjugate
gradients instead, scaled by each feature's observed count, and a line search
over the documents' scores finds the length of each step.

Each round sends weights and directions to the blocks of documents, picks the
step by the log-likelihoods that come back, and then asks them for the next
gradient.  Finished rounds are written, so a restarted run goes on after the
last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import CLASSES
from ..sources.models import read_options, write_options
from . import maxent as me
from .document_blocks import DocumentBlocks, save_blocks
from .maxent_blocks import expected_counts, logliks

FIRST_STEP = 1 / 8
LEAST_STEP = 1e-12


def _best_step(blocks: DocumentBlocks, state: DataFrame, steps: list[float], classes) -> tuple[float, float]:
    """(log-likelihood, step) of the best of ``steps``."""
    return max(((value, step) for step, value in logliks(blocks, state, steps, classes).items()), default=(0.0, 0.0))


def _directed(state: DataFrame, classes) -> DataFrame:
    """``state`` with the direction ``d_c`` of the next step: the scaled
    gradient, plus as much of the last direction as keeps the two conjugate."""
    scaled = {c: F.col(f"g_{c}") / F.col(f"o_{c}") for c in classes}

    def total(term):
        return F.sum(sum((F.coalesce(term(c), F.lit(0.0)) for c in classes), F.lit(0.0)))

    row = state.agg(
        total(lambda c: scaled[c] * (F.col(f"g_{c}") - F.col(f"h_{c}"))).alias("change"),
        total(lambda c: F.col(f"h_{c}") * F.col(f"h_{c}") / F.col(f"o_{c}")).alias("before"),
        total(lambda c: scaled[c] * F.col(f"g_{c}")).alias("slope"),
        total(lambda c: F.col(f"d_{c}") * F.col(f"g_{c}")).alias("last")).first()
    share = max(0.0, row["change"] / row["before"]) if row["before"] else 0.0
    if row["slope"] is not None and row["slope"] + share * row["last"] <= 0:
        share = 0.0  # it would lead downhill
    return state.withColumns({f"d_{c}": scaled[c] + F.lit(share) * F.col(f"d_{c}") for c in classes})


def train_until_settled(docs: DataFrame, counts: DataFrame, folder: str, tol: float, classes=CLASSES) -> me.GisResult:
    """Train until a round gains less than ``tol`` of log-likelihood per document,
    however many rounds that takes.

    Where words tell the classes apart completely, the log-likelihood rises
    towards 0 for ever, but by less and less, so training ends there too.

    ``docs`` and ``counts`` are those of ``maxent.gis_counts``.
    """
    spark = counts.sparkSession
    folder = f"{folder}/settled-{me._inputs_digest(docs, counts, tol, classes)}"
    done = me._finished_rounds(spark, folder)
    if not done:
        save_blocks(docs, f"{folder}/documents")
    blocks, documents = DocumentBlocks.load(spark, f"{folder}/documents").kept(), docs.count()
    if done:
        state = spark.read.parquet(me._round_path(folder, done[-1]))
        progress = read_options(spark, me._round_path(folder, done[-1]) + "_progress")
        values, step = progress["logliks"], progress["step"]
    else:
        start = me.initial_state(counts, classes)
        state = start.withColumns({f"{name}_{c}": F.col(f"w_{c}") for name in "gd" for c in classes})
        values, step = [], FIRST_STEP
    while len(values) < 2 or values[-1] - values[-2] > tol * documents:
        if values:
            state = _directed(state, classes)
            state.write.mode("overwrite").parquet(f"{folder}/directed={len(values):04d}")
            state = spark.read.parquet(f"{folder}/directed={len(values):04d}")
        value, taken = _best_step(blocks, state, [step * 2.0**k for k in range(-6, 7)] if values else [0.0], classes)
        while values and value <= values[-1] and step > LEAST_STEP:
            step /= 2.0**12
            value, taken = _best_step(blocks, state, [step * 2.0**k for k in range(-6, 7)], classes)
        if values and value <= values[-1]:
            value, taken = values[-1], 0.0  # no step gains anything
        step = taken or step
        values.append(value)
        state = state.withColumns({f"w_{c}": F.col(f"w_{c}") + F.lit(taken) * F.col(f"d_{c}") for c in classes})
        expected = expected_counts(blocks, state, classes)
        path = me._round_path(folder, len(values) - 1)
        write_options(spark, f"{path}_progress", {"logliks": values, "step": step})
        state.join(expected, "term").select(
            "term", *[f"{name}_{c}" for name in "odw" for c in classes],
            *[F.when(F.col(f"w_{c}").isNotNull(), F.col(f"o_{c}") - F.col(f"e_{c}")).alias(f"g_{c}") for c in classes],
            *[F.col(f"g_{c}").alias(f"h_{c}") for c in classes]).write.mode("overwrite").parquet(path)
        state = spark.read.parquet(path)
    blocks.documents.unpersist()
    return me.GisResult(me.weights_table(state, classes), list(enumerate(values)), len(values) - 1, folder)
