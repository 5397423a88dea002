"""Mined negatives against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sentimill.llm import hard_negatives as hn


def brute_force(vectors, positives, negatives, share):
    dot = lambda a, b: sum(int(x) * int(y) for x, y in zip(a, b))
    found = []
    for anchor, (label, v) in vectors.items():
        if anchor % 10:
            continue
        scores = sorted((-dot(v, w), i, other) for i, (other, w) in vectors.items() if i != anchor)
        for score, positive, _ in [s for s in scores if s[2] == label][:positives]:
            hard = [(-s, i) for s, i, other in scores
                    if other != label and share * -score <= 100 * -s <= 100 * -score][:negatives]
            found += [(anchor, positive, rank, i, -score, s) for rank, (s, i) in enumerate(hard, 1)]
    return sorted(found)


def mined(vectors, spark, **options):
    rows = [(i, label, [float(x) for x in v], "more") for i, (label, v) in vectors.items()]
    rows += [(9000, None, [1.0, 2.0], ""), (9010, 1, None, ""), (9020, 1, [1.0, None], ""), (None, 1, [9.0, 9.0], ""),
             (9030, 1, [float("inf"), 0.0], "")]
    table = spark.createDataFrame(rows, "vec_id bigint, label int, vector array<double>, score string").repartition(5)
    return sorted(map(tuple, hn.hard_negatives(table, F.col("vec_id") % 10 == 0, **options).collect()))


def test_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    # Lengths of all sizes, many ties, one vector that a third of all rows have, short, zero and huge ones.
    vectors = {i: (int(rng.integers(0, 3)), (rng.integers(-9, 10, 6) * rng.choice([1, 1, 5, 40])).tolist())
               for i in range(300)}
    vectors |= {i: (i % 3, [4, 4, -2, 0, 7, 1]) for i in range(300, 450)}
    vectors |= {500: (1, [3]), 510: (1, [0] * 6), 511: (2, [0] * 6), 520: (2, [10**9] * 6), 521: (2, [10**9] * 6),
                522: (1, [10**9 - 1] * 6)}
    monkeypatch.setattr(hn, "TILE_ANCHORS", 20)
    assert mined(vectors, spark) == brute_force(vectors, 5, 5, 80)
    assert mined(vectors, spark, positives=2, negatives=3, share=50) == brute_force(vectors, 2, 3, 50)


def test_pruning_keeps_every_vector_that_reaches_the_floor():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-50, 51, (400, 5)).astype(float)
    lengths = np.linalg.norm(vectors, axis=1)
    bucket = hn.LengthBucket(np.arange(400), np.zeros(400), vectors, lengths)
    import pyarrow as pa

    rows = pa.table({"vec_id": np.arange(30), "label": np.zeros(30), "vector": [v.tolist() for v in vectors[:30]]})
    anchors = hn.Anchors(rows)
    scores = anchors.vectors @ vectors.T
    floor = np.sort(scores, axis=1)[:, -8]
    may = bucket.feasible(anchors, floor)
    assert may[scores >= floor[:, None]].all() and may.mean() < 0.5


def test_no_rows(spark):
    table = spark.createDataFrame([], "vec_id bigint, label int, vector array<double>")
    assert hn.hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
