"""Extra columns named like the operators' own, texts that share a simple hash, and many small shards."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from sentimill.llm import fingerprints, language_id, line_dedup, packing, piece_matching, simhash, token_ids, toxicity

OWN_NAMES = ["_id", "id", "_letters", "letters", "gone", "_lines", "lines", "_row", "row", "Row_", "line", "h1", "n",
             "size", "part", "lang_pred", "score", "toxicity", "n_lines", "n_dropped", "fingerprint", "component_id"]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def twins(steps: int = 10) -> list[str]:
    """Two texts in Thue-Morse order: sums of letter keys times powers of a number are equal for both."""
    order = [0]
    for _ in range(steps):
        order += [1 - x for x in order]
    return ["".join("ab"[x] for x in order), "".join("ba"[x] for x in order)]


def test_texts_with_one_hash_keep_their_own_ids():
    texts = [*twins(), "x", " ".join(twins()), *reversed(twins())]
    for own, plain in [(token_ids.WordEncoder(tokenizer_path(name)), None) for name in
                       ("byte_bpe_50k.json", "word_bpe_49k.json")] + [
                           (piece_matching.PieceMatcher(tokenizer_path("piece_bpe_32k.model")), "pieces")]:
        if plain:
            from sentencepiece import SentencePieceProcessor

            expected = [SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model")).encode(t) for t in texts]
        else:
            expected = [own.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        for _ in range(2):
            ids, sizes = own.encode(pa.array(texts))
            assert sizes.tolist() == [len(e) for e in expected]
            assert ids.tolist() == [i for e in expected for i in e]
    prints, _, likeness = fingerprints.compare(twins(), list(reversed(twins())))
    assert prints[0] != prints[1] and likeness.max() < 1


def test_columns_named_like_the_operators_own(spark):
    # Made-up documents: two languages, a repeated line, a copy, and texts without letters or language.
    rows = [(i, ("kalo mitu kalo\nshared line of words\n" if i % 2 else "schern ulmorg schern\n") + f"own {i} words {i * i}",
             (None, "xa")[i > 8] if i % 2 else "xb", 7) for i in range(60)] + [(100, "12 !", "xb", 1), (101, None, "xa", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_chars int") \
        .withColumns({name: F.lit(f"own {name}") for name in OWN_NAMES if name != "row"} | {"row": F.lit("own row")})
    known = language_id.learn_filter(docs)
    assert known.languages == ["xa", "xb"]
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id: r.lang for r in kept.collect()} == {i: "xa" if i % 2 else "xb" for i in range(60)}
    lines = corpus_pipeline.drop_repeated_lines(spark, kept, "")
    distinct = corpus_pipeline.drop_near_duplicates(spark, lines, "")
    for table in (lines, distinct):
        assert table.columns == docs.columns
        for row in table.collect():
            assert all(row[name] == f"own {name}" for name in OWN_NAMES)
            assert ("shared line" in row.text) == (row.doc_id == 1)
    model = toxicity.learn_toxicity(docs.withColumn("toxic", F.lit(0)))
    assert toxicity.score_toxicity(docs, model).count() == len(rows)
    assert {c for c in line_dedup.drop_repeated_lines(docs).columns} == set(docs.columns)
    pieces = docs.withColumn("length", F.lit(30))
    assert set(packing.pack(pieces, 64).columns) == {*pieces.columns, "sequence_id", "offset", "least_sequences"}


def test_runs_exchange_pieces_while_that_saves_sequences(spark):
    rng = np.random.default_rng(2)
    lengths = [int(x) for x in rng.integers(1, 65, 3000)]
    table = spark.createDataFrame([(x,) for x in lengths], "length int")
    placed = packing.pack(table, 64, per_run=50).collect()
    alone = sum(packing.best_fit(np.array(lengths[i:i + 50]), 64)[0].max() + 1 for i in range(0, 3000, 50))
    used = len({r.sequence_id for r in placed})
    assert placed[0].least_sequences <= used < alone - 20


def test_shards_stay_small_with_a_small_sample(spark, monkeypatch):
    values = np.random.default_rng(1).integers(0, 2**63, 20_000)
    table = spark.createDataFrame([(int(v),) for v in values], "fingerprint bigint")
    seen = {}
    real = simhash.VantageTree.__init__

    def kept(self, sample, depth):
        real(self, sample, depth)
        seen["tree"] = self

    monkeypatch.setattr(simhash.VantageTree, "__init__", kept)
    simhash.links(table, 2, shard_members=100, sample=10)
    _, shard, home = seen["tree"].visits(values.view(np.uint64), 2)
    sizes = np.bincount(shard[home])
    assert sizes.sum() == len(values) and sizes.max() < 1000
