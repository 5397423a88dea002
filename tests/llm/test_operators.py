"""Each operator against a brute-force version or a round trip, on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from sentimill.llm import (
    fingerprints, jobs, language_id, line_dedup, packing, piece_matching, simhash, token_ids, toxicity, vector_search, warc)

DOCS = "doc_id bigint, text string"
# Invented texts: white space of all kinds, empty and null ones, repeats, other scripts.
ODD = [
    (1, "One line of text here\nsame words again, same words\n"), (2, None), (3, ""), (4, "  \t\n  "), (5, "a"),
    (6, "ONE LINE of text here \n\n  x  y"), (7, "one two three four five six"), (8, "One two  three four five six"),
    (9, "été à la plage … 日本語 \U0001d54f"), (10, "it's I'll \x01 b \x1c c <|endoftext|> d"), (11, "word " * 3000),
    (12, "nobreaks" * 2000), (13, None), (14, "one two three four five six"),
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, DOCS).repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_equals_plain_encoding(name):
    own = token_ids.WordEncoder(tokenizer_path(name), limit=50)
    rng = random.Random(3)
    texts = [t for _, t in ODD] + ["".join(rng.choices("ab c\n\t.é' ", k=40)) for _ in range(300)]
    ids, sizes = own.encode(pa.array(texts, pa.string()))
    expected = [own.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sizes.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_elias_fano_select():
    rng = np.random.default_rng(1)
    for values in ([0], [5, 5, 5], [], np.sort(rng.integers(0, 10**6, 500)), np.arange(300)):
        made = token_ids.EliasFano.encode(np.array(values, np.int64))
        assert made.select(np.arange(len(values))).tolist() == list(values)
        assert [int(made.select(i)) for i in range(len(values))] == list(values)
        with pytest.raises(IndexError):
            made.select(len(values))


def test_token_table_round_trip(spark, docs, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    token_ids.write_token_table(docs, str(tmp_path / "t"), path)
    rows = token_ids.read_token_table(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    plain, start = token_ids.WordEncoder(path).tokenizer, 0
    for row, (doc_id, text) in zip(rows, ODD, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    token_ids.write_token_table(docs.limit(0), str(tmp_path / "none"), path)
    assert token_ids.read_token_table(spark, str(tmp_path / "none")).count() == 0


def test_packing_is_gapless_and_whole(spark, docs):
    pieces = packing.document_pieces(docs, tokenizer_path("word_bpe_49k.json"), 64).cache()
    placed = packing.pack(pieces, 64, per_run=20).collect()
    assert sorted((r.doc_id, r.piece, r.length) for r in placed) == sorted(
        (r.doc_id, r.piece, r.length) for r in pieces.collect())
    sequences = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    lengths = np.array([r.length for r in placed])
    assert packing.least_bins(lengths, 64) <= len(sequences) <= packing.least_bins(lengths, 64) + 1
    assert {r.least_sequences for r in placed} == {packing.least_bins(lengths, 64)}
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_packing_keeps_repeated_and_unnamed_rows(spark):
    rows = [(None, 0, 30)] * 40 + [(1, 0, 20)] * 40 + [(2, 0, 64), (2, 1, 3)]
    placed = packing.pack(spark.createDataFrame(rows, "doc_id bigint, piece int, length bigint"), 64, per_run=10).collect()
    assert sorted((r.doc_id or 0, r.piece, r.length) for r in placed) == sorted((d or 0, p, n) for d, p, n in rows)
    assert len({(r.sequence_id, r.offset) for r in placed}) == len(rows)


def test_pipeline_keeps_a_repeated_document_once(spark):
    text = "the same invented words in every one of these rows"
    docs = spark.createDataFrame([(3, text), (3, text), (7, text), (8, "something else is said here, once")], DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [3, 8]


def test_pipeline_keeps_one_of_near_duplicates_without_ids(spark):
    # Invented texts; they differ in letter case and white space only, so their fingerprints are equal.
    first, second = "some invented words that come again", "other words that were made up here"
    rows = [(None, first), (None, first.upper()), (None, second), (4, second + " ")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS).coalesce(1), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, first), (4, second + " ")]


def test_pipeline_keeps_texts_when_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "12 !", None), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == [1]


def test_bound_never_exceeds_an_actual_packing():
    rng = np.random.default_rng(5)
    for _ in range(200):
        # Cut full bins at random: their number is enough, so no bound may be above it.
        cuts = [np.diff(np.unique(np.concatenate([[0, 60], rng.integers(1, 60, rng.integers(0, 5))]))) for _ in range(9)]
        assert packing.least_bins(np.concatenate(cuts), 60) <= 9
    assert packing.least_bins(np.full(5, 31), 60) == 5


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_simhash(text):
    found = words(text)
    shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_plain_version():
    assert [simhash.fingerprint(t, 3) for _, t in ODD] == [plain_simhash(t) for _, t in ODD]


def test_links_connect_all_near_fingerprints(spark, tmp_path):
    rng = random.Random(9)
    values = {rng.getrandbits(64) for _ in range(400)}
    for value in list(values)[:60]:  # chains of near fingerprints
        for _ in range(4):
            value ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            values.add(value)
    values = np.array(sorted(values), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    expected = simhash.forest(np.arange(len(values)), *np.nonzero(near))
    signed = values.view(np.int64)
    table = spark.createDataFrame([(int(v),) for v in signed], "fingerprint bigint")
    found = simhash.connected_components(simhash.links(table, 2, shard_members=40), str(tmp_path / "c")).collect()
    root = {int(v): int(v) for v in signed} | {r.node: r.root for r in found}
    groups = lambda keys: sorted(tuple(sorted(g)) for g in {k: [int(v) for v, o in zip(signed, keys) if o == k]
                                                          for k in set(keys)}.values())
    assert groups([root[int(v)] for v in signed]) == groups(expected.tolist())


def test_near_duplicate_groups(spark, docs):
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert {k: r.fingerprint for k, r in found.items()} == {k: f"{plain_simhash(t):016x}" for k, t in ODD}
    assert [found[k].component_id for k in (2, 3, 4, 13)] == [2, 2, 2, 2]
    assert [found[k].component_id for k in (7, 8, 14)] == [7, 7, 7]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def plain_line_dedup(rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    owner = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            owner[key(line)] = min(owner.get(key(line), doc_id), doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_line_dedup_equals_plain_version(spark):
    rng = random.Random(4)
    pool = ["Common line number one", " common LINE number one\t", "Über die Straße gehen", "über die Straße gehen",
            "short", "", " end of something", "another line of words\r"]
    rows = ODD + [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 6)))) for i in range(20, 60)]
    frame = spark.createDataFrame(rows, DOCS)
    found = line_dedup.drop_repeated_lines(frame).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in found} == plain_line_dedup(rows)
    assert line_dedup.drop_repeated_lines(frame.limit(0)).count() == 0


def test_line_dedup_keeps_rows_that_share_an_id_apart(spark):
    # Invented lines; only the ones that say so are repeated.
    rows = [(1, "a repeated line\nfirst of its kind"), (None, "only in the second\na repeated line"),
            (None, "only in the third\nalso in the third alone\nshared by unnamed rows"), (None, "shared by unnamed rows"),
            (5, "a repeated line\nfifth, first text"), (5, "fifth, second text\na repeated line")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS).coalesce(1), batches=2).collect()
    assert sorted((r.doc_id or 0, r.n_lines, r.n_dropped, r.text) for r in found) == sorted([
        (1, 2, 0, rows[0][1]), (0, 2, 1, "only in the second"), (0, 3, 0, rows[2][1]), (0, 1, 1, ""),
        (5, 2, 1, "fifth, first text"), (5, 2, 1, "fifth, second text")])


def test_every_language_is_learned(spark):
    # 150 made-up languages of one word each.
    letters = "abcdefghijklm"
    words = [(a + b + b) * 4 for a in letters for b in letters if a != b][:150]
    rows = [(i, " ".join([words[i % 150]] * 5), f"l{i % 150:03d}") for i in range(1500)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    known = language_id.learn_filter(frame)
    assert len(known.languages) == 150
    assert language_id.identify(frame, known).where("lang_pred != lang").count() == 0


def test_language_and_toxicity_on_held_out_rows(spark):
    rng = random.Random(6)
    # Made-up languages and a made-up insult; real words would do as well.
    syllables = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["sch", "ern", "ulm", "org"]}
    rows = []
    for i in range(400):
        lang = rng.choice(["xa", "xb"])
        text = ["".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(40)]
        toxic = int(rng.random() < 0.3)
        text[5:5] = ["zurkface"] * 2 * toxic
        rows.append((i, " ".join(text), lang, toxic))
    rows += [(1000, None, "xa", None), (1001, "123 !!", None, None), (1002, "", "xb", 0)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    known = language_id.learn_filter(frame)
    found = {r.doc_id: r for r in language_id.identify(frame, known).collect()}
    assert [found[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    test = [r for r in rows if r[0] < 1000 and zlib.crc32(str(r[0]).encode()) % 4 == 2]
    assert np.mean([found[r[0]].lang_pred == r[2] for r in test]) > 0.95
    model = toxicity.learn_toxicity(frame.where(~language_id.held_out()))
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(frame, model).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[r[0]] >= toxicity.THRESHOLD) == r[3] for r in test]) > 0.95
    nothing = frame.limit(0)
    assert language_id.identify(frame, language_id.learn_filter(nothing)).where("lang_pred != 'und'").count() == 0
    assert toxicity.score_toxicity(frame, toxicity.learn_toxicity(nothing)).count() == len(rows)


def test_toxicity_sample_is_drawn_before_texts_are_sent(spark, tmp_path, monkeypatch):
    # Made-up texts of random letters, every fifth with a made-up insult.
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices("abcdefgh ", k=100)) + " zurkface" * (i % 5 == 0), int(i % 5 == 0)) for i in range(500)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    frame.select("doc_id", "text").write.parquet(str(tmp_path / "docs"))
    frame.select("doc_id", "toxic").write.parquet(str(tmp_path / "labels"))
    docs, labels = (spark.read.parquet(str(tmp_path / name)) for name in ("docs", "labels"))
    plans, real = [], type(docs).mapInArrow

    def kept(self, *args, **more):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return real(self, *args, **more)

    monkeypatch.setattr(type(docs), "mapInArrow", kept)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        apart = jobs.toxicity_model(docs, labels)
        together = toxicity.learn_toxicity(docs.join(labels, "doc_id").where(~language_id.held_out()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    above_texts = plans[0].split("FileScan")[0]
    assert "BroadcastHashJoin" in above_texts and "Exchange" not in above_texts
    assert apart.index.tolist() == together.index.tolist() and apart.intercept == together.intercept


def test_archives_round_trip(spark, tmp_path):
    page = "<p>WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n é</p>" * 5
    rows = [(4, "http://a/ b", page), (2, None, page), (9, "http://c", page), (1, "http://d", "short"),
            (3, "http://d", "short"), (5, "http://e", ""), (2, None, page), (None, "http://f", page)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, payload string")
    warc.write_archives(warc.resolve_revisits(pages), str(tmp_path / "w"))
    found = warc.with_original_payloads(warc.read_archives(spark, str(tmp_path / "w")), str(tmp_path / "o")).collect()
    key = lambda r: tuple(str(x) for x in r)
    expected = [(i, len(t.encode()), hashlib.sha256(t.encode()).hexdigest(),
                 *(("revisit", 2) if t == page and i != 2 else ("response", None))) for i, _, t in rows]
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found),
                  key=key) == sorted(expected, key=key)


def test_each_record_unpacks_from_its_offset(spark, tmp_path):
    # Made-up pages; two have over 16 MB, where the stored size no longer ends with a zero byte.
    texts = {1: "a\0b" * 50, 2: "x" * (17 << 20), 3: "é" * 100, 4: "x" * (17 << 20), 5: ""}
    pages = spark.createDataFrame([(i, f"http://p/{i}", t) for i, t in texts.items()],
                                  "page_id bigint, url string, payload string").coalesce(1)
    warc.write_archives(warc.resolve_revisits(pages), str(tmp_path / "w"))
    found = warc.read_archives(spark, str(tmp_path / "w")).collect()
    assert sorted(r.page_id for r in found) == list(texts)
    for r in found:
        with open(r.file.removeprefix("file:"), "rb") as file:
            file.seek(r.offset)
            unpacker = zlib.decompressobj(wbits=31)
            record = unpacker.decompress(file.read())
        assert unpacker.eof and record.startswith(b"WARC/1.1\r\n") and record.count(b"WARC/1.1") == 1
        assert f"WARC-Record-ID: <urn:page:{r.page_id}>".encode() in record
        stored = texts[r.page_id] if r.record_type == "response" else ""
        assert record.endswith(b"\r\n\r\n" + stored.encode() + b"\r\n\r\n")
    for path in (tmp_path / "w").glob("part-*"):  # any gzip reader unpacks the whole file
        assert gzip.decompress(path.read_bytes()).count(b"WARC-Type") == len(found)
    assert warc.read_archives(spark, str(tmp_path / "w")).where("record_type = 'revisit'").count() == 1


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.integers(-3, 4, 4).tolist() for i in range(150)} | {200: [10**12] * 4, 201: [1]}
    rows = [(i, [float(x) for x in v]) for i, v in vectors.items()]
    rows += [(300, None), (301, [1.0, None]), (302, [float("nan")] * 4), (None, [1.0] * 4)]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<double>").repartition(20)
    found = {}
    for r in vector_search.top_k(table.where("vec_id % 50 = 0"), table, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query in (0, 50, 100, 200):
        scores = [(-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query]
        assert found[query] == [(i, -s) for s, i in sorted(scores)[:5]]
    assert set(found) == {0, 50, 100, 200}


def test_edit_fingerprints(spark, docs):
    found = {r.doc_id: r for r in fingerprints.edit_fingerprints(docs).collect()}
    order = sorted(ODD, reverse=True)
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        changed = text[:len(text) - half] + following[:half]
        row = found[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        sets = [set(fingerprints.passages([t])[1].tolist()) for t in (text, changed, following)]
        like = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
        assert (row.near_edited, row.near_next) == pytest.approx((like(*sets[:2]), like(sets[0], sets[2])))
    assert found[7].fingerprint == found[14].fingerprint
    assert fingerprints.edit_fingerprints(docs.limit(0)).count() == 0


def test_pieces_equal_the_library(spark, docs):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_path("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    for row in piece_matching.encode_documents(docs, path).collect():
        ids = library.encode(dict(ODD)[row.doc_id] or "")
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_pieces == len(ids)
        assert row.decoded == library.decode(ids)
