"""Named queries over a folder of tables, one per operator of this subpackage.

Each takes (spark, data_dir), applies its operator to whole tables and returns
the full result.  Tokenizer files are looked for in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table, work_folder
from . import (
    fingerprints, language_id, line_dedup, packing, piece_matching, simhash, token_ids, toxicity, url_filter,
    vector_search, warc)
from .url_filter import ALLOW, BLOCK, UrlRule


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as a token table, read it back and
    return each document's place, length and checksum."""
    folder = work_folder(spark, "token-table")
    token_ids.write_token_table(read_table(spark, data_dir, "documents"), folder,
                                tokenizer_file("byte_bpe_50k.json"))
    return token_ids.read_token_table(spark, folder) \
        .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 2048-token sequences as the packing finds."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """The pieces of all documents with their places in the packed sequences, and how few sequences there could be."""
    return packing.pack(packing.document_pieces(docs, tokenizer_file("word_bpe_49k.json"))
                        .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, and tell what is left of each document."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text")) \
        .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most two bits."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from a filter learned on the documents not held out."""
    docs = read_table(spark, data_dir, "documents")
    known = language_id.learn_filter(docs)
    return language_id.identify(docs.select("doc_id", "text"), known) \
        .select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learn from the labelled documents that are not held out."""
    known = labels.where(~language_id.held_out()).select("doc_id", "toxic").distinct()
    return toxicity.learn_toxicity(docs, labels=known)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model learned from the labels not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return toxicity.score_toxicity(docs.select("doc_id", "text"), toxicity_model(docs, labels)) \
        .select("doc_id", language_id.held_out().alias("held_out"), F.col("toxicity").alias("score"),
                (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as deduplicated web archives and read them back."""
    folder = work_folder(spark, "archives")
    pages = read_table(spark, data_dir, "pages") \
        .select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    warc.write_archives(warc.resolve_revisits(pages), f"{folder}/warc")
    warc.read_archives(spark, f"{folder}/warc").write.parquet(f"{folder}/headers")
    return warc.with_original_payloads(spark.read.parquet(f"{folder}/headers"), f"{folder}/originals") \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector the five others with the largest inner product, in steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.transform(
        "embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256).cast("double")))
        .alias("vector"))
    return vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and their edited versions, and compare them."""
    return fingerprints.edit_fingerprints(read_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with the SentencePiece model and decode them again:
    number and checksum of the ids, and the digest of the decoded text."""
    return piece_matching.encode_documents(read_table(spark, data_dir, "documents"),
                                           tokenizer_file("piece_bpe_32k.model")) \
        .select("doc_id", "n_pieces", F.crc32("ids").alias("ids_crc32"),
                F.sha2("decoded", 256).alias("decoded_sha256"))


URL_RULES = [
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
]

# The same judgement for DuckDB.
JUDGED_URLS_SQL = r"""
WITH rules(verdict, host, path) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
parts AS (
    SELECT page_id,
        translate(coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1), ''),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT p.page_id, p.host, p.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
    coalesce(arg_max(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM (SELECT row_number() OVER () AS n, * FROM parts) p
LEFT JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
GROUP BY p.n, p.page_id, p.host, p.path
"""


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's address by ``URL_RULES``; addresses without a rule are allowed."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES) \
        .select("page_id", "host", "path", "rule", "verdict")
