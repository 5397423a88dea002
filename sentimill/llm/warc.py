"""Web archives (WARC) written, deduplicated and read by Spark.

Pages with the same payload are stored once: the headers are shuffled by
payload digest, and every later copy becomes a revisit record that refers to
the first one's response.  Every record is a gzip member of its own, so it can
be unpacked from its offset alone.  Spark's text writer puts the members into
files, so any file system that Spark writes to will do; it names them ``.txt``,
though their bytes are those of a ``.warc.gz`` file.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 100
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
ID_PREFIX = "urn:page:"
RECORD_COLUMNS = ("page_id bigint, record_type string, target_uri string, refers_to bigint, "
                  "payload_bytes bigint, payload_digest string, file string, offset bigint")
RECORDS_PER_FILE = 20_000
READ_BYTES = 16_384


def resolve_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``digest`` (SHA-256 of ``payload``) and ``refers_to`` to the pages.

    ``refers_to`` is the smallest ``page_id`` with the same payload, for all
    other pages that have it, and null for that page itself and for payloads
    under ``min_bytes``.  Only ids, digests and sizes are shuffled by digest,
    so a payload that many pages share moves no text to one task.  A page
    without id never is the one referred to; rows repeating an id are alike.
    """
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    headers = pages.where(F.octet_length("payload") >= min_bytes).select("page_id", "digest")
    firsts = headers.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1 and refers_to is not null").drop("n")
    revisits = headers.distinct().join(firsts, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))) \
        .select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), "refers_to")
    return pages.join(revisits, F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")),
                      "left").drop("_id", "_digest")


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one record per row of ``page_id``, ``url``, ``payload`` (a string),
    ``digest`` and ``refers_to``, with headers made anew, ``RECORDS_PER_FILE`` at most to a file.

    White space in an address is escaped, since it would break the header; a
    null address gives no address header.
    """
    def header(name: str, value) -> F.Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")

    def urn(column: str) -> F.Column:
        return F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    again = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(HTTP_HEADER), F.when(again, F.lit("")).otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(again, F.lit("revisit")).otherwise("response")),
        header("WARC-Record-ID", urn("page_id")),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                          "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        header("WARC-Profile", F.when(
            again, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        header("WARC-Refers-To", F.when(again, urn("refers_to"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block, F.lit("\r\n\r\n"))
    pages.select(record.cast("binary").alias("value")).mapInArrow(packed, "value binary") \
        .select(F.col("value").cast("string")).write.option("lineSep", "\0") \
        .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member without its last byte, which always is the zero that the writer ends a line with.

    A member ends with its unpacked size, lowest byte first.  From 16 MB on that
    may not end with a zero, and an empty member follows.
    """
    for batch in batches:
        members = []
        for record in batch.column(0):
            member = gzip.compress(record.as_buffer(), 6, mtime=0)
            members.append((member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["value"])


class Member(io.RawIOBase):
    """A gzip member that is unpacked as it is read; ``end`` is how far its file has been read."""

    def __init__(self, content: memoryview, start: int):
        self.content, self.end, self.unpacker = content, start, zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self.unpacker.eof:
            block = self.content[self.end:self.end + READ_BYTES]
            data = self.unpacker.decompress(block, len(buffer))
            left = self.unpacker.unused_data if self.unpacker.eof else self.unpacker.unconsumed_tail
            self.end += len(block) - len(left)
            if not block and not data:
                raise EOFError("an archive ends within a record")
        buffer[:len(data)] = data
        return len(data)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of every record, read by its stated length."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored record: ``page_id``, ``record_type``, ``target_uri``,
    ``refers_to``, and size and SHA-256 of the payload (null for revisits,
    which store none), and the ``file`` and ``offset`` of the gzip member that
    holds it.  Members are unpacked as a stream."""
    schema = [c.split()[0] for c in RECORD_COLUMNS.split(", ")]

    def number(urn: str | None) -> int | None:
        digits = (urn or "").strip("<>").removeprefix(ID_PREFIX)
        return int(digits) if digits else None

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for path, packed_bytes in zip(*batch.columns):
                rows, content, offset = [], memoryview(packed_bytes.as_buffer()), 0
                while offset < len(content):
                    member = Member(content, offset)
                    for headers, block in parse_records(io.BufferedReader(member)):
                        payload = block.partition(b"\r\n\r\n")[2]
                        stored = headers["warc-type"] == "response"
                        rows.append((number(headers["warc-record-id"]), headers["warc-type"],
                                     headers.get("warc-target-uri"), number(headers.get("warc-refers-to")),
                                     len(payload) if stored else None,
                                     hashlib.sha256(payload).hexdigest() if stored else None, path.as_py(), offset))
                    offset = member.end
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types)], names=schema)

    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content") \
        .mapInArrow(parsed, RECORD_COLUMNS)


def with_original_payloads(records: DataFrame, folder: str) -> DataFrame:
    """Give revisit records the payload size and digest of the response they refer to.

    The distinct responses are written under ``folder`` first.  Joined with a
    plain table, the revisits of a much copied page can be split over tasks.
    """
    originals = records.where("record_type = 'response' and page_id is not null") \
        .select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("_bytes"),
                F.col("payload_digest").alias("_digest")).dropDuplicates(["refers_to"])
    originals.write.parquet(folder)
    originals = records.sparkSession.read.parquet(folder)
    return records.join(originals, "refers_to", "left") \
        .withColumn("payload_bytes", F.coalesce("payload_bytes", "_bytes")) \
        .withColumn("payload_digest", F.coalesce("payload_digest", "_digest")).drop("_bytes", "_digest")
