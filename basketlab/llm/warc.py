"""Web archives compressed record by record with a shared dictionary.

Pages of one site, or of one template, repeat each other's markup.  A Zstandard
dictionary built from archived records lets every record be compressed alone, so
it can be read alone, and still profit from the others.  The dictionary stands in
a skippable frame at the start of each archive, where readers look for it.

Archives are written by Spark's own writer, so any file system works, and a lost
task leaves no partial archive.  That writer ends each row with a separator;
here it is an empty skippable frame, which decompressors pass over.
"""

from __future__ import annotations

import base64
import io
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
# Skippable frame of length 0, as text.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES = 500
SAMPLE_BYTES = 32 << 10
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCHEMA = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, first: int | None, date: str) -> bytes:
    """One response, or a revisit of page ``first``, which has the response's headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if first is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": PROFILE}
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(pages: DataFrame, date: str) -> bytes:
    """Dictionary from the records of at most 500 pages, up to 32 KB of each; empty without pages.

    The pages are drawn from the whole table by a hash of their id and address.
    """
    keyed = pages.where("html is not null").withColumn("key", F.xxhash64("page_id", "url"))
    # Keys first: only the drawn pages travel.
    drawn = [r["key"] for r in keyed.select("key").orderBy("key").limit(SAMPLE_PAGES).collect()]
    start = F.encode(F.substring("html", 1, SAMPLE_BYTES), "utf-8").alias("html")
    sample = keyed.where(F.col("key") <= max(drawn, default=0)).select("page_id", "url", start).limit(SAMPLE_PAGES).collect()
    records = [record(r["page_id"], r["url"], bytes(r["html"]), len(r["html"]), "A" * 32, None, date) for r in sample]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        # Too few or too similar records to train on: any content works as a dictionary.
        return b"".join(records)[-DICTIONARY_BYTES:]


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> None:
    """Write a record for every row of ``(page_id, url, html)`` to archives in the new folder ``path``.

    Of pages with equal text of at least ``min_revisit_bytes`` bytes the one with
    the smallest id is archived in full, and the others refer to it.  A NULL text
    counts as empty.  Rows that repeat the smallest id are archived in full as
    well; a NULL id never is the smallest, and if a text has no other id all its
    rows are archived in full.  Other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.encode("html", "utf-8")))
    dictionary = build_dictionary(pages, date)
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first"))
    size = F.octet_length("html")
    repeated = (size >= min_revisit_bytes) & F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    decided = rows.join(firsts, "digest").select(
        "page_id",
        "url",
        "digest",
        size.cast("bigint").alias("size"),
        F.when(repeated, F.col("first")).alias("first"),
        F.when(~repeated, F.encode("html", "utf-8")).alias("payload"),
    )

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        compressor = zstandard.ZstdCompressor(level=3, write_content_size=True, **options)
        frames = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        for batch in batches:
            for page_id, url, digest, length, first, payload in zip(*(c.to_pylist() for c in batch.columns)):
                name = base64.b32encode(bytes.fromhex(digest)).decode()
                frames.append(compressor.compress(record(page_id, url, payload, length, name, first, date)))
            yield pa.record_batch([pa.array(frames, pa.binary())], ["frame"])
            frames = []

    frames = decided.mapInArrow(archive, "frame binary")
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", SEPARATOR).text(path)


def read_archive(content: bytes) -> Iterator[tuple]:
    """Records of one archive as rows of ``SCHEMA``; the digest of a full payload is computed anew."""
    import hashlib

    dictionary = None
    if len(content) >= 8 and struct.unpack_from("<I", content)[0] == DICTIONARY_MAGIC:
        size = struct.unpack_from("<I", content, 4)[0]
        dictionary, content = content[8 : 8 + size], memoryview(content)[8 + size :]
    options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    lines = io.BufferedReader(zstandard.ZstdDecompressor(**options).stream_reader(content, read_across_frames=True), 1 << 20)

    def headers(source) -> dict[str, str]:
        found = {}
        while (line := source.readline().strip()) != b"":
            name, _, value = line.decode().partition(": ")
            found[name] = value
        return found

    def number(urn: str | None) -> int | None:
        digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    while lines.readline():
        head = headers(lines)
        block = io.BytesIO(lines.read(int(head["Content-Length"])))
        lines.read(4)
        block.readline()
        size = int(headers(block)["Content-Length"])
        payload = block.read() if head["WARC-Type"] == "response" else None
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        if payload is not None:
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield number(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), size, digest, head["WARC-Type"], number(head.get("WARC-Refers-To")), payload


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records in the archives of folder ``path``: one row each, see ``SCHEMA``; ``payload`` only if asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for row in read_archive(content.as_py()):
                    rows.append(row if with_payload else (*row[:-1], None))
                    if len(rows) == 500:
                        yield to_batch(rows)
                        rows = []
                yield to_batch(rows)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        columns = list(zip(*rows)) or [[]] * len(kinds)
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in SCHEMA.split(", ")])

    found = spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, SCHEMA)
    return found if with_payload else found.drop("payload")
