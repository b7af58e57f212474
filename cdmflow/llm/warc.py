"""Writes web pages as Zstandard-compressed WARC archives and reads them back.

Each Spark partition becomes one archive. Its first frame is skippable and
holds a dictionary trained on the archive's own records; every record is a
frame of its own, so a reader can start at any of them. Spark's text writer
puts the frames out, with an empty skippable frame as the line separator, so
archives reach any store that Spark can write to and only finished tasks leave files.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The magic number of the dictionary's frame, then an empty skippable frame, all of it ASCII.
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
SEPARATOR = "\x50\x2a\x4d\x18\x00\x00\x00\x00"
DICTIONARY_BYTES = 64_000
SAMPLE_BYTES = 4_000_000
LEAST_REVISIT_BYTES = 100
LEVEL = 3
CAPTURED = "1970-01-01T00:00:00Z"

_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def with_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Adds the payload's digest and size, and the page that it repeats.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest id stands for the others. Repeated rows of that page are full
    records too, as a record can't refer to itself. A null page is empty, and a
    page without id never stands for others.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    sized = pages.select("page_id", "url", payload.alias("html"), F.octet_length(payload).cast("long").alias("payload_bytes"),
                         F.sha2(payload, 256).alias("payload_digest"))
    repeated = (sized.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    revisit = ~F.col("first").eqNullSafe(F.col("page_id"))
    return sized.join(repeated, "payload_digest", "left").withColumn("refers_to", F.when(revisit, F.col("first"))).drop("first")


def _record(page, captured: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    payload = page.html.encode()
    revisit = not pd.isna(page.refers_to)
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    name = "" if pd.isna(page.page_id) else int(page.page_id)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{name}>",
            f"WARC-Date: {captured}", f"WARC-Payload-Digest: sha256:{page.payload_digest}"]
    if page.url:
        # A line break in an address would end the header.
        head.append("WARC-Target-URI: " + page.url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{int(page.refers_to)}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    """Trained on the records; a few short ones serve as the dictionary themselves."""
    try:
        return zstandard.train_dictionary(min(size, max(256, sum(map(len, records)) // 10)), records, k=512, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-size:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _frames(captured: str, level: int, dictionary_bytes: int, sample_bytes: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (_record(page, captured) for batch in batches for page in batch.itertuples(index=False))
        sample, size = [], 0
        for record in records:
            sample.append(record)
            size += len(record)
            if size >= sample_bytes:
                break
        if not sample:
            return
        dictionary = _dictionary(sample, dictionary_bytes)
        data = dictionary.as_bytes()
        frames = [DICTIONARY_MAGIC + len(data).to_bytes(4, "little") + data]
        pack = zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_checksum=True)
        size = 0
        for some in (sample, records):
            for record in some:
                frames.append(pack.compress(record))
                size += len(frames[-1])
                if size >= 1_000_000:
                    yield pd.DataFrame({"frame": frames})
                    frames, size = [], 0
        yield pd.DataFrame({"frame": frames})
    return run


def write_archives(pages: DataFrame, path: str, captured: str = CAPTURED, level: int = LEVEL,
                   dictionary_bytes: int = DICTIONARY_BYTES, sample_bytes: int = SAMPLE_BYTES) -> None:
    """Writes ``page_id``, ``url`` and ``html`` as archives in the folder ``path``."""
    frames = with_revisits(pages).mapInPandas(_frames(captured, level, dictionary_bytes, sample_bytes), "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def _parse(stream: io.BufferedReader) -> Iterator[tuple]:
    """The records of one uncompressed archive."""
    while stream.readline():
        head = {}
        while line := stream.readline().strip():
            key, _, value = line.decode().partition(": ")
            head[key] = value
        block = stream.read(int(head["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        page, first = (head.get(k, "")[len("<urn:page:"):-1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
        digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
        size = int(http.rpartition(b": ")[2])
        full = head["WARC-Type"] == "response"
        if full and (hashlib.sha256(payload).hexdigest() != digest or len(payload) != size):
            raise ValueError(f"record {head['WARC-Record-ID']} doesn't match its digest")
        yield (int(page) if page else None, head.get("WARC-Target-URI"), size, digest, head["WARC-Type"],
               int(first) if first else None, payload if full else None)


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in _RECORD.split(", ")]

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    for batch in batches:
        for content in batch["content"]:
            if content[:4] != DICTIONARY_MAGIC:
                raise ValueError("an archive must begin with its dictionary")
            end = 8 + int.from_bytes(content[4:8], "little")
            unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8:end]))
            rows, size = [], 0
            with unpack.stream_reader(io.BytesIO(memoryview(content)[end:]), read_across_frames=True) as frames:
                for record in _parse(io.BufferedReader(frames, 1 << 20)):
                    rows.append(record)
                    size += len(record[-1] or b"")
                    if size >= 8_000_000:
                        yield table(rows)
                        rows, size = [], 0
            yield table(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives in ``path``.

    Full records are checked against their digest. A revisit has no payload
    here; its size and digest are those of the full one.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInPandas(_unpack, _RECORD)
