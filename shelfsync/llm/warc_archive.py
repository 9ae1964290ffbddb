"""Web pages as WARC archives, compressed record by record with a shared Zstandard dictionary.

An archive (``.warc.zst``) begins with a skippable frame that holds the dictionary; every record
is a frame of its own, so records can be read one by one and any archive stands alone. Pages with
a payload that an earlier page already has become ``revisit`` records without that payload.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.llm.components import stored
from shelfsync.llm.shared_files import fresh_name, located, open_file
from shelfsync.session import new_work_dir, ship_package

#: Magic number of the skippable frame that holds the dictionary of a .warc.zst file.
DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which leaves the payload out.

    Control characters and spaces in a URL are percent-encoded, a missing URL is ``urn:unknown``.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "urn:unknown")
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id(page_id)), ("WARC-Date", date),
            ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http; msgtype=response")]
    if refers_to is not None:
        head += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", record_id(refers_to))]
    block = http if refers_to is not None else http + payload
    lines = "".join(f"{name}: {value}\r\n" for name, value in [*head, ("Content-Length", len(block))])
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def trained_dictionary(samples: list[bytes], size: int = 65_536) -> bytes:
    """A dictionary for records like the samples; empty where they are too few or too alike to train one."""
    try:
        return zstandard.train_dictionary(size, samples, k=1024, d=8).as_bytes() if len(samples) >= 16 else b""
    except zstandard.ZstdError:
        return b""


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of an archive."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    known = file.read(size)
    stream = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(known) if known else None).stream_reader(file, read_across_frames=True)
    held = b""
    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            more = stream.read(1 << 16)
            if not more:
                if held:
                    raise ValueError("the archive ends within a record")
                return
            held += more
        names = dict(line.split(": ", 1) for line in held[:end].decode().split("\r\n")[1:])
        head = {name.lower(): value for name, value in names.items()}
        whole = end + 4 + int(head["content-length"]) + 4
        parts, size = [held], len(held)
        while size < whole:
            parts.append(stream.read(max(1 << 16, whole - size)))
            if not parts[-1]:
                raise ValueError("the archive ends within a record")
            size += len(parts[-1])
        held = b"".join(parts)
        yield head, held[end + 4:whole - 4]
        held = held[whole:]


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """page_id, digest and refers_to of the pages whose payload a page with a smaller id has too."""
    known = pages.select("page_id", "digest").where(F.octet_length("html") >= least_bytes).distinct()
    first = known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    return known.join(first, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to")


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, least_bytes: int = 100, samples: int = 2_000,
                   sample_chars: int = 16_384, archive_bytes: int = 1 << 28, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the archives: path, records.

    A null html is an empty payload; rows without a page_id are left out. Payloads from
    ``least_bytes`` on are stored once, with the smallest page_id that has them; rows that repeat
    this id are responses too. The dictionary is trained on ``samples`` records with the smallest
    hashed ids, of which up to ``sample_chars`` characters of payload count.
    """
    ship_package(spark)
    work = new_work_dir(spark, "warc")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html")).where("page_id is not null")
    pages = pages.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(samples)
    rows = pages.join(F.broadcast(chosen), "page_id", "left_semi").select("page_id", "url", F.substring("html", 1, sample_chars).alias("html"), "digest").collect()
    known = trained_dictionary([record(r.page_id, r.url, r.html.encode(), r.digest, None, date) for r in sorted(rows)])
    again = stored(spark, revisits(pages, least_bytes), f"{work}/revisits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(known) if known else None)
        out, path, written, count = None, "", 0, 0

        def closed() -> Iterator[pa.RecordBatch]:
            if out is not None:
                out.close()
                yield pa.record_batch([[path], [count]], names=["path", "records"])

        for batch in batches:
            for k in range(batch.num_rows):
                page_id, url, digest, html, refers_to = (batch.column(c)[k].as_py() for c in range(5))
                if out is None or written > archive_bytes:
                    yield from closed()
                    path, written, count = fresh_name(folder, "pages", ".warc.zst"), 0, 0
                    store, at = located(path)
                    out = store.open_output_stream(at, compression=None)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(known)) + known)
                frame = packer.compress(record(page_id, url, html.encode(), digest, refers_to, date))
                out.write(frame)
                written, count = written + len(frame), count + 1
        yield from closed()

    rows = pages.join(again, ["page_id", "digest"], "left").select("page_id", "url", "digest", "html", "refers_to")
    return stored(spark, rows.mapInArrow(run, "path string, records long"), f"{work}/archives")


def read_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """Per record: page_id, payload_bytes, payload_digest, record_type, refers_to, url and payload (null in revisits).

    The digest of a response is taken from its payload, and must be the one in its header.
    """
    ship_package(spark)
    number = lambda uri: int(uri.rsplit(":", 1)[1][:-1])

    def rows(path: str) -> Iterator[tuple]:
        with open_file(path) as file:
            for head, block in read_records(file):
                http, _, payload = block.partition(b"\r\n\r\n")
                size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), head["warc-payload-digest"].removeprefix("sha256:")
                full = head["warc-type"] == "response"
                if full and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                    raise ValueError(f"the payload of {head['warc-record-id']} is damaged")
                yield (number(head["warc-record-id"]), size, digest, head["warc-type"], None if full else number(head["warc-refers-to"]),
                       head["warc-target-uri"], payload if full else None)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                for row in rows(path):
                    held.append(row)
                    size += 200 + row[1]
                    if size > 8_000_000:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                        held, size = [], 0
                if held:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    return (archives.select("path").repartition(max(1, archives.count()))
            .mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"))


def archived_pages(spark: SparkSession, pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive the pages and return what the archives hold of each, without the payloads."""
    archives = write_archives(spark, pages, folder or f"{new_work_dir(spark, 'warc')}/archives")
    return read_archives(spark, archives).drop("payload")
