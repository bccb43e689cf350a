"""Web archives (WARC 1.1) in Zstandard frames with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; each record
after it is one frame, so records can be decoded one at a time. Tasks write and
read archives as streams in a shared folder.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import stored
from strata.session import new_work_dir
from strata.sources.tables import read_table

DICTIONARY_FRAME, FRAME = (0x184D2A5D).to_bytes(4, "little"), (0xFD2FB528).to_bytes(4, "little")
DICTIONARY_BYTES, SAMPLE_PAGES = 65_536, 1_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, record_type string, url string, payload binary, payload_bytes long, payload_digest string, refers_to string")


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    local = re.sub(r"^file:/*", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for texts like ``samples``; empty if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def record_bytes(page: dict, date: str) -> bytes:
    """A response or revisit record, headers included.

    A revisit holds the HTTP headers of its page, whose Content-Length tells
    the payload's size, and no payload.
    """
    payload = (page["html"] or "").encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {"WARC-Type": "revisit" if page["refers_to"] is not None else "response", "WARC-Record-ID": f"<{page['record_id']}>",
               "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if page["url"] is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"])
    block = http
    if page["refers_to"] is None:
        block += payload
    else:
        headers |= {"WARC-Refers-To": f"<{page['refers_to']}>", "WARC-Profile": SAME_PAYLOAD}
    headers["Content-Length"] = str(len(block))
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of RECORDS from one decoded frame; raises ValueError if anything does not fit."""
    head, split, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(headers)
    if not split or not re.fullmatch(r"WARC/1\.[01]", version) or missing:
        raise ValueError(f"not a WARC record: {version[:40]!r}, missing {sorted(missing)}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{headers['warc-record-id']}: Content-Length is {length}, the block has {len(rest) - 4} bytes")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    told = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", http)
    digest = base64.b32decode(headers.get("warc-payload-digest", "sha1:").removeprefix("sha1:")).hex()
    is_response = headers["warc-type"] == "response"
    size = int(told[1]) if told else len(payload)
    if is_response and (size != len(payload) or digest and digest != hashlib.sha1(payload).hexdigest()):
        raise ValueError(f"{headers['warc-record-id']}: the payload does not match its length or digest")
    bare = lambda name: headers[name].strip("<>") if name in headers else None
    return {"record_id": bare("warc-record-id"), "record_type": headers["warc-type"], "url": headers.get("warc-target-uri"),
            "payload": payload if is_response else None, "payload_bytes": size, "payload_digest": digest, "refers_to": bare("warc-refers-to")}


def read_records(file: BinaryIO) -> Iterator[bytes]:
    """The decoded records of an archive, frame by frame."""
    ahead = file.read(8)
    dictionary = None
    if ahead[:4] == DICTIONARY_FRAME:
        size = int.from_bytes(ahead[4:8], "little")
        content = file.read(size)
        if len(content) != size:
            raise ValueError("the archive ends inside its dictionary")
        if content[:4] == FRAME:
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary, ahead = zstandard.ZstdCompressionDict(content), b""
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
    while ahead := ahead or file.read(1 << 16):
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if not ahead and not (ahead := file.read(1 << 16)):
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(ahead))
            ahead = frame.unused_data
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, dictionary: bytes = b"", date: str | None = None) -> DataFrame:
    """One archive per partition of ``pages`` (record_id, url, html, refers_to) in ``folder``.

    Returns ``path`` and ``records`` of the archives that count: a repeated
    task attempt writes a file of its own, and only the finished one is listed.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _store(folder)
        store.create_dir(top, recursive=True)
        path, count = f"{top}/{uuid.uuid4().hex}.warc.zst", 0
        encoder = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        with store.open_output_stream(path) as file:
            if dictionary:
                file.write(DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary)
            for batch in batches:
                for page in batch.to_pylist():
                    file.write(encoder.compress(record_bytes(page, date)))
                    count += 1
        yield pa.RecordBatch.from_pylist([{"path": f"{folder.rstrip('/')}/{path.rpartition('/')[2]}", "records": count}])

    return stored(pages.select("record_id", "url", "html", "refers_to").mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records (RECORDS) of the archives named by the column ``path``.

    Raises on a damaged record. Without ``with_payload`` the payloads are
    checked but not returned.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORDS.split(", ")]
        schema = pa.schema([(n, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(n, pa.string())) for n in names])
        for path in (x for batch in batches for x in batch.column("path").to_pylist()):
            store, inner = _store(path)
            with store.open_input_stream(inner) as file:
                rows, size = [], 0
                for record in read_records(file):
                    rows.append(parse_record(record) | ({} if with_payload else {"payload": None}))
                    size += len(record)
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives, equal payloads once.

    Of pages with the same payload of at least ``least_bytes``, the one with
    the largest page_id is a response and the others revisit it. Null html is
    an empty payload. Rows that share the largest page_id are all responses; a
    row without page_id revisits a page with one. Returns the archives' paths.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.when(F.octet_length(html) >= least_bytes, F.sha1(html.cast("binary"))).alias("digest"))
    repeated = (rows.filter("digest is not null").groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                .filter("n > 1").select(F.col("digest").alias("same"), "first"))
    revisits = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    marked = rows.join(stored(repeated, "repeated"), F.col("digest") == F.col("same"), "left").select(
        name("page_id").alias("record_id"), "url", "html", F.when(revisits, name("first")).alias("refers_to"))

    share = min(1.0, SAMPLE_PAGES / max(1, pages.count()))
    sample = (rows.filter((F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 20)) < share * (1 << 20)) & F.octet_length("html").between(1, 100_000))
              .select("html").limit(2 * SAMPLE_PAGES).collect())
    return write_archives(marked, folder, train_dictionary([row["html"].encode("utf-8", "replace") for row in sample]))


def archive_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what they hold."""
    archives = archive_pages(read_table(spark, data_dir, "pages"), new_work_dir(spark, "warc"))
    page = lambda c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("long")
    return read_archives(archives, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
