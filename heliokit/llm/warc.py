"""Write web pages to WARC archives, and read chosen records back by byte range.

Every record is indexed as it is written: file, offset, length, URL and digest.
Readers start from the index. They sort the records they want by place, join
ranges that lie close together into one read, and never scan an archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliokit.llm.storage import stored
from heliokit.session import new_run_dir

MIN_PAYLOAD = 0
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
SPLIT_BYTES = 64 << 20
INDEX = ("page_id long, url string, file string, offset long, length long, payload_digest string, "
         "record_type string, refers_to long")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path that a Hadoop-style URI names."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record, compressed as a gzip member of its own."""
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
               "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    headers["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a compressed record."""
    plain = zlib.decompress(data, 31)
    head, _, rest = plain.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, folder: str, min_payload: int = MIN_PAYLOAD) -> DataFrame:
    """Write a record for each page to archives under ``folder``; returns their index.

    ``pages`` needs page_id, url and html; other columns are ignored. Of equal
    payloads of at least ``min_payload`` bytes only that of the smallest page_id is
    stored; the others' records revisit it. A null html is an empty payload, a
    null url has no header. Repeated rows get a record each; rows without an id
    revisit one with an id if there is one.

    Each task writes a file of its own; files of failed tasks are in no index.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    shared = (rows.where(F.octet_length("html") >= min_payload).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    rows = rows.join(shared, "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        offset, file = 0, None
        for batch in batches:
            if file is None:
                system.create_dir(path)
                file = system.open_output_stream(f"{path}/{name}", compression=None)
            index = []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                payload = html.encode()
                digest = payload_digest(payload)
                data = record(page_id, url, payload, digest, refers_to, date)
                file.write(data)
                index.append((page_id, url, name, offset, len(data), digest, "response" if refers_to is None else "revisit", refers_to))
                offset += len(data)
            columns = zip(*index) if index else [()] * 8
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(),
                                                          pa.string(), pa.string(), pa.int64()))],
                names=["page_id", "url", "file", "offset", "length", "payload_digest", "record_type", "refers_to"])
        if file is not None:
            file.close()

    return stored(rows.mapInArrow(run, INDEX), "archive-index")


def read_ranges(file, ranges: list[tuple[int, int]]) -> Iterator[bytes]:
    """The bytes of sorted (offset, length) ranges; close ones come from one read."""
    first = 0
    while first < len(ranges):
        last, stop = first + 1, sum(ranges[first])
        while last < len(ranges) and ranges[last][0] - stop <= GAP_BYTES and sum(ranges[last]) - ranges[first][0] <= READ_BYTES:
            stop = max(stop, sum(ranges[last]))
            last += 1
        base = ranges[first][0]
        data = file.read_at(stop - base, base)
        for offset, length in ranges[first:last]:
            yield data[offset - base:offset - base + length]
        first = last


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records of ``index``, any selection of rows that ``write_archives`` returned.

    Returns page_id, url, record_type, refers_to, payload_digest (from the payload,
    for revisits from the header) and payload (null for revisits). A payload that
    doesn't match its header's digest is an error.
    """
    def number(text: str | None) -> int | None:
        return None if text is None or text == "<urn:page:None>" else int(text[10:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name, file = None, None
        for batch in batches:
            rows = batch.to_pylist()
            out, first = [], 0
            while first < len(rows):
                last = first
                while last < len(rows) and rows[last]["file"] == rows[first]["file"]:
                    last += 1
                if rows[first]["file"] != name:
                    name = rows[first]["file"]
                    file = system.open_input_file(f"{path}/{name}")
                for data in read_ranges(file, [(r["offset"], r["length"]) for r in rows[first:last]]):
                    headers, payload = parse(data)
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    full = headers["WARC-Type"] == "response"
                    if full and payload_digest(payload) != digest:
                        raise ValueError(f"{name}: the payload of {headers['WARC-Record-ID']} is damaged")
                    out.append({"page_id": number(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"),
                                "record_type": headers["WARC-Type"], "refers_to": number(headers.get("WARC-Refers-To")),
                                "payload_digest": digest, "payload": payload if full else None})
                first = last
            yield pa.RecordBatch.from_pylist(out, pa.schema(
                [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                 ("payload_digest", pa.string()), ("payload", pa.binary())]))

    part = F.floor(F.col("offset") / SPLIT_BYTES)
    return (index.select("file", "offset", "length").repartition("file", part).sortWithinPartitions("file", "offset")
            .mapInArrow(run, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"))


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read every record back and describe its payload."""
    folder = new_run_dir(spark, "archives")
    index = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    records = stored(read_records(index, folder).select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
                                                        "payload_digest", "record_type", "refers_to"), "records")
    sizes = (records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest")
             .agg(F.max("payload_bytes").alias("full_bytes")))
    return (records.join(sizes, ["refers_to", "payload_digest"], "left")
            .select("page_id", F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"), "payload_digest",
                    "record_type", "refers_to"))
