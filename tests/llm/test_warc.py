"""WARC archives: round trips, revisits and selections."""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import functions as F

from heliokit.llm.warc import archive_report, read_ranges, read_records, write_archives


def digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip_with_odd_rows(spark, tmp_path):
    rows = [(5, "http://a", "<p>é</p>\r\n\r\nx", 1), (3, "http://b\nc d", "<p>é</p>\r\n\r\nx", 1), (7, None, None, None), (8, "u", "", 2),
            (9, "v", "long " * 5000, 3), (9, "v", "long " * 5000, 3), (None, "w", "<p>é</p>\r\n\r\nx", None), (None, "n", "alone", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    index = write_archives(pages, str(tmp_path))
    got = sorted(((r.page_id or -1), r.record_type, r.refers_to, r.payload_digest, None if r.payload is None else bytes(r.payload).decode())
                 for r in read_records(index, str(tmp_path)).collect())
    same, long = rows[0][2], rows[4][2]
    assert got == sorted([(5, "revisit", 3, digest(same), None), (3, "response", None, digest(same), same), (-1, "revisit", 3, digest(same), None),
                          (7, "response", None, digest(""), ""), (8, "revisit", 7, digest(""), None), (-1, "response", None, digest("alone"), "alone"),
                          (9, "response", None, digest(long), long), (9, "response", None, digest(long), long)], key=lambda r: (r[0], r[1]))
    chosen = read_records(index.where("url = 'v'").limit(1), str(tmp_path)).collect()
    assert [(r.page_id, r.url) for r in chosen] == [(9, "v")]


def test_small_payloads_are_stored_each(spark, tmp_path):
    pages = spark.createDataFrame([(1, "a", "x"), (2, "b", "x")], "page_id long, url string, html string")
    assert {r.record_type for r in write_archives(pages, str(tmp_path), min_payload=2).collect()} == {"response"}
    assert write_archives(pages.limit(0), str(tmp_path)).count() == 0


def test_close_ranges_are_read_at_once():
    class File:
        reads = 0

        def read_at(self, size, offset):
            self.reads += 1
            return bytes(i % 251 for i in range(offset, offset + size))

    file, ranges = File(), [(0, 10), (10, 5), (100, 7), (1_000_000, 3)]
    assert list(read_ranges(file, ranges)) == [bytes(i % 251 for i in range(o, o + n)) for o, n in ranges]
    assert file.reads == 2


def test_report_covers_the_table(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "html").collect()
    first = {}
    for p in pages:
        first[p.html] = min(first.get(p.html, p.page_id), p.page_id)
    want = {(p.page_id, len((p.html or "").encode()), digest(p.html), "response" if first[p.html] == p.page_id else "revisit",
             None if first[p.html] == p.page_id else first[p.html]) for p in pages}
    assert {tuple(r) for r in archive_report(spark, sf001).collect()} == want
