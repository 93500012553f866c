"""WARC bundles written and read back, by index and by seek table."""

import base64
import hashlib
import re

import zstandard

from sessionlake.llm.files import shared_file
from sessionlake.llm.warc import frame_offsets, read_records, write_bundles
from sessionlake.session import work_dir


def test_round_trip_with_revisits(spark):
    pages = [(i, f"http://a/{i}", f"<p>{i % 7}</p>" * (1 + i % 7) * 2000, "x") for i in range(60)]
    pages += [(100, None, None, None), (101, "u\nv", "", "x"), (102, "é", "ü\r\n\r\n😀", "x"), (None, "n", "alone", None), (102, "again", "other", "x")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, digest string")
    index = write_bundles(df, work_dir(spark, "warc-test")).persist()
    holder = {}
    for page_id, _, html, _ in pages:
        holder[html or ""] = max(holder.get(html or "", -1), -1 if page_id is None else page_id)
    expected = set()
    for page_id, _, html, _ in pages:
        body = (html or "").encode()
        keeps = page_id is None or holder[html or ""] == page_id
        expected.add((page_id, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                      "response" if keeps else "revisit", None if keeps else holder[html or ""],
                      body if keeps else None))
    rows = read_records(index).collect()
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
             None if r.payload is None else bytes(r.payload)) for r in rows} == expected
    assert len(rows) == len(pages)
    one = read_records(index.where("page_id = 102")).where("url = 'é'").first()
    assert bytes(one.payload).decode() == "ü\r\n\r\n😀"
    record_ids = []
    for row in index.select("file").distinct().collect():
        filesystem, path = shared_file(row.file)
        with filesystem.open_input_file(path) as file:
            frames = frame_offsets(file, file.size())
            listed = {(r.frame_start, r.frame_bytes) for r in index.where(index.file == row.file).collect()}
            assert set(frames) == listed
            for start, size in frames:
                plain = zstandard.ZstdDecompressor().decompress(file.read_at(size, start))
                assert plain.startswith(b"WARC/1.1")
                record_ids += re.findall(rb"WARC-Record-ID: (\S+)", plain)
    assert len(set(record_ids)) == len(record_ids) == len(pages)


def test_no_pages(spark):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_records(write_bundles(df, work_dir(spark, "warc-test"))).count() == 0
