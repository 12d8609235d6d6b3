"""Exact round trips of web archives; the pages are made up for the test."""

from __future__ import annotations

import hashlib
import os
import tempfile

import pytest

from oenoml.llm.web_archive import DICTIONARY_FRAME, SEPARATOR, read_archives, write_archives

PAGES = "page_id long, url string, html string, digest string, value int"
LONG = "<p>" + "round trip ü€😀 " * 20


@pytest.fixture
def folder():
    return os.path.join(tempfile.mkdtemp(prefix="oenoml-archive-"), "archive")


def _round_trip(spark, rows, folder, parts=3):
    write_archives(spark.createDataFrame([(*r, "x", 1) for r in rows], PAGES).repartition(parts), folder)
    return read_archives(spark, folder, with_html=True).collect()


def test_pages_come_back_whole(spark, folder):
    rows = [(7, "http://a.b/ c\r\nd", LONG), (3, None, LONG), (9, "http://x", LONG), (1, "http://y", None), (2, "http://y", ""), (4, "http://z", "short"),
            (5, "http://z", "short"), (6, "http://s", SEPARATOR * 50), (8, "http://l", "long " * 2_000_000), (None, "http://n", "no id")]
    found = {r.page_id: r for r in _round_trip(spark, rows, folder)}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        if page_id in (7, 9):
            assert (row.record_type, row.refers_to, row.html) == ("revisit", 3, None)
        else:
            assert (row.record_type, row.refers_to, row.html) == ("response", None, html or "")


def test_archives_begin_with_their_dictionary(spark, folder):
    import zstandard

    rows = [(n, f"http://host/{n}", f"<html><body><h1>Title {n}</h1><p>{hashlib.md5(bytes([n % 256])).hexdigest() * (n % 7)}") for n in range(800)]
    assert len(_round_trip(spark, rows, folder, parts=2)) == 800
    archives = [os.path.join(folder, f) for f in os.listdir(folder) if f.startswith("part-")]
    assert len(archives) == 2
    for path in archives:
        with open(path, "rb") as file:
            data = file.read()
        assert data[:4] == DICTIONARY_FRAME
        dictionary = data[8: 8 + int.from_bytes(data[4:8], "little")]
        plain = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        with plain.stream_reader(data[8 + len(dictionary) + len(SEPARATOR):], read_across_frames=True) as reader:
            assert reader.read().count(b"WARC/1.1\r\n") == 400


def test_repeated_rows_and_no_pages(spark, folder):
    found = _round_trip(spark, [(1, "http://a", LONG)] * 2 + [(2, "http://a", LONG)], folder)
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in found) == [(1, "response", None)] * 2 + [(2, "revisit", 1)]
    assert _round_trip(spark, [], folder + "-empty") == []
