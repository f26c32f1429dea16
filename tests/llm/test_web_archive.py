"""Web archives: an exact round trip over small pages made up for these tests."""

from __future__ import annotations

import random
from hashlib import sha1

import pytest
import zstandard as zstd

from assayflow.llm import web_archive
from assayflow.llm.web_archive import BETWEEN, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, payload string"


def pages(n: int) -> list[tuple]:
    """Pages of one site, copies of two of them, short and odd pages, and one that holds the bytes between frames."""
    rng = random.Random(4)
    body = ["<html><body>" + " ".join(rng.choices(["<p>", "river", "Fluß", "été", "漢字", "</p>"], k=400)) for _ in range(n)]
    noise = "".join(chr(rng.randrange(1, 0x7F)) for _ in range(2000))
    between = BETWEEN.decode()
    texts = [*body, *body[:2] * 3, "short", "short", None, None, "", "x" * 999, "x" * 999, "y" * 1000, "y" * 1000, noise + between + noise[::-1] + between * 3, "z" * 3_000_000]
    rows = [(i, f"http://a.org/{i}", text, "clash") for i, text in enumerate(texts)]
    return [*rows, (900, None, None, None), (901, "bad\r\nurl: x", "short", None), (5, "http://a.org/5", body[5], None), (None, "", "no id", None)]


@pytest.mark.parametrize("n", [12, 300])
def test_archives_are_read_back_whole(spark, tmp_path, n):
    rows = pages(n)
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), str(tmp_path / "a"))
    found = read_archives(spark, str(tmp_path / "a")).collect()
    last: dict[bytes, int] = {}
    for i, _, html, _ in rows:
        data = (html or "").encode()
        if len(data) >= 1000:
            last[data] = max(last.get(data, i), i)
    expected = []
    for i, _, html, _ in rows:
        data = (html or "").encode()
        other = last.get(data, i)
        expected.append((i, len(data), sha1(data).hexdigest(), "response" if other == i else "revisit", None if other == i else other, data if other == i else None))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert {r.page_id: r.url for r in found}[901] == "bad%0D%0Aurl:%20x" and {r.page_id: r.url for r in found}[900] is None


def test_files_are_plain_zstandard_with_a_leading_dictionary(spark, tmp_path):
    rows = [r for r in pages(300) if r[2]]
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(2), str(tmp_path / "a"))
    records = 0
    for path in (tmp_path / "a").glob("part-*"):
        data = path.read_bytes()
        size = int.from_bytes(data[4:8], "little")
        assert data[:4] == web_archive.DICTIONARY
        reader = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(data[8 : 8 + size]))
        whole = reader.stream_reader(data, read_across_frames=True).read()
        records += whole.count(b"WARC/1.1\r\n")
    assert records == len(rows)


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "a"))
    assert read_archives(spark, str(tmp_path / "a")).count() == 0
