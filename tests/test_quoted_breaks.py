"""Records whose quoted cells hold line breaks, against Python's own CSV reader. All files are made up here."""

from __future__ import annotations

import csv
import io
import random

import pytest

from assayflow.sources import reports
from tests import helpers


def random_file(rng: random.Random) -> str:
    """A header and records with quotes, commas and breaks between quotes, quotes inside plain cells, and blank lines."""
    plain = ["", "x", 'say "a"', '5"', " y"]
    quoted = ["", "a,b", 'say ""hi""', "two\nlines", "\n", '"",\n""', 'x\n\n,"",y', "crlf\r\nin"]
    records = ["h1,h2"]
    for _ in range(rng.randrange(40)):
        cells = [f'"{rng.choice(quoted)}"' if rng.random() < 0.4 else rng.choice(plain) for _ in range(rng.randrange(1, 4))]
        records.append(",".join(cells))
    return "\n".join(records)


@pytest.mark.parametrize("block", [1, 3, 8192])
def test_records_equal_those_of_a_sequential_reader(spark, monkeypatch, block):
    monkeypatch.setattr(reports, "BLOCK", block)
    texts = {i: random_file(random.Random(i)) for i in range(40)} | {91: "h\nplain", 92: '"h\n1",h2\na,b'}
    files, lines = helpers.report(spark, {i: ("Alpha", f"AL{i}.csv", t.split("\n")) for i, t in texts.items()})
    found = {}
    for r in reports.scan_reports(files, reports.whole_records(lines.unionByName(lines.limit(5)))).collect():
        found[r.file_id, r.line_number] = (r.header, r.cells)
    expected = {}
    for i, text in texts.items():
        header, *rest = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        expected |= {(i, k): (header, r) for k, r in enumerate(rest, 2)}
    assert found == expected


def test_a_quote_that_is_never_closed_makes_its_file_unreadable(spark, monkeypatch):
    monkeypatch.setattr(reports, "LONGEST_BROKEN_RECORD", 100)
    endless = ["h1,h2", "a,b", 'c,"d', *["e,f"] * 50]
    files, lines = helpers.report(spark, {1: ("Alpha", "AL1.csv", endless), 3: ("Alpha", "AL3.csv", ["h", '"open', "to the end"]), 2: ("Alpha", "AL2.csv", ["h", '"a', 'b"', "x" * 200])})
    whole = reports.whole_records(lines)
    assert {r.file_id: r.unreadable for r in reports.file_summaries(whole).collect()} == {1: True, 2: False, 3: False}
    assert {(r.file_id, r.line_number): r.cells for r in reports.scan_reports(files, whole).collect()} == {(2, 2): ["a\nb"], (2, 3): ["x" * 200], (3, 2): ['"open\nto the end']}


def test_files_without_such_records_are_not_touched(spark):
    _, lines = helpers.report(spark, {1: ("Alpha", "AL1.csv", ["h1,h2", '"a,b",5"', '"say ""hi""",'])})
    assert reports.whole_records(lines) is lines
