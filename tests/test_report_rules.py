"""Row rules of report files on small invented files, one behaviour per case."""

from __future__ import annotations

import decimal

import pytest

from assayflow.operators import validate
from assayflow.sources import reports
from tests import helpers

HEADER = "Root Sample ID,Viral Prep ID,RNA ID,RNA-PCR ID,Result,Date Tested,Lab ID,CH1-Target,CH1-Result,CH1-Cq"


def row(root="R1", rna="PLT1_A1", result="Negative", date="2020-10-01 10:00:00 UTC", lab="AL",
        target="ORF1ab", ch_result="Negative", cq="25.5"):
    return f"{root},VP,{rna},PCR,{result},{date},{lab},{target},{ch_result},{cq}"


@pytest.fixture(scope="module")
def judged(spark):
    # All rows below are made up for the test.
    files = {
        1: ("Alpha", "AL1.csv", [
            HEADER,
            row(),                                         # 2 valid
            row(root="R2", rna="PLT1_A2", cq="0"),         # 3 valid, Cq 0 passes
            row(root="R3", rna="PLT1_A3", cq="100"),       # 4 valid, Cq 100 passes
            row(root="R4", rna="PLT1_A4", cq="100.00000001"),  # 5 out of range -> 20
            row(root="R5", rna="PLT1_A5", cq="-0.00000001"),   # 6 out of range -> 20
            row(root="R6", rna="PLT1_A6", cq="NaN"),       # 7 NaN -> 20
            row(root="R7", rna="PLT1_A7", cq="abc"),       # 8 not a number -> 19
            row(root="R8", rna="PLT1_A8", date="2020-02-31 10:00:00"),  # 9 impossible date -> 27
            row(root="R9", rna="PLT1_A9", result="Maybe"),  # 10 result -> 16
            row(root="R10", rna="PLT1_A10", target="X"),    # 11 target -> 17
            row(root="R11", rna="PLT1_A11", ch_result="X"),  # 12 channel result -> 18
            row(root="R12", rna="PLT1_A12", result="Positive", ch_result="Negative"),  # 13 consistency -> 21
            row(root="R13", rna="nowell"),                  # 14 barcode -> 9
            ",,,,,,,,,",                                    # 15 blank -> 1
            row(root=""),                                   # 16 no root id -> 3
            row(root="R14", rna=""),                        # 17 no RNA id -> 4
            row(root=" Empty ", rna="PLT1_B1"),             # 18 placeholder, dropped
            row(),                                          # 19 repeats line 2's key -> 5
            "",                                             # blank physical line, not counted
            row(root="R15", rna="PLT1_B2", date="01/10/2020 10:00"),  # 20 day-first date, valid
            row(root="R16", rna="PLT1_B3", date="soon"),     # 21 invalid twin first: keeps 27
            row(root="R16", rna="PLT1_B3"),                  # 22 its valid twin is accepted
            row(root="R17", rna="PLT1_B4", cq="unknown"),    # 23 'unknown' Cq is null, valid
        ]),
        2: ("Alpha", "AL2.csv", [
            "\ufeff Root Sample ,Viral Prep ID, RNA ID ,RNA-PCR ID,Result,Date Tested,Lab ID,ch1 - target,Comment\r",
            'R20,"VP, batch 1",_PLT2_B7 ,PCR,Negative,2020-10-01  10:00:00,AL,MS2,note\r',
        ]),
        3: ("Alpha", "AL3.csv", ["Root Sample ID,RNA ID,Result", "R1,PLT3_A1,Negative"]),
        4: ("Alpha", "AL4.csv", ["PK\x03\x04 spreadsheet bytes", "more"]),
    }
    f, lines = helpers.report(spark, files)
    c = helpers.centres(spark)
    recs = validate.layout_records(f, lines, c).filter("accepted")
    out = validate.verdicts(validate.dedupe_flags(validate.judge_records(recs)))
    return out.cache()


def verdict(judged, file_id, line):
    got = helpers.by_line(judged, "status", "code")
    return got[(file_id, line)]


@pytest.mark.parametrize(
    "line,expected",
    [
        (2, ("valid", None)),
        (3, ("valid", None)),
        (4, ("valid", None)),
        (5, ("rejected", 20)),
        (6, ("rejected", 20)),
        (7, ("rejected", 20)),
        (8, ("rejected", 19)),
        (9, ("rejected", 27)),
        (10, ("rejected", 16)),
        (11, ("rejected", 17)),
        (12, ("rejected", 18)),
        (13, ("rejected", 21)),
        (14, ("rejected", 9)),
        (15, ("rejected", 1)),
        (16, ("rejected", 3)),
        (17, ("rejected", 4)),
        (18, ("dropped", None)),
        (19, ("rejected", 5)),
        (20, ("valid", None)),
        (21, ("rejected", 27)),
        (22, ("valid", None)),
        (23, ("valid", None)),
    ],
)
def test_row_verdicts(judged, line, expected):
    assert verdict(judged, 1, line) == expected


def test_blank_physical_lines_do_not_count(judged):
    lines = sorted(k[1] for k in helpers.by_line(judged.filter("file_id = 1"), "status"))
    assert lines == list(range(2, 24))


def test_exact_decimal_cq(judged):
    got = helpers.by_line(judged, "ch1_cq_value")
    assert got[(1, 2)][0] == decimal.Decimal("25.5")
    assert got[(1, 4)][0] == decimal.Decimal("100")
    assert got[(1, 5)][0] is None


def test_header_cleaning_quotes_and_padding(judged):
    got = helpers.by_line(judged, "root_sample_id", "viral_prep_id", "plate_barcode", "coordinate", "ch1_target", "notes", "status")
    root, prep, plate, well, target, notes, status = got[(2, 2)]
    assert (root, prep, plate, well, target) == ("R20", "VP, batch 1", "PLT2", "B07", "MS2")
    assert notes == [13]
    assert status == "valid"


def test_layouts_reject_missing_headers_and_unreadable_files(spark):
    # Made-up files: one lacks required columns, one holds control characters.
    files = {
        3: ("Alpha", "AL3.csv", ["Root Sample ID,RNA ID,Result", "R1,PLT3_A1,Negative"]),
        4: ("Alpha", "AL4.csv", ["PK\x03\x04 spreadsheet bytes", "more"]),
    }
    f, lines = helpers.report(spark, files)
    lay = {r["file_id"]: r for r in validate.file_layouts(f, lines, helpers.centres(spark)).collect()}
    assert lay[3]["accepted"] is False
    assert lay[3]["missing"] == ["Date Tested", "Lab ID"]
    assert lay[4]["unreadable"] is True
    assert reports.scan_reports(f, lines).filter("file_id = 4").count() == 0


def test_cells_keep_quoted_commas(spark):
    f, lines = helpers.report(spark, {7: ("Alpha", "AL7.csv", ["a,b,c", '1,"x, y",""', 'q,"say ""hi""",'])})
    rows = {r["line_number"]: r["cells"] for r in reports.scan_reports(f, lines).collect()}
    assert rows[2] == ["1", "x, y", ""]
    assert rows[3] == ["q", 'say "hi"', ""]


def test_cells_are_unquoted_and_trimmed_in_any_record(spark):
    # Made-up records: plain, with other white space than spaces, with quotes, with letters beyond ASCII.
    records = {
        " a , b c,, ": ["a", "b c", "", ""],
        "\ta\u00a0,b\t ,": ["a", "b", ""],
        '" x, y ", "z","say ""hi"""': ["x, y", '"z"', 'say "hi"'],
        "\u2003é ,ß": ["é", "ß"],
        "one": ["one"],
    }
    rows = spark.createDataFrame([(r,) for r in records], "record string").withColumn("raw", reports.raw_cells("record"))
    assert {r["record"]: r["cells"] for r in rows.withColumn("cells", reports.trimmed_cells("record", "raw")).collect()} == records
