"""Judging report records: header conformance, per-row checks in a fixed order, and in-file de-duplication.

All row checks are column expressions over one projection of the records, so a query that needs one check reads
the same plan and Catalyst prunes the rest. The only shuffle beyond the scan is the de-duplication aggregate
(first fully valid line per file and sample key), joined back on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayflow.functions import rules
from assayflow.functions.columns import first_code, strip
from assayflow.functions.wells import pad_report_well
from assayflow.session import cut_lineage
from assayflow.sources.reports import file_summaries, numbered_records, raw_cells, split_cells, trimmed_cells, unquoted

CHANNEL_FIELDS = [f"ch{n}_{w}" for n in rules.CHANNELS for w in rules.CHANNEL_WORDS]
KEY_COLUMNS = ["root_sample_id", "rna_id", "result", "lab_id"]
VERDICT_COLUMNS = ["file_id", "line_number", *KEY_COLUMNS, "required_code", "cq_code", "placeholder", "late_code", "fully_valid"]


def _channel_pattern(n: int, word: str) -> str:
    return rules.CHANNEL_HEADER_PATTERN.format(n=n, word=word)


def _is_channel_header(h: Column) -> Column:
    return h.rlike("(?i)^CH *[1-4] *[-_] *(target|result|cq)$")


def file_layouts(files: DataFrame, lines: DataFrame, centres: DataFrame, add_lab_id: bool = False) -> DataFrame:
    """One row per report file with lines: its raw and cleaned header, acceptance, missing names, and the
    positions of every column the row checks need.

    Header cells are exploded with their positions and resolved in one aggregate per file, so each name is cleaned
    once and every position is a plain aggregate over a file's few header cells.
    """
    required = list(rules.REQUIRED_HEADERS) + ([] if add_lab_id else [rules.LAB_HEADER])
    summaries = file_summaries(lines.join(files.select("file_id"), "file_id", "left_semi"))
    cdim = (
        centres.select(
            F.col("name").alias("centre_name"),
            "barcode_field",
            "barcode_regex",
            "lab_id_default",
            "data_source",
            "centre_order",
            "prefix",
        )
    )
    file_cols = [
        "file_id", "centre_name", "file_name", "unreadable", "barcode_field", "barcode_regex", "lab_id_default",
        "data_source", "centre_order", "prefix",
    ]
    hdr = files.select("file_id", "centre_name", "file_name").join(summaries, "file_id").join(cdim, "centre_name", "left")
    cells = hdr.select(*file_cols, F.posexplode_outer(split_cells("header_record")).alias("p", "raw"))
    cells = cells.withColumn("name", _clean_name(F.col("raw"))).withColumn("pos", (F.col("p") + 1).cast("int"))
    known = F.array(*[F.lit(c) for c in list(rules.CORE_COLUMNS) + rules.IGNORED_HEADERS])
    unexpected = F.col("name").isNotNull() & ~F.array_contains(known, F.col("name")) & ~_is_channel_header(F.col("name"))
    aggs = [
        _ordered_list("raw").alias("header"),
        _ordered_list("name").alias("clean_header"),
        F.array_sort(F.collect_set(F.when(unexpected, F.col("name")))).alias("unexpected_columns"),
        F.coalesce(F.max(F.when(F.col("name") == F.col("barcode_field"), F.col("pos"))), F.lit(0)).alias("pos_barcode"),
    ]
    for header, name in rules.CORE_COLUMNS.items():
        aggs.append(F.coalesce(F.max(F.when(F.col("name") == header, F.col("pos"))), F.lit(0)).alias(f"pos_{name}"))
    for field in CHANNEL_FIELDS:
        n, word = int(field[2]), field.split("_")[1]
        pattern = _channel_pattern(n, word)
        aggs.append(F.array_sort(F.collect_list(F.when(F.col("name").rlike(pattern), F.col("pos")))).alias(f"pos_{field}"))
    out = cells.groupBy(*file_cols).agg(*aggs)
    req = F.array(*[F.lit(r) for r in required])
    out = out.withColumn("missing", F.array_sort(F.array_except(req, F.col("clean_header"))))
    return out.withColumn("accepted", F.size("missing") == 0)


def _clean_name(h: Column) -> Column:
    cleaned = strip(F.regexp_replace(h, "^\ufeff", ""))
    return F.when(cleaned == rules.ROOT_SAMPLE_ALIAS, F.lit(rules.ROOT_SAMPLE_HEADER)).otherwise(cleaned)


def _ordered_list(col: str) -> Column:
    """The values of `col` in header position order (empty for a file without a header)."""
    pairs = F.array_sort(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", F.col(col).alias("v")))))
    return F.transform(pairs, lambda x: x["v"])


def _cell(pos_col: str) -> Column:
    """The untrimmed cell under a resolved header position; null when the header is absent or the record is short."""
    return unquoted(F.when(F.col(pos_col) > 0, F.try_element_at("raw_cells", F.col(pos_col))))


def _core_value(pos_col: str) -> Column:
    """The trimmed cell under a resolved header position."""
    return F.when(F.col(pos_col) > 0, F.try_element_at("cells", F.col(pos_col)))


def _channel_raw(field: str) -> Column:
    """Last non-empty trimmed cell under the headers matching one channel field.

    One or two matching headers (the usual layouts) are resolved with plain expressions; more fall back to a
    scan over the positions.
    """
    arr = f"pos_{field}"

    def value(i: int) -> str:
        return f"nullif(try_element_at(cells, element_at({arr}, {i})), '')"

    scan = f"try_element_at(filter(transform({arr}, p -> nullif(try_element_at(cells, p), '')), v -> v IS NOT NULL), -1)"
    return F.expr(
        f"CASE size({arr}) WHEN 0 THEN CAST(NULL AS STRING) WHEN 1 THEN {value(1)} "
        f"WHEN 2 THEN coalesce({value(2)}, {value(1)}) ELSE {scan} END"
    )


def _cq_checks(text: Column, dec: Column) -> tuple[Column, Column]:
    """(not a number, out of range) for one trimmed Cq text and its decimal value."""
    is_num = text.rlike(rules.CQ_NUMBER_PATTERN)
    is_special = text.rlike(rules.CQ_SPECIAL_PATTERN)
    not_number = text.isNotNull() & ~is_num & ~is_special
    negative = text.rlike("^-[0.]*[1-9]")
    out_of_range = text.isNotNull() & (
        is_special
        | (is_num & (dec.isNull() | (dec < F.lit(rules.CQ_MIN)) | (dec > F.lit(rules.CQ_MAX)) | negative))
    )
    return not_number, out_of_range


def _parse_test_date(text: Column) -> Column:
    """Timestamp from either accepted layout; null when neither matches or the date is impossible.

    Runs of spaces are collapsed first, so each layout is one strict pattern and one strict parse.
    """
    one = F.regexp_replace(text, " +", " ")
    iso = one.rlike(r"^\d{4}-\d{2}-\d{2} [0-2]\d:[0-5]\d:[0-5]\d( UTC)?$")
    day_first = one.rlike(r"^\d{2}/\d{2}/\d{4} [0-2]\d:[0-5]\d$")
    return (
        F.when(iso, F.try_to_timestamp(F.substring(one, 1, 19), F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(day_first, F.try_to_timestamp(one, F.lit("dd/MM/yyyy HH:mm")))
    )


def layout_records(
    files: DataFrame, lines: DataFrame, centres: DataFrame, add_lab_id: bool = False, layouts: DataFrame | None = None
) -> DataFrame:
    """Data records of readable files with their file layout attached (one join on file_id).

    `layouts` are the files' layouts where they are known already.
    """
    if layouts is None:
        layouts = file_layouts(files, lines, centres, add_lab_id)
    layouts = layouts.filter(~F.col("unreadable"))
    records = numbered_records(lines.join(files.select("file_id"), "file_id", "left_semi")).filter(F.col("line_number") >= 2)
    return records.join(layouts, "file_id").withColumn("raw_cells", raw_cells("record"))


def judge_records(records: DataFrame, add_lab_id: bool = False) -> DataFrame:
    """Every check of a report record as columns, without the in-file duplicate rule.

    Adds trimmed core values, channel values, typed Cq and date, plate and well, each check's code, the first
    rejecting code after the duplicate rule's place in the order (`late_code`), and `fully_valid`. Columns are added
    in a few projections, each depending only on the ones before.
    """
    raw_root = _cell("pos_root_sample_id")
    raw_result = _cell("pos_result")
    raw_barcode = _cell("pos_barcode")
    all_blank = F.col("record").rlike('^(?:"")?(?:,(?:"")?)*$')
    first: dict[str, Column] = {
        "required_code": first_code(
            (all_blank, 1),
            (raw_root.isNull() | (raw_root == ""), 3),
            (raw_result.isNull() | (raw_result == ""), 3),
            (raw_barcode.isNull() | (raw_barcode == ""), 4),
        ),
        "__barcode": strip(raw_barcode),
    }
    for name in rules.CORE_COLUMNS.values():
        first[name] = _core_value(f"pos_{name}")
    for field in CHANNEL_FIELDS:
        first[field] = _channel_raw(field)
    df = records.withColumn("cells", trimmed_cells("record", "raw_cells")).withColumns(first).drop("cells")
    # 'unknown' in any case means no value.
    df = df.withColumns(
        {f: F.when(F.lower(F.col(f)) == "unknown", F.lit(None).cast("string")).otherwise(F.col(f)) for f in CHANNEL_FIELDS}
    )

    pattern = F.concat(F.lit("^(?:"), F.col("barcode_regex"), F.lit(")$"))
    second: dict[str, Column] = {
        "__bc_pattern": pattern,
        # The place of a match, since a pattern from a column is compiled once per run of equal ones here, not once per record.
        "__bc_match": F.coalesce(F.regexp_instr("__barcode", pattern) > 0, F.lit(False)),
        "date_tested_ts": _parse_test_date(F.col("date_tested")),
    }
    if add_lab_id:
        defaulted = F.col("lab_id").isNull() | (F.col("lab_id") == "")
        second["lab_defaulted"] = defaulted
        second["lab_id"] = F.when(defaulted, F.col("lab_id_default")).otherwise(F.col("lab_id"))
    else:
        second["lab_defaulted"] = F.lit(False)
    for n in rules.CHANNELS:
        second[f"ch{n}_cq_value"] = F.col(f"ch{n}_cq").try_cast("decimal(38,34)")
    df = df.withColumns(second)

    not_numbers, out_of_ranges = [], []
    for n in rules.CHANNELS:
        not_number, out_of_range = _cq_checks(F.col(f"ch{n}_cq"), F.col(f"ch{n}_cq_value"))
        not_numbers.append(not_number)
        out_of_ranges.append(out_of_range)
    any_not_number = not_numbers[0] | not_numbers[1] | not_numbers[2] | not_numbers[3]
    any_out = out_of_ranges[0] | out_of_ranges[1] | out_of_ranges[2] | out_of_ranges[3]
    bad_target = F.exists(F.array(*[f"ch{n}_target" for n in rules.CHANNELS]), lambda t: ~t.isin(rules.CHANNEL_TARGETS))
    ch_results = F.array(*[f"ch{n}_result" for n in rules.CHANNELS])
    bad_ch_result = F.exists(ch_results, lambda r: ~r.isin(rules.CHANNEL_RESULTS))
    bad_result = ~F.coalesce(F.col("result").isin(rules.RESULTS), F.lit(False))
    any_ch = F.exists(ch_results, lambda r: r.isNotNull())
    any_pos = F.coalesce(F.array_contains(ch_results, "Positive"), F.lit(False))
    date_text = F.col("date_tested")
    matched = F.col("__bc_match")
    third: dict[str, Column] = {
        "cq_code": F.when(any_not_number, F.lit(19)).when(any_out, F.lit(20)).cast("int"),
        "date_code": F.when(
            date_text.isNotNull() & (date_text != "") & F.col("date_tested_ts").isNull(), F.lit(27)
        ).cast("int"),
        "vocab_code": F.when(bad_result, F.lit(16)).when(bad_target, F.lit(17)).when(bad_ch_result, F.lit(18)).cast("int"),
        "consistency_code": F.when(
            F.coalesce(F.col("result") == "Positive", F.lit(False)) & any_ch & ~any_pos, F.lit(21)
        ).cast("int"),
        "plate_barcode": F.when(matched, F.expr("regexp_extract(__barcode, __bc_pattern, 1)")),
        "coordinate": F.when(matched, pad_report_well(F.expr("regexp_extract(__barcode, __bc_pattern, 2)"))),
        "barcode_code": F.when(~matched, F.lit(9)).cast("int"),
        "placeholder": F.coalesce(F.lower(F.col("root_sample_id")) == "empty", F.lit(False)),
    }
    df = df.withColumns(third).drop("__bc_match", "__bc_pattern")

    fourth: dict[str, Column] = {
        "late_code": F.coalesce(
            F.col("date_code"),
            F.when(F.col("vocab_code") == 16, F.lit(16)),
            F.when(F.col("vocab_code") == 17, F.lit(17)),
            F.when(F.col("vocab_code") == 18, F.lit(18)),
            F.when(F.col("cq_code") == 20, F.lit(20)),
            F.col("consistency_code"),
            F.col("barcode_code"),
        ).cast("int"),
    }
    for n in rules.CHANNELS:
        fourth[f"ch{n}_cq_value"] = F.when(F.col("cq_code").isNull(), F.col(f"ch{n}_cq_value"))
    empty = F.array().cast("array<int>")
    fourth["notes"] = F.concat(
        F.when(F.col("lab_defaulted"), F.array(F.lit(12))).otherwise(empty),
        F.when(F.size("unexpected_columns") > 0, F.array(F.lit(13))).otherwise(empty),
    ).cast("array<int>")
    df = df.withColumns(fourth)
    return df.withColumn(
        "fully_valid",
        F.col("required_code").isNull()
        & F.coalesce(F.col("cq_code") != 19, F.lit(True))
        & ~F.col("placeholder")
        & F.col("late_code").isNull(),
    )


def dedupe_flags(judged: DataFrame) -> DataFrame:
    """Add `is_duplicate`: a later record repeating the key of the file's first fully valid record.

    The first valid line per (file, key) comes from an aggregate (partial aggregation absorbs hot keys) joined back
    null-safely on the key. Only keys that a later line repeats are written and joined; while they are few, Spark broadcasts them
    and the records stay where they are.
    """
    kept = judged.groupBy("file_id", *KEY_COLUMNS).agg(
        F.min(F.when(F.col("fully_valid"), F.col("line_number"))).alias("__kept_line"), F.max("line_number").alias("__last_line")
    )
    kept = cut_lineage(kept.filter("__last_line > __kept_line").drop("__last_line"))
    cond = [judged["file_id"] == kept["file_id"]] + [judged[c].eqNullSafe(kept[c]) for c in KEY_COLUMNS]
    out = judged.join(kept, cond, "left").drop(kept["file_id"])
    for c in KEY_COLUMNS:
        out = out.drop(kept[c])
    return out.withColumn("is_duplicate", F.coalesce(F.col("line_number") > F.col("__kept_line"), F.lit(False))).drop("__kept_line")


def verdicts(judged_with_dupes: DataFrame) -> DataFrame:
    """Add status ('valid', 'rejected', 'dropped') and the first failing code in the fixed order."""
    status = (
        F.when(F.col("required_code").isNotNull(), F.lit("rejected"))
        .when(F.col("is_duplicate"), F.lit("rejected"))
        .when(F.col("cq_code") == 19, F.lit("rejected"))
        .when(F.col("placeholder"), F.lit("dropped"))
        .when(F.col("late_code").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("valid"))
    )
    code = (
        F.when(F.col("required_code").isNotNull(), F.col("required_code"))
        .when(F.col("is_duplicate"), F.lit(5))
        .when(F.col("cq_code") == 19, F.lit(19))
        .when(F.col("placeholder"), F.lit(None))
        .when(F.col("late_code").isNotNull(), F.col("late_code"))
    ).cast("int")
    return judged_with_dupes.withColumn("status", status).withColumn("code", code)


def validated_records(
    files: DataFrame,
    lines: DataFrame,
    centres: DataFrame,
    add_lab_id: bool = False,
    layouts: DataFrame | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Records of files with an accepted header, judged, de-duplicated within file and given a verdict.

    With `keep`, only these columns are returned beside those that the verdict is made of.
    """
    recs = layout_records(files, lines, centres, add_lab_id, layouts).filter("accepted")
    # The judged records are read twice by the de-duplication (its aggregate and the join back), so they are
    # written once rather than judged twice. Their text and their file's layout are not needed any more.
    judged = judge_records(recs, add_lab_id)
    spent = [c for c in judged.columns if c.startswith("pos_")] + ["record", "raw_cells", "header", "clean_header", "missing"]
    judged = judged.drop(*spent) if keep is None else judged.select(*VERDICT_COLUMNS, *keep)
    return verdicts(dedupe_flags(cut_lineage(judged)))
