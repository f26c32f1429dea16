"""Reading report files stored as lines: records, cells, headers and checksums.

A report file arrives as one row per physical line (`file_id`, `line_no`, `text`). Files have their own header, so
Spark's CSV reader (one header for all files) cannot be used. Instead each line is split into cells with a
quote-aware pattern, lines are numbered as CSV records, and each file's header record is kept apart so that
later steps can resolve columns per file.

Work is spread by (file, block of lines), never by file alone, so one very large file does not become one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayflow.functions.columns import strip
from assayflow.functions.digests import digest_groups
from assayflow.session import cut_lineage

BLOCK = 8192

# One row per report file found in a centre's drop folder.
REPORT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("centre_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

# Control characters that make a file unreadable: all C0 and C1 controls except tab, carriage return and newline.
CONTROL_CHARS = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\x7F-\\x9F]"

# One cell after a leading comma: a run of quoted parts ("a""b") or an unquoted run without commas.
CELL_PATTERN = ',((?:"[^"]*+")++|[^,]*+)'

# Anything but printable ASCII without quotes. Records without it have cells that need no unquoting, and only spaces to trim.
SPECIAL_CHARS = "[^ !#-~]"

# What may lie between quotes, and cells that end within a line, each with its comma. Only at a cell's start does a quote open it.
QUOTED = '(?:[^"]|"")*+'
CLOSED_CELLS = f'(?:(?:"{QUOTED}"[^,]*+|[^",][^,]*+)?+,)*+'
# Lines after which a quoted cell is open: for lines that begin outside quotes, and for those that begin inside.
OPENS = f'^{CLOSED_CELLS}"{QUOTED}\\z'
STAYS_OPEN = f'^{QUOTED}(?:"[^,]*+,{CLOSED_CELLS}"{QUOTED})?+\\z'
# A record that runs over several lines and more characters than this has a quote that was never closed: the file can't be parsed.
LONGEST_BROKEN_RECORD = 131_072
UNPARSABLE = "\x00"  # stands for such a record; like any control character it makes the file unreadable


def raw_cells(record_col: str) -> F.Column:
    """Cells of one CSV record as written, quotes included. Only records with a quote need the quote-aware pattern."""
    record = F.col(record_col)
    quoted = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL_PATTERN), F.lit(1))
    return F.when(F.contains(record, F.lit('"')), quoted).otherwise(F.split(record, ",", -1))


def unquoted(cell: F.Column) -> F.Column:
    """A CSV cell without its surrounding quotes, doubled quotes made single."""
    inner = F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.when(cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2), inner).otherwise(cell)


def split_cells(record_col: str) -> F.Column:
    """Cells of one CSV record, unquoted and untrimmed."""
    return F.transform(raw_cells(record_col), unquoted)


def trimmed_cells(record_col: str, raw_cells_col: str) -> F.Column:
    """Cells of one CSV record, unquoted and trimmed."""
    special = F.transform(raw_cells_col, lambda c: strip(unquoted(c)))
    return F.when(F.col(record_col).rlike(SPECIAL_CHARS), special).otherwise(F.transform(raw_cells_col, lambda c: F.trim(c)))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines with repeated (file_id, line_no) copies removed and the record text (one trailing CR dropped).

    Duplicates are found with a window over (file, block) so the same partitioning serves record numbering.
    """
    blk = F.floor(F.col("line_no") / F.lit(BLOCK))
    w = Window.partitionBy("file_id", "__blk").orderBy("line_no")
    return (
        lines.select("file_id", "line_no", "text")
        .withColumn("__blk", blk)
        .withColumn("__prev", F.lag("line_no").over(w))
        .filter(F.col("__prev").isNull() | (F.col("__prev") != F.col("line_no")))
        .drop("__prev")
        .withColumn("record", F.regexp_replace("text", "\r$", ""))
    )


def _open_after(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Turn `outside` and `inside`, the state after each row (1: a quote is open) by the state before it, into the state after all rows
    of the group so far, by the state before the group.

    A row fixes the state, keeps it, or flips it. So the state is that of the last fixing row, flipped as often as rows have flipped since.
    """
    so_far = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flips = F.sum(F.when(F.col("outside") > F.col("inside"), 1).otherwise(0)).over(so_far)
    fixed = F.last(F.when(F.col("outside") == F.col("inside"), (F.col("outside") + F.col("__flips")) % 2), ignorenulls=True).over(so_far)
    return (
        rows.withColumn("__flips", flips)
        .withColumn("__fixed", fixed)
        .withColumn("outside", (F.coalesce("__fixed", F.lit(0)) + F.col("__flips")) % 2)
        .withColumn("inside", (F.coalesce("__fixed", F.lit(1)) + F.col("__flips")) % 2)
        .drop("__flips", "__fixed")
    )


def whole_records(lines: DataFrame) -> DataFrame:
    """Report lines in which a record with line breaks between quotes is one line, under the number of its first.

    Only files in which some line leaves a quote open are worked on; one scan finds them. Whether a line begins inside quotes depends on
    all lines before it, so states are followed within blocks of lines and then from block to block.
    """
    broken = cut_lineage(lines.filter(F.contains("text", F.lit('"')) & F.col("text").rlike(OPENS)).select("file_id").distinct())
    if broken.isEmpty():
        return lines
    states = (
        lines.join(broken, "file_id", "left_semi")
        .select("file_id", F.col("line_no").cast("long").alias("line_no"), F.coalesce("text", F.lit("")).alias("text"))
        .dropDuplicates(["file_id", "line_no"])
        .withColumn("blk", F.floor(F.col("line_no") / BLOCK))
        .withColumn("outside", F.col("text").rlike(OPENS).cast("int"))
        .withColumn("inside", F.col("text").rlike(STAYS_OPEN).cast("int"))
    )
    states = _open_after(states, ["file_id", "blk"], "line_no")
    blocks = states.groupBy("file_id", "blk").agg(*[F.max_by(c, "line_no").alias(c) for c in ("outside", "inside")])
    by_file = Window.partitionBy("file_id").orderBy("blk")
    entered = _open_after(blocks, ["file_id"], "blk").select("file_id", "blk", F.lag("outside", 1, 0).over(by_file).alias("entered"))

    in_block = Window.partitionBy("file_id", "blk").orderBy("line_no")
    after = F.when(F.col("entered") == 0, F.col("outside")).otherwise(F.col("inside"))
    placed = (
        states.join(entered, ["file_id", "blk"])
        .withColumn("after", after)
        .withColumn("begins", F.when(F.coalesce(F.lag("after").over(in_block), "entered") == 0, F.col("line_no")))
    )
    last = placed.groupBy("file_id", "blk").agg(F.max("begins").alias("last"))
    earlier = last.select("file_id", "blk", F.max("last").over(by_file.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    first = F.coalesce(F.max("begins").over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)), "earlier")
    placed = placed.join(earlier, ["file_id", "blk"]).select("file_id", first.alias("first"), "line_no", "text")

    key = ["file_id", "first"]
    sizes = placed.groupBy(*key).agg((F.sum(F.length("text") + 1) > LONGEST_BROKEN_RECORD).alias("long"), (F.count("*") > 1).alias("several"))
    endless = sizes.filter("long and several").select(*key, F.lit(UNPARSABLE).alias("text"))
    parts = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    joined = placed.join(endless.select(*key), key, "left_anti").groupBy(*key).agg(F.array_join(F.transform(parts, lambda p: p["text"]), "\n").alias("text"))
    kind = lines.schema["line_no"].dataType
    mended = cut_lineage(joined.unionByName(endless).select("file_id", F.col("first").cast(kind).alias("line_no"), "text"))
    return lines.select("file_id", "line_no", "text").join(broken, "file_id", "left_anti").unionByName(mended)


def numbered_records(lines: DataFrame) -> DataFrame:
    """Non-empty records with their CSV record number (1 is the header): file_id, line_no, line_number, record.

    Record numbers count non-empty records only, so a blank physical line does not move later numbers.
    """
    base = distinct_lines(lines).withColumn("__hit", F.when(F.col("record") != "", 1).otherwise(0))
    w = Window.partitionBy("file_id", "__blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = base.withColumn("__within", F.sum("__hit").over(w))
    totals = base.groupBy("file_id", "__blk").agg(F.sum("__hit").alias("__total"))
    before = Window.partitionBy("file_id").orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "file_id", "__blk", F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset")
    )
    return (
        base.filter(F.col("__hit") == 1)
        .join(offsets, ["file_id", "__blk"], "left")
        .select(
            "file_id",
            "line_no",
            (F.col("__offset") + F.col("__within")).cast("int").alias("line_number"),
            "record",
        )
    )


def file_summaries(lines: DataFrame) -> DataFrame:
    """One row per file that has lines: header record text, and whether control characters or bytes that are not UTF-8 make it unreadable."""
    recs = lines.select(
        "file_id",
        "line_no",
        F.regexp_replace("text", "\r$", "").alias("record"),
        (F.col("text").rlike(CONTROL_CHARS) | ~F.is_valid_utf8("text")).alias("unreadable"),
    )
    return recs.groupBy("file_id").agg(
        F.min_by(F.when(F.col("record") != "", F.struct("line_no", "record")), F.when(F.col("record") != "", F.col("line_no"))).alias("__hdr"),
        F.max(F.col("unreadable").cast("int")).cast("boolean").alias("unreadable"),
    ).select(
        "file_id",
        F.col("__hdr.record").alias("header_record"),
        F.col("__hdr.line_no").alias("header_line_no"),
        "unreadable",
    )


def file_checksums(files: DataFrame, lines: DataFrame) -> DataFrame:
    """MD5 (lower-case hex) of each file's content: its lines joined by newline in line order, empty for no lines.

    MD5 cannot be combined from parts, so each file's lines pass through one task, in order and in constant memory.
    """
    wanted = lines.join(files.select("file_id"), "file_id", "left_semi")
    sums = digest_groups(wanted, "file_id", ["line_no"], "text", "md5", "\n", distinct=True)
    return files.select("file_id").join(sums, "file_id", "left").select(
        "file_id", F.coalesce(F.col("digest"), F.md5(F.lit(""))).alias("md5")
    )


def scan_reports(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data records of every readable report file: file_id, line_number, header cells and record cells.

    Records numbered from 2; the header is record 1. Unreadable files (control characters) and header-only files give
    no rows.
    """
    summaries = file_summaries(lines.join(files.select("file_id"), "file_id", "left_semi"))
    headers = summaries.filter(~F.col("unreadable")).select(
        "file_id", split_cells("header_record").alias("header")
    )
    records = numbered_records(lines.join(files.select("file_id"), "file_id", "left_semi")).filter(F.col("line_number") >= 2)
    return records.join(headers, "file_id").select(
        "file_id", "line_number", "header", split_cells("record").alias("cells")
    )
