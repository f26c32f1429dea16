"""From valid report rows to stored samples: lineage, source plates, consortium ids and inserts.

Arrival order decides outcomes (first row of a plate owns it, first row of a key is inserted, earlier files get
ids first). Order is data here: run order is (centre_order, file_name, file_id, line_number), and "first" is
found with min over that struct in an aggregate, joined back on the group key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayflow.functions import classifier, rules
from assayflow.functions.columns import utc
from assayflow.functions.ids import object_id_from, uuid_from
from assayflow.functions.ordinals import running_count
from assayflow.session import cut_lineage

RUN_ORDER = ["centre_order", "file_name", "file_id", "line_number"]
FILE_ORDER = ["centre_order", "file_name", "file_id"]
SAMPLE_KEY = ["root_sample_id", "rna_id", "result", "lab_id"]


def run_order() -> Column:
    return F.struct(*[F.col(c) for c in RUN_ORDER])


def stamp_lineage(valid: DataFrame, run_time: str | Column, *carried: str) -> DataFrame:
    """Sample rows from valid records: key values, typed date, plate and well, source and file lineage, audit times.

    `valid` carries the judged record columns plus file_name_date from file classification. Columns named in `carried` pass through.
    """
    ts = utc(run_time)
    return valid.select(
        "file_id",
        "line_number",
        "centre_order",
        "file_name",
        "prefix",
        object_id_from(F.col("file_id"), F.col("line_number"), *[F.col(c) for c in SAMPLE_KEY], salt="sample").alias("sample_id"),
        "root_sample_id",
        "rna_id",
        "result",
        "lab_id",
        F.col("date_tested_ts").alias("date_tested"),
        "plate_barcode",
        "coordinate",
        F.col("centre_name").alias("source"),
        "file_name_date",
        "viral_prep_id",
        "rna_pcr_id",
        *[F.col(f"ch{n}_{w}") for n in rules.CHANNELS for w in ("target", "result")],
        *[F.col(f"ch{n}_cq_value").alias(f"ch{n}_cq") for n in rules.CHANNELS],
        ts.alias("created_at"),
        ts.alias("updated_at"),
        *carried,
    )


def assign_source_plates(rows: DataFrame, source_plates: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Owner lab and UUID of each row's plate; rows of another lab's plate are not kept unless their file is
    consolidated. Adds owner_lab_id, is_new_plate, kept, plate_uuid.

    `consolidated`: file_id, is_consolidated.
    """
    known = source_plates.groupBy(F.col("barcode").alias("plate_barcode")).agg(
        F.min_by(F.struct("lab_id", "plate_uuid"), F.col("created_at")).alias("__known")
    )
    firsts = rows.groupBy("plate_barcode").agg(F.min_by(F.col("lab_id"), run_order()).alias("__first_lab"))
    j = rows.join(known, "plate_barcode", "left").join(firsts, "plate_barcode", "left").join(consolidated, "file_id", "left")
    is_new = F.col("__known").isNull()
    owner = F.when(is_new, F.col("__first_lab")).otherwise(F.col("__known.lab_id"))
    same_lab = F.coalesce(F.col("lab_id") == owner, F.lit(False))
    return j.select(
        *rows.columns,
        owner.alias("owner_lab_id"),
        is_new.alias("is_new_plate"),
        (same_lab | F.coalesce(F.col("is_consolidated"), F.lit(False))).alias("kept"),
        F.when(is_new, uuid_from(F.col("plate_barcode"), salt="plate")).otherwise(F.col("__known.plate_uuid")).alias("plate_uuid"),
    )


def new_source_plates(plated: DataFrame) -> DataFrame:
    """Source-plate rows for plates first seen now, registered when their first row was read."""
    ts = F.col("created_at")
    return (
        plated.filter("is_new_plate")
        .groupBy("plate_barcode")
        .agg(F.first("plate_uuid").alias("plate_uuid"), F.first("owner_lab_id").alias("lab_id"), F.min(ts).alias("created_at"))
        .select(F.col("plate_barcode").alias("barcode"), "plate_uuid", "lab_id", ts, ts.alias("updated_at"))
    )


def consortium_pool(centres: DataFrame, used_ids: DataFrame, pool_size: int = rules.CONSORTIUM_POOL_SIZE) -> DataFrame:
    """Unused pool ids per centre prefix, numbered from 1 in ascending order: prefix, rank, consortium_id.

    The pool is `pool_size` ids per prefix ('<prefix>-N' and a six-digit ordinal), so each window here holds at most
    `pool_size` rows.
    """
    prefixes = centres.select("prefix").distinct()
    pool = prefixes.select("prefix", F.explode(F.sequence(F.lit(1), F.lit(pool_size))).alias("ordinal"))
    pool = pool.withColumn("consortium_id", F.concat(F.col("prefix"), F.lit("-N"), F.lpad(F.col("ordinal").cast("string"), 6, "0")))
    unused = pool.join(used_ids.select("consortium_id").distinct(), "consortium_id", "left_anti")
    w = Window.partitionBy("prefix").orderBy("ordinal")
    return unused.withColumn("rank", F.row_number().over(w)).select("prefix", "rank", "consortium_id")


def serve_files(file_sizes: DataFrame, available: DataFrame) -> DataFrame:
    """Which files get ids: in run order per prefix, a file is served when its row count fits the ids left.

    Decided in rounds over file-level rows: candidates that fit are served while their running total fits; the
    first that does not is skipped, and the rest wait for the next round with the smaller remainder. Files larger
    than the remainder are skipped at once. Returns file_sizes columns plus `served` and `offset` (ids used by
    earlier served files of the prefix).
    """
    state = file_sizes.withColumn("status", F.lit("undecided"))
    remain = available.select("prefix", F.col("available").alias("remaining"))
    state = cut_lineage(state)
    remain = cut_lineage(remain)
    w = Window.partitionBy("prefix").orderBy(*FILE_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    while not (und := state.filter(F.col("status") == "undecided")).isEmpty():
        cur = und.drop("status").join(remain, "prefix", "left").withColumn("remaining", F.coalesce("remaining", F.lit(0)))
        too_big = cur.filter(F.col("n") > F.col("remaining")).drop("remaining").withColumn("status", F.lit("skipped"))
        fit = cur.filter(F.col("n") <= F.col("remaining")).withColumn("__cum", F.sum("n").over(w))
        first_fail = fit.filter(F.col("__cum") > F.col("remaining")).groupBy("prefix").agg(F.min(F.struct(*FILE_ORDER)).alias("__ff"))
        fit = fit.join(first_fail, "prefix", "left")
        after_fail = F.col("__ff").isNotNull() & (F.struct(*FILE_ORDER) > F.col("__ff"))
        at_fail = F.col("__ff").isNotNull() & (F.struct(*FILE_ORDER) == F.col("__ff"))
        decided_fit = fit.withColumn(
            "status",
            F.when(at_fail, F.lit("skipped")).when(after_fail, F.lit("undecided")).otherwise(F.lit("served")),
        )
        used = decided_fit.filter(F.col("status") == "served").groupBy("prefix").agg(F.sum("n").alias("__used"))
        remain = cut_lineage(
            remain.join(used, "prefix", "left").select("prefix", (F.col("remaining") - F.coalesce(F.col("__used"), F.lit(0))).alias("remaining"))
        )
        keep_cols = file_sizes.columns + ["status"]
        state = cut_lineage(
            state.filter(F.col("status") != "undecided")
            .unionByName(too_big.select(*keep_cols))
            .unionByName(decided_fit.select(*keep_cols))
        )
    served = state.filter(F.col("status") == "served")
    wo = Window.partitionBy("prefix").orderBy(*FILE_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    served = served.withColumn("offset", F.coalesce(F.sum("n").over(wo), F.lit(0)))
    return state.join(served.select("file_id", "offset"), "file_id", "left").withColumn("served", F.col("status") == "served").drop("status")


def assign_consortium_ids(
    kept_rows: DataFrame, centres: DataFrame, used_ids: DataFrame, pool_size: int = rules.CONSORTIUM_POOL_SIZE
) -> DataFrame:
    """Adds `served` and `consortium_id` to kept rows: the next unused ids of the centre prefix, one per row in
    line order, for files the remaining pool can serve whole (issue 35 otherwise)."""
    pool = consortium_pool(centres, used_ids, pool_size)
    available = pool.groupBy("prefix").agg(F.count("*").alias("available"))
    sizes = kept_rows.groupBy("prefix", *FILE_ORDER).agg(F.count("*").alias("n"))
    decisions = serve_files(sizes, available)
    ranked = running_count(kept_rows, ["file_id"], "line_number", F.lit(True), "__rank")
    j = ranked.join(decisions.select("file_id", "served", "offset"), "file_id", "left")
    j = j.withColumn("__k", F.when(F.col("served"), F.col("offset") + F.col("__rank")))
    ids = pool.select("prefix", F.col("rank").alias("__k"), F.col("consortium_id").alias("__cid"))
    out = j.join(ids, ["prefix", "__k"], "left")
    return out.withColumn("consortium_id", F.when(F.col("served"), F.col("__cid"))).withColumn(
        "served", F.coalesce(F.col("served"), F.lit(False))
    ).drop("__k", "__cid", "__rank", "offset")


def insert_new_samples(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Adds `inserted` and `code`: a key already stored gives 6 (same test date) or 7; among new keys the first row
    in run order is inserted and later ones get 6 or 7 against that row's date."""
    stored_keys = stored.select(*SAMPLE_KEY, F.col("date_tested").alias("__stored_date")).dropDuplicates(SAMPLE_KEY)
    cond = [rows[c].eqNullSafe(stored_keys[c]) for c in SAMPLE_KEY]
    j = rows.join(stored_keys.withColumn("__in_store", F.lit(True)), cond, "left")
    for c in SAMPLE_KEY:
        j = j.drop(stored_keys[c])
    firsts = (
        j.filter(F.col("__in_store").isNull())
        .groupBy(*[F.col(c).alias(f"__f_{c}") for c in SAMPLE_KEY])
        .agg(F.min(F.struct(*RUN_ORDER, F.col("date_tested").alias("date"))).alias("__first"))
    )
    cond2 = [F.col(c).eqNullSafe(F.col(f"__f_{c}")) for c in SAMPLE_KEY]
    j = j.join(firsts, cond2, "left").drop(*[f"__f_{c}" for c in SAMPLE_KEY])
    in_store = F.coalesce(F.col("__in_store"), F.lit(False))
    is_first = F.struct(*RUN_ORDER) == F.struct(*[F.col(f"__first.{c}") for c in RUN_ORDER])
    inserted = ~in_store & F.coalesce(is_first, F.lit(False))
    ref_date = F.when(in_store, F.col("__stored_date")).otherwise(F.col("__first.date"))
    code = F.when(~inserted, F.when(F.col("date_tested").eqNullSafe(ref_date), F.lit(6)).otherwise(F.lit(7))).cast("int")
    return j.withColumn("inserted", inserted).withColumn("code", code).drop("__in_store", "__stored_date", "__first")


def stored_rows(inserted: DataFrame, run_time: str | Column) -> DataFrame:
    """Inserted report rows in sample-store shape, classified under the current rule and given sample UUIDs."""
    ts = utc(run_time)
    fp = classifier.sample_filtered_positive(rules.CURRENT_RULE_VERSION)
    return inserted.select(
        "sample_id",
        "root_sample_id",
        "rna_id",
        "result",
        "lab_id",
        "date_tested",
        "source",
        "plate_barcode",
        "coordinate",
        "consortium_id",
        uuid_from(F.col("sample_id"), salt="sample-uuid").alias("sample_uuid"),
        "plate_uuid",
        "viral_prep_id",
        "rna_pcr_id",
        *[F.col(f"ch{n}_{w}") for n in rules.CHANNELS for w in ("target", "result", "cq")],
        fp.alias("filtered_positive"),
        F.lit(rules.CURRENT_RULE_VERSION).alias("filtered_positive_version"),
        ts.alias("filtered_positive_timestamp"),
        "file_name",
        "file_name_date",
        "line_number",
        F.lit(None).cast("string").alias("message_uuid"),
        F.lit(None).cast("int").alias("sample_index"),
        F.lit(None).cast("boolean").alias("must_sequence"),
        F.lit(None).cast("boolean").alias("preferentially_sequence"),
        F.lit(None).cast("boolean").alias("uuid_updated"),
        "created_at",
        "updated_at",
    )
