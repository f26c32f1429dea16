"""The warehouse copy of the samples: mapping, current flags, and the keyed merge.

The merge is expressed as joins: batch rows are collapsed per key with aggregates (first row for kept columns,
last row for overwritten ones), then outer-joined to the stored rows on the lower-cased three-column key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayflow.functions.columns import strip, utc
from assayflow.functions.wells import unpad_well
from assayflow.session import cut_lineage

CHANNEL_TEXT = [f"ch{n}_{w}" for n in (1, 2, 3, 4) for w in ("target", "result")]
CQ = [f"ch{n}_cq" for n in (1, 2, 3, 4)]

# Columns of a warehouse row, in table order.
WAREHOUSE_COLUMNS = [
    "id",
    "sample_id",
    "root_sample_id",
    "consortium_id",
    "rna_id",
    "plate_barcode",
    "coordinate",
    "result",
    "date_tested",
    "source",
    "lab_id",
    "ch1_target",
    "ch1_result",
    "ch1_cq",
    "ch2_target",
    "ch2_result",
    "ch2_cq",
    "ch3_target",
    "ch3_result",
    "ch3_cq",
    "ch4_target",
    "ch4_result",
    "ch4_cq",
    "filtered_positive",
    "filtered_positive_version",
    "filtered_positive_timestamp",
    "sample_uuid",
    "plate_uuid",
    "must_sequence",
    "preferentially_sequence",
    "created_at",
    "updated_at",
    "is_current",
]

# Columns a key match overwrites (even with nulls); every other column keeps its stored value.
OVERWRITTEN = [
    "plate_barcode",
    "coordinate",
    "date_tested",
    "source",
    "lab_id",
    "updated_at",
    "sample_uuid",
    "plate_uuid",
    "must_sequence",
    "preferentially_sequence",
    "is_current",
]
KEPT = [c for c in WAREHOUSE_COLUMNS if c not in OVERWRITTEN and c != "id"]
BATCH_ORDER = ["created_at", "sample_id"]
# Columns that no two warehouse rows may share a value of, apart from the key.
UNIQUE_IDS = ["sample_id", "consortium_id", "sample_uuid"]


def to_warehouse_rows(samples: DataFrame, run_time: str, copy_dates: bool = True) -> DataFrame:
    """Stored samples in warehouse shape: unpadded wells, Cq narrowed to decimal(11,8), audit times copied or set."""
    cols: list[Column] = []
    for c in WAREHOUSE_COLUMNS:
        if c in ("id", "is_current"):
            continue
        if c == "coordinate":
            cols.append(unpad_well(F.col("coordinate")).alias("coordinate"))
        elif c in CQ:
            cols.append(F.col(c).try_cast("decimal(11,8)").alias(c))
        elif c in ("created_at", "updated_at") and not copy_dates:
            cols.append(utc(run_time).alias(c))
        else:
            cols.append(F.col(c))
    return samples.select(*cols)


def flag_current(batch: DataFrame) -> DataFrame:
    """Add `is_current`: true only on the last row of each RNA id in (created_at, sample_id) order.

    The last row per RNA id comes from an aggregate joined back, not a window, so a hot RNA id is combined map-side.
    """
    valid_rna = F.col("rna_id").isNotNull() & (strip(F.col("rna_id")) != "")
    last = (
        batch.filter(valid_rna)
        .groupBy("rna_id")
        .agg(F.max(F.struct(*BATCH_ORDER)).alias("__last"))
    )
    out = batch.join(last, "rna_id", "left")
    return out.withColumn(
        "is_current",
        F.coalesce(F.struct(*BATCH_ORDER) == F.col("__last"), F.lit(False)) & valid_rna,
    ).drop("__last")


def _key(prefix: str = "") -> list[Column]:
    return [F.lower(F.col(prefix + c)).alias(f"__k_{c}") for c in ("root_sample_id", "rna_id", "result")]


KEY_COLS = ["__k_root_sample_id", "__k_rna_id", "__k_result"]


def _inserted_id() -> Column:
    """A stable id for an inserted row, derived from its key, in a range apart from sequential ids."""
    h = F.xxhash64(*[F.col(k) for k in KEY_COLS])
    return (F.abs(h) % F.lit(2**61)) + F.lit(2**61)


def _same_key(other_prefix: str) -> Column:
    cond = None
    for k in KEY_COLS:
        c = F.col(k).eqNullSafe(F.col(other_prefix + k))
        cond = c if cond is None else cond & c
    return cond


def _clashes_within(collapsed: DataFrame, stored: DataFrame, conflicts: DataFrame) -> DataFrame | None:
    """Batch keys that want an id which an earlier key of the same batch took, as conflict rows; None when no id is wanted twice.

    Only keys that share an id with another are looked at. They are decided in rounds: a key is applied once no undecided earlier key
    could take one of its ids, and refused once an earlier one has. Refused keys, those with `conflicts` included, take nothing. A key
    that has a stored row takes its UUID only, because the other two ids of that row stay. Ids are compared by their earliest taker,
    never by pairs of keys.
    """
    wanted = collapsed.select(
        *KEY_COLS,
        F.struct("__order", *KEY_COLS).alias("__turn"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("clash_on"), F.col(c).alias("value")) for c in UNIQUE_IDS])).alias("__id"),
    ).select(*KEY_COLS, "__turn", "__id.*")
    shared = wanted.filter("value is not null").groupBy("clash_on", "value").agg(F.count("*").alias("__n")).filter("__n > 1")
    contested = cut_lineage(wanted.join(shared.drop("__n"), ["clash_on", "value"]))
    if contested.isEmpty():
        return None
    known = stored.select(*KEY_COLS).distinct().withColumn("__known", F.lit(True))
    refused = conflicts.select(*KEY_COLS).distinct().withColumn("__status", F.lit("refused"))
    takes = F.col("__known").isNull() | (F.col("clash_on") == "sample_uuid")
    state = contested.join(known, KEY_COLS, "left").join(refused, KEY_COLS, "left").select(
        *contested.columns, takes.alias("__takes"), F.coalesce("__status", F.lit("undecided")).alias("__status")
    )
    state = cut_lineage(state)

    def taker(status: str, name: str) -> Column:
        return F.min(F.when(F.col("__takes") & (F.col("__status") == status), F.col("__turn"))).alias(name)

    def with_takers(claims: DataFrame) -> DataFrame:
        takers = claims.filter("__status != 'refused'").groupBy("clash_on", "value").agg(taker("applied", "__taken"), taker("undecided", "__may_take"))
        return claims.join(takers, ["clash_on", "value"], "left")

    lost = F.coalesce(F.col("__taken") < F.col("__turn"), F.lit(False))
    waits = F.coalesce(F.col("__may_take") < F.col("__turn"), F.lit(False))
    while not state.filter("__status = 'undecided'").isEmpty():
        decided = with_takers(state).filter("__status = 'undecided'").groupBy("__turn").agg(
            F.when(F.bool_or(lost), F.lit("refused")).when(F.bool_or(waits), F.lit("undecided")).otherwise(F.lit("applied")).alias("__new")
        )
        state = state.join(decided, "__turn", "left").withColumn("__status", F.coalesce("__new", "__status")).drop("__new")
        state = cut_lineage(state)
    return with_takers(state).filter(F.col("__status") == "refused").filter(lost).select(*KEY_COLS, "clash_on", "value")


def upsert_warehouse(warehouse: DataFrame, batch: DataFrame, run_time: str) -> tuple[DataFrame, DataFrame]:
    """Merge a flagged batch (warehouse-shaped rows with `is_current`) into the warehouse.

    Returns (next warehouse, conflicts). Rows whose RNA id is in the batch are retired first; then each batch key
    inserts a row or overwrites the matched row's overwritten columns. Kept columns come from the key's first
    batch row, overwritten ones from its last. A batch key whose sample_id, consortium_id or sample_uuid belongs
    to another key's row is not applied and is reported as a conflict. That row may be a stored one, whose ids count as they were
    before the batch, or one that an earlier key of the batch wrote; keys come in the order of their first rows.
    """
    run_ts = utc(run_time)
    order = F.struct(*BATCH_ORDER)
    b = batch.select(*_key(), "*")
    first_vals = [F.min_by(F.col(c), order).alias(c) for c in KEPT]
    last_vals = [F.max_by(F.col(c), order).alias(c) for c in OVERWRITTEN]
    collapsed = b.groupBy(*KEY_COLS).agg(*first_vals, *last_vals, F.min(order).alias("__order"))

    stored = warehouse.select(*_key(), *WAREHOUSE_COLUMNS)
    clashes = []
    for idcol in UNIQUE_IDS:
        other = stored.filter(F.col(idcol).isNotNull()).select(
            F.col(idcol).alias("__id"), *[F.col(k).alias("__o" + k) for k in KEY_COLS]
        )
        hit = (
            collapsed.filter(F.col(idcol).isNotNull())
            .join(other, F.col(idcol) == F.col("__id"))
            .filter(~_same_key("__o"))
            .select(*KEY_COLS, F.lit(idcol).alias("clash_on"), F.col(idcol).alias("value"))
        )
        clashes.append(hit)
    conflicts = clashes[0].unionByName(clashes[1]).unionByName(clashes[2])
    within = _clashes_within(collapsed, stored, conflicts)
    if within is not None:
        conflicts = conflicts.unionByName(within).distinct()
    applied = collapsed.join(conflicts.select(*KEY_COLS).distinct(), KEY_COLS, "left_anti")

    incoming_rna = batch.filter(F.col("rna_id").isNotNull()).select(F.col("rna_id").alias("__rna")).distinct()
    retired = stored.join(incoming_rna, stored["rna_id"] == incoming_rna["__rna"], "left").withColumn(
        "__retire", F.col("__rna").isNotNull()
    ).drop("__rna")
    retired = retired.withColumn("is_current", F.when(F.col("__retire"), F.lit(False)).otherwise(F.col("is_current")))
    retired = retired.withColumn("updated_at", F.when(F.col("__retire"), run_ts).otherwise(F.col("updated_at"))).drop("__retire")

    s = retired.alias("s")
    a = applied.withColumn("__in_batch", F.lit(True)).alias("a")
    joined = s.join(a, KEY_COLS, "full_outer")
    matched = F.col("s.id").isNotNull()
    in_batch = F.coalesce(F.col("a.__in_batch"), F.lit(False))
    cols = []
    for c in WAREHOUSE_COLUMNS:
        if c == "id":
            cols.append(F.coalesce(F.col("s.id"), _inserted_id()).alias("id"))
        elif c in OVERWRITTEN:
            cols.append(F.when(in_batch, F.col(f"a.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            cols.append(F.when(matched, F.col(f"s.{c}")).otherwise(F.col(f"a.{c}")).alias(c))
    return joined.select(*cols), conflicts


def touched_rows(warehouse_rows: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored rows a merge of `batch` can change or clash with: rows of a batch RNA id (their current flag is
    retired), rows of a batch key (overwritten), and rows holding a batch row's sample id, consortium id or sample
    UUID (possible conflicts). Merging the batch into these rows alone gives every row the full merge changes."""
    known = warehouse_rows.select("id", "rna_id", *UNIQUE_IDS, *_key())
    found = known.join(batch.select(*_key()).distinct(), KEY_COLS, "left_semi").select("id")
    for column in ("rna_id", *UNIQUE_IDS):
        values = batch.filter(F.col(column).isNotNull()).select(column).distinct()
        found = found.unionByName(known.join(values, column, "left_semi").select("id"))
    touched = found.distinct().withColumnRenamed("id", "__touched")
    return warehouse_rows.join(touched, F.col("id").eqNullSafe(F.col("__touched")), "left_semi").dropDuplicates(["id"])


def merge_changes(warehouse_rows: DataFrame, batch: DataFrame, run_time: str) -> tuple[DataFrame, DataFrame]:
    """(changed or inserted warehouse rows, conflicts) of merging `batch`; apply them by `id` to get the next
    warehouse."""
    # The merge reads both several times, so they are written once. Whole rows of the warehouse move only when they are touched.
    batch = cut_lineage(batch)
    return upsert_warehouse(cut_lineage(touched_rows(warehouse_rows, batch)), batch, run_time)
