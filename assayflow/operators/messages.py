"""Create-plate messages: flattening, validation, whole-message admission, feedback and import records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayflow.functions import rules
from assayflow.functions.columns import utc
from assayflow.functions.ids import object_id_from, uuid_from
from assayflow.functions.wells import pad_message_well
from assayflow.session import cut_lineage
from assayflow.sources.messages import iso_time

SAMPLE_KEY = ["root_sample_id", "rna_id", "result", "lab_id"]
DUPLICATE_FIELDS = {
    "rootSampleId": "root_sample_id",
    "rnaId": "rna_id",
    "cogUkId": "consortium_id",
    "plateCoordinate": "coordinate",
}


def capitalise(col: Column) -> Column:
    """First letter upper case, the rest lower case ('positive' -> 'Positive', 'VOID' -> 'Void')."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))


def message_centres(centres: DataFrame) -> DataFrame:
    """Per lab id, the first message-fed centre (by centre_order) whose default lab it is."""
    return (
        centres.filter(F.col("data_source") == rules.MESSAGE_FED)
        .groupBy(F.col("lab_id_default").alias("lab_id"))
        .agg(F.min_by(F.struct(F.col("name").alias("centre_name"), "feedback_prefix"), F.col("centre_order")).alias("__c"))
        .select("lab_id", F.col("__c.centre_name").alias("centre_name"), F.col("__c.feedback_prefix").alias("feedback_prefix"))
    )


def create_messages(parsed: DataFrame, centres: DataFrame) -> DataFrame:
    """Parsed creates with plate fields and the centre resolved from the lab id."""
    c = parsed.filter(F.col("kind") == "create").select(
        "seq",
        "message_uuid",
        "message_time",
        F.col("create.plate.labId").alias("lab_id"),
        F.col("create.plate.plateBarcode").alias("plate_barcode"),
        F.coalesce(F.col("create.plate.samples"), F.array().cast("array<struct<sampleUuid:string,rootSampleId:string,rnaId:string,cogUkId:string,plateCoordinate:string,preferentiallySequence:boolean,mustSequence:boolean,fitToPick:boolean,result:string,testedDateUtc:string>>")).alias("samples"),
    )
    return c.join(message_centres(centres), "lab_id", "left")


def flatten_plate_messages(creates: DataFrame) -> DataFrame:
    """One row per sample of each create message, in store shape (1-based index, capitalised result, padded well)."""
    exploded = creates.select(
        "seq", "message_uuid", "message_time", "lab_id", "plate_barcode", "centre_name",
        F.posexplode("samples").alias("pos", "s"),
    )
    return exploded.select(
        "seq",
        (F.col("pos") + 1).cast("int").alias("sample_index"),
        F.col("s.sampleUuid").alias("sample_uuid"),
        F.col("s.rootSampleId").alias("root_sample_id"),
        F.col("s.rnaId").alias("rna_id"),
        F.col("s.cogUkId").alias("consortium_id"),
        capitalise(F.col("s.result")).alias("result"),
        pad_message_well(F.col("s.plateCoordinate")).alias("coordinate"),
        F.col("s.plateCoordinate").alias("raw_coordinate"),
        F.col("s.fitToPick").alias("filtered_positive"),
        F.col("s.mustSequence").alias("must_sequence"),
        F.col("s.preferentiallySequence").alias("preferentially_sequence"),
        iso_time(F.col("s.testedDateUtc")).alias("date_tested"),
        "lab_id",
        "plate_barcode",
        "message_uuid",
        F.col("centre_name").alias("source"),
        "message_time",
    )


def check_plate_messages(creates: DataFrame) -> DataFrame:
    """Plate errors per create: unknown lab (2) and empty barcode (3)."""
    return creates.select(
        "seq",
        "centre_name",
        F.col("centre_name").isNull().alias("unknown_lab"),
        (F.col("plate_barcode").isNull() | (F.col("plate_barcode") == "")).alias("empty_barcode"),
    )


def check_message_samples(samples: DataFrame) -> DataFrame:
    """Every failing field of every sample: empty ids (3), malformed well (5), test time after message time (6)."""
    def empty(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    fails = F.array(
        F.when(empty("root_sample_id"), F.struct(F.lit("rootSampleId").alias("field"), F.lit(3).alias("code"))),
        F.when(empty("rna_id"), F.struct(F.lit("rnaId").alias("field"), F.lit(3).alias("code"))),
        F.when(empty("consortium_id"), F.struct(F.lit("cogUkId").alias("field"), F.lit(3).alias("code"))),
        F.when(
            ~F.coalesce(F.col("raw_coordinate").rlike("^[A-H](0?[1-9]|1[0-2])$"), F.lit(False)),
            F.struct(F.lit("plateCoordinate").alias("field"), F.lit(5).alias("code")),
        ),
        F.when(
            F.coalesce(F.col("date_tested") > F.col("message_time"), F.lit(False)),
            F.struct(F.lit("testedDateUtc").alias("field"), F.lit(6).alias("code")),
        ),
    )
    return samples.select("seq", "sample_index", "sample_uuid", F.explode(F.filter(fails, lambda x: x.isNotNull())).alias("f")).select(
        "seq", "sample_index", "sample_uuid", F.col("f.field").alias("field"), F.col("f.code").cast("int").alias("code")
    )


def duplicates_in_message(samples: DataFrame, sample_errors: DataFrame) -> DataFrame:
    """Values repeated inside one message (code 4): sample UUIDs once per value; other fields once per sample."""
    uuid_rep = (
        samples.filter(F.col("sample_uuid").isNotNull())
        .groupBy("seq", F.col("sample_uuid").alias("value"))
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= 2)
        .select("seq", F.lit("sampleUuid").alias("field"), "value", F.lit(None).cast("int").alias("sample_index"))
    )
    stacked = samples.select(
        "seq",
        "sample_index",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(c).alias("value")) for f, c in DUPLICATE_FIELDS.items()])
        ).alias("kv"),
    ).select("seq", "sample_index", "kv.field", "kv.value").filter(F.col("value").isNotNull())
    counts = stacked.groupBy("seq", "field", "value").agg(F.count("*").alias("n")).filter(F.col("n") >= 2)
    reported = sample_errors.select("seq", "sample_index", "field")
    per_sample = (
        stacked.join(counts.select("seq", "field", "value"), ["seq", "field", "value"], "left_semi")
        .join(reported, ["seq", "sample_index", "field"], "left_anti")
        .select("seq", "field", "value", "sample_index")
    )
    return uuid_rep.unionByName(per_sample).withColumn("code", F.lit(rules.CREATE_NOT_UNIQUE).cast("int"))


def invalid_sample_indexes(samples: DataFrame, sample_errors: DataFrame, duplicates: DataFrame) -> DataFrame:
    """(seq, sample_index) of samples with any sample error or duplicate, including holders of repeated UUIDs."""
    by_index = sample_errors.select("seq", "sample_index").unionByName(
        duplicates.filter(F.col("sample_index").isNotNull()).select("seq", "sample_index")
    )
    rep_uuid = duplicates.filter(F.col("field") == "sampleUuid").select("seq", F.col("value").alias("sample_uuid"))
    holders = samples.join(rep_uuid, ["seq", "sample_uuid"]).select("seq", "sample_index")
    return by_index.unionByName(holders).distinct()


def admit_plate_messages(
    candidates: DataFrame,
    candidate_samples: DataFrame,
    source_plates: DataFrame,
    stored_samples: DataFrame,
) -> DataFrame:
    """Decide error-free create messages in delivery order: code 7 (plate of another lab), code 8 (sample exists),
    or accepted. Rejected messages claim nothing.

    Decisions are made in rounds until every message has one. A message is rejected as soon as a stored or accepted
    earlier message is known to hold one of its sample keys, or its plate under another lab, and then blocks nobody; it is
    accepted once no undecided earlier message could do so. Conflicts are found with per-key and per-plate aggregates,
    never by pairing messages. Codes and counts follow from the accepted messages in one last pass. Each round is
    written out, so the plan does not grow with the number of rounds.

    `candidates`: seq, plate_barcode, lab_id. `candidate_samples`: seq, sample_index and the sample key.
    Returns seq, accepted, codes, conflicting_samples.
    """
    msgs = candidates.select("seq", "plate_barcode", "lab_id")
    owners = source_plates.select(F.col("barcode").alias("plate_barcode"), F.col("lab_id").alias("__owner")).dropDuplicates(["plate_barcode"])
    msgs = msgs.join(owners, "plate_barcode", "left").withColumn(
        "static7", F.coalesce(F.col("__owner") != F.col("lab_id"), F.col("__owner").isNotNull() & F.col("lab_id").isNull())
    ).drop("__owner")
    stored_keys = stored_samples.select(*SAMPLE_KEY).distinct().withColumn("__stored", F.lit(True))
    key_cond = [candidate_samples[c].eqNullSafe(stored_keys[c]) for c in SAMPLE_KEY]
    keys = candidate_samples.join(stored_keys, key_cond, "left").select(
        *[candidate_samples[c] for c in ["seq", "sample_index", *SAMPLE_KEY]],
        F.coalesce(F.col("__stored"), F.lit(False)).alias("stored_hit"),
    ).withColumn("__key", F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000")) for c in SAMPLE_KEY]))
    keys = keys.withColumn("__kstruct", F.struct(*SAMPLE_KEY))
    keys = cut_lineage(keys.select("seq", "sample_index", "__key", "__kstruct", "stored_hit"))

    state = cut_lineage(msgs.withColumn("status", F.when(F.col("static7"), F.lit("rejected")).otherwise(F.lit("undecided"))))
    while not state.filter("status = 'undecided'").isEmpty():
        und, acc = state.filter("status = 'undecided'"), state.filter("status = 'accepted'")
        # Per key: earliest undecided and earliest accepted message holding it.
        live = keys.join(state.filter("status != 'rejected'").select("seq", "status"), "seq")
        kstat = live.groupBy("__key", "__kstruct").agg(
            F.min(F.when(F.col("status") == "undecided", F.col("seq"))).alias("u_min"),
            F.min(F.when(F.col("status") == "accepted", F.col("seq"))).alias("a_min"),
        )
        per_msg = (
            live.filter("status = 'undecided'")
            .join(kstat, ["__key", "__kstruct"])
            .groupBy("seq")
            .agg(
                F.bool_or(F.coalesce(F.col("u_min") < F.col("seq"), F.lit(False))).alias("kblocked"),
                F.bool_or(F.col("stored_hit") | F.coalesce(F.col("a_min") < F.col("seq"), F.lit(False))).alias("hit"),
            )
        )
        # Per plate: the lab of accepted messages (all accepted share one) and earliest undecided per lab.
        plate_und = und.groupBy("plate_barcode", "lab_id").agg(F.min("seq").alias("pu_min")).groupBy("plate_barcode").agg(
            F.collect_list(F.struct("lab_id", "pu_min")).alias("pu")
        )
        cur = und.join(per_msg, "seq", "left").join(_plate_owners(acc), "plate_barcode", "left").join(plate_und, "plate_barcode", "left")
        waiting = F.exists("pu", lambda x: (~x["lab_id"].eqNullSafe(F.col("lab_id"))) & (x["pu_min"] < F.col("seq")))
        new = cur.select(
            *msgs.columns,
            F.when(_plate_taken() | F.coalesce("hit", F.lit(False)), F.lit("rejected"))
            .when(waiting | F.coalesce("kblocked", F.lit(False)), F.lit("undecided"))
            .otherwise(F.lit("accepted"))
            .alias("status"),
        )
        state = cut_lineage(state.filter("status != 'undecided'").unionByName(new))

    acc = state.filter("status = 'accepted'")
    holders = keys.join(acc.select("seq"), "seq", "left_semi").groupBy("__key", "__kstruct").agg(F.min("seq").alias("a_min"))
    hits = (
        keys.join(holders, ["__key", "__kstruct"], "left")
        .filter(F.col("stored_hit") | (F.col("a_min") < F.col("seq")))
        .groupBy("seq")
        .agg(F.countDistinct("sample_index").alias("n_hit"))
    )
    refused = F.col("status") == "rejected"
    code = F.when(refused, F.when(_plate_taken(), F.lit(7)).otherwise(F.lit(8)))
    return (
        state.join(_plate_owners(acc), "plate_barcode", "left")
        .join(hits, "seq", "left")
        .select("seq", (~refused).alias("accepted"), code.alias("code"), "n_hit")
        .select(
            "seq",
            "accepted",
            F.when(F.col("code").isNull(), F.array().cast("array<int>")).otherwise(F.array(F.col("code"))).alias("codes"),
            F.when(F.col("code") == 8, F.col("n_hit")).otherwise(F.lit(0)).cast("int").alias("conflicting_samples"),
        )
    )


def _plate_owners(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("plate_barcode").agg(F.min("seq").alias("pa_min"), F.first("lab_id").alias("pa_lab"))


def _plate_taken() -> Column:
    """Whether another lab holds the plate, in the registry or by an accepted earlier message."""
    return F.col("static7") | F.coalesce((F.col("pa_min") < F.col("seq")) & ~F.col("pa_lab").eqNullSafe(F.col("lab_id")), F.lit(False))


def create_feedback(
    all_creates: DataFrame,
    plate_errors: DataFrame,
    sample_errors: DataFrame,
    duplicates: DataFrame,
    admission: DataFrame,
    invalid: DataFrame,
    samples: DataFrame,
) -> DataFrame:
    """Feedback per create message (parsed or not): counts, error-free flag, sorted error codes, routing key.

    `all_creates`: seq, kind, message_uuid, centre_name, feedback_prefix, for parsed and unparsed creates.
    """
    plate_codes = plate_errors.select(
        "seq",
        F.filter(
            F.array(F.when(F.col("unknown_lab"), F.lit(2)), F.when(F.col("empty_barcode"), F.lit(3))),
            lambda x: x.isNotNull(),
        ).alias("pc"),
    )
    s_codes = sample_errors.groupBy("seq").agg(F.collect_list("code").alias("sc"))
    d_codes = duplicates.groupBy("seq").agg(F.collect_list("code").alias("dc"))
    a_codes = admission.select(
        "seq",
        F.when(F.array_contains("codes", 8), F.array_repeat(F.lit(8), F.col("conflicting_samples"))).otherwise(F.col("codes")).alias("ac"),
    )
    totals = samples.groupBy("seq").agg(F.count("*").alias("total"))
    bad = invalid.groupBy("seq").agg(F.count("*").alias("bad"))
    empty = F.array().cast("array<int>")
    j = (
        all_creates.join(plate_codes, "seq", "left")
        .join(s_codes, "seq", "left")
        .join(d_codes, "seq", "left")
        .join(a_codes, "seq", "left")
        .join(totals, "seq", "left")
        .join(bad, "seq", "left")
    )
    unparsed = F.when(F.col("kind") == "unparsed", F.array(F.lit(rules.CREATE_UNPARSED))).otherwise(empty)
    errors = F.array_sort(
        F.concat(
            unparsed,
            F.coalesce(F.col("pc"), empty),
            F.coalesce(F.col("sc"), empty),
            F.coalesce(F.col("dc"), empty),
            F.coalesce(F.col("ac"), empty),
        )
    ).cast("array<int>")
    total = F.coalesce(F.col("total"), F.lit(0))
    return j.select(
        "seq",
        F.col("message_uuid").alias("source_message_uuid"),
        total.cast("int").alias("total_samples"),
        (total - F.coalesce(F.col("bad"), F.lit(0))).cast("int").alias("valid_samples"),
        (F.size(errors) == 0).alias("error_free"),
        errors.alias("errors"),
        F.col("feedback_prefix").alias("routing_key"),
    )


def message_import_log(creates: DataFrame, admission: DataFrame, feedback: DataFrame, run_time: str | None) -> DataFrame:
    """One import record per create message naming a plate: samples inserted if admitted, and its error count."""
    named = creates.filter(F.col("plate_barcode").isNotNull() & (F.col("plate_barcode") != ""))
    j = named.join(admission.select("seq", "accepted"), "seq", "left").join(feedback.select("seq", "errors"), "seq", "left")
    when = utc(run_time) if run_time else F.col("message_time")
    return j.select(
        "seq",
        "centre_name",
        F.col("plate_barcode").alias("input_name"),
        F.when(F.coalesce(F.col("accepted"), F.lit(False)), F.size("samples")).otherwise(F.lit(0)).cast("int").alias("number_of_records"),
        F.coalesce(F.size("errors"), F.lit(0)).cast("int").alias("error_count"),
        when.alias("date"),
    )


def admitted_plates(admitted: DataFrame, source_plates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plate UUID per admitted message's plate, also of messages without samples: the registered one, or a new registration.

    Returns (plate_barcode -> plate_uuid for all admitted plates, new source-plate rows stamped with the time of the
    first message naming the plate).
    """
    known = source_plates.groupBy(F.col("barcode").alias("plate_barcode")).agg(
        F.min_by(F.col("plate_uuid"), F.col("created_at")).alias("plate_uuid")
    )
    plates = admitted.groupBy("plate_barcode").agg(
        F.min_by(F.struct("lab_id", "message_time"), F.col("seq")).alias("__first")
    )
    j = plates.join(known, "plate_barcode", "left")
    new = j.filter(F.col("plate_uuid").isNull()).select(
        F.col("plate_barcode").alias("barcode"),
        uuid_from(F.col("plate_barcode"), salt="plate").alias("plate_uuid"),
        F.col("__first.lab_id").alias("lab_id"),
        F.col("__first.message_time").alias("created_at"),
        F.col("__first.message_time").alias("updated_at"),
    )
    uuids = j.select("plate_barcode", F.coalesce(F.col("plate_uuid"), uuid_from(F.col("plate_barcode"), salt="plate")).alias("plate_uuid"))
    return uuids, new


def message_sample_id() -> Column:
    """The store id of a message's sample."""
    return object_id_from(F.col("message_uuid"), F.col("sample_index"), *[F.col(c) for c in SAMPLE_KEY], salt="message-sample")


def store_rows(admitted: DataFrame, plate_uuids: DataFrame, columns: list[str]) -> DataFrame:
    """Admitted message samples in sample-store shape (created and changed at their message's time)."""
    j = admitted.join(plate_uuids, "plate_barcode", "left")
    values = {
        "sample_id": message_sample_id(),
        "created_at": F.col("message_time"),
        "updated_at": F.col("message_time"),
    }
    out = []
    for c in columns:
        if c in values:
            out.append(values[c].alias(c))
        elif c in j.columns:
            out.append(F.col(c))
        else:
            out.append(F.lit(None).alias(c))
    return j.select(*out)
