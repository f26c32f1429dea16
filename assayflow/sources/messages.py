"""Reading the plate-message feed: one envelope per delivery (seq, subject, body JSON), typed by subject.

The feed may come from Parquet, JSON files or a stream; these functions only need the three envelope columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayflow.functions import rules

# The envelope of one delivery on the feed.
ENVELOPE_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("subject", T.StringType()), T.StructField("body", T.StringType())]
)

SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("sampleUuid", T.StringType()),
        T.StructField("rootSampleId", T.StringType()),
        T.StructField("rnaId", T.StringType()),
        T.StructField("cogUkId", T.StringType()),
        T.StructField("plateCoordinate", T.StringType()),
        T.StructField("preferentiallySequence", T.BooleanType()),
        T.StructField("mustSequence", T.BooleanType()),
        T.StructField("fitToPick", T.BooleanType()),
        T.StructField("result", T.StringType()),
        T.StructField("testedDateUtc", T.StringType()),
    ]
)
CREATE_SCHEMA = T.StructType(
    [
        T.StructField("messageUuid", T.StringType()),
        T.StructField("messageCreateDateUtc", T.StringType()),
        T.StructField(
            "plate",
            T.StructType(
                [
                    T.StructField("labId", T.StringType()),
                    T.StructField("plateBarcode", T.StringType()),
                    T.StructField("samples", T.ArrayType(SAMPLE_SCHEMA)),
                ]
            ),
        ),
    ]
)
UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("messageUuid", T.StringType()),
        T.StructField("messageCreateDateUtc", T.StringType()),
        T.StructField(
            "sample",
            T.StructType(
                [
                    T.StructField("sampleUuid", T.StringType()),
                    T.StructField(
                        "updatedFields",
                        T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.BooleanType())])),
                    ),
                ]
            ),
        ),
    ]
)
FEEDBACK_SCHEMA = T.StructType(
    [
        T.StructField("sourceMessageUuid", T.StringType()),
        T.StructField("operationWasErrorFree", T.BooleanType()),
    ]
)


def _is_object(json_text: Column) -> Column:
    return F.json_object_keys(json_text).isNotNull()


def iso_time(text: Column) -> Column:
    """ISO-8601 text with a zone designator as a timestamp."""
    return text.try_cast("timestamp")


def parse_messages(feed: DataFrame) -> DataFrame:
    """Every delivery with `kind` ('create', 'update', 'other', 'unparsed'), id, time and typed bodies.

    A create or update body is unparsed when it is not a JSON object, or lacks the message id, creation time, or
    its plate (create) or sample (update) object.
    """
    body = F.col("body")
    subject = F.col("subject")
    base_ok = (
        _is_object(body)
        & F.get_json_object(body, "$.messageUuid").isNotNull()
        & F.get_json_object(body, "$.messageCreateDateUtc").isNotNull()
    )
    create_ok = base_ok & _is_object(F.get_json_object(body, "$.plate"))
    update_ok = base_ok & _is_object(F.get_json_object(body, "$.sample"))
    kind = (
        F.when(subject == rules.CREATE_SUBJECT, F.when(create_ok, F.lit("create")).otherwise(F.lit("unparsed")))
        .when(subject == rules.UPDATE_SUBJECT, F.when(update_ok, F.lit("update")).otherwise(F.lit("unparsed")))
        .otherwise(F.lit("other"))
    )
    df = feed.select("seq", "subject", "body", kind.alias("kind"))
    create = F.when(F.col("kind") == "create", F.from_json(body, CREATE_SCHEMA))
    update = F.when(F.col("kind") == "update", F.from_json(body, UPDATE_SCHEMA))
    df = df.withColumn("create", create).withColumn("update", update)
    uuid = F.coalesce(F.col("create.messageUuid"), F.col("update.messageUuid"))
    when_text = F.coalesce(F.col("create.messageCreateDateUtc"), F.col("update.messageCreateDateUtc"))
    return df.select(
        "seq",
        "subject",
        "body",
        "kind",
        uuid.alias("message_uuid"),
        iso_time(when_text).alias("message_time"),
        "create",
        "update",
    )


def read_messages(feed: DataFrame) -> DataFrame:
    """One row per delivery: seq, kind, message id, message time and, for creates, the number of samples."""
    p = parse_messages(feed)
    count = F.when(F.col("kind") == "create", F.coalesce(F.size(F.col("create.plate.samples")), F.lit(0)))
    return p.select(
        "seq",
        "kind",
        "message_uuid",
        "message_time",
        F.when(count < 0, F.lit(0)).otherwise(count).cast("int").alias("sample_count"),
    )
