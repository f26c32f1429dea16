"""When each sample was flagged for sequencing: its flags as periods, from the updates that changed them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayflow.functions import rules
from assayflow.functions.ordinals import running_max_before

FLAGS = list(rules.UPDATABLE_FIELDS.values())


def _set_at(flag: Column, named: Column) -> Column:
    """A flag value under the seq that set it, so that the greatest is the latest. Null where the flag wasn't set."""
    return F.when(named, F.struct("seq", flag.alias("value")))


def flag_periods(decisions: DataFrame, samples: DataFrame) -> DataFrame:
    """Per sample with an accepted update, the longest periods in which neither flag changed.

    `decisions` are those of `apply_updates`; `samples` are the samples as they were before any update. The first period starts at the
    sample's creation. An update takes effect at its message time, but not before the sample's creation or an update that was accepted
    earlier; one without a readable time takes effect with the update before it. Of updates that take effect at once only the flags
    after the last count, so no period is empty. Null and false are different flags.

    Every step is an aggregate or a window over a bounded block of updates, so a sample with very many updates is spread over tasks.
    """
    accepted = decisions.filter("accepted").select("sample_id", "seq", "message_time", "fields")
    first = accepted.groupBy("sample_id").agg((F.min("seq") - 1).alias("seq"))
    held = samples.select("sample_id", "sample_uuid", "created_at", *FLAGS).join(first, "sample_id")
    start = held.select("sample_id", "seq", F.col("created_at").alias("valid_from"), *[_set_at(F.col(c), F.lit(True)).alias(c) for c in FLAGS])

    timed = running_max_before(accepted, ["sample_id"], "seq", F.col("message_time"), "__before")
    changes = timed.join(held.select("sample_id", "created_at"), "sample_id").select(
        "sample_id",
        "seq",
        F.greatest("created_at", "message_time", "__before").alias("valid_from"),
        *[
            _set_at(F.element_at(F.filter("fields", lambda f: f["name"] == name), 1)["value"], F.exists("fields", lambda f: f["name"] == name)).alias(c)
            for name, c in rules.UPDATABLE_FIELDS.items()
        ],
    )
    moments = start.unionByName(changes).groupBy("sample_id", "valid_from").agg(F.max("seq").alias("seq"), *[F.max(c).alias(c) for c in FLAGS])

    both = F.struct(*FLAGS)
    for c in FLAGS:
        moments = running_max_before(moments, ["sample_id"], "seq", F.col(c), f"__old_{c}").withColumn(c, F.coalesce(c, f"__old_{c}"))
    kept = moments.select(
        "sample_id",
        "valid_from",
        (-F.col("seq")).alias("__back"),
        *[F.col(f"{c}.value").alias(c) for c in FLAGS],
        F.struct(*[F.col(f"__old_{c}.value").alias(c) for c in FLAGS]).alias("__old"),
        F.col(f"__old_{FLAGS[0]}").isNull().alias("__first"),
    ).filter(F.col("__first") | ~both.eqNullSafe(F.col("__old")))
    # The next period's start is the earliest one among later rows: the greatest negated one, going backwards.
    ended = running_max_before(kept, ["sample_id"], "__back", -F.unix_micros("valid_from"), "__next")
    return ended.join(held.select("sample_id", "sample_uuid"), "sample_id").select(
        "sample_uuid", "valid_from", F.timestamp_micros(-F.col("__next")).alias("valid_to"), *FLAGS
    )
