"""Streams give the batch answer whatever the split into triggers, and a restart loads nothing twice."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from assayflow.operators import messages as msg
from assayflow.operators import updates
from assayflow.plans import message_queries
from assayflow.plans.message_flow import MessageFlow
from assayflow.sources.tables import Tables
from assayflow.streaming import messages as message_streams


def write_feed_parts(spark, folder: str, out: str, parts: int, which: range) -> None:
    """Write parts `which` of the message feed, split into `parts` seq ranges, as Parquet files under `out`."""
    feed = spark.read.parquet(os.path.join(folder, "plate_messages.parquet"))
    bounds = feed.agg(F.min("seq"), F.max("seq")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for i in which:
        lo = bounds[0] + i * step
        part = feed.filter((F.col("seq") >= lo) & (F.col("seq") < lo + step)).orderBy("seq").toPandas()
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), os.path.join(out, f"part-{i:03d}.parquet"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_update_stream_equals_batch_across_restart(spark, folder):
    arrivals = tempfile.mkdtemp(prefix="arrivals-")
    state_root = tempfile.mkdtemp(prefix="state-")
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    tables = Tables(spark, folder)
    # The first run sees half the feed; after a stop, the rest arrives and the restart resumes from the checkpoint.
    # Stores are compacted every second batch, so the restart reads a compacted snapshot plus later changes.
    write_feed_parts(spark, folder, arrivals, 4, range(0, 2))
    feed = message_streams.message_stream(spark, arrivals, files_per_trigger=1)
    message_streams.run_update_samples(spark, feed, tables, state_root, checkpoint, compact_every=2)
    write_feed_parts(spark, folder, arrivals, 4, range(2, 4))
    feed = message_streams.message_stream(spark, arrivals, files_per_trigger=1)
    state = message_streams.run_update_samples(spark, feed, tables, state_root, checkpoint, compact_every=2)
    assert len(state.committed()) >= 3
    assert os.path.exists(os.path.join(state_root, "_compacted", "stored_samples", "upto=1", "_SUCCESS"))
    streamed = message_streams.update_feedback(state)
    assert rows(streamed) == rows(message_queries.update_feedback(spark, folder))

    # The store kept as per-batch changes ends where one batch over the whole feed ends.
    final = message_streams.final_stores(state, tables, message_streams.UPDATE_KEYS)["stored_samples"]
    flow = MessageFlow(tables)
    expected = updates.apply_flags(tables.stored_samples, updates.updated_flags(flow.update_decisions))
    assert final.count() == tables.stored_samples.count()
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0


def test_create_stream_equals_batch(spark, folder):
    arrivals = tempfile.mkdtemp(prefix="arrivals-")
    write_feed_parts(spark, folder, arrivals, 3, range(0, 3))
    root = tempfile.mkdtemp(prefix="create-")
    feed = message_streams.message_stream(spark, arrivals, files_per_trigger=1)
    state = message_streams.run_create_plates(
        spark, feed, Tables(spark, folder), "2021-03-01 00:00:00", os.path.join(root, "state"), os.path.join(root, "ckpt"), compact_every=2
    )
    assert rows(message_streams.create_feedback(state)) == rows(message_queries.create_feedback(spark, folder))

    tables = Tables(spark, folder)
    final = message_streams.final_stores(state, tables, message_streams.STORE_KEYS)
    flow = MessageFlow(tables)
    admitted = flow.admitted_samples
    uuids, new_plates = msg.admitted_plates(admitted, tables.source_plates)
    new_samples = msg.store_rows(admitted, uuids, tables.stored_samples.columns)
    expected_samples = tables.stored_samples.unionByName(new_samples)
    assert final["stored_samples"].exceptAll(expected_samples).count() == 0
    assert expected_samples.exceptAll(final["stored_samples"]).count() == 0
    expected_plates = tables.source_plates.unionByName(new_plates.select(*tables.source_plates.columns))
    assert sorted(r["barcode"] for r in final["source_plates"].collect()) == sorted(r["barcode"] for r in expected_plates.collect())
    keys = final["pick_wells"].groupBy("plate_barcode", "well_index").count()
    assert keys.filter("count > 1").count() == 0
