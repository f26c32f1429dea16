"""Warehouse writes: an exact round trip, files clustered by RNA id, and reads filtered at the scan."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from assayflow.session import checkpoint_dir
from assayflow.sources import warehouse_store
from assayflow.sources.tables import read_table
from tests.conftest import data_dir


def test_round_trip_is_exact_and_files_hold_disjoint_bands(spark):
    rows = read_table(spark, data_dir("odd"), "warehouse_samples")
    location = os.path.join(checkpoint_dir(spark), "test-warehouse", uuid.uuid4().hex)
    warehouse_store.write_warehouse(rows, location, partitions=4, max_records_per_file=50)
    back = warehouse_store.read_warehouse(spark, location)
    assert back.schema == rows.schema
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0

    bands = warehouse_store.file_bands(spark, location).filter(F.col("first_rna_id").isNotNull()).collect()
    assert all(b["rows"] <= 50 for b in bands)
    spans = sorted((b["first_rna_id"], b["last_rna_id"]) for b in bands)
    # Files of one band may share its edge values; files never interleave.
    for (_, last), (first, _) in zip(spans, spans[1:]):
        assert last <= first


def test_read_keeps_matching_rows_and_named_columns(spark):
    folder = data_dir("odd")
    rows = read_table(spark, folder, "warehouse_samples")
    got = warehouse_store.read_warehouse(
        spark, os.path.join(folder, "warehouse_samples.parquet"), "is_current", ["rna_id", "result"]
    )
    assert got.columns == ["rna_id", "result"]
    expected = rows.filter("is_current").select("rna_id", "result")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
