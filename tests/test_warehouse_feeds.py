"""Monthly extracts and the change feed: the written tables against the states that they tell of."""

from __future__ import annotations

import os
from glob import glob

from pyspark.sql import functions as F

from assayflow.operators.row_changes import row_changes
from assayflow.plans import backfill_queries, warehouse_feeds
from assayflow.sources.extracts import read_extracts, refresh_extracts, write_extracts
from assayflow.sources.tables import read_table
from tests.oracle import normalise


def test_changes_name_columns(spark):
    rows = [(1, "x", 1), (2, "x", None), (3, None, 3), (4, "x", 4)]
    before = spark.createDataFrame(rows, "id long, a string, b int")
    after = spark.createDataFrame([(1, "x", 1), (2, None, 2), (3, None, 4), (5, None, None)], "id long, a string, b int")
    found = {r.id: (r.change, r.changed_columns) for r in row_changes(before, after, "id").collect()}
    assert found == {2: ("update", ["a", "b"]), 3: ("update", ["b"]), 5: ("insert", [])}


def test_only_changed_months_are_written_again(spark, tmp_path):
    path = str(tmp_path / "extracts")

    def table(rows):
        return spark.createDataFrame(rows, "id long, a string, day string").select("id", "a", F.to_timestamp("day").alias("created_at"))

    def files(month):
        return set(glob(os.path.join(path, f"month={month}", "*.parquet")))

    before = table([(1, "x", "2020-10-31 23:59:59"), (2, "x", "2020-11-01 00:00:00"), (3, "x", "2020-12-05 10:00:00")])
    write_extracts(before, path)
    october, november = files("2020-10-01"), files("2020-11-01")
    after = table([(1, "x", "2020-10-31 23:59:59"), (2, "y", "2020-11-01 00:00:00"), (3, "x", "2020-12-05 10:00:00"), (4, "n", "2021-01-01 00:00:00")])
    refresh_extracts(after, row_changes(before, after, "id"), path)
    assert october == files("2020-10-01") and october and not november & files("2020-11-01")
    assert sorted(read_extracts(spark, path).select(*after.columns).collect()) == sorted(after.collect())


def test_extracts_hold_the_warehouse_after_the_backfill(spark, sf01, monkeypatch):
    seen = []
    monkeypatch.setattr(warehouse_feeds, "refresh_extracts", lambda *args: seen.append(args) or refresh_extracts(*args))
    report = warehouse_feeds.publish_monthly_extracts(spark, sf01).collect()
    merged, changed, path = seen[0]
    assert normalise(read_extracts(spark, path).select(*merged.columns).collect()) == normalise(merged.collect())
    replayed = backfill_queries.backfill_warehouse(spark, sf01)
    assert normalise(merged.select(*replayed.columns).collect()) == normalise(replayed.collect())
    same = merged.intersectAll(read_table(spark, sf01, "warehouse_samples").select(*merged.columns)).count()
    assert sum(r.changed_rows for r in report) == merged.count() - same > 0
    assert all(r.rewritten == (r.changed_rows > 0) for r in report) and sum(r.rows for r in report) == merged.count()


def test_strongest_request_counts(spark):
    rows = [("s", False, True, False), ("s", True, False, False), ("s", False, False, True), ("t", False, True, False)]
    requests = spark.createDataFrame(rows, "sample_id string, must_sequence boolean, preferentially_sequence boolean, processed boolean")
    found = sorted(tuple(r) for r in warehouse_feeds.strongest_requests(requests).collect())
    assert found == [("s", False, False, True), ("s", True, False, False), ("s", True, False, False), ("t", False, True, False)]


def test_feed_leads_from_the_old_warehouse_to_the_new(spark, sf001, monkeypatch):
    seen = []
    monkeypatch.setattr(warehouse_feeds, "row_changes", lambda *args: seen.append(args) or row_changes(*args))
    feed = warehouse_feeds.warehouse_change_feed(spark, sf001).collect()
    before, after, _ = seen[0]
    old, new = ({r.id: r.asDict() for r in state.collect()} for state in (before, after))
    by_key = {(r["root_sample_id"], r["rna_id"], r["result"]): r for r in new.values()}
    for r in feed:
        row = by_key[r.root_sample_id, r.rna_id, r.result]
        assert (r.id is None) == (r.change == "insert")
        if r.change == "insert":
            assert row["id"] not in old
            old[row["id"]] = row
        else:
            assert r.changed_columns == sorted(r.changed_columns) and r.changed_columns
            old[r.id] |= {c: row[c] for c in r.changed_columns}
    assert old == new and {"insert", "update"} == {r.change for r in feed}
