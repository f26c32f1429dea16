"""Store, warehouse and pick-list queries against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from assayflow.plans import store_queries as q
from tests.oracle import assert_same

PAIRS = [
    (q.classify_positives, q.CLASSIFY_POSITIVES_SQL),
    (q.centre_daily_results, q.CENTRE_DAILY_RESULTS_SQL),
    (q.rule_version_impact, q.RULE_VERSION_IMPACT_SQL),
    (q.retest_history, q.RETEST_HISTORY_SQL),
    (q.flag_current, q.FLAG_CURRENT_SQL),
    (q.well_properties, q.WELL_PROPERTIES_SQL),
    (q.current_flag_audit, q.CURRENT_FLAG_AUDIT_SQL),
    (q.store_drift_audit, q.STORE_DRIFT_AUDIT_SQL),
    (q.reconcile_counts, q.RECONCILE_COUNTS_SQL),
    (q.backfill_preflight, q.BACKFILL_PREFLIGHT_SQL),
    (q.relink_warehouse, q.RELINK_WAREHOUSE_SQL),
    (q.select_by_created_range, q.SELECT_BY_CREATED_RANGE_SQL),
    (q.positives_on_pending_plates, q.POSITIVES_ON_PENDING_PLATES_SQL),
    (q.join_priorities, q.JOIN_PRIORITIES_SQL),
    (q.picked_samples, q.PICKED_SAMPLES_SQL),
    (q.read_warehouse, q.READ_WAREHOUSE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
def test_matches_reference_sql(spark, fn, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(fn(spark, folder), folder, sql)
