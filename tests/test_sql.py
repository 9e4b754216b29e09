"""The jobs against DuckDB SQL that states the same results over the same tables."""

import math
import os
from datetime import datetime, timezone

import duckdb
import pytest

from tests.conftest import tables
from vulnforge import jobs
from vulnforge.operators import dictionary, feed_items, ledger, ranges

CASES = {
    "vulnerable_cpes_from_stored": ranges.REDUCED_RANGES_SQL,
    "expand_stored_matches": ranges.EXPANDED_MATCHES_SQL,
    "covering_bounds": ranges.COVERING_BOUNDS_SQL,
    "range_shape_counts": ranges.RANGE_SHAPES_SQL,
    "duplicate_feed_items": feed_items.DUPLICATE_ITEMS_SQL,
    "live_dictionary_items": dictionary.LIVE_ITEMS_SQL,
    "source_ledger_update": ledger.SOURCE_LEDGER_SQL,
    "feed_due_report": ledger.FEED_DUE_SQL,
    "next_poll_wait": ledger.NEXT_POLL_WAIT_SQL,
    "pending_snapshots": ledger.PENDING_SNAPSHOTS_SQL,
    "fetch_status_summary": ledger.FETCH_STATUS_SQL,
    "daily_fetch_activity": ledger.DAILY_FETCH_SQL,
    "etag_change_history": ledger.ETAG_HISTORY_SQL,
    "snapshot_fetch_reconciliation": ledger.SNAPSHOT_RECONCILIATION_SQL,
}

TABLES = ("feed_snapshots", "cve_feed_items", "cpe_dict_items", "stored_cves", "fetch_log", "source_state")


def _norm(v):
    if isinstance(v, datetime):
        return (v.astimezone(timezone.utc) if v.tzinfo else v.replace(tzinfo=timezone.utc)).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["odd", "sf0.001", "sf0.01"])
def duck(request):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables(request.param), t + '.parquet')}')")
    return request.param, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, duck, name):
    folder, con = duck
    want = _rows(con.execute(CASES[name]).fetchall())
    got = _rows(getattr(jobs, name)(spark, tables(folder)).collect())
    assert got == want
