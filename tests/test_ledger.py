"""Feed ledger folding and due checks."""

from datetime import datetime, timezone

import pytest

from tests.conftest import rows, tables
from vulnforge import jobs
from vulnforge.operators import ledger as lg

FOLDERS = ["odd", "sf0.001", "sf0.01"]


def _utc(ts):
    return ts.replace(tzinfo=timezone.utc) if ts is not None else None


def test_hand_written_ledger(spark):
    t = [datetime(2026, 1, 1, 0, i, tzinfo=timezone.utc) for i in range(4)]
    # Made-up fetch attempts for one feed URL.
    log = spark.createDataFrame([
        ("u", "cve_feed", 1, t[0], 200, "x", 5),
        ("u", "cve_feed", 2, t[1], 304, None, 0),
        ("u", "cve_feed", 3, t[2], 500, None, 0),
        ("u", "cve_feed", 4, t[3], 200, None, 2),
    ], "url string, type string, seq bigint, fetched_at timestamp, status int, etag string, num_updates bigint")
    state = spark.createDataFrame([], "url string, etag string, last_update timestamp, total_updates bigint, type string")
    r = lg.source_ledger(log, state).first()
    assert (r.etag, r.total_updates, _utc(r.last_update)) == ("x", 7, t[3])


def test_due_boundaries(spark):
    as_of = datetime(2027, 1, 1, tzinfo=timezone.utc)
    from datetime import timedelta

    ledger_rows = [(f"https://feeds.example/{age}/feed-modified.json.gz", None,
                    None if age is None else as_of - timedelta(seconds=age), 0, "cve_feed") for age in (599, 600, 601, None)]
    df = spark.createDataFrame(ledger_rows, "url string, etag string, last_update timestamp, total_updates bigint, type string")
    got = {r.url.split("/")[3]: (r.due, r.seconds_left) for r in lg.feed_freshness(df, as_of).collect()}
    assert got == {"599": (False, 1.0), "600": (True, 0.0), "601": (True, 0.0), "None": (True, 0.0)}
    w = lg.next_poll_wait(lg.feed_freshness(df.filter("url LIKE '%/599/%'"), as_of)).first()
    assert (w.due_urls, w.wait_seconds) == (0, 1.0)
    empty = lg.next_poll_wait(lg.feed_freshness(df.limit(0), as_of)).first()
    assert (empty.due_urls, empty.wait_seconds) == (0, 600.0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_pending_snapshots(spark, folder):
    snaps = rows(folder, "feed_snapshots")
    state = {(s["url"], s["etag"]) for s in rows(folder, "source_state") if s["etag"] is not None}
    want = {s["snapshot_id"] for s in snaps if s["etag"] is None or (s["url"], s["etag"]) not in state}
    got = {r.snapshot_id for r in jobs.pending_snapshots(spark, tables(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_fetch_summary(spark, folder):
    log = {r["seq"]: r for r in rows(folder, "fetch_log")}.values()
    want = {}
    for r in log:
        w = want.setdefault(r["url"], [0, 0, 0, 0, None, 0])
        w[0] += 1
        if r["status"] == 200:
            w[1] += 1
            w[5] += r["num_updates"] or 0
            w[4] = max(w[4], r["fetched_at"]) if w[4] else r["fetched_at"]
        elif r["status"] == 304:
            w[2] += 1
        else:
            w[3] += 1
    got = {r.url: [r.attempts, r.ok, r.not_modified, r.errors, _utc(r.last_success_at), r.updates]
           for r in jobs.fetch_status_summary(spark, tables(folder)).collect()}
    assert got == want
