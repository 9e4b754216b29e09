"""The set-based upsert equals applying the items one by one."""

import pytest

from tests.conftest import tables
from vulnforge.operators import revisions as rv

FOLDERS = ["odd", "sf0.001"]


def _utc(ts):
    from datetime import timezone

    return ts.replace(tzinfo=timezone.utc) if ts is not None else None


def test_replay_accepts_nothing(spark):
    folder = tables("odd")
    items = spark.read.parquet(f"{folder}/cve_feed_items.parquet")
    stored = rv.cves_from_stored(spark.read.parquet(f"{folder}/stored_cves.parquet"))
    merged = rv.merged_cves(rv.revision_table(items, stored)).checkpoint()
    again = rv.revision_table(items, merged)
    assert again.filter("accepted").count() == 0
    assert rv.merged_cves(again).count() == merged.count()


def test_ties_stale_and_replacement(spark):
    """One CVE arriving five times with days 1, 3, 2, 3, 4: arrivals 1, 2 and 5 are accepted."""
    # Made-up items; only the fields the upsert reads.
    def item(pos, day):
        return (1, pos, {"data_type": "CVE", "CVE_data_meta": {"ID": "CVE-X", "ASSIGNER": None}},
                {"CVE_data_version": "4.0", "nodes": []}, "2020-01-01T00:00Z", f"2020-01-0{day}T00:00Z")

    schema = spark.read.parquet(tables("odd") + "/cve_feed_items.parquet").drop("cve", "configurations").schema
    del schema
    ddl = ("snapshot_id bigint, item_pos bigint, cve struct<data_type:string, CVE_data_meta:struct<ID:string, ASSIGNER:string>>, "
           "configurations struct<CVE_data_version:string, nodes:array<struct<operator:string, negate:boolean, "
           "cpe_match:array<struct<vulnerable:boolean, cpe23Uri:string, versionStartIncluding:string, versionStartExcluding:string, "
           "versionEndIncluding:string, versionEndExcluding:string>>, children:array<struct<operator:string, negate:boolean, "
           "cpe_match:array<struct<vulnerable:boolean, cpe23Uri:string, versionStartIncluding:string, versionStartExcluding:string, "
           "versionEndIncluding:string, versionEndExcluding:string>>>>>>>, publishedDate string, lastModifiedDate string")
    items = spark.createDataFrame([item(1, 1), item(2, 3), item(3, 2), item(4, 3), item(5, 4)], ddl)
    empty = rv.cves_from_stored(spark.createDataFrame([], "cve_id string, published timestamp, last_modified timestamp, matches string, cpe_pairs array<string>"))
    revs = rv.revision_table(items, empty)
    assert sorted(r.item_pos for r in rv.accepted_revisions(revs).collect()) == [1, 2, 5]
    assert rv.merged_cves(revs).first().last_modified.day == 4
    without_last = rv.revision_table(items.filter("item_pos < 5"), empty)
    assert sorted(r.item_pos for r in rv.accepted_revisions(without_last).collect()) == [1, 2]
