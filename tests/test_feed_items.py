"""Feed item validation, headers and match ranges against the row-by-row model."""

import pytest

from tests.conftest import rows, tables
from vulnforge import jobs

FOLDERS = ["odd", "sf0.001"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_match_ranges_flags_never_null(spark, folder):
    df = jobs.match_ranges(spark, tables(folder))
    bad = df.filter("start_version_excluded IS NULL OR end_version_excluded IS NULL OR valid IS NULL").count()
    assert bad == 0
    assert df.count() >= jobs.relevant_matches(spark, tables(folder)).count()


def test_duplicates_counted(spark):
    items = rows("odd", "cve_feed_items")
    from collections import Counter

    c = Counter((r["snapshot_id"], r["item_pos"]) for r in items)
    want = {k: n for k, n in c.items() if n > 1}
    got = {(r.snapshot_id, r.item_pos): r.copies for r in jobs.duplicate_feed_items(spark, tables("odd")).collect()}
    assert got == want and want
