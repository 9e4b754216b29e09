"""Dictionary jobs against the model."""

import pytest

from tests.conftest import rows, tables
from vulnforge import jobs

FOLDERS = ["odd", "sf0.001"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_snapshot_diff(spark, folder):
    keys = {tuple(r) for r in jobs.dictionary_keys_by_snapshot(spark, tables(folder)).collect()}
    files = sorted({r["snapshot_id"] for r in rows(folder, "cpe_dict_items")})
    want = set()
    prev = set()
    for sid in files:
        cur = {k[1:] for k in keys if k[0] == sid}
        want |= {(sid, "added") + k for k in cur - prev}
        want |= {(sid, "removed") + k for k in prev - cur}
        prev = cur
    assert {tuple(r) for r in jobs.dictionary_snapshot_diff(spark, tables(folder)).collect()} == want


def _walk(edges, name):
    seen, hops = [name], 0
    while True:
        targets = edges.get(name, set())
        if len(targets) > 1:
            return None, None, "ambiguous"
        if not targets:
            return name, hops, "resolved"
        name = next(iter(targets))
        hops += 1
        if name in seen:
            return None, None, "cycle"
        seen.append(name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_chain_resolution(spark, folder):
    items = rows(folder, "cpe_dict_items")
    newest = max(r["snapshot_id"] for r in items)
    edges = {}
    for r in items:
        it = r["cpe23_item"]
        if r["snapshot_id"] != newest or it is None or it["name"] is None:
            continue
        deps = it["deprecation"] or []
        if len(deps) == 1 and deps[0]["deprecated_by"] is not None and len(deps[0]["deprecated_by"]) == 1:
            t = deps[0]["deprecated_by"][0]
            if not t["children"] and t["name"] is not None:
                edges.setdefault(it["name"], set()).add(t["name"])
    want = {n: _walk(edges, n) for n in edges}
    got = {r.name23: (r.final_name, r.hops, r.status) for r in jobs.deprecation_chain_resolution(spark, tables(folder)).collect()}
    assert got == want
