"""Pruning, bounds, intervals and version containment against the model."""

import json

import pytest

from tests.conftest import rows, tables
from vulnforge import jobs
from vulnforge.operators import dictionary as dc
from vulnforge.operators import ranges as rg
from vulnforge.schemas import KEY

FOLDERS = ["odd", "sf0.001"]


def _expanded(folder):
    out = []
    for s in rows(folder, "stored_cves"):
        for i, m in enumerate(json.loads(s["matches"]) if s["matches"] is not None else []):
            out.append((s["cve_id"], i) + tuple(m))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_expand(spark, folder):
    got = {tuple(r) for r in jobs.expand_stored_matches(spark, tables(folder)).collect()}
    assert got == set(_expanded(folder))


def test_hand_written_pruning(spark):
    star = ("*",) * 6
    data = [
        ("a", "p") + star + (None, "1.9", False, False),
        ("a", "p") + star + (None, "1.10", False, False),
        ("a", "p") + star + ("1.0", "1.2", False, False),
        ("a", "p") + star + ("1.10", "1.10", False, False),
        ("a", "p") + star + ("1.5", "2.0", False, False),
        ("a", "p") + star + ("3.0", None, False, False),
        ("a", "p") + star + (None, None, False, False),
        ("b", "p") + star + ("1.0", "1.2", False, False),
        ("b", "p") + star + ("1.0", "1.2", False, False),
    ]
    ddl = ", ".join(f"{c} string" for c in KEY + ("start_version", "end_version")) + \
        ", start_version_excluded boolean, end_version_excluded boolean"
    got = {(r.cpe_vendor, r.start_version, r.end_version) for r in rg.vulnerable_ranges(spark.createDataFrame(data, ddl)).collect()}
    assert got == {("a", None, "1.10"), ("a", "1.10", "1.10"), ("a", "1.5", "2.0"), ("b", "1.0", "1.2")}


def _shuffled_bytes(plan) -> int:
    """Bytes of all rows that the shuffles of an executed plan wrote."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _shuffled_bytes(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _shuffled_bytes(plan.plan())
    own = plan.metrics().apply("dataSize").value() if kind == "ShuffleExchangeExec" else 0
    children = plan.children()
    return own + sum(_shuffled_bytes(children.apply(i)) for i in range(children.size()))


def test_version_cves_does_not_shuffle_every_pair(spark):
    key = ("v", "p") + ("*",) * 6
    versions = spark.createDataFrame([key + (f"1.{i}",) for i in range(400)], ", ".join(f"{c} string" for c in KEY + ("version",)))
    ddl = "cve_id string, entry_pos int, " + ", ".join(f"{c} string" for c in KEY + ("start_version", "end_version")) + \
        ", start_version_excluded boolean, end_version_excluded boolean"
    ranges = spark.createDataFrame([(f"CVE-2020-{i:05d}", 0) + key + (f"1.{i}", None, False, False) for i in range(400)], ddl)
    found = dc.version_cves(versions, ranges)
    assert {r.version: r.n_cves for r in found.collect()} == {f"1.{i}": i + 1 for i in range(400)}
    # 80,200 pairs hold over a megabyte of ids.
    assert _shuffled_bytes(found._jdf.queryExecution().executedPlan()) < 400_000
