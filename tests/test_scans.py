"""Running aggregates over a hot key spread across many partitions."""

import random
from vulnforge.operators.ranking import dense_rank_by


def test_dense_rank_over_partitions(spark):
    vals = [(v,) for v in [5, 3, 3, 9, 1, 5, 7, 2, 2, 8] * 30]
    df = spark.createDataFrame(vals, "x int")
    got = {r.x: r.rank for r in dense_rank_by(df, "x", partitions=4).collect()}
    distinct = sorted({v for (v,) in vals})
    assert got == {v: i + 1 for i, v in enumerate(distinct)}


def test_broadcast_check_falls_back_to_shuffle(spark):
    from vulnforge.operators.joins import BROADCAST_BYTES_CONF, checked_side
    from vulnforge.operators import ranges as rg
    from tests.conftest import tables

    folder = tables("sf0.001")
    stored = spark.read.parquet(folder + "/stored_cves.parquet")
    from vulnforge.operators.revisions import cves_from_stored

    ranges = rg.expand_matches(cves_from_stored(stored))
    broadcast_result = sorted(map(tuple, rg.vulnerable_ranges(ranges).collect()), key=repr)
    _, fits = checked_side(spark.range(10))
    assert fits
    spark.conf.set(BROADCAST_BYTES_CONF, "1")
    try:
        _, fits = checked_side(spark.range(10))
        assert not fits
        shuffled = rg.vulnerable_ranges(ranges)
        assert sorted(map(tuple, shuffled.collect()), key=repr) == broadcast_result
    finally:
        spark.conf.unset(BROADCAST_BYTES_CONF)
