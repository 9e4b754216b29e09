"""Conditional ranges and renamed products against row-by-row models."""

import pytest

from tests.conftest import tables
from vulnforge.operators.dictionary import renamed_products

FOLDERS = ["odd", "sf0.001"]


def key_of(f):
    return (f[3], f[4], *f[7:13])


def test_renamed_products(spark):
    """Made-up names: a product renamed in two steps, one renamed in part, one in a cycle."""

    def name(product, version="1"):
        return f"cpe:2.3:a:acme:{product}:{version}:*:*:*:*:*:*:*"

    links = [(name("pot"), name("pan")), (name("pot", "2"), name("pan", "2")), (name("pan"), name("wok")), (name("pan", "2"), name("wok")),
             (name("jug"), name("mug")), (name("jug", "2"), None), (name("a"), name("b")), (name("b"), name("a")), (name("wok"), None)]
    deprecation = "array<struct<deprecated_by: array<struct<name: string, children: array<string>>>>>"
    items = spark.createDataFrame([(1, k, (own, [([(to, None)],)] if to else None)) for k, (own, to) in enumerate(links)],
                                  f"snapshot_id bigint, item_pos bigint, cpe23_item struct<name: string, deprecation: {deprecation}>")
    assert {r.cpe_product: r.current.cpe_product for r in renamed_products(items).collect()} == {"pot": "wok", "pan": "wok"}
