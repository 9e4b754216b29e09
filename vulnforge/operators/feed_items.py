"""CVE feed items: headers, validation, configuration flattening and match ranges.

Only top-level configuration nodes whose operator is exactly ``OR`` are
supported; their entries are the *checked* entries.  Other nodes and all
child nodes are never visited.  An item that would abort an update pass is
*rejected* with the first reason that applies, in this order:

``missing_id``          the CVE id is NULL
``missing_date``        publishedDate or lastModifiedDate is NULL
``bad_date``            a date is not a feed time (``parse_feed_time``)
``missing_field``       a checked entry lacks ``vulnerable`` or ``cpe23Uri``
``field_count``         a checked entry's name does not have 13 fields
``pinned_with_bounds``  a checked entry pins a version and also has bounds

Everything per item is computed inside the row with array functions, so
validation and match normalisation are one narrow stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnforge.functions.cpe import cpe_struct_from_fields, fields_valid, split_cpe
from vulnforge.functions.matches import BOUNDS, OS_ALLOWLIST, key_range_struct, range_from
from vulnforge.functions.times import parse_feed_time
from vulnforge.schemas import CPE_FIELDS, KEY, RANGE
from vulnforge.sources.tables import spread

ITEM_ID = ("snapshot_id", "item_pos")

REJECT_REASONS = (
    "missing_id",
    "missing_date",
    "bad_date",
    "missing_field",
    "field_count",
    "pinned_with_bounds",
)


def _nodes(items_col: str = "configurations") -> Column:
    return F.coalesce(F.col(items_col)["nodes"], F.array())


def item_fields(items: DataFrame, distinct: bool = False) -> DataFrame:
    """Project the fields the jobs read from landed items.

    Columns: snapshot_id, item_pos, cve_id, published_text,
    last_modified_text, nodes.  With ``distinct`` repeated rows are dropped
    after the projection, so long descriptions never travel.
    """
    projected = spread(items.select(
        *ITEM_ID,
        F.col("cve")["CVE_data_meta"]["ID"].alias("cve_id"),
        F.col("publishedDate").alias("published_text"),
        F.col("lastModifiedDate").alias("last_modified_text"),
        _nodes().alias("nodes"),
    ))
    return projected.dropDuplicates(list(ITEM_ID)) if distinct else projected


def cve_headers(items: DataFrame) -> DataFrame:
    """Id, published and last-modified time of every distinct item, times parsed as UTC."""
    d = item_fields(items, distinct=True)
    return d.select(
        *ITEM_ID,
        "cve_id",
        parse_feed_time(F.col("published_text")).alias("published"),
        parse_feed_time(F.col("last_modified_text")).alias("last_modified"),
        "published_text",
        "last_modified_text",
    )


def _checked_entries(nodes: Column, make: Callable[[Column, Column, Column], Column]) -> Column:
    """``make(node_pos, match_pos, entry)`` for every entry of a top-level OR node."""
    indexed = F.transform(nodes, lambda n, i: F.struct(i.alias("node_pos"), n.alias("node")))
    or_nodes = F.filter(indexed, lambda x: (x["node"]["operator"] == F.lit("OR")) & x["node"]["cpe_match"].isNotNull())
    return F.flatten(F.transform(or_nodes, lambda x: F.transform(x["node"]["cpe_match"], lambda e, j: make(x["node_pos"], j, e))))


def _split_entries(nodes: Column) -> Column:
    """Checked entries with their positions and split names.

    ``array<struct<node_pos, match_pos, e, f>>``: each name is split once
    here; everything downstream reads the split fields.
    """
    return _checked_entries(nodes, lambda i, j, e: F.struct(
        i.alias("node_pos"), j.alias("match_pos"), e.alias("e"), split_cpe(e["cpe23Uri"]).alias("f")))


def _lacks_field(x: Column) -> Column:
    e = x["e"]
    return e.isNull() | e["vulnerable"].isNull() | e["cpe23Uri"].isNull()


def _bad_field_count(x: Column) -> Column:
    return ~fields_valid(x["f"])


def _pinned_with_bounds(x: Column) -> Column:
    any_bound = F.lit(False)
    for b in BOUNDS:
        any_bound = any_bound | x["e"][b].isNotNull()
    return ~F.get(x["f"], 5).isin("*", "-") & any_bound


def _reject_reason(entries: Column, cve_id: Column, pub_text: Column, lm_text: Column,
                   pub: Column, lm: Column) -> Column:
    return (
        F.when(cve_id.isNull(), F.lit("missing_id"))
        .when(pub_text.isNull() | lm_text.isNull(), F.lit("missing_date"))
        .when(pub.isNull() | lm.isNull(), F.lit("bad_date"))
        .when(F.exists(entries, _lacks_field), F.lit("missing_field"))
        .when(F.exists(entries, _bad_field_count), F.lit("field_count"))
        .when(F.exists(entries, _pinned_with_bounds), F.lit("pinned_with_bounds"))
    )


def annotate_items(items: DataFrame, keep_nodes: bool = False) -> DataFrame:
    """Per item row: id, parsed times, split checked entries and reject reason.

    Narrow: repeated rows are kept, and callers drop them once the result
    of an item is built, so that only this result travels.
    Columns: snapshot_id, item_pos, cve_id, published, last_modified,
    entries (see ``_split_entries``), reason, and nodes with ``keep_nodes``.

    Callers never filter on ``reason`` directly above this projection:
    Spark would push such a filter below it and evaluate the entries once
    for the filter and again for the output.  They decide validity inside
    an aggregate or an array expression instead.
    """
    base = item_fields(items).select(
        "*",
        _split_entries(F.col("nodes")).alias("entries"),
        parse_feed_time(F.col("published_text")).alias("published"),
        parse_feed_time(F.col("last_modified_text")).alias("last_modified"),
    )
    return base.select(
        *ITEM_ID,
        "cve_id",
        "published",
        "last_modified",
        "entries",
        _reject_reason(
            F.col("entries"), F.col("cve_id"), F.col("published_text"), F.col("last_modified_text"),
            F.col("published"), F.col("last_modified"),
        ).alias("reason"),
        *(["nodes"] if keep_nodes else []),
    )


def feed_rejects(items: DataFrame) -> DataFrame:
    """Distinct rejected items with their reason: snapshot_id, item_pos, cve_id, reason.

    The reason is computed before the deduplication, so only the short
    reason travels through the shuffle and the filter cannot be pushed
    below the expensive validation.
    """
    reasons = annotate_items(items).select(*ITEM_ID, "cve_id", "reason")
    per_item = reasons.groupBy(*ITEM_ID).agg(F.first("cve_id").alias("cve_id"), F.max("reason").alias("reason"))
    return per_item.filter(F.col("reason").isNotNull())


def _maybe_relevant(x: Column) -> Column:
    """Cheap pre-test on the split name: the entry could be relevant."""
    f = x["f"]
    allowed = F.lit(False)
    for v, p in OS_ALLOWLIST:
        allowed = allowed | ((F.get(f, 3) == F.lit(v)) & (F.get(f, 4) == F.lit(p)))
    kind = (F.get(f, 2) == F.lit("a")) | ((F.get(f, 2) == F.lit("o")) & allowed)
    return F.coalesce(x["e"]["vulnerable"] & fields_valid(f) & (F.get(f, 5) != F.lit("-")) & kind, F.lit(False))


def item_matches(entries: Column) -> tuple[Column, Column]:
    """The stored match list and product pairs of one item, from its split checked entries.

    Relevant entries are deduplicated on the whole match (all eleven name
    attributes and the range) and only then projected to KEY + RANGE, so
    the list can repeat an entry.  Both results are sorted and NULL when
    empty.  The entries are read straight from the split names, which keeps
    the lambda expressions small.
    """
    relevant = F.filter(entries, _maybe_relevant)

    def whole_match(x: Column) -> Column:
        f = x["f"]
        start, end, start_excluded, end_excluded, _ = range_from(x["e"], F.get(f, 5), F.get(f, 6))
        return F.struct(*[F.get(f, i + 2).alias(name) for i, name in enumerate(CPE_FIELDS)],
                        start, end, start_excluded, end_excluded)

    whole = F.array_distinct(F.transform(relevant, whole_match))
    matches = F.array_sort(F.transform(whole, key_range_struct))
    pairs = F.array_sort(F.array_distinct(F.transform(whole, lambda m: F.concat(m["vendor"], F.lit(":"), m["product"]))))
    return (
        F.when(F.size(matches) > 0, matches).alias("matches"),
        F.when(F.size(pairs) > 0, pairs).alias("cpe_pairs"),
    )


def item_revisions(items: DataFrame) -> DataFrame:
    """Every item row with its validity and content, repeated rows kept.

    Columns: snapshot_id, item_pos, cve_id, published, last_modified,
    matches, cpe_pairs, valid.  Consumers decide validity inside the
    aggregation they run anyway (e.g. ``min_by`` with a NULL ordering for
    invalid rows) rather than with a filter, which Spark would push below
    the projection and so evaluate the validation twice.
    """
    ann = annotate_items(items)
    matches, pairs = item_matches(F.col("entries"))
    return ann.select(*ITEM_ID, "cve_id", "published", "last_modified", matches, pairs,
                      F.col("reason").isNull().alias("valid"))


def judged_items(items: DataFrame, *content: Column) -> DataFrame:
    """Every distinct item with its verdict: snapshot_id, item_pos, cve_id, last_modified, reason (NULL when valid).

    ``content`` adds columns computed from the split ``entries``.
    """
    judged = annotate_items(items).select(*ITEM_ID, "cve_id", "last_modified", "reason", *content)
    return judged.dropDuplicates(list(ITEM_ID))


def revision_product_pairs(items: DataFrame) -> DataFrame:
    """Distinct valid items with their set of vendor:product strings (NULL when none)."""
    revs = item_revisions(items).select(*ITEM_ID, "cve_id", "cpe_pairs", "valid")
    per_item = revs.groupBy(*ITEM_ID).agg(
        F.first("cve_id").alias("cve_id"), F.first("cpe_pairs").alias("cpe_pairs"), F.bool_and("valid").alias("valid"),
    )
    return per_item.filter("valid").drop("valid")


def _inline_once(rows: DataFrame, *columns: str) -> DataFrame:
    """One output row per element of ``rows``, taking every item once."""
    return rows.dropDuplicates(list(ITEM_ID)).select(*ITEM_ID, *columns, F.inline("rows"))


def flatten_or_nodes(items: DataFrame) -> DataFrame:
    """One row per entry of a top-level OR node of each distinct item, fields unchanged."""
    rows = _checked_entries(F.col("nodes"), lambda i, j, e: F.struct(
        i.alias("node_pos"), j.alias("match_pos"), *[e[c].alias(c) for c in ("vulnerable", "cpe23Uri", *BOUNDS)]))
    return _inline_once(item_fields(items).select(*ITEM_ID, rows.alias("rows")))


def _range_row(x: Column, columns: tuple[str, ...]) -> Column:
    """The chosen columns of an entry's version range."""
    f = x["f"]
    made = {
        **{c: x[c] for c in ("node_pos", "match_pos") if c in columns}, "vulnerable": x["e"]["vulnerable"], "part": F.get(f, 2),
        **{k: F.get(f, i) for k, i in zip(KEY, (3, 4, 7, 8, 9, 10, 11, 12), strict=True)},
        "version": F.get(f, 5), "update": F.get(f, 6),
        **dict(zip((*RANGE, "valid"), range_from(x["e"], F.get(f, 5), F.get(f, 6)), strict=True)),
    }
    return F.struct(*[made[c].alias(c) for c in columns])


def normalize_ranges(items: DataFrame) -> DataFrame:
    """OR-node entries of valid distinct items turned into version ranges with a validity flag.

    Rejected items are left out entirely.  The rows of an item are built
    inside its row and then inlined, so each name is split exactly once.
    """
    columns = ("node_pos", "match_pos", "vulnerable", "part", *KEY, "version", "update", *RANGE, "valid")
    rows = F.when(F.col("reason").isNull(), F.transform("entries", lambda x: _range_row(x, columns)))
    return _inline_once(annotate_items(items).select(*ITEM_ID, "cve_id", rows.alias("rows")), "cve_id")


def relevant_matches(items: DataFrame) -> DataFrame:
    """Vulnerable, valid entries for applications or allow-listed operating systems."""
    columns = ("node_pos", "match_pos", "part", *KEY, *RANGE)
    rows = F.when(F.col("reason").isNull(), F.transform(F.filter("entries", _maybe_relevant), lambda x: _range_row(x, columns)))
    out = _inline_once(annotate_items(items).select(*ITEM_ID, "cve_id", rows.alias("rows")), "cve_id")
    return out.select(*ITEM_ID, "node_pos", "match_pos", "cve_id", "part", *KEY, *RANGE)


def _usable_entries(node: Column) -> Column:
    """The entries of a node, names split, without those that would have an item rejected."""
    split = F.transform(F.coalesce(node["cpe_match"], F.array()), lambda e: F.struct(e.alias("e"), split_cpe(e["cpe23Uri"]).alias("f")))
    return F.filter(split, lambda x: ~(_lacks_field(x) | _bad_field_count(x) | F.coalesce(_pinned_with_bounds(x), F.lit(False))))


def _is_plain(node: Column, operator: str) -> Column:
    return node["operator"].eqNullSafe(operator) & ~F.coalesce(node["negate"], F.lit(False))


def _is_combination(node: Column) -> Column:
    """An AND node without entries of its own over several OR nodes."""
    return (_is_plain(node, "AND") & (F.coalesce(F.size(node["cpe_match"]), F.lit(0)) <= 0) & (F.size(node["children"]) > 1)
            & F.forall(node["children"], lambda c: _is_plain(c, "OR")))


def conditional_ranges(items: DataFrame, chosen: DataFrame) -> DataFrame:
    """Version ranges that are vulnerable only next to a product of every other child of their AND node.

    ``chosen`` names the items to read, by ``ITEM_ID`` and cve_id.  Ranges
    that the item also lists without a condition are left out.  Everything is
    found inside an item's row, so only its result travels.  Columns: cve_id,
    node_pos, child_pos, KEY, RANGE, companions (``part:vendor:product`` of
    all entries of the other children).
    """
    columns = (*KEY, *RANGE)
    nodes = F.filter(F.transform("nodes", lambda n, i: F.struct(i.alias("node_pos"), n.alias("node"))), lambda x: _is_combination(x["node"]))
    base = annotate_items(items, keep_nodes=True).select(
        *ITEM_ID, F.transform(F.filter("entries", _maybe_relevant), lambda x: _range_row(x, columns)).alias("own"),
        F.explode(nodes).alias("n"))
    split = base.select(*ITEM_ID, "own", "n.node_pos", F.transform("n.node.children", _usable_entries).alias("children"))

    def product(x: Column) -> Column:
        return F.concat_ws(":", F.get(x["f"], 2), F.get(x["f"], 3), F.get(x["f"], 4))

    listed = split.select(*ITEM_ID, "own", "node_pos", F.transform("children", lambda c: F.struct(
        F.transform(F.filter(c, _maybe_relevant), lambda x: _range_row(x, columns)).alias("ranges"),
        F.array_distinct(F.transform(c, product)).alias("products"))).alias("children"))
    child = listed.select(*ITEM_ID, "own", "node_pos", "children", F.posexplode("children").alias("child_pos", "child"))
    others = F.filter("children", lambda c, i: i != F.col("child_pos"))
    rows = child.select(*ITEM_ID, "node_pos", "child_pos", F.array_except("child.ranges", "own").alias("ranges"),
                        F.transform(others, lambda c: c["products"]).alias("others"))
    rows = rows.filter((F.size("ranges") > 0) & F.forall("others", lambda o: F.size(o) > 0)).select(
        *ITEM_ID, "node_pos", "child_pos", "ranges", F.array_distinct(F.flatten("others")).alias("companions"))
    # Repeated rows of an item are dropped here, and array_except has dropped repeated ranges.
    found = rows.dropDuplicates([*ITEM_ID, "node_pos", "child_pos"]).join(chosen, list(ITEM_ID))
    return found.select("cve_id", "node_pos", "child_pos", "companions", F.inline("ranges")).select(
        "cve_id", "node_pos", "child_pos", *columns, "companions")


def relevant_products(entries: Column) -> Column:
    """The distinct products (vendor, product) of an item's relevant entries."""
    return F.array_distinct(F.transform(F.filter(entries, _maybe_relevant), lambda x: F.struct(
        F.get(x["f"], 3).alias("vendor"), F.get(x["f"], 4).alias("product"))))


def duplicate_feed_items(items: DataFrame) -> DataFrame:
    """Positions that landed more than once, with their number of copies."""
    return (
        items.groupBy(*ITEM_ID)
        .agg(F.count(F.lit(1)).alias("copies"), F.first(F.col("cve")["CVE_data_meta"]["ID"]).alias("cve_id"))
        .filter(F.col("copies") > 1)
        .select(*ITEM_ID, "cve_id", "copies")
    )


def feed_names(items: DataFrame) -> DataFrame:
    """Every non-NULL CPE name of any node or child node, one row per occurrence: uri."""
    def entry_uris(node: Column) -> Column:
        return F.coalesce(F.transform(node["cpe_match"], lambda e: e["cpe23Uri"]), F.array())

    def node_uris(n: Column) -> Column:
        children = F.coalesce(F.transform(n["children"], entry_uris), F.array())
        return F.concat(entry_uris(n), F.flatten(children))

    uris = items.select(F.explode(F.flatten(F.transform(_nodes(), node_uris))).alias("uri"))
    return uris.filter(F.col("uri").isNotNull())


def identifier_table(names: DataFrame, col: str = "uri") -> DataFrame:
    """Distinct names of column ``col`` split into the eleven attributes, the canonical form and validity."""
    d = names.select(F.col(col).alias("uri")).distinct()
    split = d.select("uri", split_cpe(F.col("uri")).alias("f"))
    c = cpe_struct_from_fields(F.col("f"))
    return split.select("uri", *[c[f].alias(f) for f in CPE_FIELDS], c["canonical"].alias("canonical"),
                        c["valid"].alias("valid"))


# DuckDB: item positions that landed more than once.
DUPLICATE_ITEMS_SQL = """
SELECT snapshot_id, item_pos, any_value(cve.CVE_data_meta.ID) AS cve_id, count(*) AS copies
FROM cve_feed_items GROUP BY snapshot_id, item_pos HAVING count(*) > 1
"""
