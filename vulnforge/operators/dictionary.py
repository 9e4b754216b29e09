"""The CPE dictionary: live items, redirects, rejects and the product-key table.

An item is *live* when its ``deprecated`` attribute is not exactly ``true``
(case-sensitive) and it carries a CPE 2.3 item.  A live item stands for its
own 2.3 name, or, when it lists one deprecation, for that deprecation's
single ``deprecated-by`` target: one hop only, even if the target is itself
deprecated.  A live item is *rejected*, with the first reason that applies,
when it lists several deprecations (``several_deprecations``), when its one
deprecation has other than one target (``target_count``), when the target
has child elements (``target_children``) or when the name it stands for is
not a 13-field CPE name (``field_count``).

The published ``cpe_dictionary`` holds the distinct product KEYs of the
application (part ``a``) names of the newest dictionary file; the part is
judged after the redirect and the OS allowlist does not apply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnforge.functions.cpe import fields_valid, split_cpe
from vulnforge.functions.matches import pinned_version
from vulnforge.functions.versions import version_key
from vulnforge.operators.joins import checked_side, materialize
from vulnforge.operators.rows import keep_where
from vulnforge.operators.scans import prefix_scan
from vulnforge.schemas import KEY

ITEM_ID = ("snapshot_id", "item_pos")
# Neighbouring versions of a product that look for their CVEs together.
RANK_BLOCK = 128


def newest_snapshot(items: DataFrame) -> DataFrame:
    """Rows of the greatest snapshot_id only.

    The id is one scalar; filtering on a literal lets the scan skip the
    files and row groups of older dictionaries.
    """
    newest = items.agg(F.max("snapshot_id")).first()[0]
    if newest is None:
        return items.limit(0)
    return items.filter(F.col("snapshot_id") == F.lit(newest))


def live_dictionary_items(items: DataFrame) -> DataFrame:
    """Distinct live items: snapshot_id, item_pos, name, name23, deprecations, deprecation."""
    live = items.filter(~F.col("deprecated").eqNullSafe("true") & F.col("cpe23_item").isNotNull())
    d = live.select(
        *ITEM_ID,
        "name",
        F.col("cpe23_item")["name"].alias("name23"),
        F.col("cpe23_item")["deprecation"].alias("deprecation"),
    ).dropDuplicates(list(ITEM_ID))
    return d.select("*", F.when(F.col("deprecation").isNull(), 0).otherwise(F.size("deprecation")).alias("deprecations"))


def _resolution(live: DataFrame) -> DataFrame:
    dep = F.get(F.col("deprecation"), 0)
    targets = dep["deprecated_by"]
    target = F.get(targets, 0)
    redirected = F.col("deprecations") > 0
    resolved = F.when(redirected, target["name"]).otherwise(F.col("name23"))
    r = live.select("*", redirected.alias("redirected"), resolved.alias("resolved_name"),
                    targets.alias("targets"), target.alias("target"))
    r = r.select("*", split_cpe(F.col("resolved_name")).alias("f"))
    reason = (
        F.when(F.col("deprecations") > 1, F.lit("several_deprecations"))
        .when(F.col("redirected") & (F.col("targets").isNull() | (F.size("targets") != 1)), F.lit("target_count"))
        .when(F.col("redirected") & (F.coalesce(F.size(F.col("target")["children"]), F.lit(0)) > 0),
              F.lit("target_children"))
        .when(~fields_valid(F.col("f")), F.lit("field_count"))
    )
    return r.select(*ITEM_ID, "name", "name23", "deprecations", "redirected", "resolved_name", "f", reason.alias("reason"))


def dictionary_rejects(items: DataFrame) -> DataFrame:
    """Live items that would abort a dictionary load: snapshot_id, item_pos, name23, reason."""
    r = _resolution(live_dictionary_items(items))
    return keep_where(r, F.col("reason").isNotNull(), [*ITEM_ID, "name23", "reason"])


def resolve_deprecations(items: DataFrame) -> DataFrame:
    """Accepted live items with the name they stand for: snapshot_id, item_pos, name23, resolved_name, redirected."""
    r = _resolution(live_dictionary_items(items))
    return keep_where(r, F.col("reason").isNull(), [*ITEM_ID, "name23", "resolved_name", "redirected"])


def name_outcomes(items: DataFrame) -> DataFrame:
    """What live items came to, per file and distinct outcome: snapshot_id, name23, resolved_name, reason, items."""
    r = _resolution(live_dictionary_items(items))
    name = F.when(F.col("reason").isNull(), F.col("resolved_name"))
    return r.groupBy("snapshot_id", "name23", name.alias("resolved_name"), "reason").agg(F.count(F.lit(1)).alias("items"))


def resolved_names(items: DataFrame) -> DataFrame:
    """Names items stand for, parsed: snapshot_id, item_pos, part, KEY, version, update."""
    r = _resolution(live_dictionary_items(items))
    f = F.col("f")
    parsed = r.select(*ITEM_ID, "reason", F.get(f, 2).alias("part"),
                      *[F.get(f, i).alias(k) for k, i in zip(KEY, (3, 4, 7, 8, 9, 10, 11, 12))],
                      F.get(f, 5).alias("version"), F.get(f, 6).alias("update"))
    return keep_where(parsed, F.col("reason").isNull(), [*ITEM_ID, "part", *KEY, "version", "update"])


def resolved_products(items: DataFrame) -> DataFrame:
    """The application names among them."""
    return resolved_names(items).filter(F.col("part") == F.lit("a")).drop("part")


def keys_by_snapshot(items: DataFrame) -> DataFrame:
    """Distinct (snapshot_id, KEY) of every dictionary file."""
    return resolved_products(items).select("snapshot_id", *KEY).distinct()


def build_dictionary(items: DataFrame) -> DataFrame:
    """The ``cpe_dictionary`` table: distinct KEYs of the newest dictionary file."""
    return resolved_products(newest_snapshot(items)).select(*KEY).distinct()


def key_versions(items: DataFrame) -> DataFrame:
    """Per KEY of the newest file: distinct (version, update) pairs and items."""
    p = resolved_products(newest_snapshot(items))
    return p.groupBy(*KEY).agg(
        F.count_distinct(F.struct("version", "update")).alias("versions"),
        F.count(F.lit(1)).alias("items"),
    )


def snapshot_diff(items: DataFrame) -> DataFrame:
    """Keys each dictionary file added or removed relative to the previous file."""
    # One row per landed dictionary file: a small table, ordered in one task.
    files = materialize(items.select("snapshot_id").distinct())
    nxt = files.select("snapshot_id", F.lead("snapshot_id").over(Window.orderBy("snapshot_id")).alias("next_id"))
    order, small = checked_side(nxt.filter(F.col("next_id").isNotNull()))
    keys = keys_by_snapshot(items)
    order_b = F.broadcast(order) if small else order
    shifted = keys.join(order_b, "snapshot_id").select(F.col("next_id").alias("snapshot_id"), *KEY)
    on = ["snapshot_id", *KEY]
    added = keys.join(shifted, _null_safe(keys, shifted, on), "left_anti").select("snapshot_id", F.lit("added").alias("change"), *KEY)
    removed = shifted.join(keys, _null_safe(shifted, keys, on), "left_anti").select("snapshot_id", F.lit("removed").alias("change"), *KEY)
    return added.unionByName(removed)


def _null_safe(left: DataFrame, right: DataFrame, cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def deprecation_edges(items: DataFrame) -> DataFrame:
    """Distinct redirect edges of the newest file (flagged items included): src, dst."""
    newest = newest_snapshot(items)
    dep = F.col("cpe23_item")["deprecation"]
    targets = F.get(dep, 0)["deprecated_by"]
    target = F.get(targets, 0)
    usable = (
        F.col("cpe23_item")["name"].isNotNull()
        & (F.size(dep) == 1)
        & (F.size(targets) == 1)
        & (F.coalesce(F.size(target["children"]), F.lit(0)) == 0)
        & target["name"].isNotNull()
    )
    return newest.filter(usable).select(F.col("cpe23_item")["name"].alias("src"), target["name"].alias("dst")).distinct()


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow redirects through any number of hops by pointer jumping.

    A name with two or more distinct targets is *ambiguous* and ends every
    path through it; a path that revisits a name is a *cycle*; otherwise
    the path ends at the first name without an outgoing edge.  Each round
    doubles the distance every pointer covers, so ``log2(longest path)``
    rounds of one join each suffice; every round is checkpointed to cut the
    lineage.  Columns: name23, final_name, hops, status.
    """
    out = edges.groupBy("src").agg(F.count_distinct("dst").alias("n"), F.min("dst").alias("dst"))
    # State per start name: the name reached, hops so far, and whether that name ends the walk.
    ambiguous = out.filter(F.col("n") > 1).select(F.col("src").alias("name"))
    single = out.filter(F.col("n") == 1).select(F.col("src").alias("name"), F.col("dst").alias("next"))
    state = single.select(F.col("name").alias("start"), F.col("next").alias("at"), F.lit(1).alias("hops"))
    state = state.unionByName(ambiguous.select(F.col("name").alias("start"), F.col("name").alias("at"), F.lit(0).alias("hops")))
    state = materialize(state)
    node_count = max(state.count(), 1)
    ptr = materialize(single.select(F.col("name").alias("at"), F.col("next").alias("jump"), F.lit(1).alias("len")))
    amb = materialize(ambiguous.select(F.col("name").alias("at"), F.lit(True).alias("amb")))
    covered = 1
    while True:
        pending = state.join(ptr, "at").join(amb, "at", "left_anti").limit(1).count()
        # A walk longer than the number of names with edges has revisited one: a cycle.
        if pending == 0 or covered > node_count:
            break
        # Advance every walk by the pointer of the name it reached, then square the pointers.
        joined = state.join(ptr, "at", "left").join(amb, "at", "left")
        moves = F.col("jump").isNotNull() & F.col("amb").isNull()
        state = materialize(joined.select(
            "start",
            F.when(moves, F.col("jump")).otherwise(F.col("at")).alias("at"),
            (F.col("hops") + F.when(moves, F.col("len")).otherwise(F.lit(0))).alias("hops"),
        ))
        p2 = ptr.alias("p").join(ptr.alias("q"), F.col("p.jump") == F.col("q.at"), "left").join(
            amb.alias("a"), F.col("p.jump") == F.col("a.at"), "left")
        step = F.col("q.jump").isNotNull() & F.col("a.amb").isNull()
        ptr = materialize(p2.select(
            F.col("p.at").alias("at"),
            F.when(step, F.col("q.jump")).otherwise(F.col("p.jump")).alias("jump"),
            (F.col("p.len") + F.when(step, F.col("q.len")).otherwise(F.lit(0))).alias("len"),
        ))
        covered *= 2
    final = state.join(ptr.select("at", F.lit(True).alias("has_out")), "at", "left").join(amb, "at", "left")
    status = (
        F.when(F.col("amb").isNotNull(), F.lit("ambiguous"))
        .when(F.col("has_out").isNotNull(), F.lit("cycle"))
        .otherwise(F.lit("resolved"))
    )
    r = final.select(F.col("start").alias("name23"), "at", "hops", status.alias("status"))
    return r.select(
        "name23",
        F.when(F.col("status") == "resolved", F.col("at")).alias("final_name"),
        F.when(F.col("status") == "resolved", F.col("hops")).cast("int").alias("hops"),
        "status",
    )


def _key_of(fields: Column) -> Column:
    """The product KEY of a split application name; NULL for any other name."""
    key = F.struct(*[F.get(fields, i).alias(k) for k, i in zip(KEY, (3, 4, 7, 8, 9, 10, 11, 12), strict=True)])
    return F.when(fields_valid(fields) & (F.get(fields, 2) == F.lit("a")), key)


def renamed_products(items: DataFrame) -> DataFrame:
    """Products of the newest file whose names were all replaced by names of one other product.

    Redirects are followed to their end.  A name whose redirects end nowhere,
    or not at an application name, stands for itself.  Columns: KEY and
    ``current``, the struct of the KEY that took its place.
    """
    names = newest_snapshot(items).select(F.col("cpe23_item")["name"].alias("name23")).filter("name23 IS NOT NULL").distinct()
    chains = resolve_chains(deprecation_edges(items)).select("name23", "final_name")
    split = names.join(chains, "name23", "left").select(
        _key_of(split_cpe(F.col("name23"))).alias("own"), _key_of(split_cpe(F.col("final_name"))).alias("final"))
    ends = split.filter("own IS NOT NULL").select("own", F.coalesce("final", "own").alias("end"))
    # All ends are one when the least is the greatest, which needs no distinct count.
    ends = ends.groupBy("own").agg(F.min("end").alias("current"), F.max("end").alias("last"))
    return ends.filter((F.col("current") == F.col("last")) & (F.col("current") != F.col("own"))).select("own.*", "current")


def dictionary_versions(items: DataFrame) -> DataFrame:
    """Concrete product versions of the newest file: KEY, version (update appended)."""
    p = resolved_names(newest_snapshot(items)).filter(~F.col("version").isin("*", "-"))
    return p.select(*KEY, pinned_version(F.col("version"), F.col("update")).alias("version")).distinct()


def version_cves(versions: DataFrame, ranges: DataFrame) -> DataFrame:
    """For each (KEY, version), the CVEs whose ranges of the same KEY contain it.

    An output-sensitive range join: per KEY the versions are ranked in
    version order, and each range's bounds are turned into a rank interval by
    running counts over one sorted stream of versions and bounds.  Pairs of a
    version and a CVE can be far more than the rows of both inputs, so they
    are never shuffled: a range travels once to each block of ``RANK_BLOCK``
    neighbouring versions that it reaches, and every version picks its CVEs there.
    ``ranges``: cve_id, KEY, RANGE.  Columns: KEY, version, cve_ids, n_cves.
    """
    v = materialize(versions.select(*KEY, "version", version_key(F.col("version")).alias("k")))
    products, fits = checked_side(v.groupBy(*KEY).agg(F.count(F.lit(1)).alias("key_total"))
                                  .select("*", F.monotonically_increasing_id().alias("key_id")))
    products = F.broadcast(products) if fits else products
    # Ranges of products that the dictionary lacks are left out before anything is sorted.
    r = materialize(ranges.join(products, list(KEY)).select(
        F.monotonically_increasing_id().alias("range_id"), "key_id", "key_total", "cve_id",
        "start_version", "end_version", "start_version_excluded", "end_version_excluded"))
    # Events: t=0 counts versions strictly below k, t=2 versions at or below k; t=1 is a version.
    none = F.lit(None)
    ver_ev = v.join(products, list(KEY)).select(
        "key_id", "k", F.lit(1).alias("t"), "version", none.cast("bigint").alias("range_id"), none.cast("string").alias("side"))
    lo_t = F.when(F.col("start_version_excluded"), F.lit(2)).otherwise(F.lit(0))
    hi_t = F.when(F.col("end_version_excluded"), F.lit(0)).otherwise(F.lit(2))
    start_ev = r.filter(F.col("start_version").isNotNull()).select(
        "key_id", version_key(F.col("start_version")).alias("k"), lo_t.alias("t"), none.cast("string").alias("version"),
        "range_id", F.lit("lo").alias("side"))
    end_ev = r.filter(F.col("end_version").isNotNull()).select(
        "key_id", version_key(F.col("end_version")).alias("k"), hi_t.alias("t"), none.cast("string").alias("version"),
        "range_id", F.lit("hi").alias("side"))
    ev = ver_ev.unionByName(start_ev).unionByName(end_ev)
    # Versions at or before each event of its KEY, without sorting a whole KEY in one task.
    counted = materialize(prefix_scan(ev, ["key_id"], [F.col("k"), F.col("t")],
                                      F.when(F.col("t") == 1, 1).otherwise(0), "sum", "below"))
    bounds = counted.filter(F.col("range_id").isNotNull()).groupBy("range_id").agg(
        F.max(F.when(F.col("side") == "lo", F.col("below") + 1)).alias("lo"),
        F.max(F.when(F.col("side") == "hi", F.col("below"))).alias("hi"),
    )
    spans = r.join(bounds, "range_id", "left").select(
        "cve_id", "key_id",
        F.coalesce("lo", F.lit(1)).alias("lo"),
        F.coalesce("hi", F.col("key_total")).alias("hi"),
    ).filter(F.col("lo") <= F.col("hi"))
    # What an earlier range of the CVE and KEY covers is not counted again.
    earlier = Window.partitionBy("key_id", "cve_id").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("lo", F.greatest("lo", F.max("hi").over(earlier) + 1)).filter(F.col("lo") <= F.col("hi"))
    reached = spans.select("*", F.explode(F.sequence(_rank_block("lo"), _rank_block("hi"))).alias("block"))
    blocks = reached.groupBy("key_id", "block").agg(F.array_sort(F.collect_list(F.struct("cve_id", "lo", "hi"))).alias("spans"))
    ranked = counted.filter(F.col("t") == 1).select("key_id", "version", F.col("below").alias("rank"), _rank_block("below").alias("block"))
    near = ranked.join(products, "key_id").select("key_id", "block", *KEY, "version", "rank").join(blocks, ["key_id", "block"])
    holding = F.filter("spans", lambda s: (s["lo"] <= F.col("rank")) & (s["hi"] >= F.col("rank")))
    found = keep_where(near.select(*KEY, "version", holding["cve_id"].alias("cve_ids")), F.size("cve_ids") > 0, [*KEY, "version", "cve_ids"])
    return found.select(*KEY, "version", "cve_ids", F.size("cve_ids").cast("bigint").alias("n_cves"))


def _rank_block(rank: str) -> Column:
    return F.floor((F.col(rank) - 1) / RANK_BLOCK)


# DuckDB: live dictionary items with their 2.3 name and number of deprecations.
LIVE_ITEMS_SQL = """
SELECT DISTINCT snapshot_id, item_pos, name, cpe23_item.name AS name23,
  CAST(coalesce(len(cpe23_item.deprecation), 0) AS INTEGER) AS deprecations
FROM cpe_dict_items
WHERE deprecated IS DISTINCT FROM 'true' AND cpe23_item IS NOT NULL
"""
