"""Reports over the merged ``cves`` table, the change log and the landed items.

Counts are partial aggregates (map-side combine), so a hot product or CVE
costs one buffer row per task before the shuffle.  Top-k reports use
Spark's distributed take-ordered; quantiles use Greenwald-Khanna sketches
instead of sorts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnforge.operators.feed_items import ITEM_ID, annotate_items, item_matches, judged_items, relevant_products
from vulnforge.operators.joins import checked_side
from vulnforge.operators.ledger import utc_day, utc_hour_start
from vulnforge.functions.cpe import fields_valid, split_cpe


def _products(matches: str = "matches") -> Column:
    """The product (cpe_vendor, cpe_product) of every match entry."""
    return F.transform(matches, lambda m: F.struct(m["cpe_vendor"].alias("cpe_vendor"), m["cpe_product"].alias("cpe_product")))


def product_cve_counts(cves: DataFrame) -> DataFrame:
    """Per vendor/product: distinct CVEs naming it and match entries (repeats included).

    ``cves`` has one row per CVE, so a CVE counts where its sorted products
    name one for the first time.
    """
    named = cves.select(F.array_sort(_products()).alias("ps"))
    flagged = F.transform("ps", lambda p, i: F.struct(p.alias("p"), (~p.eqNullSafe(F.get("ps", i - 1))).alias("is_first")))
    rows = named.select(F.inline(flagged))
    return rows.groupBy(F.col("p.cpe_vendor"), F.col("p.cpe_product")).agg(
        F.count_if("is_first").alias("cves"), F.count(F.lit(1)).alias("ranges"))


def cves_per_product(cves: DataFrame) -> DataFrame:
    """Per vendor/product: the CVEs naming it.

    Repeats are removed inside each row, so the exact count takes one
    shuffle of one small buffer per product and task, less than a sketch.
    """
    return cves.select(F.inline(F.array_distinct(_products()))).groupBy("cpe_vendor", "cpe_product").agg(
        F.count(F.lit(1)).alias("approx_cves"))


def vendor_top_k(cves: DataFrame, k: int = 20) -> DataFrame:
    """The k vendors with the most distinct CVEs: position, cpe_vendor, cves."""
    vendors = F.array_distinct(F.transform("matches", lambda m: m["cpe_vendor"]))
    per_vendor = cves.select(F.explode(vendors).alias("cpe_vendor")).groupBy("cpe_vendor").agg(F.count(F.lit(1)).alias("cves"))
    top = per_vendor.orderBy(F.col("cves").desc(), F.col("cpe_vendor").asc()).limit(k)
    # At most k rows reach this window.
    pos = F.row_number().over(Window.orderBy(F.col("cves").desc(), F.col("cpe_vendor").asc()))
    return top.select(pos.cast("int").alias("position"), "cpe_vendor", "cves")


def heavy_changed_products(change_log: DataFrame, k: int = 20) -> DataFrame:
    """The k vendor/product pairs logged most often, with their counts.

    Counts are exact partial aggregates (cheaper than a sketch here, since
    the map-side combine already bounds the shuffle by distinct pairs).
    """
    counts = change_log.groupBy("cpe_vendor", "cpe_product").agg(F.count(F.lit(1)).alias("est_changes"))
    return counts.orderBy(F.col("est_changes").desc(), "cpe_vendor", "cpe_product").limit(k)


def cves_published_by_month(cves: DataFrame) -> DataFrame:
    """Per UTC month of publication: cves and those with relevant matches."""
    month = F.trunc(utc_day(F.col("published")), "month")
    return cves.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("cves"), F.count_if(F.col("matches").isNotNull()).alias("with_matches"))


def product_first_affected(change_log: DataFrame) -> DataFrame:
    """Per vendor/product: the earliest last_modified of a logging revision and its least CVE id.

    ``change_log`` carries the revision's last_modified.
    """
    first = change_log.groupBy("cpe_vendor", "cpe_product").agg(F.min(F.struct("last_modified", "cve_id")).alias("f"))
    return first.select("cpe_vendor", "cpe_product", F.col("f")["last_modified"].alias("first_modified"),
                        F.col("f")["cve_id"].alias("first_cve_id"))


def product_changes_legacy(legacy_log: DataFrame) -> DataFrame:
    """Per re-split vendor/product pair: how often the legacy change log lists it."""
    return legacy_log.groupBy("cpe_vendor", "cpe_product").agg(F.count(F.lit(1)).alias("logged"))


def item_outcomes(judged: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every distinct item with its outcome: snapshot_id, item_pos, cve_id, outcome.

    outcome is 'rejected', 'accepted' or 'stale'.  ``judged`` has the verdict
    of every item (``judged_items``), ``accepted`` the accepted
    (snapshot_id, item_pos).
    """
    acc = accepted.select(*ITEM_ID, F.lit(True).alias("acc"))
    j = judged.join(acc, list(ITEM_ID), "left")
    outcome = (F.when(F.col("reason").isNotNull(), F.lit("rejected"))
               .when(F.col("acc").isNotNull(), F.lit("accepted")).otherwise(F.lit("stale")))
    return j.select(*ITEM_ID, "cve_id", outcome.alias("outcome"))


def snapshot_ingest_stats(outcomes: DataFrame) -> DataFrame:
    """Per landed CVE feed file: items, rejected, accepted, stale, distinct_cves."""
    return outcomes.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
        F.count_if(F.col("outcome") == "accepted").alias("accepted"),
        F.count_if(F.col("outcome") == "stale").alias("stale"),
        F.count_distinct("cve_id").alias("distinct_cves"),
    )


def hourly_outcomes(outcomes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per UTC landing hour: items, accepted and rejected."""
    files = snapshots.select("snapshot_id", utc_hour_start(F.col("landed_at")).alias("window_start"))
    files, small = checked_side(files)
    j = outcomes.join(F.broadcast(files) if small else files, "snapshot_id")
    return j.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("outcome") == "accepted").alias("accepted"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
    )


def revision_landing_latency(items: DataFrame, snapshots: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per feed kind: n, and approximate p50, p90 and p99 of landing delay in seconds."""
    files = snapshots.select("snapshot_id", "kind", "landed_at")
    files, small = checked_side(files)
    j = judged_items(items).filter("reason IS NULL").join(F.broadcast(files) if small else files, "snapshot_id")
    delay = (F.unix_micros("landed_at") - F.unix_micros("last_modified")) / F.lit(1_000_000.0)
    q = j.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("kind", "n", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90"), F.get("q", 2).alias("p99"))


def items_with_variant(items: DataFrame) -> DataFrame:
    """Judged items with a digest of their match list (NULL without matches)."""
    matches, _ = item_matches(F.col("entries"))
    return judged_items(items, F.sha2(F.to_json(matches), 256).alias("variant"))


def revision_history(judged: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per (cve_id, last_modified) of valid items: first arrival, arrivals, accepted, match_variants.

    ``judged`` comes from ``items_with_variant``.
    """
    hist = judged.filter("reason IS NULL").groupBy("cve_id", "last_modified").agg(
        F.min(F.struct(*ITEM_ID)).alias("first"),
        F.count(F.lit(1)).alias("arrivals"),
        (F.count_distinct("variant") + F.max(F.when(F.col("variant").isNull(), 1).otherwise(0))).alias("match_variants"),
    )
    acc = revisions.filter((F.col("origin") == "feed") & F.col("accepted")).select("cve_id", "last_modified", F.lit(True).alias("acc"))
    j = hist.join(acc, ["cve_id", "last_modified"], "left")
    return j.select(
        "cve_id", "last_modified",
        F.col("first")["snapshot_id"].alias("first_snapshot_id"), F.col("first")["item_pos"].alias("first_item_pos"),
        "arrivals", F.coalesce("acc", F.lit(False)).alias("accepted"), F.col("match_variants").cast("bigint"),
    )


def _unsupported_entries(node: Column) -> Column:
    """The entries of a node that the OR-only rule never visits."""
    own = F.when(~node["operator"].eqNullSafe("OR"), node["cpe_match"])
    below = F.flatten(F.transform(node["children"], lambda c: F.coalesce(c["cpe_match"], F.array())))
    return F.concat(F.coalesce(own, F.array()), F.coalesce(below, F.array()))


def unsupported_config_entries(items: DataFrame) -> DataFrame:
    """Vulnerable entries only reachable through non-OR nodes or child nodes, per product.

    Each item's products are found inside its row, so that no node tree
    travels.  Columns: part, vendor, product, entries, items, also_supported.
    """
    split = F.transform(F.flatten(F.transform("nodes", _unsupported_entries)),
                        lambda e: F.struct(e["vulnerable"].alias("vulnerable"), split_cpe(e["cpe23Uri"]).alias("f")))
    kept = F.filter(split, lambda x: F.coalesce(x["vulnerable"] & fields_valid(x["f"]), F.lit(False)))
    products = F.transform(kept, lambda x: F.struct(*[F.get(x["f"], i).alias(c) for c, i in (("part", 2), ("vendor", 3), ("product", 4))]))
    per_item = annotate_items(items, keep_nodes=True).select(
        *ITEM_ID, F.when(F.col("reason").isNull(), F.array_sort(products)).alias("missed"),
        relevant_products(F.col("entries")).alias("supported")).dropDuplicates(list(ITEM_ID))
    # The products of an item are sorted: each counts as one item where it comes first.
    flagged = F.transform("missed", lambda p, i: F.struct(
        p.alias("p"), (~p.eqNullSafe(F.get("missed", i - 1))).alias("is_first"),
        F.array_contains("supported", F.struct(p["vendor"].alias("vendor"), p["product"].alias("product"))).alias("sup")))
    return per_item.select(F.inline(flagged)).groupBy(F.col("p.part"), F.col("p.vendor"), F.col("p.product")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if("is_first").alias("items"),
        F.count_if(F.col("is_first") & F.col("sup")).alias("also_supported"),
    )


def product_cve_timeline(changes: DataFrame, snapshots: DataFrame, cves: DataFrame) -> DataFrame:
    """CVEs per product after every day with changes: cpe_pair, day, added, removed, n_cves.

    ``changes`` are those of ``revision_product_diff``, dated by the UTC day
    on which their file landed.  Counts start from ``cves``, the table before
    the first file, and from changes of files without a landing time.
    """
    landed = snapshots.select("snapshot_id", utc_day(F.col("landed_at")).alias("day"))
    landed, small = checked_side(landed)
    dated = changes.join(F.broadcast(landed) if small else landed, "snapshot_id", "left")
    moves = dated.select("cpe_pair", "day", (F.col("change") == "added").cast("bigint").alias("added"), (F.col("change") == "removed").cast("bigint").alias("removed"))
    start = cves.select(F.explode(F.array_distinct("cpe_pairs")).alias("cpe_pair"), F.lit(None).cast("date").alias("day"),
                        F.lit(1).cast("bigint").alias("added"), F.lit(0).cast("bigint").alias("removed"))
    daily = moves.unionByName(start).groupBy("cpe_pair", "day").agg(F.sum("added").alias("added"), F.sum("removed").alias("removed"))
    # One row per day at most, the opening balance first.
    so_far = Window.partitionBy("cpe_pair").orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("n_cves", F.sum(F.col("added") - F.col("removed")).over(so_far)).filter("day IS NOT NULL")
