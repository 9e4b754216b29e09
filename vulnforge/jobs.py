"""Ready-to-run jobs over a directory of landed tables.

Each job takes a ``SparkSession`` and the directory holding the landed
Parquet tables (see ``vulnforge.sources.tables``) and returns a lazy
DataFrame with flat, named columns.  Jobs that write tables or run streams
live in ``vulnforge.plans`` and ``vulnforge.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnforge.functions.matches import matches_to_json
from vulnforge.functions.versions import version_key
from vulnforge.operators import dictionary as dc
from vulnforge.operators import feed_items as fi
from vulnforge.operators import graphs as gr
from vulnforge.operators import ledger as lg
from vulnforge.operators import ranges as rg
from vulnforge.operators import reports as rp
from vulnforge.operators import revisions as rv
from vulnforge.operators.joins import materialize
from vulnforge.operators.ranking import dense_rank_by
from vulnforge.plans import publish as pb
from vulnforge.plans import refresh as rf
from vulnforge.schemas import KEY
from vulnforge.session import scratch_folder
from vulnforge.sources.tables import load_table


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed items without the child nodes, which only few jobs read."""
    return load_table(spark, tables_dir, "cve_feed_items", without=("children",))


def _whole_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "cve_feed_items")


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.cves_from_stored(load_table(spark, tables_dir, "stored_cves"))


def _revisions(spark: SparkSession, tables_dir: str, *content: str) -> DataFrame:
    """Every revision with its outcome and only the named content."""
    return rv.revision_table(_items(spark, tables_dir), _stored(spark, tables_dir), content)


def _current(spark: SparkSession, tables_dir: str, *content: str) -> DataFrame:
    """The merged ``cves`` table with only the named content."""
    return _revisions(spark, tables_dir, *content).filter("is_current").select("cve_id", *content)


def merged_cves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``cves`` table after applying the landed feed items to the stored one."""
    return rv.merged_cves(_revisions(spark, tables_dir, *rv.CONTENT))


# ---- stored ranges -------------------------------------------------------

def expand_stored_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One KEY + RANGE row per entry of the stored positional match lists."""
    return rg.expand_matches(_stored(spark, tables_dir))


def covering_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product KEY, the greatest end version among ranges open at the start."""
    b = rg.covering_bounds(rg.expand_matches(_stored(spark, tables_dir)))
    return b.select(*KEY, "covering_end_version", "open_start_ranges")


def vulnerable_cpes_from_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reduced table of vulnerable version ranges built from the stored ``cves`` table."""
    return rg.vulnerable_ranges(rg.expand_matches(_stored(spark, tables_dir)))


def pruned_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ranges the reduced table leaves out, with the reason."""
    return rg.pruned_ranges(rg.expand_matches(_stored(spark, tables_dir)))


def range_shape_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ranges per vendor and shape."""
    return rg.range_shapes(rg.expand_matches(_stored(spark, tables_dir)))


def merged_vulnerable_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal merged intervals of the reduced vulnerable ranges of each product."""
    return rg.merge_intervals(vulnerable_cpes_from_stored(spark, tables_dir))


# ---- feed items ----------------------------------------------------------

def cve_item_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id and parsed times of every landed CVE item."""
    return fi.cve_headers(_items(spark, tables_dir))


def cve_feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CVE items that would abort a pass, with the first reason."""
    return fi.feed_rejects(_items(spark, tables_dir))


def or_node_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match entries of top-level OR configuration nodes."""
    return fi.flatten_or_nodes(_items(spark, tables_dir))


def match_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OR-node match entries of valid items as version ranges."""
    return fi.normalize_ranges(_items(spark, tables_dir)).drop("cve_id")


def relevant_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vulnerable, valid entries for applications and allow-listed operating systems."""
    return fi.relevant_matches(_items(spark, tables_dir))


def revision_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid item's distinct vendor:product strings."""
    return fi.revision_product_pairs(_items(spark, tables_dir))


def duplicate_feed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item positions that landed as exact repeated rows."""
    return fi.duplicate_feed_items(_items(spark, tables_dir))


# ---- upsert --------------------------------------------------------------

def accepted_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed revisions the sequential upsert accepts."""
    return rv.accepted_revisions(_revisions(spark, tables_dir))


def cve_winning_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which revision each CVE keeps after the merge."""
    judged = materialize(fi.judged_items(_items(spark, tables_dir)))
    return rv.winning_revisions(judged, materialize(rv.judged_revisions(judged, _stored(spark, tables_dir))))


def cpe_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor/product pairs of every accepted revision."""
    return rv.product_changes(_revisions(spark, tables_dir, "matches"))


def vulnerable_cpes_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reduced vulnerable ranges rebuilt from the merged ``cves`` table.

    The revision candidates behind the merged table are written once by
    ``revision_table``; the bounds and the ranges each re-run only the
    cheap decision over them.
    """
    return rg.vulnerable_ranges(rg.expand_matches(_current(spark, tables_dir, "matches")))


def vulnerable_cpes_current_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reduced vulnerable ranges with renamed products under the names that the newest dictionary gives them."""
    ranges = rg.expand_matches(_current(spark, tables_dir, "matches"))
    return rg.vulnerable_ranges(rg.under_current_names(ranges, dc.renamed_products(_dict(spark, tables_dir))))


def cpe_name_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct CPE name of feeds and dictionary split into its attributes."""
    feed = fi.feed_names(_whole_items(spark, tables_dir))
    d = load_table(spark, tables_dir, "cpe_dict_items")
    own = d.select(F.col("cpe23_item")["name"].alias("uri"))
    deps = d.select(F.explode(F.flatten(F.transform(
        F.coalesce(F.col("cpe23_item")["deprecation"], F.array()),
        lambda x: F.coalesce(F.transform(x["deprecated_by"], lambda t: t["name"]), F.array()),
    ))).alias("uri"))
    names = feed.unionByName(own).unionByName(deps).filter(F.col("uri").isNotNull())
    return fi.identifier_table(names)


def version_order_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version text of stored and relevant ranges with its dense rank in version order."""
    stored = rg.expand_matches(_stored(spark, tables_dir))
    feed = fi.relevant_matches(_items(spark, tables_dir))
    bounds = F.explode(F.array("start_version", "end_version")).alias("version")
    texts = stored.select(bounds).unionByName(feed.select(bounds))
    versions = texts.filter(F.col("version").isNotNull()).distinct()
    # Ranking samples, numbers and joins these rows: compute them once.
    keyed = materialize(versions.select("version", version_key(F.col("version")).alias("k")))
    ranked = dense_rank_by(keyed, "k", "version_rank")
    return ranked.select("version", F.col("version_rank").cast("bigint"))


# ---- merged table reports ------------------------------------------------

def cve_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged ``cves`` table: cve_id, published, last_modified, matches, cpe_pairs."""
    return merged_cves(spark, tables_dir)


def product_cve_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct CVEs and match entries per vendor/product of the merged table."""
    return rp.product_cve_counts(_current(spark, tables_dir, "matches"))


def vendor_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty vendors with the most distinct current CVEs."""
    return rp.vendor_top_k(_current(spark, tables_dir, "matches"), 20)


def approx_cves_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct CVEs per vendor/product, exact since that costs less than a sketch."""
    return rp.cves_per_product(_current(spark, tables_dir, "matches"))


def heavy_changed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products most often logged as changed."""
    return rp.heavy_changed_products(cpe_change_log(spark, tables_dir), 20)


def cves_published_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current CVEs per UTC month of publication."""
    return rp.cves_published_by_month(_current(spark, tables_dir, "published", "matches"))


def product_first_affected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each product first appeared in an accepted revision, and in which CVE."""
    return rp.product_first_affected(rv.product_changes(_revisions(spark, tables_dir, "matches"), "last_modified"))


def revision_product_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs each accepted revision added to or removed from its CVE."""
    return rv.revision_product_diff(_revisions(spark, tables_dir, "cpe_pairs"))


def product_changes_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log in its legacy form, pairs re-split on a plain colon, counted per pair."""
    return rp.product_changes_legacy(rv.legacy_change_log(_revisions(spark, tables_dir, "cpe_pairs")))


def cves_legacy_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged table with matches as positional JSON text."""
    c = merged_cves(spark, tables_dir)
    return c.select("cve_id", "published", "last_modified", matches_to_json(F.col("matches")).alias("matches_json"), "cpe_pairs")


def cve_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct revision seen in the feeds with arrivals, acceptance and content variants."""
    judged = materialize(rp.items_with_variant(_items(spark, tables_dir)))
    return rp.revision_history(judged, rv.judged_revisions(judged, _stored(spark, tables_dir)))


def unsupported_config_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vulnerable entries the OR-only rule misses, per product."""
    return rp.unsupported_config_entries(_whole_items(spark, tables_dir))


def conditional_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version ranges of current CVEs that are vulnerable only together with another product."""
    current = _revisions(spark, tables_dir).filter("is_current AND origin = 'feed'")
    return fi.conditional_ranges(_whole_items(spark, tables_dir), current.select(*fi.ITEM_ID, "cve_id"))


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = materialize(fi.judged_items(_items(spark, tables_dir)))
    return rp.item_outcomes(judged, rv.accepted_revisions(rv.judged_revisions(judged, _stored(spark, tables_dir))))


def snapshot_ingest_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed CVE feed file: items, rejects, accepted and stale arrivals."""
    return rp.snapshot_ingest_stats(_outcomes(spark, tables_dir))


def accepted_revisions_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC landing hour: items, accepted revisions and rejects (batch form)."""
    return rp.hourly_outcomes(_outcomes(spark, tables_dir), load_table(spark, tables_dir, "feed_snapshots"))


def revision_landing_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of landing delay per feed kind."""
    return rp.revision_landing_latency(_items(spark, tables_dir), load_table(spark, tables_dir, "feed_snapshots"))


def product_cve_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many CVEs name each product after every day on which that changed."""
    return rp.product_cve_timeline(revision_product_diff(spark, tables_dir), load_table(spark, tables_dir, "feed_snapshots"),
                                   load_table(spark, tables_dir, "stored_cves"))


def stored_cves_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored CVEs whose matches today's rules would read otherwise."""
    return rv.stored_drift(_items(spark, tables_dir), _stored(spark, tables_dir))


def version_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary versions that the landed revisions made vulnerable or cleared."""
    before, after = vulnerable_cpes_from_stored(spark, tables_dir), vulnerable_cpes_refresh(spark, tables_dir)
    return rg.status_changes(dc.dictionary_versions(_dict(spark, tables_dir)), materialize(before), materialize(after))


def co_affected_product_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of products linked through shared CVEs."""
    nodes, edges = gr.star_edges(_current(spark, tables_dir, "cpe_pairs"))
    cc = gr.connected_components(nodes, edges)
    return cc.select(F.col("node").alias("cpe_pair"), "component", "component_size")


def vulnerable_cpes_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the pass added to or removed from the reduced vulnerable ranges."""
    before = materialize(vulnerable_cpes_from_stored(spark, tables_dir))
    after = materialize(vulnerable_cpes_refresh(spark, tables_dir))
    added = after.subtract(before).select("*", F.lit("added").alias("change"))
    removed = before.subtract(after).select("*", F.lit("removed").alias("change"))
    return added.unionByName(removed)


def vulnerable_cpes_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reduced ranges updated by recomputing only the product keys accepted revisions touched."""
    revs = materialize(_revisions(spark, tables_dir, *rv.CONTENT))
    before = vulnerable_cpes_from_stored(spark, tables_dir)
    return rg.incremental_refresh(before, revs)


def update_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows written per source type in a pass, and whether it changed anything."""
    accepted = rv.accepted_revisions(_revisions(spark, tables_dir)).count()
    keys = cpe_dictionary_refresh(spark, tables_dir).count()
    rows = [("cve_feed", accepted, accepted > 0), ("cpe_dict", keys, keys > 0)]
    return spark.createDataFrame(rows, "type string, rows_written bigint, changed boolean")


# ---- dictionary ----------------------------------------------------------

def _dict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "cpe_dict_items")


def live_dictionary_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary items not flagged deprecated that carry a CPE 2.3 item."""
    return dc.live_dictionary_items(_dict(spark, tables_dir)).select("snapshot_id", "item_pos", "name", "name23", "deprecations")


def dictionary_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted live item with the name it stands for."""
    return dc.resolve_deprecations(_dict(spark, tables_dir))


def dictionary_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live dictionary items that would abort a load, with the reason."""
    return dc.dictionary_rejects(_dict(spark, tables_dir))


def dictionary_keys_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct application product keys of every dictionary file."""
    return dc.keys_by_snapshot(_dict(spark, tables_dir))


def dictionary_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product keys each dictionary file added or removed relative to the previous one."""
    return dc.snapshot_diff(_dict(spark, tables_dir))


def deprecation_chain_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deprecation redirects followed through any number of hops."""
    return dc.resolve_chains(dc.deprecation_edges(_dict(spark, tables_dir)))


def dictionary_key_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct versions and items per product key of the newest dictionary."""
    return dc.key_versions(_dict(spark, tables_dir))


def dictionary_version_cves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored CVEs whose ranges contain each concrete version of the newest dictionary."""
    versions = dc.dictionary_versions(_dict(spark, tables_dir))
    return dc.version_cves(versions, rg.expand_matches(_stored(spark, tables_dir)))


def cpe_dictionary_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``cpe_dictionary`` table from the newest dictionary file."""
    return dc.build_dictionary(_dict(spark, tables_dir))


def vulnerable_keys_missing_from_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product keys with vulnerable ranges that the newest dictionary does not list."""
    vuln = vulnerable_cpes_from_stored(spark, tables_dir).groupBy(*KEY).agg(F.count(F.lit(1)).alias("ranges"))
    keys = cpe_dictionary_refresh(spark, tables_dir)
    cond = F.lit(True)
    for k in KEY:
        cond = cond & vuln[k].eqNullSafe(keys[k])
    return vuln.join(keys, cond, "left_anti")


# ---- ledger --------------------------------------------------------------

def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "fetch_log")


def _state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "source_state")


def source_ledger_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed ledger after folding in the fetch log."""
    return lg.source_ledger(_log(spark, tables_dir), _state(spark, tables_dir))


def feed_due_report(spark: SparkSession, tables_dir: str, as_of=lg.DEFAULT_AS_OF) -> DataFrame:
    """Age, due flag and seconds left per feed URL."""
    return lg.feed_freshness(source_ledger_update(spark, tables_dir), as_of)


def next_poll_wait(spark: SparkSession, tables_dir: str, as_of=lg.DEFAULT_AS_OF) -> DataFrame:
    """How long the updater may sleep before the next pass."""
    return lg.next_poll_wait(feed_due_report(spark, tables_dir, as_of))


def pending_snapshots(spark: SparkSession, tables_dir: str, kinds=lg.FEED_KINDS) -> DataFrame:
    """Landed files whose ETag the ledger does not know."""
    return lg.pending_snapshots(load_table(spark, tables_dir, "feed_snapshots"), _state(spark, tables_dir), kinds)


def fetch_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed URL: successes, not-modified answers, errors, last success and rows written."""
    return lg.fetch_status_summary(_log(spark, tables_dir))


def etag_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each feed's content changed, from successful fetches' ETags."""
    return lg.etag_change_history(_log(spark, tables_dir))


def daily_fetch_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fetch attempts, successes and rows written per feed URL."""
    return lg.daily_fetch_activity(_log(spark, tables_dir))


def snapshot_fetch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which landed files have a successful fetch with the same ETag."""
    return lg.snapshot_fetch_reconciliation(load_table(spark, tables_dir, "feed_snapshots"), _log(spark, tables_dir))


# ---- validation ----------------------------------------------------------

def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined items per source and reason."""
    feed = cve_feed_rejects(spark, tables_dir).select(F.lit("cve_feed").alias("source"), "reason")
    dic = dictionary_rejects(spark, tables_dir).select(F.lit("cpe_dict").alias("source"), "reason")
    return feed.unionByName(dic).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("items"))


def validate_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a strict pass would commit: no rejected feed item and no rejected newest-dictionary item."""
    feed = cve_feed_rejects(spark, tables_dir).select(F.lit("cve_feed").alias("source"))
    dic = dc.dictionary_rejects(dc.newest_snapshot(_dict(spark, tables_dir))).select(F.lit("cpe_dict").alias("source"))
    counts = feed.unionByName(dic).agg(
        F.count_if(F.col("source") == "cve_feed").alias("rejected_feed_items"),
        F.count_if(F.col("source") == "cpe_dict").alias("rejected_dictionary_items"),
    )
    return counts.select("rejected_feed_items", "rejected_dictionary_items",
                         ((F.col("rejected_feed_items") == 0) & (F.col("rejected_dictionary_items") == 0)).alias("commits"))


# ---- whole passes --------------------------------------------------------

def pass_inputs(spark: SparkSession, tables_dir: str) -> rf.PassInputs:
    """The landed tables a pass reads."""
    return rf.PassInputs(
        items=_items(spark, tables_dir),
        dictionary=_dict(spark, tables_dir),
        fetch_log=_log(spark, tables_dir),
        stored_cves=load_table(spark, tables_dir, "stored_cves"),
        source_state=_state(spark, tables_dir),
        snapshots=load_table(spark, tables_dir, "feed_snapshots"),
    )


def refresh_pass(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                 strict: bool = False) -> DataFrame:
    """Run one whole update pass and report what it wrote.

    Tables are published under ``output_root`` (by default a new folder in
    the session's shared checkpoint folder).
    """
    root = output_root or scratch_folder(spark, "passes")
    return pb.until_committed(lambda: rf.refresh_pass(spark, pass_inputs(spark, tables_dir), root, strict))


def publish_pass(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Run and publish a pass; returns its manifest with the rows of each table."""
    root = output_root or scratch_folder(spark, "passes")
    refresh_pass(spark, tables_dir, root)
    latest = pb.latest_pass(spark, root)
    m = pb.manifest(spark, root).filter(F.col("pass_id") == latest).groupBy("table").agg(
        F.max("source_pass").alias("source_pass"), F.first("append").alias("append")).collect()
    rows = []
    for r in m:
        table = pb.read_table(spark, root, r["table"])
        rows.append((latest, r["table"], r["source_pass"], r["append"], table.count()))
    return spark.createDataFrame(rows, "pass_id bigint, table string, source_pass bigint, append boolean, rows bigint")
