"""The sequential upsert of CVE revisions, as set-based Spark jobs.

The updater applies feed items one by one in arrival order (files by
``snapshot_id``, then ``item_pos``): an item replaces the stored row of its
CVE only when its ``last_modified`` is strictly greater, so ties keep the
first arrival and stale revisions are ignored however late they come.

Set-based form: an item is *accepted* when no earlier arrival of the same
CVE (the stored row counts as the earliest) has a ``last_modified`` at or
above its own.  Repeated copies of one revision are collapsed first by a
map-side ``groupBy(cve_id, last_modified)`` that keeps the first arrival,
so a hot CVE re-listed in every file costs one row per task before the
shuffle.  Windows per (CVE, day) and over per-day minima then tell each
revision whether an earlier arrival with a greater time blocks it, and
which revision is current (see ``_decide``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnforge.functions.matches import matches_from_json
from vulnforge.operators.feed_items import ITEM_ID, item_revisions
from vulnforge.operators.joins import materialize
from vulnforge.operators.scans import prefix_scan

CONTENT = ("published", "matches", "cpe_pairs")


def cves_from_stored(stored: DataFrame) -> DataFrame:
    """The stored ``cves`` table with its positional JSON matches decoded to structs."""
    return stored.select(
        "cve_id",
        "published",
        "last_modified",
        matches_from_json(F.col("matches")).alias("matches"),
        "cpe_pairs",
    )


def revision_table(items: DataFrame, cves: DataFrame, content: tuple[str, ...] = CONTENT) -> DataFrame:
    """One row per distinct revision (feed or stored) with its upsert outcome.

    ``cves`` is the current table (decoded form, see ``cves_from_stored``).
    Columns: cve_id, last_modified, origin ('feed' or 'stored'),
    snapshot_id, item_pos (first arrival; NULL for stored), the chosen
    ``content``, accepted, superseded, is_current (the row the merged table
    keeps).  Content that is not chosen is never computed.
    """
    arrivals = item_revisions(items).select(*ITEM_ID, "cve_id", "last_modified", *content, "valid")
    return _revisions_of(arrivals, cves, content)


def judged_revisions(judged: DataFrame, cves: DataFrame) -> DataFrame:
    """``revision_table`` without content, from items judged before."""
    arrivals = judged.select(*ITEM_ID, "cve_id", "last_modified", F.col("reason").isNull().alias("valid"))
    return _revisions_of(arrivals, cves, ())


def _revisions_of(arrivals: DataFrame, cves: DataFrame, content: tuple[str, ...]) -> DataFrame:
    feed = arrivals.select(
        "cve_id",
        "last_modified",
        F.struct(F.lit(1).alias("rank"), "snapshot_id", "item_pos").alias("arrival"),
        *content,
        "valid",
    )
    # Invalid rows get a NULL ordering, which min_by skips.
    first_arrivals = feed.groupBy("cve_id", "last_modified").agg(
        F.min_by(F.struct("arrival", *content), F.when(F.col("valid"), F.col("arrival"))).alias("r")
    ).filter(F.col("r").isNotNull()).select(
        "cve_id", "last_modified", F.col("r")["arrival"].alias("arrival"), *[F.col("r")[c].alias(c) for c in content]
    )
    current = cves.select(
        "cve_id",
        "last_modified",
        F.struct(F.lit(0).alias("rank"), F.lit(None).cast("bigint").alias("snapshot_id"),
                 F.lit(None).cast("bigint").alias("item_pos")).alias("arrival"),
        *content,
    )
    # The decision reads the candidates twice (per day and per CVE).  The landed side sits behind an
    # aggregate that blocks column pruning, so it is written once; the current table is a plain scan
    # that the per-day branch reads with two columns only.
    revisions = materialize(first_arrivals).unionByName(current)
    return _decide(revisions, content)


def _decide(revisions: DataFrame, content: tuple[str, ...]) -> DataFrame:
    """Acceptance and the current row per CVE, with no per-CVE window over all revisions.

    A revision is blocked when a revision with a greater ``last_modified``
    (or an equal one that arrived earlier: the stored row) arrived before
    it.  The revisions of a CVE are split into UTC days of
    ``last_modified``: a window per (CVE, day) finds blockers within the
    day, and a window over the per-day earliest arrivals of the CVE finds
    blockers on later days.  A day holds at most one revision per minute or
    second of that day, so no task ever sorts all revisions of a hot CVE.
    """
    day = F.floor(F.unix_micros("last_modified") / F.lit(86_400_000_000)).alias("day")
    r = revisions.select("*", day)
    in_day = Window.partitionBy("cve_id", "day").orderBy(F.col("last_modified").desc(), F.col("arrival").asc())
    r = r.select(
        "*",
        F.min("arrival").over(in_day.rowsBetween(Window.unboundedPreceding, -1)).alias("day_block"),
        (F.row_number().over(in_day) == 1).alias("day_top"),
    )
    days = revisions.select("cve_id", day, "arrival").groupBy("cve_id", "day").agg(F.min("arrival").alias("first"))
    later = Window.partitionBy("cve_id").orderBy(F.col("day").desc())
    days = days.select(
        "cve_id", "day",
        F.min("first").over(later.rowsBetween(Window.unboundedPreceding, -1)).alias("later_block"),
        (F.row_number().over(later) == 1).alias("last_day"),
    )
    j = r.join(days, ["cve_id", "day"])
    blocked_by = F.least("day_block", "later_block")
    from_feed = F.col("arrival")["rank"] == 1
    out = j.select(
        "*",
        (from_feed & (blocked_by.isNull() | (F.col("arrival") < blocked_by))).alias("accepted"),
        (F.col("day_top") & F.col("last_day")).alias("is_current"),
    )
    return out.select(
        "cve_id",
        "last_modified",
        F.when(from_feed, F.lit("feed")).otherwise(F.lit("stored")).alias("origin"),
        F.col("arrival")["snapshot_id"].alias("snapshot_id"),
        F.col("arrival")["item_pos"].alias("item_pos"),
        *content,
        "accepted",
        (F.col("accepted") & ~F.col("is_current")).alias("superseded"),
        "is_current",
    )


def accepted_revisions(revisions: DataFrame) -> DataFrame:
    """Accepted items: snapshot_id, item_pos, cve_id, last_modified, superseded."""
    return revisions.filter("accepted").select("snapshot_id", "item_pos", "cve_id", "last_modified", "superseded")


def merged_cves(revisions: DataFrame) -> DataFrame:
    """The ``cves`` table after the upsert: the current revision of every CVE."""
    return revisions.filter("is_current").select("cve_id", "published", "last_modified", "matches", "cpe_pairs")


def winning_revisions(judged: DataFrame, revisions: DataFrame) -> DataFrame:
    """Which revision each CVE keeps, and how many valid arrivals lost.

    ``judged`` has the verdict of every item (``judged_items``).
    stale_arrivals counts distinct valid items of the CVE that were not
    accepted.  Columns: cve_id, origin, snapshot_id, item_pos,
    last_modified, stale_arrivals.
    """
    arrivals = judged.filter("reason IS NULL").groupBy("cve_id").agg(F.count(F.lit(1)).alias("valid_arrivals"))
    accepted = revisions.groupBy("cve_id").agg(F.count_if("accepted").alias("accepted_items"))
    current = revisions.filter("is_current").select("cve_id", "origin", "snapshot_id", "item_pos", "last_modified")
    return (
        current.join(accepted, "cve_id")
        .join(arrivals, "cve_id", "left")
        .select(
            "cve_id", "origin", "snapshot_id", "item_pos", "last_modified",
            (F.coalesce("valid_arrivals", F.lit(0)) - F.col("accepted_items")).cast("bigint").alias("stale_arrivals"),
        )
    )


def product_changes(revisions: DataFrame, *extra: str) -> DataFrame:
    """The change feed: one row per accepted revision and distinct vendor/product pair.

    A revision with no relevant matches logs nothing, and a product dropped
    from a CVE gets no row.  Columns: cve_id, snapshot_id, item_pos,
    cpe_vendor, cpe_product, and those of the revision named in ``extra``.
    """
    pairs = F.array_distinct(
        F.transform("matches", lambda m: F.struct(m["cpe_vendor"].alias("cpe_vendor"), m["cpe_product"].alias("cpe_product")))
    )
    logged = revisions.filter("accepted").select("cve_id", "snapshot_id", "item_pos", *extra, F.explode(pairs).alias("p"))
    return logged.select("cve_id", "snapshot_id", "item_pos", F.col("p")["cpe_vendor"].alias("cpe_vendor"),
                         F.col("p")["cpe_product"].alias("cpe_product"), *extra)


def legacy_change_log(revisions: DataFrame) -> DataFrame:
    """The change log in its legacy form: pairs re-split on a plain colon.

    A product containing an escaped colon is cut short.  Columns:
    cpe_vendor, cpe_product (one row per logged pair).
    """
    logged = revisions.filter("accepted").select(F.explode("cpe_pairs").alias("s"))
    return logged.select(
        F.split_part("s", F.lit(":"), F.lit(1)).alias("cpe_vendor"),
        F.split_part("s", F.lit(":"), F.lit(2)).alias("cpe_product"),
    )


def revision_product_diff(revisions: DataFrame) -> DataFrame:
    """Pairs each accepted revision added to or removed from its CVE.

    The previous set is that of the row the revision replaced: the stored
    row or the previous accepted revision.  Columns: snapshot_id, item_pos,
    cve_id, change, cpe_pair.
    """
    chain = revisions.filter(F.col("accepted") | (F.col("origin") == F.lit("stored")))
    # Accepted revisions of a CVE rise in last_modified, so the replaced row is the latest earlier one.
    prev = prefix_scan(chain, ["cve_id"], [F.col("last_modified")], F.struct("last_modified", "cpe_pairs"), "max",
                       "prev", inclusive=False)
    with_prev = prev.select("*", F.col("prev")["cpe_pairs"].alias("prev_pairs")).filter("accepted")
    new = F.coalesce("cpe_pairs", F.array().cast("array<string>"))
    old = F.coalesce("prev_pairs", F.array().cast("array<string>"))
    added = with_prev.select("snapshot_id", "item_pos", "cve_id", F.lit("added").alias("change"),
                             F.explode(F.array_except(new, old)).alias("cpe_pair"))
    removed = with_prev.select("snapshot_id", "item_pos", "cve_id", F.lit("removed").alias("change"),
                               F.explode(F.array_except(old, new)).alias("cpe_pair"))
    return added.unionByName(removed)


def stored_drift(items: DataFrame, cves: DataFrame) -> DataFrame:
    """Stored CVEs next to what today's rules make of the same revision.

    The upsert keeps a revision as it was read when it arrived, so a changed
    rule never reaches it.  The source of a stored row is the first valid
    arrival with its id and time.  Both match lists are compared as sets
    inside the row.  Columns: cve_id, snapshot_id, item_pos, status
    ('no_source', 'same' or 'drifted'), missing, extra.
    """
    arrival = F.struct(*ITEM_ID)
    revisions = item_revisions(items).select(*ITEM_ID, "cve_id", "last_modified", "matches", "valid")
    sources = revisions.groupBy("cve_id", "last_modified").agg(
        F.min_by(F.struct(*ITEM_ID, "matches"), F.when(F.col("valid"), arrival)).alias("source"))
    none = F.array().cast(cves.schema["matches"].dataType)
    stored, read = F.coalesce("matches", none), F.coalesce(F.col("source")["matches"], none)
    compared = cves.join(sources, ["cve_id", "last_modified"], "left").select(
        "cve_id", F.col("source")["snapshot_id"].alias("snapshot_id"), F.col("source")["item_pos"].alias("item_pos"),
        F.when(F.col("source").isNotNull(), F.size(F.array_except(read, stored))).cast("bigint").alias("missing"),
        F.when(F.col("source").isNotNull(), F.size(F.array_except(stored, read))).cast("bigint").alias("extra"))
    status = F.when(F.col("missing").isNull(), "no_source").when(F.col("missing") + F.col("extra") == 0, "same").otherwise("drifted")
    return compared.select("cve_id", *ITEM_ID, status.alias("status"), "missing", "extra")
