"""The feed ledger: what was fetched, when, and which feeds are due.

The fetch log holds one row per attempt; rows equal in ``seq`` are exact
copies and count once.  Folding it into the stored ledger keeps, per URL,
the ETag of the last successful attempt that served one, the time of the
latest attempt of any status, the accumulated number of rows written by
successful attempts and the latest known feed type.

A feed is *due* when it has no last update or its age is at least its
period: ten minutes for the modified feed, a day for every other feed.  The
updater may sleep until the first feed is due, but never longer than ten
minutes.  All dates are taken in UTC whatever the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnforge.operators.joins import checked_side
from vulnforge.operators.scans import prefix_scan

FAST_PERIOD = 600.0  # seconds, the modified feed
SLOW_PERIOD = 86_400.0  # seconds, yearly feeds and the dictionary
MAX_WAIT = 600.0  # seconds, the longest sleep between passes
MODIFIED_FEED_SUFFIX = "feed-modified.json.gz"
DEFAULT_AS_OF = datetime(2027, 1, 1, tzinfo=timezone.utc)

FEED_KINDS = ("yearly", "modified", "dictionary")


def distinct_attempts(log: DataFrame) -> DataFrame:
    """Fetch attempts with repeated rows counted once (rows equal in seq are copies)."""
    return log.dropDuplicates(["seq"])


def _ok() -> Column:
    return F.coalesce(F.col("status") == F.lit(200), F.lit(False))


def fold_attempts(log: DataFrame) -> DataFrame:
    """Per URL fold of distinct attempts, the mergeable part of the ledger.

    Columns: url, etag_seq, etag, last_update, updates, type_seq, type.
    The ``*_seq`` columns let two folds merge in any order.
    """
    etag_order = F.when(_ok() & F.col("etag").isNotNull(), F.col("seq"))
    type_order = F.when(F.col("type").isNotNull(), F.col("seq"))
    return distinct_attempts(log).groupBy("url").agg(
        F.max(etag_order).alias("etag_seq"),
        F.max_by("etag", etag_order).alias("etag"),
        F.max("fetched_at").alias("last_update"),
        F.sum(F.when(_ok(), F.coalesce("num_updates", F.lit(0)))).alias("updates"),
        F.max(type_order).alias("type_seq"),
        F.max_by("type", type_order).alias("type"),
    )


def merge_folds(a: DataFrame | None, b: DataFrame) -> DataFrame:
    """Merge two per-URL folds of disjoint attempts."""
    if a is None:
        return b
    u = a.unionByName(b)
    return u.groupBy("url").agg(
        F.max("etag_seq").alias("etag_seq"),
        F.max_by("etag", "etag_seq").alias("etag"),
        F.max("last_update").alias("last_update"),
        F.sum("updates").alias("updates"),
        F.max("type_seq").alias("type_seq"),
        F.max_by("type", "type_seq").alias("type"),
    )


def apply_fold(state: DataFrame, fold: DataFrame) -> DataFrame:
    """The ledger after applying a fold of attempts to the stored ledger."""
    s = state.select("url", F.col("etag").alias("s_etag"), F.col("last_update").alias("s_last"),
                     F.col("total_updates").alias("s_total"), F.col("type").alias("s_type"))
    j = s.join(fold, "url", "full_outer")
    return j.select(
        "url",
        F.coalesce("etag", "s_etag").alias("etag"),
        F.coalesce("last_update", "s_last").alias("last_update"),
        (F.coalesce("s_total", F.lit(0)) + F.coalesce("updates", F.lit(0))).cast("bigint").alias("total_updates"),
        F.coalesce("type", "s_type").alias("type"),
    )


def source_ledger(log: DataFrame, state: DataFrame) -> DataFrame:
    """Fold the fetch log into the stored ledger: url, etag, last_update, total_updates, type."""
    return apply_fold(state, fold_attempts(log))


def _epoch_seconds(ts: Column) -> Column:
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def feed_freshness(ledger: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per URL: period_seconds, age_seconds, due and seconds_left at ``as_of``."""
    period = F.when(F.col("url").endswith(MODIFIED_FEED_SUFFIX), F.lit(FAST_PERIOD)).otherwise(F.lit(SLOW_PERIOD))
    r = ledger.select("url", period.alias("p"), ((F.unix_micros(F.lit(as_of)) - F.unix_micros("last_update")) / F.lit(1_000_000.0)).alias("age_seconds"))
    due = F.col("age_seconds").isNull() | (F.col("age_seconds") >= F.col("p"))
    return r.select(
        "url",
        F.col("p").cast("bigint").alias("period_seconds"),
        "age_seconds",
        due.alias("due"),
        F.when(due, F.lit(0.0)).otherwise(F.col("p") - F.col("age_seconds")).alias("seconds_left"),
    )


def next_poll_wait(due: DataFrame) -> DataFrame:
    """One row: due_urls, and wait_seconds (0 when any feed is due, capped at ten minutes)."""
    agg = due.agg(F.count_if("due").alias("due_urls"), F.min("seconds_left").alias("least"))
    wait = F.when(F.col("due_urls") > 0, F.lit(0.0)).otherwise(F.least(F.lit(MAX_WAIT), F.coalesce("least", F.lit(MAX_WAIT))))
    return agg.select(F.col("due_urls").cast("bigint").alias("due_urls"), wait.alias("wait_seconds"))


def pending_snapshots(snapshots: DataFrame, state: DataFrame, kinds=FEED_KINDS) -> DataFrame:
    """Landed files of the chosen kinds whose ETag the ledger does not know (NULL matches nothing)."""
    chosen = snapshots.filter(F.col("kind").isin(*kinds))
    known = state.select(F.col("url").alias("k_url"), F.col("etag").alias("k_etag"))
    known, small = checked_side(known)
    known = F.broadcast(known) if small else known
    cond = (chosen["url"] == known["k_url"]) & (chosen["etag"] == known["k_etag"])
    return chosen.join(known, cond, "left_anti").select("snapshot_id", "url", "kind", "etag", "landed_at")


def fetch_status_summary(log: DataFrame) -> DataFrame:
    """Per URL: attempts, ok, not_modified, errors, last_success_at, updates."""
    d = distinct_attempts(log)
    nm = F.coalesce(F.col("status") == F.lit(304), F.lit(False))
    agg = d.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(_ok()).alias("ok"),
        F.count_if(nm).alias("not_modified"),
        F.max(F.when(_ok(), F.col("fetched_at"))).alias("last_success_at"),
        F.coalesce(F.sum(F.when(_ok(), F.coalesce("num_updates", F.lit(0)))), F.lit(0)).alias("updates"),
    )
    return agg.select("url", "attempts", "ok", "not_modified",
                      (F.col("attempts") - F.col("ok") - F.col("not_modified")).alias("errors"),
                      "last_success_at", F.col("updates").cast("bigint").alias("updates"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The start of the UTC hour of a timestamp."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def daily_fetch_activity(log: DataFrame) -> DataFrame:
    """Per URL and UTC day: attempts, ok and rows written."""
    d = distinct_attempts(log)
    return d.groupBy("url", utc_day(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(_ok()).alias("ok"),
        F.coalesce(F.sum(F.when(_ok(), F.coalesce("num_updates", F.lit(0)))), F.lit(0)).cast("bigint").alias("updates"),
    )


def etag_change_history(log: DataFrame) -> DataFrame:
    """Per URL with successful ETag-bearing fetches: distinct_etags, changes, first/last seen."""
    ok = distinct_attempts(log).filter(_ok() & F.col("etag").isNotNull())
    # The previous successful fetch of the URL in seq order, without sorting a hot URL in one task.
    with_prev = prefix_scan(ok, ["url"], [F.col("seq")], F.struct("seq", "etag"), "max", "prev", inclusive=False)
    prev = F.col("prev")["etag"]
    flagged = with_prev.select("url", "etag", "fetched_at", (prev.isNotNull() & (prev != F.col("etag"))).alias("changed"))
    return flagged.groupBy("url").agg(
        F.count_distinct("etag").alias("distinct_etags"),
        F.count_if("changed").alias("changes"),
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
    )


def snapshot_fetch_reconciliation(snapshots: DataFrame, log: DataFrame) -> DataFrame:
    """Per landed file: successful fetches of the same URL that served the same ETag."""
    # A feed polled often has many attempts per ETag: count them before the join.
    served = distinct_attempts(log).filter(_ok()).groupBy(F.col("url").alias("f_url"), F.col("etag").alias("f_etag")).agg(
        F.count_distinct("seq").alias("n"))
    files = snapshots.select("snapshot_id", "url", "etag").distinct()
    j = files.join(served, (files["url"] == served["f_url"]) & (files["etag"] == served["f_etag"]), "left")
    agg = j.groupBy("snapshot_id", "url").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("matching_fetches"))
    return agg.select("snapshot_id", "url", "matching_fetches", (F.col("matching_fetches") > 0).alias("matched"))


# DuckDB: the ledger after folding the distinct fetch attempts into the stored one.
SOURCE_LEDGER_SQL = """
WITH log AS (SELECT DISTINCT * FROM fetch_log),
fold AS (
  SELECT url,
    arg_max(etag, seq) FILTER (WHERE status = 200 AND etag IS NOT NULL) AS etag,
    max(fetched_at) AS last_update,
    sum(CASE WHEN status = 200 THEN coalesce(num_updates, 0) END) AS updates,
    arg_max(type, seq) FILTER (WHERE type IS NOT NULL) AS type
  FROM log GROUP BY url)
SELECT coalesce(f.url, s.url) AS url, coalesce(f.etag, s.etag) AS etag,
  coalesce(f.last_update, s.last_update) AS last_update,
  CAST(coalesce(s.total_updates, 0) + coalesce(f.updates, 0) AS BIGINT) AS total_updates,
  coalesce(f.type, s.type) AS type
FROM fold f FULL OUTER JOIN source_state s ON f.url = s.url
"""

# DuckDB: per URL age, due flag and seconds left at 2027-01-01T00:00:00Z.
FEED_DUE_SQL = f"""
WITH ledger AS ({SOURCE_LEDGER_SQL}),
aged AS (
  SELECT url, CASE WHEN suffix(url, '{MODIFIED_FEED_SUFFIX}') THEN {FAST_PERIOD} ELSE {SLOW_PERIOD} END AS p,
    (epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(last_update)) / 1000000.0 AS age_seconds
  FROM ledger)
SELECT url, CAST(p AS BIGINT) AS period_seconds, age_seconds,
  (age_seconds IS NULL OR age_seconds >= p) AS due,
  CASE WHEN age_seconds IS NULL OR age_seconds >= p THEN 0.0 ELSE p - age_seconds END AS seconds_left
FROM aged
"""

# DuckDB: how long the updater may sleep.
NEXT_POLL_WAIT_SQL = f"""
WITH due AS ({FEED_DUE_SQL})
SELECT CAST(count(*) FILTER (WHERE due) AS BIGINT) AS due_urls,
  CASE WHEN count(*) FILTER (WHERE due) > 0 THEN 0.0 ELSE least({MAX_WAIT}, coalesce(min(seconds_left), {MAX_WAIT})) END AS wait_seconds
FROM due
"""

# DuckDB: landed files whose ETag the ledger does not know.
PENDING_SNAPSHOTS_SQL = """
SELECT snapshot_id, url, kind, etag, landed_at FROM feed_snapshots f
WHERE kind IN ('yearly', 'modified', 'dictionary')
  AND NOT EXISTS (SELECT 1 FROM source_state s WHERE s.url = f.url AND s.etag = f.etag)
"""

# DuckDB: fetch attempts per URL by outcome.
FETCH_STATUS_SQL = """
WITH log AS (SELECT DISTINCT * FROM fetch_log)
SELECT url, count(*) AS attempts,
  count(*) FILTER (WHERE status = 200) AS ok,
  count(*) FILTER (WHERE status = 304) AS not_modified,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN (200, 304)) AS errors,
  max(fetched_at) FILTER (WHERE status = 200) AS last_success_at,
  CAST(coalesce(sum(coalesce(num_updates, 0)) FILTER (WHERE status = 200), 0) AS BIGINT) AS updates
FROM log GROUP BY url
"""

# DuckDB: fetch activity per URL and UTC day.
DAILY_FETCH_SQL = """
WITH log AS (SELECT DISTINCT * FROM fetch_log)
SELECT url, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS attempts,
  count(*) FILTER (WHERE status = 200) AS ok,
  CAST(coalesce(sum(coalesce(num_updates, 0)) FILTER (WHERE status = 200), 0) AS BIGINT) AS updates
FROM log GROUP BY ALL
"""

# DuckDB: ETag changes of successful fetches per URL.
ETAG_HISTORY_SQL = """
WITH ok AS (SELECT DISTINCT * FROM fetch_log WHERE status = 200 AND etag IS NOT NULL),
flagged AS (SELECT *, lag(etag) OVER (PARTITION BY url ORDER BY seq) AS prev FROM ok)
SELECT url, count(DISTINCT etag) AS distinct_etags,
  count(*) FILTER (WHERE prev IS NOT NULL AND prev <> etag) AS changes,
  min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM flagged GROUP BY url
"""

# DuckDB: successful fetches serving each landed file's ETag.
SNAPSHOT_RECONCILIATION_SQL = """
WITH ok AS (SELECT DISTINCT * FROM fetch_log WHERE status = 200)
SELECT f.snapshot_id, f.url, count(DISTINCT o.seq) AS matching_fetches, count(DISTINCT o.seq) > 0 AS matched
FROM feed_snapshots f LEFT JOIN ok o ON o.url = f.url AND o.etag = f.etag
GROUP BY f.snapshot_id, f.url
"""
