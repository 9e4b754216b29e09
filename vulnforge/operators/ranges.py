"""Version ranges of the ``cves`` table and the reduced ``vulnerable_cpes`` table.

Every stored match entry is a KEY (eight product attributes) plus a RANGE.
Per KEY the *covering bound* is the greatest end version, in version order,
among ranges open at the start.  The reduced table keeps a range when it has
an end and either its KEY has no bound or its end is at or above the bound;
exclusion flags play no part, overlapping ranges are not merged, ranges of
different CVEs prune each other and ``*`` in a KEY is a literal value.  The
result is distinct on exact version text, so ``1.0`` and ``1.0.0`` both stay.

Plan: the bounds are a partial aggregate per KEY (map-side combine, so a hot
product costs one row per task), materialised and broadcast behind a size
check.  The join and filter run on the expanded rows before the final
distinct, so pruned rows never reach a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnforge.functions.versions import version_key
from vulnforge.operators.joins import checked_side
from vulnforge.operators.scans import prefix_scan
from vulnforge.schemas import KEY, RANGE, RANGE_ROW


def expand_matches(cves: DataFrame) -> DataFrame:
    """One KEY + RANGE row per match entry: cve_id, entry_pos, KEY, RANGE.

    NULL match lists give no rows; repeated entries give repeated rows.
    """
    exploded = cves.select("cve_id", F.posexplode("matches").alias("entry_pos", "m"))
    return exploded.select("cve_id", F.col("entry_pos").cast("int"), *[F.col("m")[c].alias(c) for c in RANGE_ROW])


def _open_start(df: DataFrame) -> DataFrame:
    return df.filter(F.col("start_version").isNull() & F.col("end_version").isNotNull())


def covering_bounds(ranges: DataFrame) -> DataFrame:
    """Per KEY with an open-start range: the greatest such end version and the range count.

    Columns: KEY, covering_end_version, bound_key (its version key),
    open_start_ranges.
    """
    return (
        _open_start(ranges)
        .select(*KEY, "end_version", version_key(F.col("end_version")).alias("k"))
        .groupBy(*KEY)
        .agg(
            # Texts equal in version order: the greatest text, so the choice is deterministic.
            F.max_by("end_version", F.struct("k", "end_version")).alias("covering_end_version"),
            F.max("k").alias("bound_key"),
            F.count(F.lit(1)).alias("open_start_ranges"),
        )
    )


def _with_bounds(ranges: DataFrame, bounds: DataFrame, broadcastable: bool) -> DataFrame:
    b = bounds.select(*[F.col(k).alias(f"b_{k}") for k in KEY], "bound_key", "covering_end_version")
    b = F.broadcast(b) if broadcastable else b
    cond = None
    for k in KEY:
        c = ranges[k].eqNullSafe(b[f"b_{k}"])
        cond = c if cond is None else cond & c
    joined = ranges.join(b, cond, "left")
    return joined.drop(*[f"b_{k}" for k in KEY])


def _kept(end_key) -> "F.Column":
    return F.col("end_version").isNotNull() & (
        F.col("bound_key").isNull() | (end_key >= F.col("bound_key"))
    )


def vulnerable_ranges(ranges: DataFrame) -> DataFrame:
    """The reduced table of vulnerable ranges: distinct KEY + RANGE rows that survive pruning."""
    rows = ranges.select(*RANGE_ROW)
    bounds, small = checked_side(covering_bounds(rows).select(*KEY, "bound_key", "covering_end_version"))
    if small:
        joined = _with_bounds(rows, bounds, True)
    else:
        joined = _with_bounds(rows.distinct(), bounds, False)
    kept = joined.filter(_kept(version_key(F.col("end_version"))))
    return kept.select(*RANGE_ROW).distinct()


def under_current_names(ranges: DataFrame, renamed: DataFrame) -> DataFrame:
    """KEY + RANGE rows with each renamed product's KEY replaced once.

    ``renamed`` has a KEY and ``current``, the KEY that took its place
    (``dictionary.renamed_products``); all of its fields are set, so a plain
    join finds it.
    """
    renamed, small = checked_side(renamed)
    joined = ranges.join(F.broadcast(renamed) if small else renamed, list(KEY), "left")
    return joined.select(*[F.coalesce(F.col("current")[k], F.col(k)).alias(k) for k in KEY], *RANGE)


def pruned_ranges(ranges: DataFrame) -> DataFrame:
    """Each distinct range the reduced table leaves out, with reason and occurrences.

    reason is 'no_end' for a range without an end, else 'below_bound'.
    """
    rows = ranges.select(*RANGE_ROW)
    bounds, small = checked_side(covering_bounds(rows).select(*KEY, "bound_key", "covering_end_version"))
    joined = _with_bounds(rows, bounds, small)
    dropped = joined.filter(~_kept(version_key(F.col("end_version"))))
    counted = dropped.groupBy(*RANGE_ROW).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.first("covering_end_version").alias("covering_end_version"),
    )
    reason = F.when(F.col("end_version").isNull(), F.lit("no_end")).otherwise(F.lit("below_bound"))
    return counted.select(*RANGE_ROW, reason.alias("reason"), "occurrences", "covering_end_version")


def range_shapes(ranges: DataFrame) -> DataFrame:
    """Ranges per vendor and shape: pinned, bounded, open_start, open_end, unbounded."""
    s, e = F.col("start_version"), F.col("end_version")
    shape = (
        F.when(s.isNull() & e.isNull(), F.lit("unbounded"))
        .when(s.isNull(), F.lit("open_start"))
        .when(e.isNull(), F.lit("open_end"))
        .when(s == e, F.lit("pinned"))
        .otherwise(F.lit("bounded"))
    )
    return ranges.groupBy("cpe_vendor", shape.alias("shape")).agg(F.count(F.lit(1)).alias("ranges"))


def merge_intervals(ranges: DataFrame) -> DataFrame:
    """Merge overlapping ranges of each KEY into maximal intervals in version order.

    A NULL start is unbounded below and a NULL end unbounded above; an
    excluded flag opens its end.  Intervals merge when they overlap or meet
    at a version at least one of them includes.  Sorted by start, a range
    opens a new interval unless it touches the furthest end reached by the
    ranges before it; both running values come from ``prefix_scan``, so a
    product with most of the ranges is still spread over many tasks.
    ``ranges`` must be distinct.  Columns: KEY, RANGE, ranges_merged.
    """
    r = ranges.select(
        *RANGE_ROW,
        version_key(F.col("start_version")).alias("sk"),
        version_key(F.col("end_version")).alias("ek"),
    )
    # Ends compare by key, then an included end above an excluded one; NULL is +infinity.
    end_rank = F.struct(F.col("ek").isNull().alias("inf"), F.coalesce("ek", F.lit("")).alias("k"),
                        (~F.col("end_version_excluded")).alias("incl"))
    r = r.select("*", end_rank.alias("end_rank"))
    # A total order, so both scans see the same sequence.
    order = [F.col("sk").asc_nulls_first(), F.col("start_version_excluded").asc(), F.col("end_rank").desc(),
             F.col("start_version").asc_nulls_first(), F.col("end_version").asc_nulls_first()]
    reached = prefix_scan(r, list(KEY), order, F.col("end_rank"), "max", "reach", inclusive=False)
    reach = F.col("reach")
    connected = reach.isNotNull() & (
        F.col("sk").isNull()
        | reach["inf"]
        | (F.col("sk") < reach["k"])
        | ((F.col("sk") == reach["k"]) & (reach["incl"] | ~F.col("start_version_excluded")))
    )
    flagged = reached.select("*", F.when(connected, 0).otherwise(1).alias("new_group"))
    grouped = prefix_scan(flagged, list(KEY), order, F.col("new_group"), "sum", "g", inclusive=True)
    first = F.min_by(F.struct("start_version", "start_version_excluded"),
                     F.struct(F.col("sk").isNotNull(), F.coalesce("sk", F.lit("")), F.col("start_version_excluded")))
    last = F.max_by(F.struct("end_version", "end_version_excluded"), F.col("end_rank"))
    merged = grouped.groupBy(*KEY, "g").agg(first.alias("s"), last.alias("e"), F.count(F.lit(1)).alias("ranges_merged"))
    return merged.select(
        *KEY,
        F.col("s")["start_version"].alias("start_version"),
        F.col("e")["end_version"].alias("end_version"),
        F.col("s")["start_version_excluded"].alias("start_version_excluded"),
        F.col("e")["end_version_excluded"].alias("end_version_excluded"),
        "ranges_merged",
    )


def touched_keys(revisions: DataFrame) -> DataFrame:
    """KEYs named by accepted revisions or by the stored rows they replaced."""
    accepted = revisions.filter("accepted").select("cve_id", "matches")
    replaced = revisions.filter((F.col("origin") == F.lit("stored")) & ~F.col("is_current")).select("cve_id", "matches")
    rows = accepted.unionByName(replaced).select(F.explode("matches").alias("m"))
    return rows.select(*[F.col("m")[k].alias(k) for k in KEY]).distinct()


def incremental_refresh(published: DataFrame, revisions: DataFrame) -> DataFrame:
    """The reduced table after a pass, recomputing only the KEYs the pass touched.

    Rows of untouched KEYs are carried over from ``published``; the touched
    KEYs are rebuilt from the merged table.  With no accepted revision the
    published table is returned as it is.
    """
    if revisions.filter("accepted").isEmpty():
        return published
    return refreshed_keys(published, touched_keys(revisions), revisions.filter("is_current"))


def refreshed_keys(published: DataFrame, touched: DataFrame, cves: DataFrame) -> DataFrame:
    """``published`` with the ranges of the ``touched`` KEYs made anew from ``cves``."""
    touched, small = checked_side(touched)
    t = F.broadcast(touched) if small else touched
    rows = expand_matches(cves.select("cve_id", "matches")).select(*RANGE_ROW)
    affected = rows.join(t, _key_match(rows, t), "left_semi")
    carried = published.join(t, _key_match(published, t), "left_anti")
    return carried.select(*RANGE_ROW).unionByName(vulnerable_ranges(affected))


def _key_match(left: DataFrame, right: DataFrame):
    cond = None
    for k in KEY:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _coverage_events(ranges: DataFrame, weight: int) -> DataFrame:
    """Where every range opens and closes in version order, as ``weight`` and ``-weight``.

    Step 1 of a version belongs to the version itself; a range that includes
    it opens before (step 0) and closes after it (step 2).  Ranges that close
    before they open hold no version and are left out.
    """
    start = F.struct(F.coalesce(version_key(F.col("start_version")), F.lit("")).alias("k"),
                     F.when(F.col("start_version_excluded"), 2).otherwise(0).alias("step"))
    end = F.when(F.col("end_version").isNotNull(), F.struct(
        version_key(F.col("end_version")).alias("k"), F.when(F.col("end_version_excluded"), 0).otherwise(2).alias("step")))
    placed = ranges.select(*KEY, start.alias("opens"), end.alias("closes")).filter("closes IS NULL OR opens <= closes")
    events = F.array(F.struct(F.col("opens").alias("at"), F.lit(weight).alias("open")), F.struct(F.col("closes").alias("at"), F.lit(-weight).alias("open")))
    return placed.select(*KEY, F.inline(events)).filter("at IS NOT NULL").select(*KEY, "at.k", "at.step", F.lit(None).cast("string").alias("version"), "open")


def status_changes(versions: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Versions of (KEY, version) that only one of two range tables covers: KEY, version, change.

    change is 'affected' when only ``after`` covers the version, else
    'cleared'.  One sweep per KEY counts the open ranges of both tables at
    every version, so no version is ever paired with a range; only KEYs whose
    ranges differ take part.
    """
    tables = before.select(*RANGE_ROW, F.lit(-1).alias("side")).unionByName(after.select(*RANGE_ROW, F.lit(1).alias("side")))
    changed = tables.groupBy(*RANGE_ROW).agg(F.sum("side").alias("side")).filter("side != 0").select(*KEY).distinct()
    keys, small = checked_side(changed)
    keys = F.broadcast(keys) if small else keys

    def touched(df: DataFrame) -> DataFrame:
        return df.join(keys, _key_match(df, keys), "left_semi")

    probes = touched(versions).select(*KEY, version_key(F.col("version")).alias("k"), F.lit(1).alias("step"), "version", F.lit(0).cast("bigint").alias("open"))
    # Both counts share one number: neither is ever negative, and the first stays below 2^32.
    events = probes.unionByName(_coverage_events(touched(before), 1)).unionByName(_coverage_events(touched(after), 1 << 32))
    counted = prefix_scan(events, list(KEY), [F.col("k"), F.col("step")], F.col("open"), "sum", "covering").filter("version IS NOT NULL")
    covered_before, covered_after = F.col("covering") % (1 << 32) > 0, F.shiftright("covering", 32) > 0
    change = F.when(covered_after, F.lit("affected")).otherwise(F.lit("cleared"))
    return counted.filter(covered_before != covered_after).select(*KEY, "version", change.alias("change"))


def _positional_columns() -> str:
    keys = ", ".join(f"x[{i + 1}] AS {k}" for i, k in enumerate(KEY))
    flags = ", ".join(f"CASE x[{i}] WHEN 'true' THEN true WHEN 'false' THEN false END AS {n}"
                      for i, n in ((11, "start_version_excluded"), (12, "end_version_excluded")))
    return f"{keys}, x[9] AS start_version, x[10] AS end_version, {flags}"


# DuckDB: one KEY + RANGE row per element of the stored positional JSON match lists.
EXPANDED_MATCHES_SQL = f"""
SELECT cve_id, CAST(pos - 1 AS INTEGER) AS entry_pos, {_positional_columns()}
FROM (
  SELECT cve_id, unnest(m) AS x, unnest(generate_series(1, len(m))) AS pos
  FROM (SELECT cve_id, from_json(matches, '[["VARCHAR"]]') AS m FROM stored_cves WHERE matches IS NOT NULL)
)
"""


def _bounds_sql() -> str:
    from vulnforge.functions.versions import version_key_sql

    keys = ", ".join(KEY)
    return f"""
  SELECT {keys}, arg_max(end_version, [{version_key_sql('end_version')}, end_version]) AS covering_end_version,
         max({version_key_sql('end_version')}) AS bound_key, count(*) AS open_start_ranges
  FROM expanded WHERE start_version IS NULL AND end_version IS NOT NULL GROUP BY {keys}"""


def _reduced_sql() -> str:
    from vulnforge.functions.versions import version_key_sql

    on = " AND ".join(f"e.{k} IS NOT DISTINCT FROM b.{k}" for k in KEY)
    cols = ", ".join(f"e.{c}" for c in RANGE_ROW)
    return f"""
WITH expanded AS ({EXPANDED_MATCHES_SQL}), bounds AS ({_bounds_sql()})
SELECT DISTINCT {cols}
FROM expanded e LEFT JOIN bounds b ON {on}
WHERE e.end_version IS NOT NULL AND (b.bound_key IS NULL OR {version_key_sql('e.end_version')} >= b.bound_key)
"""


# DuckDB: the covering bound per product key of the stored ranges (version order by the shared key).
COVERING_BOUNDS_SQL = f"""
WITH expanded AS ({EXPANDED_MATCHES_SQL}), bounds AS ({_bounds_sql()})
SELECT {", ".join(KEY)}, covering_end_version, open_start_ranges FROM bounds
"""

# DuckDB: the reduced vulnerable ranges of the stored cves table.
REDUCED_RANGES_SQL = _reduced_sql()

# DuckDB: stored ranges per vendor and shape.
RANGE_SHAPES_SQL = f"""
WITH expanded AS ({EXPANDED_MATCHES_SQL})
SELECT cpe_vendor,
  CASE WHEN start_version IS NULL AND end_version IS NULL THEN 'unbounded'
       WHEN start_version IS NULL THEN 'open_start'
       WHEN end_version IS NULL THEN 'open_end'
       WHEN start_version = end_version THEN 'pinned' ELSE 'bounded' END AS shape,
  count(*) AS ranges
FROM expanded GROUP BY ALL
"""
