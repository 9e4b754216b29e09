"""Match entries of CVE configurations as Spark expressions.

A match entry names a CPE and optionally four version bounds.  It becomes a
version range:

* version ``*``: the bounds come from the entry; when both forms are present
  on one side the *Including* value wins but the side stays excluded; the
  update field is ignored,
* version ``-`` (not applicable): the entry is invalid,
* any other version pins the range to that version (both ends inclusive),
  with the update appended when it is not empty, ``*`` or ``-``; a ``-``
  goes between them when the update starts with a decimal digit
  (``1.0`` + ``rc1`` = ``1.0rc1``, ``1.0`` + ``2`` = ``1.0-2``).

The stored form of a CVE's match list is a JSON array of 12-element
positional arrays ``[8 KEY strings, start, end, start_excluded,
end_excluded]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulnforge.schemas import KEY, RANGE

# Operating systems whose matches are kept besides applications: (vendor, product).
OS_ALLOWLIST = (("linux", "kernel"), ("linux", "linux_kernel"), ("xen", "xen"))

BOUNDS = ("versionStartIncluding", "versionStartExcluding", "versionEndIncluding", "versionEndExcluding")

# Unicode decimal digit, as a pinned update's leading character is tested.
_DECIMAL_START = r"^\p{Nd}"


def pinned_version(version: Column, update: Column) -> Column:
    """The version text of a pinned match: version plus a meaningful update."""
    meaningful = update.isNotNull() & ~update.isin("", "*", "-")
    glue = F.when(update.rlike(_DECIMAL_START), F.lit("-")).otherwise(F.lit(""))
    return F.when(meaningful, F.concat(version, glue, update)).otherwise(version)


def range_from(entry: Column, version: Column, update: Column) -> list[Column]:
    """start_version, end_version, both excluded flags and valid for one entry.

    ``entry`` is a match entry struct; ``version`` and ``update`` are the
    attributes of its name.  Flags are never NULL.
    """
    wildcard = version == F.lit("*")
    not_applicable = version == F.lit("-")
    pinned = pinned_version(version, update)
    start = F.when(
        wildcard, F.coalesce(entry["versionStartIncluding"], entry["versionStartExcluding"])
    ).when(~not_applicable, pinned)
    end = F.when(
        wildcard, F.coalesce(entry["versionEndIncluding"], entry["versionEndExcluding"])
    ).when(~not_applicable, pinned)
    start_excluded = F.coalesce(wildcard & entry["versionStartExcluding"].isNotNull(), F.lit(False))
    end_excluded = F.coalesce(wildcard & entry["versionEndExcluding"].isNotNull(), F.lit(False))
    valid = F.coalesce(~not_applicable, F.lit(False))
    return [
        start.alias("start_version"),
        end.alias("end_version"),
        start_excluded.alias("start_version_excluded"),
        end_excluded.alias("end_version_excluded"),
        valid.alias("valid"),
    ]


def key_range_struct(m: Column) -> Column:
    """Project a normalized entry to the stored KEY + RANGE struct."""
    attrs = dict(zip(KEY, ("vendor", "product", "edition", "lang", "sw_edition", "target_sw", "target_hw", "other")))
    return F.struct(*[m[src].alias(dst) for dst, src in attrs.items()], *[m[name].alias(name) for name in RANGE])


def matches_from_json(text: Column) -> Column:
    """Decode the stored positional JSON form into ``array<struct<KEY, RANGE>>``."""
    entries = F.from_json(text, "array<array<string>>")
    return F.transform(entries, _positional_struct)


def _flag(value: Column) -> Column:
    return F.when(value == F.lit("true"), F.lit(True)).when(value == F.lit("false"), F.lit(False))


def _positional_struct(e: Column) -> Column:
    return F.struct(
        *[F.get(e, i).alias(name) for i, name in enumerate(KEY)],
        F.get(e, 8).alias("start_version"),
        F.get(e, 9).alias("end_version"),
        _flag(F.get(e, 10)).alias("start_version_excluded"),
        _flag(F.get(e, 11)).alias("end_version_excluded"),
    )


def _json_flag(flag: Column) -> Column:
    return F.when(flag, F.lit("true")).when(~flag, F.lit("false")).otherwise(F.lit("null"))


def _positional_json(m: Column) -> Column:
    texts = F.to_json(F.array(*[m[name] for name in KEY + RANGE[:2]]))
    without_bracket = F.regexp_replace(texts, r"\]$", "")
    return F.concat(
        without_bracket,
        F.lit(","),
        _json_flag(m["start_version_excluded"]),
        F.lit(","),
        _json_flag(m["end_version_excluded"]),
        F.lit("]"),
    )


def matches_to_json(matches: Column) -> Column:
    """Encode ``array<struct<KEY, RANGE>>`` as the positional JSON text; NULL stays NULL."""
    return F.when(
        matches.isNotNull(),
        F.concat(F.lit("["), F.array_join(F.transform(matches, _positional_json), ","), F.lit("]")),
    )
