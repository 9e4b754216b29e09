"""Version order as a sortable string key.

Ranges compare versions, not text: ``1.10`` follows ``1.9``.  The order:

1. Lower-case the text; tokens are maximal runs of ASCII digits or of ASCII
   letters, anything else separates.
2. Numbers lose leading zeros.  Zero numbers directly before a word or the
   end are dropped, then an end marker is appended.
3. Tokens compare left to right:
   ``dev < alpha < beta < pre < rc < end marker < other words < numbers``;
   words compare by code point, numbers by value at any length.

So ``0.9 < 1.0rc1 < 1.0 = 1.0.0 = 1.00 < 1.0a < 1.0.1 < 1.0-2 < 1.9 < 1.10``.

``version_key`` encodes a version as text whose plain string order is that
order, so Spark can sort, max and compare it JVM-side and group equal
versions.  Each token becomes one piece and pieces are joined by ``.``,
which sorts below every piece character:

* pre-release words: ``1a`` .. ``1e`` (dev, alpha, beta, pre, rc),
* end marker: ``2``,
* other words: ``3`` + the word,
* numbers: ``4`` + digit count of the length + the length + the digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pre-release words, lowest first, with the piece each one encodes to.
PRE_RELEASE_WORDS = (("dev", "1a"), ("alpha", "1b"), ("beta", "1c"), ("pre", "1d"), ("rc", "1e"))

_END = "~"  # stands for the end marker until pieces are encoded
_LEADING_ZEROS = r"(?<![0-9])0+(?=[0-9])"
_ZERO_BEFORE_WORD_OR_END = r"(?<![^.])0\.(?=(?:0\.)*[a-z~])"


def _piece(token: Column) -> Column:
    expr = F.when(token == F.lit(_END), F.lit("2"))
    for word, piece in PRE_RELEASE_WORDS:
        expr = expr.when(token == F.lit(word), F.lit(piece))
    length = F.length(token).cast("string")
    return expr.when(
        token.rlike("^[0-9]"),
        F.concat(F.lit("4"), F.length(length).cast("string"), length, token),
    ).otherwise(F.concat(F.lit("3"), token))


def version_key(version: Column) -> Column:
    """Sortable key of a version text; NULL for NULL."""
    tokens = F.regexp_extract_all(F.lower(version), F.lit("[0-9]+|[a-z]+"), 0)
    joined = F.array_join(F.concat(tokens, F.array(F.lit(_END))), ".")
    joined = F.regexp_replace(joined, F.lit(_LEADING_ZEROS), F.lit(""))
    joined = F.regexp_replace(joined, F.lit(_ZERO_BEFORE_WORD_OR_END), F.lit(""))
    pieces = F.transform(F.split(joined, r"\."), _piece)
    return F.when(version.isNotNull(), F.array_join(pieces, "."))


def version_key_sql(column: str) -> str:
    """The same version key as a DuckDB SQL expression over ``column``, for checking the jobs."""
    toks = f"regexp_extract_all(lower({column}), '[0-9]+|[a-z]+')"
    norm = (f"list_transform({toks}, lambda t: CASE WHEN regexp_full_match(t, '[0-9]+') "
            f"THEN coalesce(nullif(ltrim(t, '0'), ''), '0') ELSE t END)")
    kept = (f"list_filter({norm}, lambda t, i: t <> '0' OR coalesce(regexp_full_match("
            f"list_filter(list_slice({norm}, i + 1, len({norm})), lambda y: y <> '0')[1], '[0-9]+'), false))")
    words = " ".join(f"WHEN t = '{w}' THEN '{p}'" for w, p in PRE_RELEASE_WORDS)
    piece = (f"CASE WHEN t = '~' THEN '2' {words} WHEN regexp_full_match(t, '[0-9]+') "
             f"THEN '4' || length(CAST(length(t) AS VARCHAR)) || length(t) || t ELSE '3' || t END")
    return f"CASE WHEN {column} IS NOT NULL THEN array_to_string(list_transform(list_append({kept}, '~'), lambda t: {piece}), '.') END"
