"""CPE 2.3 names as Spark expressions.

A name is a colon-separated list of fields.  A backslash escapes the next
character and both characters stay in the field (``foo\\:bar`` is one field);
a lone trailing backslash is dropped.  A well-formed name has exactly 13
fields: ``cpe``, ``2.3`` and the eleven attributes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulnforge.schemas import CPE_FIELDS

# A backslash at the very end that does not itself follow an escape.
_DANGLING_BACKSLASH = r"(?s)^((?:[^\\]|\\.)*+)\\$"
# One field followed by its unescaped separator; escapes are kept verbatim.
_FIELD = r"(?s)((?:[^:\\]++|\\.)*+):"

FIELD_COUNT = 13


def split_cpe(uri: Column) -> Column:
    """Fields of a CPE name as ``array<string>``; NULL for a NULL name."""
    trimmed = F.regexp_replace(uri, F.lit(_DANGLING_BACKSLASH), F.lit("$1"))
    return F.regexp_extract_all(F.concat(trimmed, F.lit(":")), F.lit(_FIELD), 1)


def fields_valid(fields: Column) -> Column:
    """True when the split name has exactly 13 fields; false for NULL."""
    return F.coalesce(F.size(fields) == F.lit(FIELD_COUNT), F.lit(False))


def cpe_struct(uri: Column) -> Column:
    """Parse a name into ``struct<part .. other, canonical, valid>``.

    The first two fields are ignored unchecked.  When the field count is
    wrong the attributes and the canonical rendering are NULL and ``valid``
    is false.
    """
    return cpe_struct_from_fields(split_cpe(uri))


def cpe_struct_from_fields(fields: Column) -> Column:
    """``cpe_struct`` of a name already split by ``split_cpe``.

    Inside array lambdas Spark does not share common subexpressions, so
    callers split each name once and pass the fields here.
    """
    valid = fields_valid(fields)
    attrs = [
        F.when(valid, F.get(fields, i + 2)).alias(name)
        for i, name in enumerate(CPE_FIELDS)
    ]
    canonical = F.when(
        valid,
        F.concat_ws(":", F.lit("cpe:2.3"), *[F.get(fields, i + 2) for i in range(len(CPE_FIELDS))]),
    ).alias("canonical")
    return F.struct(*attrs, canonical, valid.alias("valid"))
