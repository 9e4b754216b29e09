"""Row selection on expensive computed columns.

Catalyst pushes a filter below the projection that computes the columns it
tests and substitutes their definitions, so a column built from a regular
expression is evaluated once in the filter and again in the projection
(once per reference).  ``keep_where`` instead emits the kept rows from a
generator: the columns are computed once per row and the condition reads
them, at the cost of no pushdown, which these columns cannot use anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows of ``df`` where ``condition`` is true, with ``columns`` (already computed in ``df``)."""
    row = F.struct(*[F.col(c) for c in columns])
    # A NULL array yields no rows.
    return df.select(F.inline(F.when(F.coalesce(condition, F.lit(False)), F.array(row))))
