"""Digests of the spans found in a text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<kind: string, start: int, end: int, value: string, score: double, base: boolean>>"


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every distinct span, comma-joined in the order of the array."""
    return F.array_join(F.array_distinct(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))), ",")


def digest_columns(spans: str, kinds: Sequence[str]) -> list[Column]:
    """Counts of the base spans of each kind, the hash of all base spans, and all spans as text."""
    base = F.filter(spans, lambda s: s["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in kinds]
    return [*counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col(spans)).alias("spans")]
