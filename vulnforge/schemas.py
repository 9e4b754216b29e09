"""Column groups and Spark types shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The product key of a range: every CPE attribute except part, version and update.
KEY = (
    "cpe_vendor",
    "cpe_product",
    "cpe_edition",
    "cpe_lang",
    "cpe_sw_edition",
    "cpe_target_sw",
    "cpe_target_hw",
    "cpe_other",
)

# A version range; NULL versions mean unbounded, flags default to false.
RANGE = (
    "start_version",
    "end_version",
    "start_version_excluded",
    "end_version_excluded",
)

RANGE_ROW = KEY + RANGE

# The eleven attributes of a CPE 2.3 name, in name order.
CPE_FIELDS = (
    "part",
    "vendor",
    "product",
    "version",
    "update",
    "edition",
    "lang",
    "sw_edition",
    "target_sw",
    "target_hw",
    "other",
)

MATCH_TYPE = T.StructType(
    [T.StructField(name, T.StringType()) for name in KEY + RANGE[:2]]
    + [T.StructField(name, T.BooleanType()) for name in RANGE[2:]]
)

MATCHES_TYPE = T.ArrayType(MATCH_TYPE)

CVES_SCHEMA = T.StructType(
    [
        T.StructField("cve_id", T.StringType(), False),
        T.StructField("published", T.TimestampType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("matches", MATCHES_TYPE),
        T.StructField("cpe_pairs", T.ArrayType(T.StringType())),
    ]
)

RANGE_ROW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in KEY + RANGE[:2]]
    + [T.StructField(name, T.BooleanType()) for name in RANGE[2:]]
)

KEY_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in KEY])

_MATCH_ENTRY = T.StructType(
    [
        T.StructField("vulnerable", T.BooleanType()),
        T.StructField("cpe23Uri", T.StringType()),
        T.StructField("versionStartIncluding", T.StringType()),
        T.StructField("versionStartExcluding", T.StringType()),
        T.StructField("versionEndIncluding", T.StringType()),
        T.StructField("versionEndExcluding", T.StringType()),
    ]
)

_CHILD_NODE = T.StructType(
    [
        T.StructField("operator", T.StringType()),
        T.StructField("negate", T.BooleanType()),
        T.StructField("cpe_match", T.ArrayType(_MATCH_ENTRY)),
    ]
)

_NODE = T.StructType(
    _CHILD_NODE.fields + [T.StructField("children", T.ArrayType(_CHILD_NODE))]
)

# One CVE item of a feed, as landed: the fields the jobs read.
CVE_ITEM_SCHEMA = T.StructType(
    [
        T.StructField(
            "cve",
            T.StructType(
                [
                    T.StructField("data_type", T.StringType()),
                    T.StructField(
                        "CVE_data_meta",
                        T.StructType(
                            [
                                T.StructField("ID", T.StringType()),
                                T.StructField("ASSIGNER", T.StringType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
        T.StructField(
            "configurations",
            T.StructType(
                [
                    T.StructField("CVE_data_version", T.StringType()),
                    T.StructField("nodes", T.ArrayType(_NODE)),
                ]
            ),
        ),
        T.StructField("publishedDate", T.StringType()),
        T.StructField("lastModifiedDate", T.StringType()),
    ]
)

# A whole feed document: the items sit in one top-level array.
CVE_FEED_SCHEMA = T.StructType(
    [T.StructField("CVE_Items", T.ArrayType(CVE_ITEM_SCHEMA))]
)

FETCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("etag", T.StringType()),
        T.StructField("num_updates", T.LongType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("last_update", T.TimestampType()),
        T.StructField("total_updates", T.LongType()),
        T.StructField("type", T.StringType()),
    ]
)
