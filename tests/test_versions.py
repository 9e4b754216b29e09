"""Version order: the encoded key sorts exactly like the token-list model."""
from hypothesis import strategies as st
from pyspark.sql import functions as F
from vulnforge.functions.versions import version_key

CHAIN = [
    ["0.9"], ["1.0dev1"], ["1.0alpha1"], ["1.0beta2"], ["1.0rc1"], ["1.0", "1.0.0", "1.00"], ["1.0a"], ["1.0p1"],
    ["1.0.1"], ["1.0-2"], ["1.9"], ["1.10"], ["20200101"], ["123456789012345678901234567890"],
]


def _keys(spark, versions):
    df = spark.createDataFrame([(v,) for v in versions], "v string")
    return {r.v: r.k for r in df.select("v", version_key(F.col("v")).alias("k")).collect()}


def test_documented_chain(spark):
    keys = _keys(spark, [v for group in CHAIN for v in group])
    for group in CHAIN:
        assert len({keys[v] for v in group}) == 1, group
    firsts = [keys[g[0]] for g in CHAIN]
    assert firsts == sorted(firsts) and len(set(firsts)) == len(firsts)


def test_null_gives_null(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(version_key(F.col("v"))).first()[0] is None


# Made-up version texts mixing numbers, pre-release words and separators.
parts = st.one_of(st.sampled_from(["0", "00", "1", "2", "9", "10", "010", "rc", "dev", "alpha", "beta", "pre", "a", "p",
                                   "b", "zz", "RC", "12345678901234567890"]),
                  st.text(alphabet="0123456789", min_size=1, max_size=3))
seps = st.sampled_from([".", "-", "_", "", "+", "~"])
versions = st.lists(st.tuples(parts, seps), max_size=6).map(lambda xs: "".join(p + s for p, s in xs))
