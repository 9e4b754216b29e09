"""CPE name splitting: invented names with their fields written by hand, and names built from known fields."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import rows, tables
from vulnforge import jobs
from vulnforge.functions.cpe import cpe_struct, split_cpe
from vulnforge.schemas import CPE_FIELDS


def _parse(spark, name):
    df = spark.createDataFrame([(name,)], "uri string")
    return df.select(cpe_struct(F.col("uri")).alias("c")).first().c.asDict()


def test_every_field_has_its_place(spark):
    c = _parse(spark, r"cpe:2.3:h:acme:toaster:7.1:sp2:gold:nl:home:none:arm:left")
    want = ["h", "acme", "toaster", "7.1", "sp2", "gold", "nl", "home", "none", "arm", "left"]
    assert [c[f] for f in CPE_FIELDS] == want and c["valid"]


def test_escapes_stay_in_the_field(spark):
    c = _parse(spark, r"cpe:2.3:a:north\:south:c\+\+_tool:2\\:*:*:*:*:*:*:*")
    assert (c["vendor"], c["product"], c["version"], c["update"]) == (r"north\:south", r"c\+\+_tool", r"2\\", "*")


def test_lone_backslash_at_the_end_is_dropped(spark):
    c = _parse(spark, "cpe:2.3:a:acme:kettle:3:*:*:*:*:*:*:blue\\")
    assert c["other"] == "blue" and c["canonical"].endswith(":blue")


def test_too_few_fields(spark):
    c = _parse(spark, "cpe:2.3:o:acme")
    assert c["valid"] is False and c["vendor"] is None and c["canonical"] is None


# Made-up fields of plain and escaped characters.
fields = st.lists(st.lists(st.sampled_from(["a", "7", "é", ".", "*", r"\:", r"\\", r"\+"]), max_size=5).map("".join), min_size=1, max_size=14)


@settings(max_examples=25, deadline=None)
@given(st.lists(fields, min_size=1, max_size=20))
def test_joined_fields_are_found_again(spark, names):
    df = spark.createDataFrame([(":".join(n),) for n in names], "uri string")
    assert [r.f for r in df.select(split_cpe(F.col("uri")).alias("f")).collect()] == names


def test_names_of_the_tables(spark):
    """Valid names of the landed tables come back from their parts; every other name is flagged."""
    found = jobs.cpe_name_parse(spark, tables("odd")).collect()
    assert found and rows("odd", "cpe_dict_items")
    for r in found:
        if r.valid:
            assert r.canonical == ":".join(["cpe", "2.3", *(r[f] for f in CPE_FIELDS)])
        else:
            assert r.vendor is None
