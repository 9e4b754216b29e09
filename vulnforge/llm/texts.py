"""Run a Python function over every document in Arrow batches, inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType, _parse_datatype_string

# Texts whose results a Python worker holds at once: Spark's own batches are ten times larger.
TEXTS_AT_ONCE = 1000
# Bytes that Spark sends to a Python worker at once: both hold them, and a worker keeps the memory after its task.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

_PACKAGE_FOLDER = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def find_package(df: DataFrame) -> None:
    """Let Python workers on this machine import the package wherever the session was started."""
    environment = df.sparkSession.sparkContext.environment
    known = environment.get("PYTHONPATH", "")
    if _PACKAGE_FOLDER not in known.split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(x for x in (known, _PACKAGE_FOLDER) if x)


def prepare_workers(df: DataFrame) -> None:
    """Let Python workers find the package and get texts in small batches, unless the session sets a size of its own."""
    find_package(df)
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONF, None) is None:
        conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    prepare_workers(df)
    return df.mapInArrow(run, schema)


def arrow_fields(schema: str) -> list[pa.Field]:
    kind: StructType = _parse_datatype_string(schema)
    return [pa.field(f.name, to_arrow_type(f.dataType)) for f in kind.fields]


def map_texts(docs: DataFrame, key: str, text: str, read: Callable[[str], tuple], columns: str, kept: Sequence[str] = ()) -> DataFrame:
    """One row per input row: its key, its ``kept`` columns and what ``read`` returns for its text ('' for a missing one).

    ``columns`` is the DDL of what ``read`` returns.  Only the named columns
    leave the scan, so other columns of ``docs`` never matter.
    """
    picked = docs.select(docs[key].cast("bigint").alias(key), docs[text].alias(text), *(docs[k] for k in kept))
    fields = arrow_fields(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, TEXTS_AT_ONCE) for whole in batches for k in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            rows = [read(t or "") for t in batch.column(1).to_pylist()]
            arrays = [pa.array(list(v), type=f.type) for v, f in zip(zip(*rows, strict=True), fields, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], *arrays], names=[key, *kept, *(f.name for f in fields)])

    carried = "".join(f"{k} {docs.schema[k].dataType.simpleString()}, " for k in kept)
    return map_batches(picked, run, f"{key} bigint, {carried}{columns}")


def text_udf(docs: DataFrame, read: Callable[[str], object], kind: str) -> Callable[[Column], Column]:
    """``read`` as a column function, for filters that keep whole rows; a missing text is ''."""
    prepare_workers(docs)

    def run(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: read(t or ""))

    return F.pandas_udf(run, kind)
