import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()

DATA = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """A folder of landed tables: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(DATA, name)


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(tables(folder), f"{table}.parquet")).to_pylist()


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("vulnforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if s.sparkContext.getCheckpointDir() is None and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vulnforge-test-ckpt-"))
    yield s
