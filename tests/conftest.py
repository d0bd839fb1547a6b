import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("linkrank-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               # Sorts spill early, as they do on large data.
               .config("spark.shuffle.spill.numElementsForceSpillThreshold", "10000")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        configured = session.conf.get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(configured or tempfile.mkdtemp(prefix="linkrank-ck-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root):
    """The sf0.01 tables."""
    return f"{data_root}/sf0.01"


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="linkrank-test-")


def dump_of(spark, pages, corpus="w"):
    """A dump DataFrame from page strings, one line each."""
    return spark.createDataFrame([(i, corpus, p) for i, p in enumerate(pages)],
                                 "line_id bigint, corpus string, page string")


@pytest.fixture
def make_dump(spark):
    return lambda pages, corpus="w": dump_of(spark, pages, corpus)
