"""Shared scratch and lineage helpers.

Intermediate tables and lineage cuts go under the folder the cluster names in
``spark.checkpoint.dir``: a shared file system that survives the loss of any
executor. The engine never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of a few short columns, so some ten megabytes at most.
BROADCAST_ROWS = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session uses for checkpoints."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        # Without spark.checkpoint.dir, use a folder under the warehouse
        # directory, which a cluster keeps on shared storage.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(configured or fallback)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint folder and cut its lineage.

    The result keeps its partitioning and ordering, so joins on the same keys
    downstream need no new shuffle. Unlike a local checkpoint it survives the
    loss of the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_out(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame as Parquet to the shared checkpoint folder and read it back.

    Unlike ``materialize`` this forgets how the rows were partitioned. A join
    with the result shuffles both sides, so adaptive execution can split a key
    that holds a large share of the other side's rows, or broadcast this one.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Write a table that is expected to be small and mark it for broadcast if it
    has at most ``BROADCAST_ROWS`` rows; joins with a larger one shuffle."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the duration of a block, then restore them."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _file_system(spark: SparkSession, path: str):
    """A path and the file system (local, HDFS or object store) it lies on."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists."""
    hadoop_path, fs = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path exists and is a folder."""
    hadoop_path, fs = _file_system(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def full_path(spark: SparkSession, path: str) -> str:
    """A path in full: with scheme and authority, without ``.`` and ``..``."""
    hadoop_path, fs = _file_system(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri().normalize()
    # Put together from its parts: "file:/data" and "file:///data" are the same place.
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}".rstrip("/")


def write_text_by(df: DataFrame, path: str, keys) -> None:
    """Write a ``value`` column as text, one folder per key value, replacing
    earlier output at ``path``. An empty input still replaces it, with an
    empty folder (Spark's partitioned text writer rejects empty input)."""
    if df.isEmpty():
        df.select("value").write.mode("overwrite").text(path)
    else:
        df.write.mode("overwrite").partitionBy(*keys).text(path)


def read_text_by(spark: SparkSession, path: str, keys) -> DataFrame:
    """Read text written by ``write_text_by``: ``value`` plus the key columns,
    taken from the folder names as strings (a corpus named '007' stays '007')."""
    with session_settings(spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}):
        df = spark.read.text(path)
    for key in keys:
        if key not in df.columns:
            df = df.withColumn(key, F.lit(None).cast("string"))
    return df.select("value", *keys)
