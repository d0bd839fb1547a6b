"""Graph-with-ranks state saved as a typed table for later jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import schemas

STATE_COLUMNS = [f.name for f in schemas.RANK_STATE.fields]


def write_state(state: DataFrame, path: str) -> None:
    """Save (corpus, title, step, rank, links) as Parquet, replacing earlier output.

    Ranks are stored as doubles, bit for bit, and links keep their order.
    """
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.RANK_STATE.fields]
    state.select(*typed).write.mode("overwrite").parquet(path)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved state with its declared schema."""
    return spark.read.schema(schemas.RANK_STATE).parquet(path)
