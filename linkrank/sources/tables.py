"""Scans of the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import schemas


def table_path(folder: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder, with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Scan a wiki dump table: one row per line, every line kept as it is.

    ``path`` is a Parquet table with columns line_id, corpus and page. Empty and
    repeated lines stay, each under its own line_id; page text is not touched.
    """
    return spark.read.schema(schemas.DUMP_LINES).parquet(path)


def read_dump_text(spark: SparkSession, path: str, corpus: str) -> DataFrame:
    """Scan a plain-text dump file or folder holding one whole page per line.

    Each line becomes one row of ``corpus``; line_id is unique but not dense.
    """
    return (spark.read.text(path, wholetext=False)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.lit(corpus).alias("corpus"),
                    F.col("value").alias("page")))
