"""A training-corpus pipeline: from raw documents to packed token sequences.

Each stage works on everything its predecessor kept. All but the last return
the columns of the documents table; the last returns the packed pieces. An
empty table passes through every stage and gives no pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import language, mixing, near_duplicates, packing, secrets, tokens
from linkrank.llm.queries import documents
from linkrank.sources.storage import scratch_path, write_out

# Executors already hold what earlier stages left in their JVM, so packing remembers fewer words than it would alone.
PACKING_MEMO_BYTES = 20_000_000
# Rows handed to Python workers at a time. Whole texts are long, and an executor holds several batches of them at once.
BATCH_ROWS = 1000


def use_small_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of BATCH_ROWS from here on; the session keeps this setting."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: no letters, or no language ahead of the others.

    A null or empty text goes. Repeated rows stay or go together.
    """
    use_small_batches(spark)
    return language.keep_identified(docs, language.fit(docs, tokens.read_vocabulary()))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    A null or empty text is nobody's duplicate and stays. Of repeated rows with
    one doc_id, one stays.
    """
    use_small_batches(spark)
    found = near_duplicates.near_duplicates(docs)
    # Written out first, these lists of ids have a known size: while they are small, no text is shuffled.
    copies = write_out(found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct(), "copied-documents")
    repeated = write_out(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-documents")
    once = docs.join(copies.unionAll(repeated), "doc_id", "left_anti").select(docs.columns)
    # Only rows that are repeated are compared.
    return once.unionAll(docs.join(repeated, "doc_id", "left_semi").join(copies, "doc_id", "left_anti")
                         .select(docs.columns).dropDuplicates(["doc_id"]))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by the name of their kind. Null texts stay null, and no row goes."""
    return secrets.redact_secrets(docs, secrets.fit_models(secrets.labelled_strings(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat small sources and thin large ones, in random order. A null source is a source of its own."""
    return mixing.mix(docs, mixing.tempered_weights(docs)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed into full training sequences. A null text is the end id alone."""
    use_small_batches(spark)
    return packing.pack(docs, tokens.read_vocabulary(), memo_bytes=PACKING_MEMO_BYTES)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each writes Parquet that the next one reads."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
