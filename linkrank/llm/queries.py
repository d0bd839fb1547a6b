"""Each operator applied to a folder of tables, with production settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import divergence, fingerprints, language, mixing, near_duplicates, packing, quality, secrets, simhash, tokens, vector_codes
from linkrank.sources.storage import write_out
from linkrank.sources.tables import table_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts per kind, all spans, and a digest of the spans of the known forms."""
    docs = documents(spark, folder)
    models = secrets.fit_models(secrets.labelled_strings(docs))
    known = [p.kind for p in secrets.PATTERNS]
    return secrets.scan_secrets(docs, models).select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in (*known, secrets.RANDOM.kind)],
        F.sha2(secrets.list_spans(known), 256).alias("base_sha256"),
        secrets.list_spans([*known, secrets.RANDOM.kind]).alias("spans"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures per document, the rules it breaks and whether it is kept."""
    judged = quality.apply_rules(documents(spark, folder))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "broken_rules")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by models that never saw a fourth of them."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    models = language.fit(docs.where(~held_out), tokens.read_vocabulary())
    ids = F.crc32(F.col("doc_id").cast("string"))
    return language.identify(docs, models).select("doc_id", (ids % 4 == 2).alias("held_out"), "lang_pred", "score")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return tokens.token_counts(documents(spark, folder), tokens.read_vocabulary())


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, repeated or thinned so that small sources weigh more, in random order."""
    docs = documents(spark, folder)
    return mixing.mix(docs, mixing.tempered_weights(docs))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every stretch of every document's ids lies in the packed training sequences."""
    pieces = packing.pack(documents(spark, folder), tokens.read_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, that of an edited text, and how alike they are.

    The edited text ends with the start of the next document instead of its own
    last third; the next document, by descending doc_id, serves as a stranger.
    """
    docs = fingerprints.with_next(documents(spark, folder).select("doc_id", "text"), fingerprints.fingerprint,
                                  ["text", "anchors"])
    text = F.coalesce(F.col("text"), F.lit(""))
    length = F.char_length(text)
    cut = F.floor(length / 3).cast("int")
    edited = F.concat(F.substr(text, F.lit(1), length - cut), F.substr(F.coalesce("next_text", F.lit("")), F.lit(1), cut))
    compared = (docs.select("doc_id", "anchors", "next_anchors", length.cast("long").alias("n_chars"), edited.alias("edited"))
                .withColumn("edited_anchors", fingerprints.anchors(F.col("edited"))))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("anchors")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_anchors")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        fingerprints.likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shingle count and the smallest document it is linked to, directly or not."""
    return near_duplicates.near_duplicates(documents(spark, folder))


def group_by_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the smallest document it is linked to, directly or not."""
    return simhash.simhash_duplicates(documents(spark, folder))


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The words that set every source apart, and its distance to the other sources of its language."""
    return divergence.audit_sources(documents(spark, folder))


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code and error, the error of all vectors with its label, and a digest of the codebooks."""
    coded, codebooks = vector_codes.compress(spark.read.parquet(table_path(folder, "embeddings")))
    totals = write_out(vector_codes.label_errors(coded), "label-errors").withColumnRenamed("label", "of_label")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(codebooks.as_text().encode()).hexdigest()).alias("codebooks_sha256"))
