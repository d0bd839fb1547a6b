"""Every stage of the corpus pipeline on small made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the water house thing walking with under river town".split(), "de": "der wasser haus nicht gehen schön unter fluss stadt".split()}


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(11)
    rows = [(i, " ".join(rng.choice(WORDS[lang]) for _ in range(60)), lang, f"s{i % 3}") for i, lang in enumerate(["en", "de"] * 60)]
    # Near copies, a credential made up for this test, and texts without words.
    rows += [(200 + i, rows[i][1] + " more", "en", "s0") for i in range(10)] + rows[:5]
    rows += [(300, rows[7][1][::-1] + " password = hunter2hunter2", "de", None), (301, None, None, None), (302, "", "en", "s1"), (303, "12 ½ !!", "en", "s1")]
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], DOCS)


def ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_language_stage_drops_only_texts_without_a_language(spark, documents):
    kept = pipeline.keep_known_languages(spark, documents, "")
    assert kept.columns == documents.columns
    assert ids(kept) == [i for i in ids(documents) if i not in (301, 302, 303)]


def test_near_duplicate_stage_keeps_one_of_each_group(spark, documents):
    kept = pipeline.keep_one_of_near_duplicates(spark, documents, "")
    assert kept.columns == documents.columns
    assert ids(kept) == [*range(120), 300, 301, 302, 303]


def test_near_duplicate_stage_shuffles_no_texts_to_drop_a_few(spark, documents):
    plan = pipeline.keep_one_of_near_duplicates(spark, documents, "")._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_secret_stage_changes_texts_with_secrets_only(spark, documents):
    changed = pipeline.redact_secrets(spark, documents, "")
    assert changed.columns == documents.columns and ids(changed) == ids(documents)
    before, after = ({r.doc_id: r.text for r in d.select("doc_id", "text").collect()} for d in (documents, changed))
    assert {i for i in before if before[i] != after[i]} == {300} and "hunter2hunter2" not in after[300]


def test_mixing_and_packing_stages(spark, documents):
    mixed = pipeline.mix_sources(spark, documents, "")
    assert mixed.columns == documents.columns and set(ids(mixed)) <= set(ids(documents))
    assert mixed.where("source is null").count() > 0
    pieces = pipeline.pack_sequences(spark, documents, "")
    assert set(ids(pieces)) == set(ids(documents))
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def test_an_empty_table_passes_through_every_stage(spark, documents):
    for _, stage in pipeline.STAGES:
        assert stage(spark, documents.limit(0), "").collect() == []
