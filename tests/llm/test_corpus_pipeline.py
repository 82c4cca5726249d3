"""The stages of the corpus pipeline on small hand-written tables, odd rows included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellarlens.session import load_table
from tests.oracle import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, kept int, score double"
WORDS = random.Random(5).sample(range(1000, 99999), 400)
LONG = " ".join(f"w{w}" for w in WORDS[:200])
ROWS = [(1, LONG), (2, LONG), (3, LONG + " more"), (4, " ".join(f"v{w}" for w in WORDS[200:])), (5, None), (6, ""), (6, ""), (7, "short"), (None, "no id")]


def documents(spark, rows):
    """Texts beside columns named like the operators' own results."""
    return spark.createDataFrame([(i, t, "en", "s" if i != 4 else None, 0, "x", 1, 0.5) for i, t in rows], SCHEMA)


def texts(df):
    return sorted((r.doc_id or 0, r.text or "") for r in df.collect())


def test_copies_and_near_copies_go_and_others_stay(spark):
    docs = documents(spark, ROWS)
    once = corpus_pipeline.drop_copies(spark, docs, "")
    assert once.columns == docs.columns
    assert len({t for _, t in texts(once)}) == once.count() == 6
    apart = corpus_pipeline.drop_near_copies(spark, once, "")
    assert apart.columns == docs.columns
    assert texts(apart) == [row for row in texts(once) if row != (3, LONG + " more")]


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix, corpus_pipeline.encode])
def test_stages_take_an_empty_table(spark, stage):
    assert stage(spark, documents(spark, []), "").isEmpty()


def test_the_mix_repeats_whole_documents(spark):
    docs = documents(spark, ROWS)
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns and set(texts(mixed)) <= set(texts(docs)) and mixed.count() > 0


def test_quality_rules_keep_the_columns(spark):
    base = data_dir("sf0.001")
    docs = load_table(spark, base, "documents")
    kept = corpus_pipeline.keep_good(spark, docs, base)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert kept.where(F.size(F.split("text", r"\s+")) < 50).isEmpty()
