"""The training-corpus pipeline: from raw documents to encoded texts in five stages.

Each stage is a function (spark, docs, base_dir) -> DataFrame that works on all documents its
predecessor kept. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.llm import exact_dedup, jobs, near_duplicates
from cellarlens.llm.common import stored
from cellarlens.session import load_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return jobs.judge(docs, spark, base_dir).where("kept").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.mark_copies(docs, F.col("text"), F.col("doc_id")).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, the one with the smallest id."""
    classes = near_duplicates.link_near_duplicates(docs, F.col("doc_id"), F.col("text"))
    return docs.join(classes.where("class_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mix the sources to their weights: a document stands as often as the mix takes it."""
    taken = jobs.mix(docs).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode every text of the mix."""
    return jobs.encode(docs)


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written and read again by the next."""
    docs = load_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir))
    return docs
