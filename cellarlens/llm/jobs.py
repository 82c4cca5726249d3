"""The corpus jobs: each reads its tables from `base_dir` and applies one operator to all rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.llm import (
    bpe, exact_dedup, filter_audit, fingerprints, language_id, license_scan, mixing, near_duplicates, pseudonyms, quality, sharding, url_filter,
)
from cellarlens.llm.common import WORD_PATTERN, stored
from cellarlens.llm.filter_audit import text_counts
from cellarlens.session import load_table

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_SEED = 20
SHARDS = 8
SHARD_SEED = 7
PSEUDONYM_KEY = "corpus-pseudonyms-1"
BLOCKED = ("net/", "example.com/de/")
ALLOWED = ("example.net/en/", "org/fr/")
#: Name parts of hosts that serve as labelled examples of URLs to block.
UNWANTED = ("ads", "adult", "bets", "casino", "pills", "spam")
TOKENIZER = "word_bpe_49k.json"
MIN_WORDS = 200


def mix(docs: DataFrame) -> DataFrame:
    """The documents' mix: words are the unit, and texts with few symbols and digits are likelier picks."""
    text = F.coalesce("text", F.lit(""))
    plain = F.length(F.regexp_replace(text, "[#*$%&|<>!0-9]+", "")) / F.greatest(F.length(text), F.lit(1))
    return mixing.mix_sources(
        docs, F.col("doc_id"), F.col("source"), size=F.regexp_count(text, F.lit(WORD_PATTERN)), quality=plain,
        weights=mixing.weights_in_turn(docs, F.col("source"), SOURCE_WEIGHTS), share=MIX_SHARE, seed=MIX_SEED,
    )


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return mix(docs).select("row.doc_id", "size", "source_size", "target", "taken", "copies")


def deduplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which document of the same text stays."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    marked = exact_dedup.mark_copies(docs, F.col("text"), F.col("doc_id"), keep_largest=True)
    return marked.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and slot in a uniform shuffle with equal row counts."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    placed = sharding.shuffle_into_shards(docs, F.col("doc_id"), SHARDS, SHARD_SEED)
    text = F.coalesce("row.text", F.lit(""))
    return placed.select(
        "row.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def pseudonymise_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text with its personal data replaced by pseudonyms."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, F.col("text"), PSEUDONYM_KEY).select("row.doc_id", F.col("safe_text").alias("text"), "n_replaced")


def judge(docs: DataFrame, spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality verdicts for `docs`, learned from the labelled documents among them."""
    labels = load_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    return quality.judge_quality(docs, F.col("text"), quality.fit_quality(docs, F.col("doc_id"), F.col("text"), labels))


def judge_document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text statistics and whether it is good enough to keep."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"]
    return judge(docs, spark, base_dir).select("row.doc_id", *columns)


def scan_document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licenses that every document names, and where."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    found = license_scan.scan_licenses(docs, F.col("text"))
    base, notices = F.col("phrases"), F.col("notices")
    labels = F.array_sort(F.array_distinct(F.concat("phrases.label", "notices.label")))
    closeness = F.transform(notices, lambda n: 1 - n["edits"] / (n["edits"] + 6 * n["n_words"]))
    return found.select(
        "row.doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce(F.array_max(closeness), F.lit(0.0))).alias("score"),
    )


def judge_page_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is blocked, by the list rules or by how it is written."""
    pages = load_table(spark, base_dir, "pages").select("page_id", "url")
    unwanted = url_filter.host_and_path(F.col("url"))[0].rlike(rf"(^|[.-])({'|'.join(UNWANTED)})([.-]|$)")
    labelled = pages.select("url", unwanted.cast("int").alias("blocked"))
    judged = url_filter.judge_urls(pages, F.col("url"), BLOCKED, ALLOWED, labelled)
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "score")


def identify_document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled documents."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit_languages(docs.where(~held_out), F.col("doc_id"), F.col("text"), F.col("lang"))
    found = language_id.identify_languages(docs.select("doc_id", "text"), F.col("text"), model)
    return found.select(
        "row.doc_id",
        (F.crc32(F.col("row.doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"),
        F.col("lang").alias("lang_pred"), "score", "ambiguous",
    )


def link_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's class of near-duplicates and its number of links."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    return near_duplicates.link_near_duplicates(docs, F.col("doc_id"), F.col("text"))


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Each document's number of tokens and digests of its token ids and decoded text."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    coded = bpe.encode_texts(docs, F.col("text"), bpe.load_tokenizer(path))
    return coded.select(
        "row.doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded to tokens and decoded again."""
    return encode(load_table(spark, base_dir, "documents").select("doc_id", "text"))


def compare_filter_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order, and what good or toxic texts go with it.

    A: fewer than 200 words. B: fewer than half of the words are different. C: more than 2% capitals.
    D: holds one of `#$%&*|`. E: a document with a smaller id has the same text.
    """
    docs = load_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    labels = load_table(spark, base_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    counted = stored(docs.select("doc_id", "source", digest.alias("digest"), text_counts(F.col("text")).alias("n")))
    firsts = counted.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    rows = counted.join(firsts, ["digest", "doc_id"], "left").join(labels, "doc_id", "left")
    n = F.col("n")
    fails = {
        "A": n["words"] < MIN_WORDS,
        "B": 100 * n["distinct"] < 50 * n["words"],
        "C": 100 * n["capitals"] > 2 * n["characters"],
        "D": n["symbols"] > 0,
        "E": F.col("first").isNull() & F.col("doc_id").isNotNull(),
    }
    return filter_audit.audit_filters(rows, F.col("source"), fails, {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def cluster_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its cluster of near-duplicates."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    found = fingerprints.cluster_fingerprints(docs, F.col("doc_id"), F.col("text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
