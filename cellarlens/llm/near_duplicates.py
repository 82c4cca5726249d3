"""Near-duplicate documents: a Jaccard join on sets of word n-grams.

Documents with equal n-gram sets form a class first, and one member stands for it. MinHash
signatures are cut into bands, whose number follows from the wanted recall; documents that
share a band are candidates, brought together by a shuffle on band hashes. Candidates are
then verified on their full n-gram sets.

Most pairs meet in many bands. Of the bands that join the same documents only one is kept,
and a pair counts in the first of its common bands, so no pair is counted twice and none is
written out: a task gets a group's documents and returns one row for each. A large group
is cut into parts, and every two parts meet in a task of their own.
"""

from __future__ import annotations

import hashlib
import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlens.llm.common import ship_by_value, stored, text_function
from cellarlens.llm.components import component_roots
from cellarlens.operators.prefilter import likely_among

ship_by_value(sys.modules[__name__])

PART = 256
# ASCII capitals become small letters; other ASCII characters than letters and digits, blanks
_PLAIN = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
_RANDOM = np.random.default_rng(11)
_BYTE = _RANDOM.integers(1, 2**63, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def bands_for(similarity: float, recall: float, rows: int) -> int:
    """Bands of `rows` hashes each that find a pair of this similarity with this chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(raw: bytes | None, n: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of `n` words; a shorter text is one run.

    All runs are hashed together. The text's characters, scaled by powers of a base for their
    places, are summed up; a run's hash is the difference of two sums, scaled back by its start.
    """
    words = (raw or b"").translate(_PLAIN).split()
    if not words:
        return np.zeros(0, np.uint64)
    text = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    powers = np.cumprod(np.full(len(text), _BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[text] * powers)])
    ends = np.flatnonzero(text == 32) + 1
    starts = np.concatenate([[0], ends[:-1]])
    size = min(n, len(words))
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :]
    return np.unique(_mixed((sums[ends] - sums[starts]) * np.cumprod(np.full(len(text), _INVERSE))[starts]))


def signer(n: int, bands: int, rows: int):
    """A function from a text to its set's digest, size and band hashes."""
    factors = np.random.default_rng(5).integers(1, 2**63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    places = np.arange(1, bands + 1, dtype=np.uint64)

    def sign(raw: bytes | None) -> dict | None:
        grams = shingles(raw, n)
        if not len(grams):
            return None
        least = np.full(len(factors), np.iinfo(np.uint64).max)
        for start in range(0, len(grams), 256):
            np.minimum(least, (grams[start : start + 256, None] * factors).min(axis=0), out=least)
        hashes = places
        for k in range(rows):
            hashes = _mixed(hashes * _BASE + least[k::rows])
        return {"digest": hashlib.blake2b(grams.tobytes(), digest_size=16).digest(), "bands": hashes.view(np.int64)}

    return sign


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements every two sets share, by products of membership matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    owner, column = owner[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int((counts > 1).sum()), 4096):
        first, last = np.searchsorted(column, [low, low + 4096])
        members = np.zeros((len(sets), 4096), np.float32)
        members[owner[first:last], column[first:last] - low] = 1
        total += members @ members.T
    return total


def verify_group(group: pa.Table, similarity: float) -> pa.Table:
    """The links among one group's documents: each one's smallest partner and its counts."""
    first = pa.compute.index_in(group["digest"].unique(), group["digest"])
    columns = group.take(first).to_pydict()  # repeated rows count once
    band, low, high = columns["band"][0], columns["low"][0], columns["high"][0]
    sets = [np.frombuffer(grams, np.uint64) for grams in columns["grams"]]
    sizes = np.array([len(s) for s in sets], np.float32)
    common = common_counts(sets)
    # integers up to 2^24 are exact here, more than any text has words
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
    part = np.array(columns["part"])
    linked &= (part[:, None] == low) & (part == high) | (part[:, None] == high) & (part == low)
    np.fill_diagonal(linked, False)
    # a pair counts in the first band that both joined
    owner = np.repeat(np.arange(len(sets)), [len(b) for b in columns["joined"]])
    bands, column = np.unique(np.concatenate(columns["joined"]), return_inverse=True)
    before = np.zeros((len(sets), len(bands)), np.float32)
    before[owner, column] = 1
    before = before[:, bands < band]
    linked &= before @ before.T == 0
    members, copies = np.array(columns["member"], np.int64), np.array(columns["copies"], np.int64)
    # each document points to the smallest one of its local component
    root = members.copy()
    while True:
        best = np.where(linked, root, np.iinfo(np.int64).max).min(axis=1)
        if not (best < root).any():
            break
        root = np.minimum(root, best)
    found = linked.any(axis=1)
    return pa.table({"member": members[found], "root": root[found], "texts": linked.sum(axis=1)[found], "docs": (linked @ copies)[found]})


def link_near_duplicates(
    docs: DataFrame, doc_id: Column, text: Column, similarity: float = 0.8, words: int = 5, recall: float = 0.999, rows: int = 6
) -> DataFrame:
    """Class all documents by their near-duplicates.

    Two documents are linked when their sets of word n-grams have at least this Jaccard
    similarity; links join documents to classes. Returns one row per input row: `doc_id`,
    `class_id` (the smallest id in its class), `n_links` (other documents linked to it, copies
    included) and `n_text_links` (links to documents with other n-grams).

    Words are compared without case and ASCII punctuation. A text of fewer than `words` words
    is one n-gram. Rows without words or without an id have no links and are their own class.
    Rows that repeat an id count as copies when their texts are equal.
    """
    rows_in = docs.select(doc_id.cast("long").alias("doc_id"), text.alias("text"))
    with_id = F.when(F.col("doc_id").isNotNull(), F.col("text"))
    sign = text_function(lambda: signer(words, bands_for(similarity, recall, rows), rows), "digest binary, bands array<long>")
    signed = stored(rows_in.select("doc_id", sign(with_id).alias("s")).select("doc_id", "s.*"))

    # equal n-gram sets have equal bands, so one row stands for all, also for rows that repeat an id
    classes_in = signed.where(F.col("digest").isNotNull()).groupBy("digest")
    standing = stored(classes_in.agg(F.min("doc_id").alias("member"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")))
    sets = standing.drop("bands")
    in_bands = standing.select("digest", F.explode("bands").alias("band"))
    h1, h2 = F.xxhash64("digest"), F.xxhash64(F.lit(1), "digest")
    shared = in_bands.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(h1).alias("x1"), F.bit_xor(h2).alias("x2")).where("n > 1")
    groups = stored(shared.groupBy("n", "x1", "x2").agg(F.min("band").alias("band")).select("band", "n"))
    joined = likely_among(in_bands, F.col("band"), groups.select("band")).join(groups, "band").groupBy("digest").agg(F.collect_set(F.struct("band", "n")).alias("groups"))
    candidates = stored(joined.join(sets, "digest"))

    grams = text_function(lambda: lambda raw: shingles(raw, words).tobytes(), "binary")
    digest = text_function(lambda: lambda raw: hashlib.blake2b(raw, digest_size=16).digest() if raw else None, "binary")
    members = (
        likely_among(rows_in, F.col("doc_id"), candidates.select("member")).join(candidates, F.col("doc_id") == F.col("member"))
        .select("digest", "member", "copies", "groups", grams(F.col("text")).alias("grams"))
        .where(F.col("digest") == digest(F.col("grams")))
        .select("digest", "member", "copies", "grams", F.col("groups.band").alias("joined"), F.explode("groups").alias("g"))
        .withColumn("parts", F.ceil(F.col("g.n") / PART).cast("int"))
        .withColumn("part", F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "digest", "member", "copies", "grams", "joined", "part", F.col("g.band").alias("band"),
            F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        )
    )

    def verify(group: pa.Table) -> pa.Table:
        return verify_group(group, similarity)

    links = stored(members.groupBy("band", "low", "high").applyInArrow(verify, "member long, root long, texts long, docs long"))
    roots = component_roots(links.select(F.col("member").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("member").agg(F.sum("texts").alias("texts"), F.sum("docs").alias("docs"))
    classes = sets.join(roots.withColumnRenamed("node", "member"), "member", "left").join(counts, "member", "left")
    classes = classes.where("copies > 1 or docs is not null")
    return signed.select("doc_id", "digest").join(classes, "digest", "left").select(
        "doc_id",
        F.coalesce("root", "member", "doc_id").alias("class_id"),
        (F.coalesce("docs", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("texts", F.lit(0)).alias("n_text_links"),
    )
