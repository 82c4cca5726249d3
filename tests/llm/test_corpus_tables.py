"""Operators that deduplicate, link, mix and shuffle documents, against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cellarlens.llm.components import component_roots
from cellarlens.llm.exact_dedup import mark_copies
from cellarlens.llm.mixing import mix_sources, set_targets, weights_in_turn
from cellarlens.llm.near_duplicates import bands_for, link_near_duplicates
from cellarlens.llm.sharding import communication_matrix, shuffle_into_shards

# Columns named like the operators' own results must do no harm.
SCHEMA = "doc_id long, text string, source string, row string, digest string, size int, band long, kept boolean"


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", "y", 3, None, False) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, near copies, repeated rows, NULLs, blanks and a long text."""
    rng = random.Random(4)
    words = [f"w{k}" for k in range(500)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 5, 60, 120]))) for _ in range(60)]
    for text in texts[:12]:
        parts = text.split()
        for _ in range(3):
            changed = parts.copy()
            changed[rng.randrange(len(parts))] = "new"
            texts.append(" ".join(changed))
    texts += [texts[0]] * 90 + texts[5:15] + [None, None, "", " \n", "a" * 30_000, " ".join(rng.choices(words, k=20_000))]
    rng.shuffle(texts)
    made = [(k, text, rng.choice(["big"] * 5 + ["small", "é", None])) for k, text in enumerate(texts)]
    return [*made, made[3], made[3], (None, texts[0], "big")]


@pytest.mark.parametrize("largest", [False, True])
def test_one_row_of_each_text_stays(spark, rows, largest):
    marked = mark_copies(table(spark, rows), F.col("text"), F.col("doc_id"), keep_largest=largest)
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[text or ""].append(doc_id)
    found = marked.select("row.doc_id", "row.text", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(found) == len(rows)
    assert Counter(r.text or "" for r in found if r.kept) == Counter(groups.keys())
    for r in found:
        members = [i for i in groups[r.text or ""] if i is not None]
        assert r.keep_id == (max if largest else min)(members)
        assert r.group_size == len(groups[r.text or ""])
        assert r.text_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
        assert not r.kept or r.doc_id == r.keep_id


def grams(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.mark.parametrize("times", [1, 2])
def test_near_duplicates_equal_brute_force(spark, rows, times):
    rows = [row for row in rows if row[0] is not None] * times
    unique = {doc_id: (doc_id, text, source) for doc_id, text, source in rows}
    n_rows = Counter(doc_id for doc_id, _, _ in rows)
    results = link_near_duplicates(table(spark, rows), F.col("doc_id"), F.col("text")).collect()
    assert Counter(r.doc_id for r in results) == n_rows
    found = {r.doc_id: r for r in results}
    assert len(set(results)) == len(found)
    sets = {doc_id: grams(text) for doc_id, (_, text, _) in unique.items()}
    links = defaultdict(set)
    for a, x in sets.items():
        for b, y in sets.items():
            if a != b and x and y and len(x & y) >= 0.8 * len(x | y):
                links[a].add(b)
    for doc_id in sets:
        group, new = {doc_id}, {doc_id}
        while new:
            new = set().union(*(links[d] for d in new)) - group
            group |= new
        assert found[doc_id].class_id == min(group)
        copies = n_rows[doc_id] - 1 if sets[doc_id] else 0
        assert found[doc_id].n_links == sum(n_rows[d] for d in links[doc_id]) + copies
        assert found[doc_id].n_text_links == len({sets[d] for d in links[doc_id]} - {sets[doc_id]})


def test_rows_without_id_or_with_a_repeated_one_are_linked_to_none_or_to_copies(spark):
    rows = [(None, "one two three four five six", "s"), (1, "one two three four five six", "s"), (1, "one two three four five six", "s")]
    found = link_near_duplicates(table(spark, rows), F.col("doc_id"), F.col("text")).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.n_links) for r in found) == [(0, 0, 0), (1, 1, 1), (1, 1, 1)]


def test_bands_reach_the_wanted_recall():
    assert 1 - (1 - 0.8**6) ** bands_for(0.8, 0.999, 6) >= 0.999


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (8, 7)]
    found = {r.node: r.root for r in component_roots(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)}


def test_mix_meets_its_targets(spark, rows):
    docs, size = table(spark, rows), F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+"))
    weights = weights_in_turn(docs, F.col("source"), (5, 2, 1))
    assert {r.source: r.weight for r in weights.collect()} == {"big": 5, "small": 2, "é": 1, None: 5}

    def run():
        mixed = mix_sources(docs, F.col("doc_id"), F.col("source"), size, F.lit(1.0), weights, share=1.5, seed=3)
        return mixed.select("row.doc_id", "row.source", *[c for c in mixed.columns if c != "row"]).collect()

    found = run()
    assert sorted(map(str, found)) == sorted(map(str, run()))
    by_source = defaultdict(list)
    for r in found:
        assert 0 <= r.taken == r["size"] * r.copies <= 2 * r["size"]
        by_source[r.source].append(r)
    for members in by_source.values():
        assert members[0].source_size == sum(r["size"] for r in members)
        assert abs(sum(r.taken for r in members) - members[0].target) <= max(r["size"] for r in members) / 2 + 1
    assert sum(m[0].target for m in by_source.values()) == pytest.approx(1.5 * sum(r["size"] for r in found))


def test_full_sources_pass_their_excess_on(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0), ("d", 0, 1.0)], "source string, source_size long, weight double")
    targets = {r.source: r.target for r in set_targets(sources, 1.0, 2.0).collect()}
    assert targets == pytest.approx({"a": 20, "b": 190 * 2 / 3, "c": 190 / 3, "d": 0})


def test_shards_have_exact_sizes_and_all_rows(spark, rows):
    docs = table(spark, rows)
    found = shuffle_into_shards(docs, F.col("doc_id"), 8, seed=1).select("row.doc_id", "row.text", "shard", "slot").collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((d, t) for d, t, _ in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_matrix_adds_up_and_is_drawn_without_bias():
    total = Counter()
    for seed in range(400):
        matrix = communication_matrix([30, 10, 0, 8], [24, 24], seed)
        assert [sum(line) for line in matrix] == [30, 10, 0, 8]
        assert [sum(column) for column in zip(*matrix, strict=True)] == [24, 24]
        total[matrix[0][0]] += 1
    assert sum(k * n for k, n in total.items()) / 400 == pytest.approx(15, abs=0.4)


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, [])
    weights = weights_in_turn(docs, F.col("source"), (1,))
    assert mark_copies(docs, F.col("text"), F.col("doc_id")).count() == 0
    assert link_near_duplicates(docs, F.col("doc_id"), F.col("text")).count() == 0
    assert mix_sources(docs, F.col("doc_id"), F.col("source"), F.length("text"), F.lit(1.0), weights).count() == 0
    assert shuffle_into_shards(docs, F.col("doc_id"), 8).count() == 0
