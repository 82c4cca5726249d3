"""SimHash clusters against fingerprints and links worked out pair by pair."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from cellarlens.llm import fingerprints as fp


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").lower().split(" ") if text else []
    runs = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def clusters(values: list[int], limit: int = 2) -> list[int]:
    """The first place that each value reaches over links."""
    root = list(range(len(values)))
    for _ in values:
        for a, b in combinations(range(len(values)), 2):
            if (values[a] ^ values[b]).bit_count() <= limit:
                root[a] = root[b] = min(root[a], root[b])
    return root


def near_values(rng: random.Random, n: int) -> list[int]:
    """Random fingerprints, most of them a few bits away from an earlier one."""
    values = [rng.getrandbits(64)]
    while len(values) < n:
        flips = sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
        values.append(rng.choice(values) ^ flips if rng.random() < 0.7 else rng.getrandbits(64))
    return values


def test_documents_are_clustered_as_pair_by_pair(spark):
    rng = random.Random(1)
    texts = [None, "", "one", "One two", "one two THREE"] + [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(150)]
    texts += [" ".join(["word", *map(str, range(4000)), extra]) for extra in ("x", "y", "z")]  # long texts with one word changed
    ids = [None, *range(len(texts) - 1, 0, -1)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts)], "doc_id long, text string, fingerprint int")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in fp.cluster_fingerprints(docs, F.col("doc_id"), F.col("text")).collect()}
    values = [slow_fingerprint(t) for t in texts]
    roots = clusters(values)
    least = {root: min(i for i, r in zip(ids, roots) if r == root and i is not None) for root in set(roots)}
    assert got == {i: (v, least[r]) for i, v, r in zip(ids, values, roots)}
    assert len({got[i][1] for i in (1, 2, 3)}) == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fp.cluster_fingerprints(docs, F.col("doc_id"), F.col("text")).isEmpty()


@pytest.mark.parametrize("n", [50, 10**6, 10**12])
def test_no_plan_misses_a_pair(n):
    rng = random.Random(2)
    values = np.array(near_values(rng, 300), np.uint64).view(np.int64)
    plan = fp.plan_search(values, n, 2)
    for _ in range(500):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 2)))
        assert any({a & m % 2**64 ^ c % 2**64 for c in changes} & {b & m % 2**64 ^ c % 2**64 for c in changes} for m, changes in plan)


def test_crowded_groups_are_linked_without_pairs(spark, monkeypatch):
    monkeypatch.setattr(fp, "GROUP", 5)
    values = near_values(random.Random(3), 120)
    signed = sorted({v - 2**64 if v >> 63 else v for v in values})
    rows = np.array([(0, 0, v) for v in signed[:80]] + [(0, 1, v) for v in signed[80:]], np.int64)
    batches = [pa.record_batch({c: rows[k : k + 7, j] for j, c in enumerate(("part", "key", "fingerprint"))}) for k in range(0, len(rows), 7)]
    found = pa.Table.from_batches(list(fp.linker(2)(iter(batches)))).to_pylist()
    assert {r["a"] for r in found if r["b"] is None} == set(signed)

    crowd = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = fp.component_roots(fp.link_by_neighbours(crowd, 2)).collect()
    roots = {r.node: r.root for r in links}
    expected = clusters([v % 2**64 for v in signed])
    assert [roots.get(v, v) for v in signed] == [signed[r] for r in expected]
