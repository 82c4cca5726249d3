"""Near-duplicates by SimHash: documents whose 64-bit fingerprints differ in a few bits.

The bits are grouped into parts and each part gets a threshold of its own. By the generalised
pigeonhole principle, thresholds that sum up to the limit minus the number of parts plus one
suffice: of two fingerprints within the limit, some part differs by no more than its threshold. A
threshold of -1 leaves a part out. Bits that go together share a part, and the thresholds with
the fewest estimated candidates are chosen, both from a sample of fingerprints. They decide only how
much work the search is, never what it finds.

Fingerprints that meet in a part are compared in full. A group too large to be compared pair by
pair is linked in another exact way: two fingerprints within two bits have a common neighbour
one bit away from each.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlens.llm.common import ship_by_value, stored, text_function
from cellarlens.llm.components import component_roots

ship_by_value(sys.modules[__name__])

SEED = 42
BITS = 64
#: Fingerprints that the parts and thresholds are chosen from.
SAMPLE = 2048
#: Members up to which a group is compared pair by pair, and rows that are compared together.
GROUP, ROWS = 1024, 1 << 16


def fingerprinter(words: int) -> Callable[[bytes | None], int]:
    """A function from a text to its fingerprint, as a signed number.

    Words lie between ASCII white space; ASCII capitals count as small letters. Every run of
    `words` words counts, repeats included. A shorter text is one run; one without words gives 0.
    """

    def fingerprint(raw: bytes | None) -> int:
        found = (raw or b"").lower().split()
        if not found:
            return 0
        text, size = b" ".join(found), min(words, len(found))
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        runs = list(zip(starts[: len(found) - size + 1].tolist(), ends[size - 1 :].tolist()))
        ones = np.zeros(BITS, np.int64)
        for k in range(0, len(runs), ROWS):
            hashes = np.array([xxhash.xxh64_intdigest(text[a:b], SEED) for a, b in runs[k : k + ROWS]], "<u8")
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        return int(np.packbits(2 * ones > len(runs), bitorder="little").view("<i8")[0])

    return fingerprint


def group_bits(fingerprints: np.ndarray, parts: int) -> list[list[int]]:
    """All 64 bits in `parts` groups of nearly equal size, correlated bits together."""
    bits = np.unpackbits(fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(axis=0)
    spread = np.sqrt((bits**2).sum(axis=0))
    likeness = np.abs(bits.T @ bits) / np.maximum(np.outer(spread, spread), 1e-9)
    left, groups = list(range(BITS)), []
    for k in range(parts):
        group = [left.pop(0)]
        while len(group) < (BITS - sum(map(len, groups)) + parts - k - 1) // (parts - k):
            group.append(left.pop(int(np.argmax(likeness[np.ix_(left, group)].mean(axis=1)))))
        groups.append(sorted(group))
    return groups


def bit_mask(bits: list[int] | tuple[int, ...]) -> int:
    """The signed number with these bits set."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def search_costs(fingerprints: np.ndarray, bits: list[int], limit: int, n: int) -> dict[int, float]:
    """The estimated work of one part among `n` fingerprints, for each threshold from -1 to `limit`.

    It counts the keys to look up and the candidate pairs. The share of pairs comes from the given
    fingerprints, and is at least that of random ones.
    """
    values = fingerprints & np.int64(bit_mask(bits))
    pairs = np.zeros(BITS + 1, np.int64)
    for k, value in enumerate(values[:-1]):
        pairs += np.bincount(np.bitwise_count(values[k + 1 :] ^ value), minlength=BITS + 1)
    costs, keys = {-1: 0.0}, 0
    for threshold in range(limit + 1):
        keys += math.comb(len(bits), threshold)
        share = max(pairs[: threshold + 1].sum() / max(pairs.sum(), 1), keys / 2.0 ** len(bits))
        costs[threshold] = n * keys + share * n * n / 2
    return costs


def choose_thresholds(costs: list[dict[int, float]], limit: int) -> tuple[float, list[int]]:
    """The cheapest thresholds, one for each part, that sum up to `limit` - parts + 1.

    `costs` holds the work of each part by threshold, from -1 on.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        found: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for threshold, more in options.items():
                way = (cost + more, [*chosen, threshold])
                found[total + threshold] = min(way, found.get(total + threshold, way))
        best = found
    return best[limit - len(costs) + 1]


def plan_search(fingerprints: np.ndarray, n: int, limit: int) -> list[tuple[int, list[int]]]:
    """(mask of a part, changes to look up in it) for the cheapest search among `n` fingerprints."""
    plans = []
    for parts in range(2, limit + 3):
        groups = group_bits(fingerprints, parts)
        cost, thresholds = choose_thresholds([search_costs(fingerprints, bits, limit, max(n, 1)) for bits in groups], limit)
        plans.append((cost, [(bit_mask(bits), [bit_mask(c) for k in range(t + 1) for c in combinations(bits, k)])
                             for bits, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def link_groups(keys: np.ndarray, fingerprints: np.ndarray, limit: int) -> np.ndarray:
    """Each fingerprint's place, or that of the first one it is linked to through its group.

    Rows are sorted by key. Fingerprints are linked when they have one key and differ in at most
    `limit` bits.
    """
    ends = np.searchsorted(keys, keys, side="right")
    root, rows = np.arange(len(keys)), np.arange(len(keys))
    for step in range(1, len(keys)):
        rows = rows[rows + step < ends[rows]]
        if not len(rows):
            break
        a = rows[np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + step]) <= limit]
        b = a + step
        while len(a):
            while (root != root[root]).any():
                root = root[root]
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low != high
            a, b = a[apart], b[apart]
            np.minimum.at(root, high[apart], low[apart])
    while (root != root[root]).any():
        root = root[root]
    return root


def linker(limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from sorted (part, key, fingerprint) rows to links (a, b).

    Each linked fingerprint gives one row for its group. A group that grows beyond GROUP members
    while more are to come is not compared: its members come back with b NULL.
    """

    def compare(rows: np.ndarray) -> pa.RecordBatch:
        changes = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
        prints = rows[:, 2]
        root = link_groups(np.concatenate([[0], np.cumsum(changes)])[: len(rows)], prints, limit)
        linked = root != np.arange(len(rows))
        return pa.record_batch({"a": pa.array(prints[linked]), "b": pa.array(prints[root[linked]])})

    def crowded(rows: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"a": pa.array(rows[:, 2]), "b": pa.nulls(len(rows), pa.int64())})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = np.zeros((0, 3), np.int64), None
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "key", "fingerprint")], axis=1)
            if large is not None and len(rows):
                same = (rows[:, :2] == large).all(axis=1)
                size = len(rows) if same.all() else int(np.argmin(same))
                yield crowded(rows[:size])
                rows, large = rows[size:], large if same.all() else None
            held = np.concatenate([held, rows])
            if not len(held):
                continue
            last = int(np.argmax((held[:, :2] == held[-1, :2]).all(axis=1)))  # this group may go on
            if len(held) - last > GROUP:
                yield compare(held[:last])
                yield crowded(held[last:])
                large, held = held[-1, :2], held[:0]
            elif last >= ROWS:
                yield compare(held[:last])
                held = held[last:]
        yield compare(held)

    return link


def changed(value: Column, changes: list[int], shown: Callable[[Column], Column] = lambda key: key) -> Column:
    """An array of `value` with each of the changes made to its bits."""
    return F.transform(F.array(*[F.lit(c).cast("long") for c in changes]), lambda c: shown(value.bitwiseXOR(c)))


def link_by_neighbours(fingerprints: DataFrame, limit: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within `limit` bits, without comparing pairs.

    Every fingerprint visits all numbers that differ from it in up to half of `limit` bits, and
    those that meet are linked to the least of them. No number has more visitors than that.
    """
    changes = [bit_mask(bits) for k in range(limit // 2 + 1) for bits in combinations(range(BITS), k)]
    visits = fingerprints.select("fingerprint", F.explode(changed(F.col("fingerprint"), changes)).alias("at"))
    met = visits.groupBy("at").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    return met.select(F.explode("all").alias("a"), F.array_min("all").alias("b")).where("a != b")


def cluster_fingerprints(docs: DataFrame, doc_id: Column, text: Column, words: int = 3, limit: int = 2) -> DataFrame:
    """Join documents whose fingerprints differ in at most `limit` bits, an even number, step by step.

    Returns one row per input row: `doc_id`, `fingerprint` (a signed 64-bit number) and
    `component_id`, the smallest id that can be reached over links, its own included.

    NULL texts and texts without words have fingerprint 0 and are linked like others. Rows
    without an id take part; their component has the smallest id in it, or NULL. Rows that
    repeat an id are separate documents. An empty table gives no rows.
    """
    if limit % 2:
        raise ValueError("the limit must be even")
    of_text = text_function(lambda: fingerprinter(words), "long")
    signed = stored(docs.select(doc_id.cast("long").alias("doc_id"), of_text(text).alias("fingerprint")))
    distinct = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))

    sample = distinct.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLE)
    known = [row.fingerprint for row in sample.collect()]
    parts = plan_search(np.array(known or [0], np.int64), distinct.count(), limit)
    value = F.col("fingerprint")
    keys = [changed(value.bitwiseAND(F.lit(mask)), changes, lambda key, k=k: F.struct(F.lit(k).cast("long").alias("part"), key.alias("key")))
            for k, (mask, changes) in enumerate(parts)]
    probes = distinct.select("fingerprint", F.explode(F.concat(*keys)).alias("k")).select("k.*", "fingerprint")
    compared = stored(probes.repartition("part", "key").sortWithinPartitions("part", "key").mapInArrow(linker(limit), "a long, b long"))
    crowded = compared.where("b is null").select(F.col("a").alias("fingerprint")).distinct()
    roots = component_roots(compared.where("b is not null").unionByName(link_by_neighbours(crowded, limit)))

    linked = roots.join(distinct, F.col("node") == value).select("fingerprint", "root", "least")
    ids = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    joined = linked.join(ids, "root").select("fingerprint", "component_id")
    alone = distinct.join(joined, "fingerprint", "left_anti").select("fingerprint", F.col("least").alias("component_id"))
    return signed.join(joined.unionByName(alone), "fingerprint").select("doc_id", "fingerprint", "component_id")
