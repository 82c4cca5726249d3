"""URL filtering: list rules for hosts and paths, then boosted trees on lexical features.

The most specific rule that fits decides. For all other URLs the trees judge how the URL
is written: lengths, path depth, digits, entropy, parameters, hyphens and how often hosts
with the same ending were blocked among the labelled URLs.
"""

from __future__ import annotations

import math
import sys
from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlens.llm.boosting import fit_trees, score_column
from cellarlens.llm.common import packed, sample_rows, ship_by_value, text_function

ship_by_value(sys.modules[__name__])

N_FEATURES = 10
PRIOR = 5.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty without a `://`."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, parts, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (`host/path`) that covers the host or a domain above it; else NULL."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def lexical_features(raw: bytes | None, endings: dict[str, float]) -> list[float]:
    """How the URL is written. Unknown endings count as 0.5."""
    url = (raw or b"").decode("utf-8", "replace")
    rest = url.partition("://")[2]
    host = rest.replace("?", "/").replace("#", "/").partition("/")[0].lower()
    path, _, query = rest[len(host) :].partition("#")[0].partition("?")
    shares = [n / len(host) for n in Counter(host).values()]
    return [
        float(len(url)), float(len(host)), float(path.count("/")), sum(c.isdigit() for c in url) / (len(url) or 1),
        sum(c.isdigit() for c in host) / (len(host) or 1), -sum(p * math.log2(p) for p in shares),
        float(len([p for p in query.split("&") if p])), float(host.count("-")), float(host.count(".")),
        endings.get(host.rpartition(".")[2], 0.5),
    ]


def judge_urls(
    pages: DataFrame, url: Column, block: Sequence[str], allow: Sequence[str], labelled: DataFrame, sample: int = 20_000
) -> DataFrame:
    """Block or allow every URL.

    `labelled` has (url, blocked); at most `sample` of its rows, chosen by their hash, train
    the trees. Returns one row per input row: `row` (the input row), `host`, `path`, `rule`,
    `score` (the trees' chance that the URL should be blocked) and `verdict`.

    A NULL URL, or one without `://`, has an empty host and path and is allowed, as are all
    URLs that no rule decides when there are no labelled ones.
    """
    known = sample_rows(labelled.select("url", "blocked").dropna().distinct(), F.col("url"), sample).toPandas()
    votes: dict[str, list[float]] = defaultdict(lambda: [PRIOR / 2, PRIOR])
    for text, blocked in zip(known["url"], known["blocked"], strict=True):
        vote = votes[text.partition("://")[2].replace("?", "/").replace("#", "/").partition("/")[0].lower().rpartition(".")[2]]
        vote[0] += blocked
        vote[1] += 1
    endings = {ending: bad / n for ending, (bad, n) in votes.items()}
    rows = np.array([lexical_features(text.encode(), endings) for text in known["url"]], float).reshape(-1, N_FEATURES)
    trees = fit_trees(rows, known["blocked"].to_numpy(float), [0] * N_FEATURES)

    features = text_function(lambda: lambda raw: lexical_features(raw, endings), "array<double>")
    host, path = host_and_path(url)
    judged = packed(pages, host=host, path=path, features=features(url)).withColumn("score", score_column(trees)(F.col("features")))
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), [*block, *allow]))
    verdict = (
        F.when(F.col("rule").isin(*block), "block").when(F.col("rule").isin(*allow), "allow")
        .when((F.col("host") != "") & (F.col("score") > 0.5), "block").otherwise("allow")
    )
    return judged.select("row", "host", "path", "rule", "score", verdict.alias("verdict"))
