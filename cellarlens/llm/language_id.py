"""Language identification with error-correcting output codes.

Every language has a binary codeword. For each bit a linear classifier over hashed
character n-grams predicts which side the text is on; the language whose codeword costs
the least loss, with bits weighted by how well they were learned, is the answer. One bit
that errs is outvoted by the others, and a small lead over the next language marks the
text as ambiguous.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.llm.common import hashes_low, packed, ship_by_value, stored, text_function

ship_by_value(sys.modules[__name__])

BUCKETS = 1 << 13
UNKNOWN = "und"
# ASCII characters that are not letters all count as a blank
_PLAIN = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def gram_counts(raw: bytes) -> np.ndarray:
    """Scaled counts of the text's hashed runs of one to three bytes, in lower case."""
    letters = np.frombuffer(b" " + raw.decode("utf-8", "replace").lower().encode().translate(_PLAIN) + b" ", np.uint8).astype(np.uint32)
    three = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)
    counts = np.bincount((three >> np.uint32(19)).astype(np.int64), minlength=BUCKETS)
    two = letters[:-1] * np.uint32(0x27D4EB2F) + letters[1:] * np.uint32(0x165667B1)
    counts += np.bincount((two >> np.uint32(19)).astype(np.int64), minlength=BUCKETS)
    scaled = np.log1p(counts.astype(np.float32))
    return scaled / (np.linalg.norm(scaled) or 1)


def codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """One line of +1 and -1 per language.

    Up to five languages use all different splits into two sides; more use random splits,
    the most distant of several draws.
    """
    if n_languages <= 5:
        splits = range(1, 1 << max(n_languages - 1, 0)) if n_languages > 1 else range(1)
        return np.array([[1 if split >> k & 1 else -1 for split in splits] for k in range(n_languages)], float).reshape(n_languages, len(splits))
    rng, width = np.random.default_rng(seed), 12 * bits_for(n_languages)
    draws = [rng.choice([-1.0, 1.0], (n_languages, width)) for _ in range(200)]
    return max(draws, key=lambda code: -np.max(code @ code.T - 2 * width * np.eye(n_languages)))


def bits_for(n: int) -> int:
    return max(1, (n - 1).bit_length())


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, raw: bytes | None) -> dict:
        """The language, its score and whether another is nearly as likely."""
        if not self.languages or not raw or not any(map(str.isalpha, raw.decode("utf-8", "replace"))):
            return {"lang": UNKNOWN, "score": 0.0, "ambiguous": True}
        margins = gram_counts(raw) @ self.weights
        loss = (np.logaddexp(0, -self.code * margins) * self.trust).sum(axis=1)
        chance = np.exp(loss.min() - loss)
        order = np.argsort(loss, kind="stable")
        score = float(1 / chance.sum())
        lead = score - (float(chance[order[1]]) * score if len(order) > 1 else 0)
        return {"lang": self.languages[order[0]], "score": score, "ambiguous": lead < 0.2}


def fit_languages(
    docs: DataFrame, doc_id: Column, text: Column, lang: Column, per_language: int = 400, rounds: int = 300, sample: int = 8_000
) -> LanguageModel:
    """Learn from at most `per_language` whole texts of each language, chosen by their hash, and `sample` in all.

    Rows without a text or a language are left out. Of rows with equal id and language one
    counts. Only hashed counts reach Spark's driver, 16 KB for a text of any length.
    """
    texts = docs.select(doc_id.alias("id"), lang.alias("lang"), text.alias("text")).where(text.isNotNull() & lang.isNotNull())
    sizes = stored(texts.groupBy("lang").agg(F.count(F.lit(1)).alias("n")))
    each = max(1, min(per_language, sample // max(sizes.count(), 1)))
    # a frequent language is thinned out by hash first, so that none fills a task
    likely = texts.select("id", "lang").join(sizes, "lang").where(hashes_low(F.col("id"), (2 * each + 30) / F.col("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = likely.withColumn("place", place).where(F.col("place") <= each).select("id", "lang").distinct().limit(sample)
    counts = text_function(lambda: lambda raw: gram_counts(raw).astype(np.float16).tobytes(), "binary")
    picked = texts.join(F.broadcast(chosen), ["id", "lang"]).groupBy("id", "lang").agg(F.min("text").alias("text"))  # `sample` rows at most
    known = picked.select("id", "lang", counts(F.col("text")).alias("grams")).toPandas().sort_values(["id", "lang"])

    languages = sorted(set(known["lang"]))
    code = codewords(len(languages))
    x = np.frombuffer(b"".join(known["grams"]), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    which = [languages.index(name) for name in known["lang"]]
    sides = code[which] if languages else np.zeros((0, 0))
    share = 1 / np.bincount(which, minlength=len(languages))[which][:, None] / max(len(languages), 1) if which else 1.0
    weights = np.zeros((BUCKETS, code.shape[1]), np.float32)
    for _ in range(rounds if which else 0):
        pull = sides / (1 + np.exp(sides * (x @ weights))) * share
        weights += 60.0 * (x.T @ pull.astype(np.float32)) - 1e-4 * weights
    right = ((x @ weights) * sides > 0).mean(axis=0) if which else np.ones(code.shape[1])
    return LanguageModel(languages, code, weights, np.clip(2 * right - 1, 0.01, 1))


def identify_languages(docs: DataFrame, text: Column, model: LanguageModel) -> DataFrame:
    """Returns one row per input row: `row` (the input row), `lang`, `score` and `ambiguous`.

    A text that is NULL or has no letter gets `und` with score 0, as do all texts when
    the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    predict = text_function(lambda: shared.value.predict, "lang string, score double, ambiguous boolean")
    return packed(docs, found=predict(text)).select("row", "found.*")
