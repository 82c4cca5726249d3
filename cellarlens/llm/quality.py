"""Quality rules for texts: fixed limits first, then boosted trees over text statistics.

One pass over each text gives its statistics. Trees fitted to labelled documents turn them
into the chance that the text is good. More symbols, repeated lines or repeated phrases
can never raise that chance.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlens.llm.boosting import Trees, fit_trees, score_column
from cellarlens.llm.common import packed, sample_rows, ship_by_value, text_function

ship_by_value(sys.modules[__name__])

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\v\f\r"
MIN_WORDS = 50
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, features array<double>"
#: Each feature and whether more of it may only raise (1) or only lower (-1) the score.
FEATURES = {
    "symbols per character": -1, "repeated lines": -1, "repeated phrases": -1, "word length": 0, "capitals": 0,
    "digits": 0, "exclamation marks": -1, "distinct words": 0, "words per line": 0,
}
_CAPITALS, _DIGITS = bytes(range(65, 91)), b"0123456789"


def _share(part: float, whole: float) -> float:
    return part / whole if whole else 0.0


def _without(raw: bytes, characters: bytes) -> int:
    """How many bytes of the text are among the characters."""
    return len(raw) - len(raw.translate(None, characters))


def repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a window of three words that the text has twice or more."""
    if len(codes) < 4:
        return 0
    pairs = np.unique(codes[:-1] * (codes.max() + 1) + codes[1:], return_inverse=True)[1]
    _, which, counts = np.unique(pairs[:-1] * (codes.max() + 1) + codes[2:], return_inverse=True, return_counts=True)
    again = counts[which] > 1
    inside = np.zeros(len(codes), bool)
    for k in range(3):
        inside[k : k + len(again)] |= again
    return int(inside.sum())


def measure(raw: bytes | None) -> tuple:
    """The statistics of one text; a NULL text counts as empty."""
    raw = raw or b""
    words = raw.split()
    known: dict[bytes, int] = {}
    codes = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    characters = len(raw.decode("utf-8", "replace"))
    word_chars = characters - _without(raw, BLANKS)
    symbols = _without(raw, SYMBOLS)
    lines = [line for line in raw.split(b"\n") if line.strip(BLANKS)]
    dup_lines, repeats = len(lines) - len(set(lines)), repeated_words(codes)
    features = [
        _share(symbols, characters), _share(dup_lines, len(lines)), _share(repeats, len(words)), _share(word_chars, len(words)),
        _share(_without(raw, _CAPITALS), characters), _share(_without(raw, _DIGITS), characters), _share(raw.count(b"!"), characters),
        _share(len(known), len(words) ** 0.8), _share(len(words), len(lines)),
    ]
    return len(words), word_chars, symbols, dup_lines, repeats, features


_FIELDS = [field.split()[0] for field in STATISTICS.split(", ")]


def text_statistics(text: Column) -> Column:
    """The statistics of each text as a struct of the fields in `STATISTICS`."""
    return text_function(lambda: lambda raw: dict(zip(_FIELDS, measure(raw), strict=True)), STATISTICS)(text)


def fit_quality(docs: DataFrame, doc_id: Column, text: Column, labels: DataFrame, sample: int = 20_000) -> Trees:
    """Trees fitted to at most `sample` rows of (doc_id, good), chosen by their hash.

    Labels that are NULL, or of documents that are not there, are left out.
    """
    chosen = sample_rows(labels.where(F.col("doc_id").isNotNull() & F.col("good").isNotNull()), F.col("doc_id"), sample)
    labelled = docs.select(doc_id.alias("doc_id"), text.alias("text")).join(F.broadcast(chosen), "doc_id")  # `sample` ids at most
    known = labelled.select("doc_id", "good", text_statistics(F.col("text"))["features"].alias("features")).toPandas().sort_values("doc_id")
    rows = np.array(known["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit_trees(rows, known["good"].to_numpy(float), [*FEATURES.values()])


def judge_quality(docs: DataFrame, text: Column, trees: Trees, min_score: float = 0.5) -> DataFrame:
    """The statistics and the verdict for every text.

    Returns one row per input row: `row` (the input row), the five counts, `base_failed`
    (under 50 words, or more than half of them in repeated phrases), `score` (the trees'
    chance that the text is good) and `kept`. NULL and empty texts have no words and fail.
    """
    rows = packed(docs, found=text_statistics(text)).select("row", "found.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = rows.withColumn("score", score_column(trees)(F.col("features"))).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score)).drop("features")
