"""License scans: exact phrases and fuzzy short notices.

A notice may be misspelt or slightly reworded. With at most `k` edits allowed, at least one
of `k + 1` pieces of the notice stands in the text unchanged (pigeonhole), so exact search
for the pieces finds every candidate place; bounded-error matching then verifies it and
gives the span and the number of edits.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping

import regex
from pyspark.sql import Column, DataFrame

from cellarlens.llm.common import packed, ship_by_value, text_function

ship_by_value(sys.modules[__name__])

#: Phrases that name a license, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Short notices in lower case without punctuation, and their labels.
NOTICES = {
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
CHARS_PER_EDIT = 12
RESULT = (
    "n_words long, phrases array<struct<label string, word long>>, "
    "notices array<struct<label string, word long, n_words long, edits int>>"
)
# A-Z become a-z; other ASCII characters than letters and digits become blanks
_PLAIN = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


class NoticeSearch:
    """Finds one notice with at most one edit for every `CHARS_PER_EDIT` characters."""

    def __init__(self, notice: str, label: str):
        self.notice, self.label = notice.encode(), label
        self.edits = max(1, len(notice) // CHARS_PER_EDIT)
        cuts = [round(k * len(notice) / (self.edits + 1)) for k in range(self.edits + 2)]
        self.seeds = [(a, self.notice[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        self.pattern = regex.compile(rb"(?be)\b(?:%s){e<=%d}\b" % (regex.escape(self.notice), self.edits))

    def find(self, words: bytes) -> Iterator[tuple[int, int, int]]:
        """(start, end, edits) of each place, left to right, without overlaps."""
        starts = set()
        for offset, seed in self.seeds:
            at = words.find(seed)
            while at >= 0:
                starts.add(at - offset)
                at = words.find(seed, at + 1)
        done = 0
        for start in sorted(starts):
            low, high = max(done, start - self.edits - 1), start + len(self.notice) + self.edits + 1
            if high > done and (match := self.pattern.search(words, low, high)):
                yield match.start(), match.end(), sum(match.fuzzy_counts)
                done = match.end()


def _places(words: bytes, phrase: bytes) -> Iterator[int]:
    at = words.find(phrase)
    while at >= 0:
        yield at
        at = words.find(phrase, at + 1)


def _blanks_before(words: bytes, places: list[int]) -> list[int]:
    """The number of blanks before each of the ascending places, each counted on from the last."""
    counts, done, total = [], 0, 0
    for at in places:
        total += words.count(b" ", done, at)
        done = at
        counts.append(total)
    return counts


def scanner(phrases: Mapping[str, str], notices: Mapping[str, str]):
    """A function from a text's bytes to its words, phrases and notices."""
    searches = [NoticeSearch(notice, label) for notice, label in notices.items()]
    wanted = [(b" %s " % phrase.encode(), label) for phrase, label in phrases.items()]

    def scan(raw: bytes | None) -> dict:
        tokens = (raw or b"").translate(_PLAIN).split()
        words = b" " + b" ".join(tokens) + b" "
        named = sorted((at, label) for phrase, label in wanted for at in _places(words, phrase))
        close = sorted((start, end, edits, search.label) for search in searches for start, end, edits in search.find(words))
        firsts = _blanks_before(words, [start + (words[start] == 32) for start, *_ in close])
        # a place's word number is the number of blanks before its first letter, less one
        return {
            "n_words": len(tokens),
            "phrases": [{"label": label, "word": n} for n, (_, label) in zip(_blanks_before(words, [at for at, _ in named]), named)],
            "notices": [
                {"label": label, "word": n - 1, "n_words": len(words[start:end].split()), "edits": edits}
                for n, (start, end, edits, label) in zip(firsts, close)
            ],
        }

    return scan


def scan_licenses(docs: DataFrame, text: Column, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Find license phrases and notices in every whole text.

    Returns one row per input row: `row` (the input row), `n_words`, `phrases` (label and first
    word of every exact place) and `notices` (label, first word, length and edits of every
    fuzzy place). Words count from 0. NULL and empty texts have no words and no places.
    """
    scan = text_function(lambda: scanner(phrases, notices), RESULT)
    return packed(docs, found=scan(text)).select("row", "found.*")
