"""Byte-pair encoding and decoding with a tokenization automaton.

The automaton reads tokens, not characters: it has a state for each token just read, and
its paths are exactly the token sequences that the merges produce. It starts with an arc
for every character from everywhere. Each merge `u v -> w` then puts a gadget in place:
the state after `u` loses its arc `v`, every state with an arc `u` gets an arc `w`, and the
state after `w` starts as a copy of the state after `v`.

A word has one path through the automaton that spells it, found from left to right. As states
times tokens would be billions of arcs, an arc is worked out from the gadgets when it is first
needed and then kept in the transition table. Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from array import array
from collections.abc import Callable

import numpy as np
import regex
from pyspark.sql import Column, DataFrame

from cellarlens.llm.common import packed, ship_by_value, text_function

ship_by_value(sys.modules[__name__])

WORD_END = "</w>"
NEVER = 1 << 62
NUMBER = "I"  # 32 bits without a sign
#: What a task keeps: bytes of encoded words, and a number of arcs. Results do not depend on it.
KEPT_BYTES, KEPT_ARCS = 48 << 20, 250_000
ENTRY_BYTES = 200  # what an encoded word takes besides its text and ids
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
#: Python splits texts at these controls, which are no white space here.
CONTROLS = regex.compile("[\x1c-\x1f]")


def byte_letters() -> dict[str, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): chr(b) for b in plain} | {chr(b): chr(256 + k) for k, b in enumerate(others)}


class Automaton:
    """Compiled from a vocabulary (token to id) and its merges in order."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        letters = str.maketrans({shown: byte for byte, shown in byte_letters().items()})
        self.labels = {number: token for token, number in vocabulary.items()}
        self.inner, self.final = {}, {}
        for token, number in vocabulary.items():
            last = token.endswith(WORD_END)
            (self.final if last else self.inner)[token.removesuffix(WORD_END).translate(letters)] = number
        size = max(self.labels) + 1
        self.born, self.first, self.second = [-1] * size, [-1] * size, [-1] * size
        self.gadgets: dict[int, int] = {}
        for time, (left, right) in enumerate(merges):
            made, u, v = vocabulary[left + right], vocabulary[left], vocabulary[right]
            self.born[made], self.first[made], self.second[made] = time, u, v
            self.gadgets[u << 32 | v] = time
        self.arcs: dict[int, bool] = {}

        self.longest = max(map(len, self.final), default=0)
        # the longest token that starts each beginning of a token, and the next shorter one
        self.beginnings: dict[str, int] = {}
        self.sizes, self.shorter = [0] * size, [-1] * size
        for text in sorted({text[:k] for text in [*self.inner, *self.final] for k in range(1, len(text) + 1)}, key=len):
            below = self.beginnings.get(text[:-1], -1)
            for token in (self.inner.get(text), self.final.get(text)):
                if token is not None:
                    self.sizes[token], self.shorter[token] = len(text), below
            self.beginnings[text] = self.inner.get(text, below)

    def has_arc(self, state: int, token: int) -> bool:
        """Whether `token` may follow in the state after another token."""
        arc = state << 32 | token
        known = self.arcs.get(arc)
        if known is None:
            if len(self.arcs) >= KEPT_ARCS:
                self.arcs.clear()
            known = self.arcs[arc] = self._compile(state, token)
        return known

    def _compile(self, state: int, token: int) -> bool:
        """Follow the arc back through the gadgets that made it, to arcs between characters."""
        born, first, second, gadget, until = self.born, self.first, self.second, self.gadgets.get, NEVER
        while gadget(state << 32 | token, NEVER) >= until:
            if born[token] > born[state]:
                until = born[token]
                if state == first[token] == second[token]:
                    return False
                token = first[token]
            else:
                until = born[state]
                if until < 0:
                    return True
                state, token = second[state], first[state] if token == state else token
        return False

    def encode(self, word: str) -> list[int]:
        """The tokens of one word, given with one character for each of its bytes.

        The walk takes the longest token that has an arc and steps back from dead ends. It
        comes to no place twice, as one path at most spells each beginning of the word.
        """
        beginnings, final, shorter, sizes, arcs = self.beginnings.get, self.final.get, self.shorter, self.sizes, self.arcs.get
        path, at, end, state, longest = [], 0, len(word), -1, self.longest
        while at < end:
            token = final(word[at:], -1) if end - at <= longest else -1
            if token < 0:
                stop = at + 1
                while stop < end and (longer := beginnings(word[at:stop])) is not None:
                    token, stop = longer, stop + 1
            while True:
                while token >= 0 and state >= 0 and not (arcs(state << 32 | token) or self.has_arc(state, token)):
                    token = shorter[token]
                if token >= 0:
                    break
                at -= sizes[state]
                path.pop()
                token, state = shorter[state], path[-1] if path else -1
            path.append(token)
            at, state = at + sizes[token], token
        return path


class Table(dict):
    """Text to the bytes of its token ids, filled by a function when first asked.

    When half of the allowed bytes are in use, the entries become the older half. Those that are
    asked for again come back, and the others go with the next change.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode, self.size, self.older = encode, 0, {}

    def __missing__(self, text: str) -> bytes:
        ids = self.older.get(text)
        if ids is None:
            ids = self.encode(text)
        self.size += ENTRY_BYTES + len(text) + len(ids)
        if self.size > KEPT_BYTES // 2:
            self.older = dict(self)
            self.clear()
            self.size = ENTRY_BYTES + len(text) + len(ids)
        self[text] = ids
        return ids


class Codec:
    """Encodes and decodes whole texts as the tokenizer file describes.

    The file's text steps are fixed: composed characters (NFC), lower case, words by
    pattern, white space dropped. Its special tokens are found in the text as written.
    """

    def __init__(self, tokenizer: dict):
        special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.automaton = Automaton(tokenizer["model"]["vocab"], [tuple(m) for m in tokenizer["model"]["merges"]])
        self.labels = self.automaton.labels | {number: text for text, number in special.items()}
        self.special = {text: np.array([number], "<u4").tobytes() for text, number in special.items()}
        self.cuts = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.pattern = regex.compile(WORDS)
        self.runs = Table(self._encode_run)

    def encode(self, text: str) -> bytes:
        """The token ids as little-endian 32-bit numbers."""
        if self.cuts and any(token in text for token in self.special):
            return b"".join(self.special.get(part) or self._encode_plain(part) for part in self.cuts.split(text))
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        if not text.isascii():
            # a sigma stays the same at the end of a word
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        # no word goes across white space, so the runs between are looked up whole
        return self._encode_run(text) if CONTROLS.search(text) else b"".join(map(self.runs.__getitem__, text.split()))

    def _encode_run(self, run: str) -> bytes:
        """The tokens of a text without white space between its words."""
        words = self.pattern.findall(run)
        if words != [run]:
            return b"".join(map(self.runs.__getitem__, words))
        return array(NUMBER, self.automaton.encode(run.encode().decode("latin-1"))).tobytes()

    def decode(self, ids: bytes) -> str:
        """The labels of the tokens, with a blank between them."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def load_tokenizer(path: str) -> dict:
    """The parts of a tokenizer file that the codec needs."""
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    return {"added_tokens": tokenizer["added_tokens"], "model": {k: tokenizer["model"][k] for k in ("vocab", "merges")}}


def encode_texts(docs: DataFrame, text: Column, tokenizer: dict) -> DataFrame:
    """Encode every whole text, and decode it again.

    Returns one row per input row: `row` (the input row), `ids` (little-endian 32-bit token
    ids) and `decoded`. NULL and empty texts have no tokens and decode to the empty text. The
    vocabulary, of fixed size, is broadcast; the plan has no shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def prepare() -> Callable[[bytes | None], dict]:
        codec = Codec(shared.value)

        def both(raw: bytes | None) -> dict:
            ids = codec.encode((raw or b"").decode("utf-8", "replace"))
            return {"ids": ids, "decoded": codec.decode(ids)}

        return both

    return packed(docs, found=text_function(prepare, "ids binary, decoded string")(text)).select("row", "found.*")
