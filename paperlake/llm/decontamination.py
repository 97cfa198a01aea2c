"""Removal of benchmark passages from training texts.

The normalised words of all test items form one generalised suffix automaton.
It reads the words of every text and keeps the length of the longest passage
that ends at the current word and occurs in an item. Where that length reaches
an item's limit, the words of the passage are hit.

Most words of a text cannot be part of such a passage. A passage consists of
word pairs that an item has too, so only stretches of such pairs are read.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.words import small_batches, worker_memory
from paperlake.session import durable

# Words of test items in one automaton. A larger set is compared in as many passes as it needs.
AUTOMATON_WORDS = 200_000
# Words that one part of a long item adds.
PART_WORDS = 10_000

# Letters, digits and everything beyond ASCII make up words.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
_SPACED = bytes(b if _WORD.fullmatch(bytes([b])) else 32 for b in range(256)).lower()
# Stands between texts; it cannot be part of a word.
_GAP = b"."

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_PART = pa.schema([("item", pa.string()), ("words", pa.string()), ("lim", pa.int32()), ("size", pa.int32())])


def normal_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words of a text, in UTF-8: runs of letters, digits and characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_SPACED).split()


class SuffixAutomaton:
    """Generalised suffix automaton of the items' words, with the passages of each item that count as hits.

    ``items`` are (id, words, limit): a run of ``limit`` consecutive words of the item is a hit.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes], int]]) -> None:
        self.codes: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(n, [self.codes.setdefault(w, len(self.codes)) for w in words], limit) for n, words, limit in items]
        for _, words, _ in coded:
            last = 0
            for word in words:
                last = self._extended(last, word)
        self.hits: list[dict[int, set]] = [{} for _ in self.next]
        for item, words, limit in coded:
            for state, length in self._read(words):
                if length >= limit:
                    while self.length[self.link[state]] >= limit:
                        state = self.link[state]
                    self.hits[state].setdefault(limit, set()).add(item)
        # The nearest state on the way to shorter passages that has hits of its own.
        self.shorter = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            up = self.link[state]
            self.shorter[state] = up if self.hits[up] else self.shorter[up]
        self.least = min((limit for _, _, limit in coded), default=0)
        pairs = [np.array(words[:-1], np.int64) * len(self.codes) + words[1:] for _, words, _ in coded if len(words) > 1]
        self.pairs = np.unique(np.concatenate([np.empty(0, np.int64), *pairs]))

    def _state(self, length: int, link: int, after: dict[int, int]) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _extended(self, last: int, word: int) -> int:
        """The state of the passage at ``last`` with one word more."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None if known is not None else self._state(self.length[last] + 1, 0, {})
        at = last
        while new is not None and at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            return new
        after = self.next[at][word]
        if self.length[after] > self.length[at] + 1:
            split = self._state(self.length[at] + 1, self.link[after], dict(self.next[after]))
            self.link[after] = split
            while at >= 0 and self.next[at].get(word) == after:
                self.next[at][word] = split
                at = self.link[at]
            after = split
        if new is None:
            return after
        self.link[new] = after
        return new

    def _read(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """State and length of the longest known passage that ends at each word."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length

    def stretches(self, tokens: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """Start and coded words of every stretch long enough for a hit whose pairs all occur in items."""
        codes = np.fromiter(map(self.codes.get, tokens, repeat(-1)), np.int64, len(tokens))
        known = codes >= 0
        joined = known[:-1] & known[1:]
        at = np.flatnonzero(joined)
        pairs = codes[at] * len(self.codes) + codes[at + 1]
        place = np.minimum(np.searchsorted(self.pairs, pairs), max(0, len(self.pairs) - 1))
        joined[at] = self.pairs[place] == pairs if len(self.pairs) else False
        start = np.flatnonzero(known & ~np.concatenate([[False], joined]))
        end = np.flatnonzero(known & ~np.concatenate([joined, [False]])) + 1
        for a, b in zip(start.tolist(), end.tolist()):
            if b - a >= self.least:
                yield a, codes[a:b].tolist()

    def find(self, tokens: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """(start, end, items) of every hit."""
        for start, words in self.stretches(tokens) if tokens and self.codes else ():
            for end, (state, length) in enumerate(self._read(words), start + 1):
                while state:
                    for limit, items in self.hits[state].items():
                        if limit <= length:
                            yield end - limit, end, items
                    state = self.shorter[state]


def _automaton(shared) -> SuffixAutomaton:
    """The automaton of the broadcast items."""
    return SuffixAutomaton([(item, words.encode("utf-8", "surrogatepass").split(b" "), limit) for item, words, limit in shared.value])


def _item_parts(window: int, coverage: float):
    """Items as normalised words, with their limits. Long ones are cut into parts that share every run of that many words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = normal_words(text)
                limit = min(window, max(1, math.ceil(coverage * len(words))))
                for start in range(0, len(words) - limit + 1, PART_WORDS):
                    part = words[start : start + PART_WORDS + limit - 1]
                    rows.append({"item": item, "words": b" ".join(part).decode("utf-8", "surrogatepass"), "lim": limit, "size": len(part)})
            yield pa.RecordBatch.from_pylist(rows, schema=_PART)

    return run


def _joined(spans: list[list[int]]) -> list[list[int]]:
    """Overlapping and touching spans as one."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


def cut_spans(text: str, spans: list[list[int]]) -> str:
    """The text without the words in ``spans`` and what stands between them."""
    raw = text.encode("utf-8", "surrogatepass")
    words = [m.span() for m in _WORD.finditer(raw)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(raw[at : words[start][0]])
        at = words[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")


def _find(shared, last: bool):
    """Add the hits of one automaton to each row; the last one also cuts them out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = worker_memory(_automaton, shared)
        for batch in small_batches(batches, 4 << 20):
            texts = batch.column("text").to_pylist()
            words = [normal_words(t) for t in texts]
            sizes = np.array([len(w) for w in words], np.int64)
            first = np.cumsum(sizes + 1) - sizes - 1
            spans = [[[s["start"], s["end"]] for s in known] for known in batch.column("spans").to_pylist()]
            items = [set(known) for known in batch.column("items").to_pylist()]
            for start, end, found in automaton.find([w for text in words for w in (*text, _GAP)]):
                own = int(np.searchsorted(first, start, "right")) - 1
                spans[own].append([start - int(first[own]), end - int(first[own])])
                items[own] |= found
            spans = [_joined(s) for s in spans]
            if last:
                texts = [cut_spans(t, s) if s else t for t, s in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"), pa.array(texts, pa.string()), pa.array(sizes),
                    pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], _SPANS),
                    pa.array([sorted(i - {None}) for i in items], pa.list_(pa.string())),
                ],
                ["row", "text", "n_words", "spans", "items"],
            )

    return run


def remove_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    item_id: str = "item_id",
    item_text: str = "text",
    text_col: str = "text",
    window: int = 10,
    coverage: float = 1.0,
) -> DataFrame:
    """Every row of ``docs`` without the passages that it shares with a test item.

    A passage goes if it has ``window`` consecutive words of an item, or as many
    as make up the share ``coverage`` of an item too short for that. Returns
    ``row`` (a struct of all columns but the text), ``text`` (what is left),
    ``n_words`` (before), ``spans`` (start and end of each passage, in words) and
    ``items`` (distinct ids, as sorted strings, of the items hit).

    Case (A-Z) and punctuation don't matter. Null and empty texts have no words
    and stay as they are, as does every text if there are no items. Items without
    an id count but are not named. Repeated rows are treated alike.

    Items are gathered in automata of bounded size. If one doesn't hold them all,
    the texts are read once for each.
    """
    parts = durable(
        items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).mapInArrow(
            _item_parts(window, coverage), "item string, words string, lim int, size int"
        )
    )
    count = max(1, -(-(parts.agg(F.sum("size")).first()[0] or 0) // AUTOMATON_WORDS))
    own = F.pmod(F.xxhash64("item", "words"), F.lit(count))
    others = F.struct(*[c for c in docs.columns if c != text_col], F.lit(None).cast("int").alias("_")).alias("row")
    found = docs.select(
        others, F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    for number in range(count):
        rows = parts.where(own == number).select("item", "words", "lim").collect()
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])
        found = found.mapInArrow(_find(shared, number == count - 1), found.schema)
        if number < count - 1:
            found = durable(found)
    return found
