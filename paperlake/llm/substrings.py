"""Removal of passages that already occurred earlier in the corpus.

A passage is a window of so many consecutive words. Comparing all windows would
move many times the corpus, so they are first narrowed down: the smallest hash
among the short phrases of a window is its anchor. Equal windows have equal
anchors, and neighbouring windows mostly share one. Anchors that occur only once
in the corpus belong to unrepeated windows.

The stretches of text around the other anchors are brought together by anchor.
There, recurring windows are confirmed and compiled into Aho-Corasick automata,
one per shard of anchors, and every stretch of the shard runs through its
automaton. Each place where a window occurs, other than its first, is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.key_filter import build_filter, may_hold
from paperlake.llm.words import WordHashes, small_batches, worker_memory, words

# Words of the phrases whose hashes serve as anchors.
PHRASE_WORDS = 8
# Words that one automaton's shard gathers before it is searched; an anchor is never split.
SHARD_WORDS = 100_000

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _rolled(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` values, by joining runs of half the length."""
    out, have = None, 0
    part, size, step = values, 1, int(_SPREAD)
    while width:
        if width & 1:
            if out is None:
                out, have = part, size
            else:
                n = len(values) - have - size + 1
                out = out[:n] * np.uint64(step) + part[have : have + n]
                have += size
        width >>= 1
        if width:
            n = len(part) - size
            part = part[:n] * np.uint64(step) + part[size : size + n]
            size, step = 2 * size, step * step % (1 << 64)
    return out


def _slid(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest value of every run of ``width`` values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = pick(values[:-step], values[step:]), have + step
    return values


def _phrases(hashes: np.ndarray, window: int) -> tuple[np.ndarray, int]:
    """Hashes of all phrases of a text, and how many of them a window holds."""
    width = min(PHRASE_WORDS, window)
    mixed = _rolled(hashes, width)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _SPREAD
    return mixed ^ (mixed >> np.uint64(32)), window - width + 1


def _anchor_counts(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = worker_memory(WordHashes)
        for batch in small_batches(batches):
            found = [np.empty(0, np.uint64)]
            for text in batch.column(0).to_pylist():
                tokens = words(text)
                if len(tokens) >= window:
                    phrases, width = _phrases(hashes(tokens), window)
                    anchors = _slid(np.minimum, phrases, width)
                    # A phrase is an anchor where it is the smallest in any of the windows around it.
                    around = _slid(np.maximum, np.pad(anchors, width - 1), width)
                    found.append(phrases[phrases == around])
            anchors, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors.view(np.int64)), pa.array(np.minimum(counts, 2).astype(np.int32))], ["anchor", "n"]
            )

    return run


def _repeated_filter(docs: DataFrame, window: int) -> np.ndarray:
    """Filter of the anchors that occur more than once."""
    counts = docs.select("text").mapInArrow(_anchor_counts(window), "anchor long, n int").groupBy("anchor").agg(F.sum("n").alias("n"))
    return build_filter(counts.where("n > 1").select("anchor"))


_STRETCH = "anchor long, doc_id long, start long, size long, words binary"


def _stretches(shared, window: int):
    """Rows (anchor, doc_id, start, size, words) of text that may repeat.

    A stretch that equals another one of the same batch, from earlier in the
    corpus, is surely a repeat. It goes on without its words, so a passage that
    very many documents share is compared once per batch only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, bits = worker_memory(WordHashes), shared.value
        for batch in small_batches(batches):
            rows: list[tuple] = []
            first: dict[bytes, int] = {}
            for doc_id, text in sorted(zip(*(c.to_pylist() for c in batch.columns)), key=lambda r: r[0]):
                tokens = words(text)
                if len(tokens) < window:
                    continue
                low = _slid(np.minimum, *_phrases(hashes(tokens), window))
                start = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
                stop = np.append(start[1:], len(low)) + window - 1
                keep = may_hold(bits, low[start])
                for anchor, a, b in zip(low[start][keep].view(np.int64).tolist(), start[keep].tolist(), stop[keep].tolist()):
                    part = b" ".join(tokens[a:b])
                    known = first.setdefault(part, len(rows))
                    earlier = known < len(rows) and rows[known][1:3] != (doc_id, a)
                    rows.append((doc_id if earlier else anchor, doc_id, a, b - a, None if earlier else part))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "doc_id", "start", "size", "words"]
            )

    return run


def _search(shard: list[tuple[int, int, bytes]], window: int) -> Iterator[tuple[int, int, int]]:
    """(doc_id, start, end) of every repeated window in a shard whose stretches are in corpus order per anchor."""
    first: dict[bytes, tuple[int, int]] = {}
    places, sequences, numbers = [], [], {}
    for doc_id, start, part in shard:
        place = first.setdefault(part, (doc_id, start))
        tokens = part.split(b" ")
        if place != (doc_id, start):
            yield doc_id, start, start + len(tokens)
        else:
            places.append(place)
            sequences.append([numbers.setdefault(w, len(numbers)) for w in tokens])
    lengths = np.array([len(s) for s in sequences])
    origin = np.cumsum(lengths) - lengths
    flat = np.array([n for s in sequences for n in s], np.uint64)
    rolled = _rolled((flat + np.uint64(1)) * _SPREAD, window)
    inside = np.concatenate([np.arange(o, o + n - window + 1) for o, n in zip(origin, lengths)])
    _, group, counts = np.unique(rolled[inside], return_inverse=True, return_counts=True)
    recurring = inside[counts[group] > 1]
    if not len(recurring):
        return
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    owner = np.searchsorted(origin, recurring, "right") - 1
    for at, own in zip((recurring - origin[owner]).tolist(), owner.tolist()):
        passage = tuple(sequences[own][at : at + window])
        if passage not in automaton:
            automaton.add_word(passage, (places[own][0], places[own][1] + at))
    automaton.make_automaton()
    for own in np.unique(owner).tolist():
        doc_id, start = places[own]
        for last, place in automaton.iter(tuple(sequences[own])):
            begin = start + last - window + 1
            if place != (doc_id, begin):
                yield doc_id, begin, begin + window


def _merged(spans: Iterator[tuple[int, int, int]]) -> pa.RecordBatch:
    """Overlapping and touching spans of the same document joined."""
    out: list[list[int]] = []
    for doc_id, start, end in sorted(spans):
        if out and out[-1][0] == doc_id and start <= out[-1][2]:
            out[-1][2] = max(out[-1][2], end)
        else:
            out.append([doc_id, start, end])
    columns = list(zip(*out)) or [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "end"])


def _locate(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: list[tuple[int, int, bytes]] = []
        size, last = 0, None
        for batch in small_batches(batches):
            sure = []
            for anchor, doc_id, start, length, part in zip(*(c.to_pylist() for c in batch.columns)):
                if part is None:
                    sure.append((doc_id, start, start + length))
                    continue
                if size >= SHARD_WORDS and anchor != last:
                    yield _merged(_search(shard, window))
                    shard, size = [], 0
                shard.append((doc_id, start, part))
                size, last = size + length, anchor
            yield _merged(iter(sure))
        if shard:
            yield _merged(_search(shard, window))

    return run


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Where documents repeat a window of ``window`` words that starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same one.
    Returns ``doc_id`` and ``spans``, an array of (start, end) in words that may
    overlap, for the documents that have any. Rows without an id are not compared.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(_repeated_filter(texts, window))
    return (
        texts.mapInArrow(_stretches(shared, window), _STRETCH)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(_locate(window), "doc_id long, start long, end long")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )


def cut_words(text: str | None, spans: list[dict] | None) -> tuple[str | None, int, int]:
    """The text without the words in ``spans``, its number of words, and how many of them were cut."""
    tokens = words(text)
    if not spans:
        return text, len(tokens), 0
    keep = np.ones(len(tokens), bool)
    for span in spans:
        keep[span["start"] : span["end"]] = False
    raw, at, kept = text.encode("utf-8", "surrogatepass"), 0, []
    for word, stays in zip(tokens, keep.tolist()):
        begin = raw.index(word, at)
        if stays:
            kept.append(raw[at : begin + len(word)])
        at = begin + len(word)
    return b"".join(kept).decode("utf-8", "surrogatepass"), len(tokens), int((~keep).sum())


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        done = [cut_words(t, s) for t, s in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        texts, counts, cut = zip(*done) if done else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(cut, pa.int64())],
            ["row", "text", "n_words", "n_removed"],
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Every row of ``docs`` without the words of passages that occurred earlier in the corpus.

    Returns ``row`` (a struct of all columns but the text), ``text`` (the words
    left, with the white space before them), ``n_words`` and ``n_removed``. A
    text of fewer words than a window, a null text and a row without an id stay
    as they are. Rows that repeat with the same id count as one document.
    """
    spans = repeated_spans(docs, id_col, text_col, window).select(F.col("doc_id").alias("_span_id"), "spans")
    others = F.struct(*[c for c in docs.columns if c != text_col]).alias("row")
    rows = docs.join(spans, F.col(id_col) == F.col("_span_id"), "left").select(others, F.col(text_col).alias("text"), "spans")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_cut_rows, f"row {kind}, text string, n_words long, n_removed long")
