"""Packing tokenised documents into training sequences of a fixed length.

Every task reads its documents once and keeps a fixed number of windows open. A
document goes where it fits best. When it fits nowhere, its head fills up the
fullest window, which is then finished. What stays open at the end of a task is
poured together, so that each task leaves less than one sequence over. These
leftovers are merged in rounds of many to one, and the last one is cut at powers
of two. No sequence has any padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.words import WordMemory, distinct_words, small_batches, worker_memory
from paperlake.session import durable

OPEN_WINDOWS = 32
MERGE_TASKS = 64
# New words encoded in one call.
WORDS_AT_ONCE = 200

PIECES = (
    "sequence_id long, doc_id long, start long, length long, doc_tokens long, offset long, ids binary, task long"
)
_ARROW = pa.schema(
    [(name, pa.binary() if kind == "binary" else pa.int64()) for name, kind in map(str.split, PIECES.split(","))]
)


def _cut(ids: Sequence[int], bounds: np.ndarray) -> list[bytes]:
    """The ids between every two bounds, as little-endian unsigned 32-bit integers."""
    raw, bounds = np.array(ids, "<u4").tobytes(), (4 * bounds).tolist()
    return [raw[a:b] for a, b in zip(bounds, bounds[1:])]


class WordTokenizer:
    """Token ids of whole texts, remembering the ids of every word.

    It fits lower-casing tokenizers that drop white space and never join
    characters across it, nor a letter with the punctuation after it: a text's ids
    are then those of its words in order.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import AddedToken, Tokenizer

        self._encoder = Tokenizer.from_str(definition)
        # No word holds a line feed. As a token of its own it parts the ids of words that are encoded together.
        self._encoder.add_special_tokens([AddedToken("\n", normalized=False)])
        self._end = self._encoder.token_to_id("\n")
        self._ids = WordMemory(self._encode)

    def _encode(self, new: list[bytes]) -> list[bytes]:
        names = [word.decode("utf-8", "replace") for word in new]
        letters = np.fromiter(map(str.isalpha, names), bool, len(names))
        found = np.empty(len(names), object)
        for kind, encode in ((letters, self._encode_letters), (~letters, self._encode_any)):
            places = np.flatnonzero(kind)
            for at in range(0, len(places), WORDS_AT_ONCE):
                part = places[at : at + WORDS_AT_ONCE]
                found[part] = encode([names[i] for i in part])
        return found.tolist()

    def _encode_letters(self, names: list[str]) -> list[bytes]:
        """Ids of words of letters only. The tokenizer tells such words apart by itself, as a rule."""
        encoded = self._encoder.encode_batch([" ".join(names)], add_special_tokens=False)[0]
        word = np.array(encoded.word_ids)
        if word[-1] != len(names) - 1:
            return self._encode_any(names)
        return _cut(encoded.ids, np.searchsorted(word, np.arange(len(names) + 1)))

    def _encode_any(self, names: list[str]) -> list[bytes]:
        ids = np.array(self._encoder.encode_batch_fast(["\n".join([*names, ""])], add_special_tokens=False)[0].ids)
        ends = np.flatnonzero(ids == self._end)
        return _cut(ids[ids != self._end], np.append(0, ends - np.arange(len(ends))))

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        # A special token's name is matched before the tokenizer lower-cases, so such texts stay as they are.
        coded, sizes = distinct_words(texts, intact="<|")
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        known = self._ids(set(distinct))
        ids = pa.array(list(map(known.__getitem__, distinct)), pa.large_binary()).take(coded.indices)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[np.append(0, np.cumsum(sizes))] // 4
        return np.split(np.frombuffer(data or b"", "<u4"), ends[1:-1])


class Windows:
    """A fixed number of open windows; finished ones are appended to ``rows``."""

    def __init__(self, capacity: int, count: int, task: int) -> None:
        self.capacity, self.task, self.rows, self.finished = capacity, task, [], 0
        self.free = [capacity] * count
        self.pieces: list[list[tuple]] = [[] for _ in range(count)]

    def add(self, doc_id: int | None, start: int, ids: np.ndarray, total: int) -> None:
        while len(ids):
            fits = [f for f in self.free if f >= len(ids)]
            at = self.free.index(min(fits) if fits else min(self.free))
            cut = min(self.free[at], len(ids))
            self.pieces[at].append((doc_id, start, cut, total, self.capacity - self.free[at], ids[:cut].tobytes()))
            self.free[at] -= cut
            start, ids = start + cut, ids[cut:]
            if not self.free[at]:
                self.finish(at)

    def finish(self, at: int) -> None:
        self.rows += [((self.task << 30) + self.finished, *p, None) for p in self.pieces[at]]
        self.finished += 1
        self.free[at], self.pieces[at] = self.capacity, []

    def pour(self, group: int) -> None:
        """Fill one window from the others until less than one sequence is open; mark it with ``group``."""
        rest = [p for pieces in self.pieces for p in pieces]
        self.free, self.pieces = [self.capacity], [[]]
        for doc_id, start, _, total, _, ids in rest:
            self.add(doc_id, start, np.frombuffer(ids, "<u4"), total)
        self.rows += [(None, *p, group) for p in self.pieces[0]]

    def close(self) -> None:
        """Cut what is open into sequences whose lengths are powers of two, longest first."""
        self.pour(0)
        rest = [r[1:7] for r in self.rows if r[0] is None]
        self.rows = [r for r in self.rows if r[0] is not None]
        left = sum(p[2] for p in rest)
        sizes = [1 << b for b in reversed(range(left.bit_length())) if left >> b & 1]
        if not sizes:
            return
        self.capacity = sizes.pop(0)
        self.free = [self.capacity]
        self.pieces = [[]]
        for doc_id, start, _, total, _, raw in rest:
            ids = np.frombuffer(raw, "<u4")
            while len(ids):
                cut = min(self.free[0], len(ids))
                full = cut == self.free[0]
                self.add(doc_id, start, ids[:cut], total)
                start, ids = start + cut, ids[cut:]
                if full and sizes:
                    self.capacity = sizes.pop(0)
                    self.free = [self.capacity]

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = list(zip(*rows)) or [[]] * len(_ARROW)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


def _task() -> int:
    from pyspark import TaskContext

    return TaskContext.get().partitionId()


def _pack_documents(definition, capacity: int, end_id: int, open_windows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_memory(WordTokenizer, definition.value)
        windows = Windows(capacity, open_windows, _task())
        for batch in small_batches(batches, 4 << 20):
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                ids = np.append(ids, np.array([end_id], "<u4"))
                windows.add(doc_id, 0, ids, len(ids))
            yield windows.take()
        windows.pour(_task() // MERGE_TASKS)
        yield windows.take()

    return run


def _merge_leftovers(capacity: int, merge_round: int, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (given := list(batches)):
            return
        rows = pa.Table.from_batches(given)
        rows = rows.sort_by([("task", "ascending"), ("doc_id", "ascending"), ("start", "ascending")])
        by_task: dict[int, Windows] = {}
        for r in rows.to_pylist():
            task = r["task"]
            if task not in by_task:
                by_task[task] = Windows(capacity, 1, (merge_round << 26) + task)
            by_task[task].add(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4"), r["doc_tokens"])
        for task, windows in by_task.items():
            windows.close() if last else windows.pour(task // MERGE_TASKS)
            yield windows.take()

    return run


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
    end_id: int = 2,
    open_windows: int = OPEN_WINDOWS,
) -> DataFrame:
    """Pack all documents into sequences of ``capacity`` tokens, each document followed by ``end_id``.

    Returns one row per piece of a document: ``doc_id``, ``start`` (its first
    token within the document), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (its place in the sequence) and ``ids``, the token ids as
    little-endian unsigned 32-bit integers. Every token is in exactly one piece,
    and the pieces of a sequence leave no gap. All sequences are full but the
    last few, whose lengths are powers of two.

    Sequences are numbered in the order of the partitions of ``docs`` and of the
    rows in them, give or take the open windows. What the tasks leave over comes
    last.

    ``tokenizer_path`` names a tokenizer file whose tokens end at white space.
    A null or empty text is packed as its end token alone. Repeated rows are
    packed each time. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    pieces = durable(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
            _pack_documents(definition, capacity, end_id, open_windows), PIECES
        )
    )
    done, merge_round = [pieces.where("sequence_id IS NOT NULL")], 0
    while True:
        merge_round += 1
        left = pieces.where("sequence_id IS NULL")
        groups = (left.agg(F.max("task")).first()[0] or 0) + 1
        pieces = durable(
            left.repartition(groups, "task").mapInArrow(_merge_leftovers(capacity, merge_round, groups == 1), PIECES)
        )
        done.append(pieces.where("sequence_id IS NOT NULL"))
        if groups == 1:
            break
    packed = done[0]
    for part in done[1:]:
        packed = packed.union(part)
    return packed.drop("task")
