"""Words of whole texts as bytes, and their 64-bit hashes as numpy arrays."""

from __future__ import annotations

import string
from collections.abc import Callable, Collection, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Memory that a worker's remembered words may take before it starts anew, and what each takes beside its text.
MEMO_BYTES, ENTRY_BYTES = 160 << 20, 200


@lru_cache(maxsize=1)
def worker_memory(make: Callable, *parts: Any) -> Any:
    """What ``make`` returns, kept for all tasks of a worker.

    A worker serves one stage after the other. It keeps one such object at a
    time, so that the memories of past stages don't add up.
    """
    return make(*parts)


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """The runs of characters other than space, tab, line feed, VT, FF and CR, in UTF-8.

    ``lower`` lower-cases A-Z only. Null and blank texts have no words.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


class WordMemory:
    """What has been worked out for words, so that a repeated word costs one dictionary lookup."""

    def __init__(self, find: Callable[[list[bytes]], list]) -> None:
        self._find, self._known, self._bytes = find, {}, 0

    def __call__(self, items: set[bytes]) -> dict[bytes, Any]:
        """A dictionary that holds all ``items``."""
        if self._bytes > MEMO_BYTES:
            # The words at hand are the likeliest to come again.
            self._known = {word: self._known[word] for word in items.intersection(self._known)}
            self._bytes = self._size(self._known)
        new = list(items.difference(self._known))
        self._bytes += self._size(new)
        self._known.update(zip(new, self._find(new)))
        return self._known

    @staticmethod
    def _size(items: Collection[bytes]) -> int:
        return sum(map(len, items)) + ENTRY_BYTES * len(items)


class WordHashes:
    """XXH64 of words."""

    def __init__(self) -> None:
        self._hashes = WordMemory(lambda new: list(map(xxhash.xxh64_intdigest, new)))

    def __call__(self, items: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self._hashes(set(items)).__getitem__, items), np.uint64, len(items))


_BLANK = b" \t\n\v\f\r"
# A word begins or ends between two bytes if the first one's BEFORE and the second one's AFTER share a bit:
# 1 from blank to word, 2 from word to blank, 4 from an ASCII letter to punctuation.
_BEFORE = bytes(1 if b in _BLANK else 6 if chr(b) in string.ascii_letters else 2 for b in range(256))
_AFTER = bytes(2 if b in _BLANK else 5 if chr(b) in string.punctuation else 1 for b in range(256))


def distinct_words(texts: pa.Array, intact: str | None = None) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of many texts, lower-cased (A-Z), and the number of words of each text.

    Words are split and told apart in Arrow, so only the distinct ones need to
    become Python objects. With ``intact``, words are also cut between an ASCII
    letter and the punctuation after it, and texts that contain ``intact`` are
    neither cut so nor lower-cased.
    """
    texts = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_binary()), b""), pa.scalar(b"\n", pa.large_binary()), pa.scalar(b"", pa.large_binary()))
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    given = data[bounds[0] : bounds[-1]].to_pybytes() if len(texts) else b""
    bounds, data = bounds - bounds[0], given.lower()
    after = np.frombuffer(data.translate(_AFTER), np.uint8)
    if intact is None:
        after = after & 3
    elif len(whole := np.flatnonzero(pc.match_substring(texts, intact))):
        after, mixed = after.copy(), bytearray(data)
        for start, end in zip(bounds[whole], bounds[whole + 1]):
            after[start:end] &= 3
            mixed[start:end] = given[start:end]
        data = bytes(mixed)
    # The text begins after a blank and ends in one, so every word has both edges.
    before = np.frombuffer((b"\n" + data[:-1]).translate(_BEFORE), np.uint8)[: len(data)]
    edges = np.flatnonzero(before & after)
    parts = pa.Array.from_buffers(pa.large_binary(), max(0, len(edges) - 1), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
    is_word = after[edges] != 2
    coded = parts.take(pa.array(np.flatnonzero(is_word))).dictionary_encode()
    return coded, np.diff(np.searchsorted(edges[is_word], bounds))


def coded_words(texts: pa.Array, end: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of many texts, lower-cased (A-Z), each text followed by ``end``.

    Returns the sorted XXH64 of the distinct words, the place of each word among
    these, and the number of words of each text with its end.
    """
    coded, sizes = distinct_words(texts)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, [*coded.dictionary.to_numpy(zero_copy_only=False), end]), np.uint64)
    distinct, place = np.unique(hashes, return_inverse=True)
    sizes = sizes + 1
    at = np.full(sizes.sum(), place[-1])
    inside = np.ones(len(at), bool)
    inside[np.cumsum(sizes) - 1] = False
    at[inside] = place[coded.indices.to_numpy()]
    return distinct, at, sizes


def small_batches(batches: Iterator[pa.RecordBatch], text_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``text_bytes`` at most, so that long texts don't add up in memory."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * text_bytes / max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
