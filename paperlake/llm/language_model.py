"""Scoring texts with an n-gram model held in a log-frequency Bloom filter.

All words and word pairs of the training texts are counted in Spark. Every word
and every pair seen twice enters the filter, once for every step of its count on
a logarithmic scale. A worker reads a count back by asking for one step after
the other until the filter says no.

The filter grows with the corpus. Tasks build it in segments, by the hash of the
n-grams. As many segments as fit a worker's memory are broadcast at once. If
there are more, the texts are read once for each such part, and the steps found
so far travel with them.

A base score with the exact counts of all words, add-one smoothed, is given too.
The counts of words too rare for the broadcast are joined to the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.key_filter import blocks, bucket_bits, unpacked
from paperlake.llm.words import coded_words, small_batches
from paperlake.session import durable

# Exact counts are broadcast for words that make up one in so many tokens; those of others are joined.
HELD_SHARE = 500_000
# Counts of one step differ by less than this factor.
STEP = 1.2
BITS_PER_ENTRY, PROBES = 12, 4
# Entries of a segment, and of all segments that are broadcast at once (150 MB).
SEGMENT_ENTRIES, PART_ENTRIES = 2_000_000, 100_000_000
# Text that a task scores at once, beside the filter.
BATCH_BYTES = 8 << 20
# Times that a word pair must occur to be held.
LEAST_PAIRS = 2
# Weight of the uniform part in the words' own probabilities.
UNIFORM_WEIGHT = 0.05
# What the count of a pair leaves to other words after its first.
DISCOUNT = 0.75

_MIX = np.uint64(0x9E3779B97F4A7C15)
# A word cannot hold a line feed, so this stands for the end of a text and the start of the next.
END = b"\n"


def _after(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """A hash of every token with the one before it."""
    mixed = (before ^ (before >> np.uint64(31))) * _MIX + tokens
    return (mixed ^ (mixed >> np.uint64(29))) * _MIX


def _pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Keys of word pairs, from the first word and the lowest 32 bits of what ``_after`` gives."""
    mixed = (before ^ ((after & np.uint64(0xFFFFFFFF)) * _MIX)) * _MIX
    return mixed ^ (mixed >> np.uint64(32))


def _starts(keys: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the probes of each key begin, and how far apart they are."""
    first = (keys + np.uint64(step)) * _MIX
    first ^= first >> np.uint64(32)
    return first, (first * _MIX) | np.uint64(1)


def _place(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bit for each number, by its upper half. A filter has less than 2^32 bits."""
    return ((first >> np.uint64(32)) * size) >> np.uint64(32)


class CountFilter:
    """Bloom filter of keys with counts, of 1 or more, each rounded down to a step of a logarithmic scale."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        steps = 1 + np.floor(np.log(np.maximum(counts, 1)) / np.log(STEP) + 1e-9).astype(np.int64)
        self.size = np.uint64(max(64, int(steps.sum()) * BITS_PER_ENTRY))
        bits = np.zeros(int(self.size), bool)
        for step in range(1, int(steps.max(initial=0)) + 1):
            first, apart = _starts(keys[steps >= step], step)
            for probe in range(PROBES):
                bits[_place(first + np.uint64(probe) * apart, self.size)] = True
        self.bits = np.packbits(bits)

    def steps(self, keys: np.ndarray) -> np.ndarray:
        """The step of each key, from 1; 0 for keys that are not held."""
        return FilterPart(0, [(0, int(self.size), self.bits)]).steps(keys)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Counts rounded down to their step; 0 for keys that are not held."""
        return counts_of(self.steps(keys))


_COUNTS = np.append(0.0, STEP ** np.arange(255.0))


def counts_of(steps: np.ndarray) -> np.ndarray:
    return _COUNTS[steps]


class FilterPart:
    """Some of the segments of a filter, as rows (segment, size, bits). The highest ``bits`` bits of a key name its segment."""

    def __init__(self, bits: int, rows: list[tuple]) -> None:
        self.bits = bits
        # All segments lie one after the other, so that keys of all are looked up at once. Others have one bit, which is not set.
        self.held = np.concatenate([np.zeros(1, np.uint8), *(np.frombuffer(held, np.uint8) for *_, held in rows)])
        self.sizes, self.first_bits = np.ones(1 << bits, np.uint64), np.zeros(1 << bits, np.uint64)
        end = 8
        for segment, size, held in rows:
            self.sizes[segment], self.first_bits[segment] = size, end
            end += 8 * len(held)

    def steps(self, keys: np.ndarray) -> np.ndarray:
        """The step of each key whose segment is here; 0 for others. Sorted keys are found faster."""
        segments = (keys >> np.uint64(64 - self.bits)).astype(np.int32) if self.bits else np.zeros(len(keys), np.int32)
        steps, left, step = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 1
        while len(left) and step < 256:
            first, apart = _starts(keys[left], step)
            for _ in range(PROBES):
                own = segments[left]
                place = self.first_bits[own] + _place(first, self.sizes[own])
                held = self.held[place >> np.uint64(3)] << (place & np.uint64(7)).astype(np.uint8) & 128 > 0
                # Most keys that are not held go after the first probe.
                left, apart = left[held], apart[held]
                first = first[held] + apart
            steps[left] = step
            step += 1
        return steps


def look_up(part: FilterPart, distinct: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Steps of words, and of word pairs.

    A word of ``distinct``, which is sorted, has two: of its count, and of its count over
    what it leaves to other words. A pair holds the places of its words, as ``_pairs`` gives them.
    """
    before, word = distinct[pairs >> 32], distinct[pairs & 0xFFFFFFFF]
    keys = _pair_keys(before, _after(before, word))
    order = keys.argsort()
    steps = np.empty(len(keys), np.uint8)
    steps[order] = part.steps(keys[order])
    return np.stack([part.steps(distinct), part.steps(~distinct[::-1])[::-1]]), steps


def log_probability(words: np.ndarray, pairs: np.ndarray, steps: np.ndarray, total: int, kinds: int) -> np.ndarray:
    """log10 of the probability of each pair's second word after its first, given what ``look_up`` found.

    A pair has its share, less a discount, among the first word's followers. What
    all discounts and rare pairs leave goes to all words in proportion to their
    own probabilities, which mix their share of the text with a uniform one.
    """
    (count, left), pair = counts_of(words), counts_of(steps)
    own = (1 - UNIFORM_WEIGHT) * count / max(1, total) + UNIFORM_WEIGHT / (kinds + 1)
    rest = 1 / np.where(left > 0, left * STEP, 1)
    before, word = pairs >> 32, pairs & 0xFFFFFFFF
    share = np.where(pair > 0, LEAST_PAIRS * pair - DISCOUNT, 0) / np.maximum(1, count * STEP)[before]
    return np.log10(np.minimum(1, share + rest[before] * own[word]))


def _segment(entries: pa.Table) -> pa.Table:
    keys = entries["key"].to_numpy().view(np.uint64)
    built = CountFilter(keys, entries["count"].to_numpy())
    return pa.table({"segment": entries["segment"].slice(0, 1), "size": [int(built.size)], "bits": pa.array([built.bits.tobytes()], pa.binary())})


def _filter_parts(counts: DataFrame, texts: DataFrame) -> list[Callable[[], FilterPart]]:
    """The filter of all words, of frequent pairs, and of each word's count over what its pairs leave.

    That ratio is near 1 for most words, so a wrong answer of the filter does little harm.
    Its parts are gathered when they are called.
    """
    bits = bucket_bits(counts.agg(F.sum("n")).first()[0] or 0)
    counted = texts.mapInArrow(_pair_blocks(bits), "bucket long, c0 binary, c1 binary, c2 binary")
    pairs = durable(counted.groupBy("bucket").applyInArrow(_frequent_pairs, "before long, pair long, n long"))
    seen = pairs.groupBy(F.col("before").alias("word")).agg(F.sum(F.col("n") - DISCOUNT).alias("seen"))
    rest = seen.join(counts, "word").select(F.bitwise_not("word").alias("key"), (F.col("n") / (F.col("n") - F.col("seen"))).alias("count"))
    entries = counts.select(F.col("word").alias("key"), F.col("n").cast("double").alias("count")).unionByName(rest)
    entries = entries.unionByName(pairs.select(F.col("pair").alias("key"), (F.col("n") / LEAST_PAIRS).alias("count")))
    steps = 1 + F.floor(F.ln(F.greatest("count", F.lit(1.0))) / float(np.log(STEP)))
    entries = durable(entries)
    total = entries.agg(F.sum(steps)).first()[0] or 0
    bits = max(1, int(total // SEGMENT_ENTRIES).bit_length())
    segments, own = 1 << bits, F.shiftrightunsigned("key", 64 - bits).alias("segment")
    built = durable(
        entries.select(own, "key", "count").groupBy("segment").applyInArrow(_segment, "segment long, size long, bits binary")
    )
    width = max(1, segments * PART_ENTRIES // max(PART_ENTRIES, total))

    def part(first: int) -> FilterPart:
        rows = built.where(F.col("segment").between(first, first + width - 1)).toArrow()
        return FilterPart(bits, [*zip(rows["segment"].to_pylist(), rows["size"].to_pylist(), (b.as_buffer() for b in rows["bits"]))])

    return [partial(part, first) for first in range(0, segments, width)]


def exact_counts(held: tuple[np.ndarray, np.ndarray], tokens: np.ndarray) -> np.ndarray:
    """Exact counts of held words, 0 for others."""
    known, counts = held
    if not len(known):
        return np.zeros(len(tokens), np.int64)
    at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
    return np.where(known[at] == tokens, counts[at], 0)


def _pairs(at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each word with the one before it in its text, by their places ``at``; the first follows the end."""
    before = np.roll(at, 1)
    before[np.cumsum(sizes) - sizes] = at[np.cumsum(sizes) - 1]
    return before << 32 | at


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        distinct, at, _ = coded_words(batch.column(0), END)
        counts = np.bincount(at, minlength=len(distinct))
        held = counts > 0
        yield pa.RecordBatch.from_arrays([pa.array(distinct[held].view(np.int64)), pa.array(counts[held])], ["word", "n"])


def _pair_blocks(bits: int):
    """First words of all pairs, hashes of the pairs and their counts, in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            distinct, at, sizes = coded_words(batch.column(0), END)
            # Places follow the hashes, so the pairs of a block are sorted by their first words.
            pairs, counts = np.unique(_pairs(at, sizes), return_counts=True)
            before = distinct[pairs >> 32]
            after = _after(before, distinct[pairs & 0xFFFFFFFF])
            yield blocks(after >> np.uint64(64 - bits), before, after.astype(np.uint32), counts.astype(np.uint32))

    return run


def _frequent_pairs(counted: pa.Table) -> pa.Table:
    """Pairs of a bucket that occur often enough to be held."""
    before = unpacked(counted["c0"], np.uint64)
    keys = _pair_keys(before, unpacked(counted["c1"], np.uint32).astype(np.uint64))
    keys, first, at = np.unique(keys, return_index=True, return_inverse=True)
    counts = np.bincount(at, unpacked(counted["c2"], np.uint32), len(keys)).astype(np.int64)
    held = counts >= LEAST_PAIRS
    return pa.table({"before": before[first][held].view(np.int64), "pair": keys[held].view(np.int64), "n": counts[held]})


class _Found:
    """The words and word pairs of a batch of texts, and their steps in a part of the filter and the earlier ones."""

    def __init__(self, part: FilterPart, batch: pa.RecordBatch) -> None:
        self.distinct, self.at, self.sizes = coded_words(batch.column(1), END)
        self.pairs, self.place = np.unique(_pairs(self.at, self.sizes), return_inverse=True)
        self.words, self.steps = look_up(part, self.distinct, self.pairs)
        before = batch.column(2)
        if before[0].is_valid:
            earlier = np.concatenate([np.frombuffer(b, np.uint8).reshape(3, -1) for b in before.to_pylist()], 1)
            words, steps = np.zeros_like(self.words), np.zeros_like(self.steps)
            words[:, self.at], steps[self.place] = earlier[:2], earlier[2]
            self.words, self.steps = np.maximum(self.words, words), np.maximum(self.steps, steps)

    def by_text(self) -> list[bytes]:
        """Three rows of steps for each text, by token."""
        steps = np.vstack([self.words[:, self.at], self.steps[self.place]])
        return [part.tobytes() for part in np.split(steps, np.cumsum(self.sizes)[:-1], axis=1)]


def _look_up_rows(shared):
    """Rows with the steps that a part of the filter has added."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, BATCH_BYTES):
            if batch.num_rows:
                steps = pa.array(_Found(shared.value, batch).by_text(), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), steps], ["doc_id", "text", "steps"])

    return run


def _score_rows(shared, held, total: int, kinds: int):
    """Rows (doc_id, word, times, n_tokens, n_known, base, score): a text's totals, and its words to be looked up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "word", "times", "n_tokens", "n_known", "base", "score"]
        types = [pa.int64()] * 5 + [pa.float64()] * 2
        for batch in small_batches(batches, BATCH_BYTES):
            if not batch.num_rows:
                continue
            found = _Found(shared.value, batch)
            at, sizes = found.at, found.sizes
            first = np.cumsum(sizes) - sizes
            logs = log_probability(found.words, found.pairs, found.steps, total, kinds)
            counts = exact_counts(held.value, found.distinct)
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            known = np.add.reduceat((counts > 0).astype(np.int64)[at], first)
            base = np.add.reduceat(np.where(counts > 0, np.log10(counts + 1.0), 0.0)[at], first)
            none = np.zeros(len(ids), np.int64)
            totals = [ids, ids, none, sizes, known, base, np.add.reduceat(logs[found.place], first)]
            rare = (counts == 0)[at]
            owner = np.repeat(ids, sizes)[rare]
            none = np.zeros(len(owner), np.int64)
            rest = [owner, found.distinct[at[rare]].view(np.int64), none + 1, none, none, none, none]
            for columns in (totals, rest):
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(k.to_pandas_dtype()), k) for c, k in zip(columns, types)], names)

    return run


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probabilities of whole texts under a model of the texts in ``training``.

    Returns one row per id: ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score``
    (exact counts, add-one smoothed) and ``score``, that of the filtered model.
    Words are lower-cased (A-Z). Null and empty texts consist of their end alone.
    Rows with the same id count as one text, rows without an id are left out.
    Without any training text all probabilities are uniform.
    """
    context = docs.sparkSession.sparkContext
    texts = training.select(F.col(text_col).alias("text"))
    counts = durable(texts.mapInArrow(_word_rows, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    kinds, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    least = max(1, -(-tokens // HELD_SHARE))
    rows = counts.where(F.col("n") >= least).toPandas()
    words_held = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = words_held.argsort()
    held = context.broadcast((words_held[order], rows["n"].to_numpy(np.int64)[order]))
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("steps", F.lit(None).cast("binary"))
    *parts, last = _filter_parts(counts, texts)
    for part in parts:
        rows = durable(rows.mapInArrow(_look_up_rows(context.broadcast(part())), rows.schema))
    scored = (
        rows.mapInArrow(
            _score_rows(context.broadcast(last()), held, tokens, kinds), "doc_id long, word long, times long, n_tokens long, n_known long, base double, score double"
        )
        .join(counts.where(F.col("n") < least), "word", "left")
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_known"),
            F.sum(F.col("base") + F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("base"),
            F.sum("score").alias("score"),
        )
    )
    norm = float(np.log10(tokens + kinds + 1))
    return scored.select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * norm).alias("base_score"), "score",
    )
