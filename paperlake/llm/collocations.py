"""Collocations: word sequences that occur together more often than their parts suggest.

Counts come from the suffix tree of the whole corpus, cut off at the length of
the longest phrase. The tree is never built as a whole. It is divided by
prefixes: one word, or more where a prefix is too frequent for one task's
memory. Prefixes are put together in groups of about that size, the suffixes of
each group are brought together, and each group builds its part of the tree by
itself. How often a phrase occurs is the total of the leaves below its node.

A phrase is never more frequent than the shorter ones in it. So pairs, then
phrases of three words and so on first go through a sieve: their hashes are
counted, and suffixes end before the first phrase that is surely too rare.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlake.llm.key_filter import blocks, bucket_bits, build_filter, may_hold, unpacked
from paperlake.llm.words import small_batches
from paperlake.session import durable

# Suffixes that the part of the tree in one task may stand for.
GROUP_SUFFIXES = 100_000
# Prefixes that may be too frequent for a group, at most. A larger corpus gets larger groups.
LONG_PREFIXES = 1_000_000

_ENDS = b".,;:!?\n\x0b\x0c\r"
# A full stop ends every piece, so it cannot be part of a word.
_PIECES = bytes(b"."[0] if b in _ENDS else b for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def phrase_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words of a text in UTF-8, with a full stop after every piece."""
    raw = (text or "").encode("utf-8", "surrogatepass").lower().translate(_PIECES)
    return [*raw.replace(b".", b" . ").split(), b"."]


def _coded(tokens: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Distinct words, and each token's place among them. The full stop has number 0."""
    numbers = {b".": 0}
    coded = np.fromiter((numbers.setdefault(w, len(numbers)) for w in tokens), np.int32, len(tokens))
    return list(numbers), coded


def _starts(rows: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the one before."""
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]).any(1)
    return np.flatnonzero(new)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of each language in a batch."""
    for batch in small_batches(batches, 4 << 20):
        found: dict[str, list[bytes]] = {}
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            found.setdefault(lang, []).extend(phrase_words(text))
        yield from found.items()


def _hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _keys(hashes: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    """A hash of every prefix, given those of its words."""
    keys = np.zeros(len(prefixes), np.uint64)
    for column in prefixes.T:
        keys = (keys ^ hashes[column]) * _MIX
        keys ^= keys >> np.uint64(29)
    return keys


def _joined(columns: list[pa.Array]) -> pa.Array:
    """The words of each row as one text."""
    return reduce(lambda a, b: pc.binary_join_element_wise(a, b, " "), columns)


def _sieve_key(keys: np.ndarray, bits: int) -> np.ndarray:
    """The bucket of a hash and its lowest 32 bits. Phrases that share them count as one in the sieve."""
    return keys >> np.uint64(64 - bits) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)


def _going_on(hashes: np.ndarray, coded: np.ndarray, depth: int, sieves: list[np.ndarray], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 2 to ``depth`` words, the hash of the phrase at each token, and whether it may be frequent and lies in one piece."""
    keys, padded, going = _keys(hashes, coded[:, None]), np.append(coded, np.zeros(depth, coded.dtype)), coded > 0
    for words in range(2, depth + 1):
        last = padded[words - 1 : words - 1 + len(coded)]
        keys = (keys ^ hashes[last]) * _MIX
        keys ^= keys >> np.uint64(29)
        going = going & np.append(going[1:], False) & (last > 0)
        if words - 2 < len(sieves):
            at = np.flatnonzero(going)
            going[at] = may_hold(sieves[words - 2], _sieve_key(keys[at], bits))
        yield keys, going


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, tokens in _by_language(batches):
        words, coded = _coded(tokens)
        counts = np.bincount(coded, minlength=len(words))[1:]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(counts), pa.string()), pa.array(words[1:], pa.binary()).cast(pa.string()), pa.array(counts)],
            ["lang", "phrase", "n"],
        )


def _count_phrases(depth: int, sieves, bits: int):
    """Hashes of all phrases of ``depth`` words that may be frequent, with their counts, in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, tokens in _by_language(batches):
            words, coded = _coded(tokens)
            *_, (keys, going) = _going_on(_hashes(lang, words), coded, depth, sieves.value, bits)
            found, counts = np.unique(_sieve_key(keys[going], bits), return_counts=True)
            yield blocks(found >> np.uint64(32), found.astype(np.uint32), counts.astype(np.uint32))

    return run


def _frequent_phrases(least: int):
    def run(counted: pa.Table) -> pa.Table:
        keys, at = np.unique(unpacked(counted["c0"], np.uint32), return_inverse=True)
        counts = np.bincount(at, unpacked(counted["c1"], np.uint32), len(keys)).astype(np.int64)
        keys = keys[counts >= least].astype(np.int64) | counted["bucket"][0].as_py() << 32
        return pa.table({"key": keys, "n": counts[counts >= least]})

    return run


def _group_suffixes(depth: int, shared, bits: int, groups: int):
    """Distinct suffixes of 2 to ``depth`` words without rare phrases, how often each occurs, and the group of its prefix.

    ``size`` is the number of words in the prefix. Suffixes that end early are filled up with empty words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sieves, long = shared.value
        for lang, tokens in _by_language(batches):
            words, coded = _coded(tokens)
            hashes = _hashes(lang, words)
            going = [g for _, g in _going_on(hashes, coded, depth, sieves, bits)]
            start = np.flatnonzero(going[0])
            rows = [coded[start], coded[start + 1]]
            for step in range(2, depth):
                rows.append(np.where(going[step - 1][start], coded[np.minimum(start + step, len(coded) - 1)], 0))
            rows = np.stack(rows, 1)
            rows = rows[np.lexsort(rows.T[::-1])]
            first = _starts(rows)
            counts, rows = np.diff(np.append(first, len(rows))), rows[first]
            keys, size = _keys(hashes, rows[:, :1]), np.ones(len(rows), np.int32)
            for more in range(2, depth + 1):
                longer = (size == more - 1) & np.isin(_sieve_key(keys, bits), long)
                keys[longer], size[longer] = _keys(hashes, rows[longer, :more]), more
            named = pa.array([b"", *words[1:]], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array((keys % np.uint64(groups)).astype(np.int64)), pa.array([lang] * len(rows), pa.string()), pa.array(size),
                 pa.array(counts), _joined([named.take(pa.array(c)) for c in rows.T])],
                ["group", "lang", "size", "n", "suffix"],
            )

    return run


def _subtree(depth: int, least: int):
    """Phrases at the nodes of one group's part of the tree, with the totals of their leaves."""

    def run(suffixes: pa.Table) -> pa.Table:
        suffixes = suffixes.combine_chunks()
        parts = pc.split_pattern(suffixes["suffix"].combine_chunks(), " ").flatten()
        columns = [parts.take(pa.array(np.arange(i, len(parts), depth))) for i in range(depth)]
        coded = [c.dictionary_encode() for c in (suffixes["lang"].combine_chunks(), *columns)]
        rows = np.stack([c.indices.to_numpy(zero_copy_only=False) for c in coded], 1)
        order = np.lexsort(rows.T[::-1])
        rows, counts, size = rows[order], suffixes["n"].to_numpy()[order], suffixes["size"].to_numpy()[order]
        out = []
        for words in range(2, depth + 1):
            start = _starts(rows[:, : words + 1])
            total = np.add.reduceat(counts, start)
            own = columns[words - 1].take(pa.array(order[start]))
            # A node above the group's prefix has leaves in other groups, too, so it stays whatever its total here.
            keep = ((total >= least) | (size[start] > words)) & pc.not_equal(own, "").to_numpy(zero_copy_only=False).astype(bool)
            at = pa.array(order[start[keep]])
            phrases = _joined([c.take(at) for c in columns[:words]])
            out.append(pa.table({"lang": suffixes["lang"].take(at), "phrase": phrases, "n": total[keep]}))
        return pa.concat_tables(out)

    return run


def phrase_counts(texts: DataFrame, depth: int, least: int) -> DataFrame:
    """Phrases (lang, phrase, n) of up to ``depth`` words: all words, and longer ones that occur ``least`` times.

    ``texts`` has the columns ``lang``, not null, and ``text``.
    """
    kind = "lang string, phrase string, n long"
    words = durable(texts.mapInArrow(_count_words, kind).groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    total = words.agg(F.sum("n")).first()[0] or 0
    suffixes, bits = max(GROUP_SUFFIXES, 4 * total // LONG_PREFIXES), bucket_bits(total)
    context, sieves = texts.sparkSession.sparkContext, []
    long = [_keys(_hashes(r.lang, [r.phrase.encode()]), np.zeros((1, 1), int)) for r in words.where(F.col("n") > suffixes // 4).collect()]
    long = [_sieve_key(k, bits) for k in long]
    for size in range(2, depth + 1):
        counted = texts.mapInArrow(_count_phrases(size, context.broadcast(sieves), bits), "bucket long, c0 binary, c1 binary")
        frequent = durable(counted.groupBy("bucket").applyInArrow(_frequent_phrases(least), "key long, n long"))
        rows = frequent.where(F.col("n") > suffixes // 4).select("key").collect()
        long.append(np.array([r.key for r in rows], np.int64).view(np.uint64))
        sieves = [*sieves, build_filter(frequent.select("key"))]
    shared = context.broadcast((sieves, np.concatenate(long)))
    schema = "group long, lang string, size int, n long, suffix string"
    nodes = (
        texts.mapInArrow(_group_suffixes(depth, shared, bits, max(1, total // suffixes)), schema)
        .groupBy("group", "lang", "size", "suffix")
        .agg(F.sum("n").alias("n"))
        .groupBy("group")
        .applyInArrow(_subtree(depth, least), kind)
        .groupBy("lang", "phrase")
        .agg(F.sum("n").alias("n"))
    )
    return words.unionByName(nodes.where(F.col("n") >= least))


def _part(first: Column | int, words: Column | int) -> Column:
    return F.array_join(F.slice("words", first, words), " ")


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_words: int = 3,
    least: int = 10,
    share: int = 50,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` collocations of each language: phrases of 2 to ``max_words`` words that occur ``least`` times.

    A phrase scores floor(1000000 * a * a / (l * r)), where a is how often it
    occurs, and l and r how often its two parts do at the cut with the lowest
    score. It goes if a longer one that contains it occurs in ``share`` percent
    of its places or more. Returns ``lang``, ``rank`` (from 1, by score, then a,
    then phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words in the language)
    and ``score``.

    Words are lower-cased (A-Z) and end at spaces and tabs. No phrase runs over a
    line break or one of ``.,;:!?``. Null and empty texts have no words. Texts
    without a language count as ``und``. Repeated rows count each time.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = durable(phrase_counts(texts, max_words, least).withColumn("words", F.split("phrase", " ")))
    total = counts.where(F.size("words") == 1).groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") >= least)
    phrases = frequent.where(F.size("words") > 1).withColumnRenamed("n", "a")
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.size("words")).alias("right")
    )
    parts = frequent.select("lang", F.col("phrase").alias("part"), "n")
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(parts.select("lang", F.col("part").alias(side), F.col("n").alias(name)), ["lang", side])
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    cut = cut.withColumn("score", F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), l * r))
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = phrases.select("lang", "words", "a", F.explode(F.sequence(F.lit(2), F.size("words"))).alias("size")).where("size < size(words)")
    inner = inner.select("lang", "words", "a", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    covered = inner.groupBy("lang", _part(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    left = scored.join(covered, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(total), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
