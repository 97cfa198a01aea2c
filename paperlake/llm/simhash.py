"""Near-duplicate documents by SimHash and a binary trie self-join.

Every text gets a 64-bit fingerprint: each bit is the majority vote of that bit
over the hashes of the text's word shingles. Texts whose fingerprints differ in
few bits are near-duplicates.

The links are found by walking a binary trie of the fingerprints against itself:
pairs of nodes go down together, the bits in which they differ add up, and a
pair is dropped as soon as the sum exceeds the error budget. To spread the walk
over tasks, the fingerprint is cut into one block more than the budget has bits.
Two linked fingerprints then agree in at least one block, so it is enough to
build one trie for every value of every block, with that block at its root.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.words import small_batches, words
from paperlake.operators.components import connected_components
from paperlake.session import durable

SHINGLE_SEED = 42
# Node pairs of the trie that one step of the walk holds at a time.
WALK_PAIRS = 1 << 20


def simhash(text: str | None, shingle_words: int) -> int:
    """The text's 64-bit fingerprint, unsigned; 0 for a text without words.

    Words are lower-cased (A-Z). A text with fewer words than a shingle counts
    as one shingle. Repeated shingles vote each time.
    """
    tokens = words(text, lower=True)
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(tokens))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(tokens) - width + 1].tolist(), ends[width - 1 :].tolist())
    votes = np.fromiter((digest(joined[a:b], SHINGLE_SEED) for a, b in spans), np.uint64, len(tokens) - width + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(votes), 1 << 16):
        part = votes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int32)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > len(votes)))


def _fingerprint_rows(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = np.array([simhash(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return run


def trie_links(prints: np.ndarray, shared: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among sorted, distinct fingerprints that agree in their first ``shared`` bits.

    Returns positions (a, b) that differ in at most ``max_bits`` bits. They connect
    all that is linked, but are not every pair: neighbours in sorted order within
    the budget form runs, and node pairs inside one run are connected already, so
    the walk skips them. A dense group of copies thus costs no more than others.
    """
    near = np.bitwise_count(prints[1:] ^ prints[:-1]) <= max_bits
    first = np.flatnonzero(near)
    found_a, found_b = [first], [first + 1]
    run = np.concatenate([[0], np.cumsum(~near)])
    root = prints >> np.uint64(64 - shared)
    low = np.flatnonzero(np.concatenate([[True], root[1:] != root[:-1]]))
    high = np.append(low[1:], len(prints))
    todo = [(shared, part, part, np.zeros(len(part[0]), np.int8)) for part in _slices(low, high)]
    while todo:
        depth, (a_low, a_high), (b_low, b_high), wrong = todo.pop()
        open_ = run[a_low] != run[b_high - 1]
        single = open_ & (a_high - a_low == 1) & (b_high - b_low == 1)
        a, b = a_low[single], b_low[single]
        linked = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        found_a.append(a[linked])
        found_b.append(b[linked])
        open_ &= ~single
        a_low, a_high, b_low, b_high, wrong = (x[open_] for x in (a_low, a_high, b_low, b_high, wrong))
        if not len(a_low):
            continue
        begin, end = a_low.min(), b_high.max()
        zeros = np.concatenate([[0], np.cumsum((prints[begin:end] >> np.uint64(63 - depth)) & np.uint64(1) == 0)])
        a_mid = a_low + zeros[a_high - begin] - zeros[a_low - begin]
        b_mid = b_low + zeros[b_high - begin] - zeros[b_low - begin]
        other = a_low != b_low
        children = [
            (a_low, a_mid, b_low, b_mid, wrong, None),
            (a_mid, a_high, b_mid, b_high, wrong, None),
            (a_low, a_mid, b_mid, b_high, wrong + 1, None),
            (a_mid, a_high, b_low, b_mid, wrong + 1, other),
        ]
        kept = []
        for c_low, c_high, d_low, d_high, bits, only in children:
            keep = (c_low < c_high) & (d_low < d_high) & (bits <= max_bits)
            keep = keep if only is None else keep & only
            kept.append([x[keep] for x in (c_low, c_high, d_low, d_high, bits)])
        c_low, c_high, d_low, d_high, bits = (np.concatenate(x) for x in zip(*kept))
        for at in range(0, len(bits), WALK_PAIRS):
            cut = slice(at, at + WALK_PAIRS)
            todo.append((depth + 1, (c_low[cut], c_high[cut]), (d_low[cut], d_high[cut]), bits[cut]))
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    _, once = np.unique(np.minimum(run[a], run[b]) * (len(prints) + 1) + np.maximum(run[a], run[b]), return_index=True)
    inside = run[a] == run[b]
    return np.concatenate([a[inside], a[once]]), np.concatenate([b[inside], b[once]])


def _slices(low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The root nodes in stretches whose walks stay small."""
    work = np.cumsum((high - low).astype(np.float64) ** 2)
    cuts = np.searchsorted(work, np.arange(WALK_PAIRS, work[-1] if len(work) else 0, WALK_PAIRS))
    for part in np.split(np.arange(len(low)), np.unique(cuts)):
        if len(part):
            yield low[part], high[part]


def _link_rows(widths: list[int], max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (given := list(batches)):
            return
        rows = pa.Table.from_batches(given)
        block, turned, ids = (rows.column(c).to_numpy() for c in ("block", "turned", "doc_id"))
        turned = turned.view(np.uint64)
        for i, width in enumerate(widths):
            at = np.flatnonzero(block == i)
            at = at[np.argsort(turned[at], kind="stable")]
            if len(at) > 1:
                a, b = trie_links(turned[at], width, max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(ids[at][a]), pa.array(ids[at][b])], ["a", "b"])

    return run


def similar_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect the ids of all fingerprints within ``max_bits`` of each other.

    ``prints`` has a distinct ``print`` and a ``doc_id`` per row.
    """
    starts = [round(i * 64 / (max_bits + 1)) for i in range(max_bits + 2)]
    widths = [b - a for a, b in zip(starts, starts[1:])]
    turned = [
        F.struct(
            F.lit(i).alias("block"),
            F.shiftleft("print", at).bitwiseOR(F.shiftrightunsigned("print", (64 - at) % 64)).alias("turned"),
            F.shiftrightunsigned(F.shiftleft("print", at), 64 - width).alias("value"),
        )
        for i, (at, width) in enumerate(zip(starts, widths))
    ]
    return (
        prints.select("doc_id", F.explode(F.array(*turned)).alias("t"))
        .select("doc_id", "t.*")
        .repartition("block", "value")
        .select("block", "turned", "doc_id")
        .mapInArrow(_link_rows(widths, max_bits), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``print`` (the fingerprint as a
    signed long) and ``component_id``, the smallest id of the document's group.
    Texts that are null or have no word share the fingerprint 0 and so one group.
    A row without an id gets its group's component, or null if no row there has
    an id. Repeated rows come back as often as they occur. Other columns of
    ``docs`` are not read.
    """
    prints = durable(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
            _fingerprint_rows(shingle_words), "doc_id long, print long"
        )
    )
    first = durable(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    links = similar_prints(first.where("first_id IS NOT NULL").select(F.col("first_id").alias("doc_id"), "print"), max_bits)
    groups = connected_components(links)
    labels = durable(
        first.join(groups, F.col("first_id") == F.col("node"), "left").select(
            "print", F.coalesce("component", "first_id").alias("component_id")
        )
    )
    return prints.join(labels, "print").select("doc_id", "print", "component_id")
