"""Counting 64-bit keys in packed blocks, and a broadcast filter of keys.

The filter is built in Spark. It never misses a key and rarely lets others pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.session import durable

# Bits for each key, and at most. A larger set lets more other keys pass.
KEY_BITS, MAX_BITS = 16, 1 << 31
# Keys that are counted together.
BUCKET_KEYS = 1_000_000


def build_filter(keys: DataFrame) -> np.ndarray:
    """A Bloom filter with two probes for the keys in the first column, each given once."""
    keys = durable(keys.toDF("key"))
    size = min(MAX_BITS, 1 << max(16, (KEY_BITS * keys.count()).bit_length()))
    probes = F.array(F.col("key"), F.shiftrightunsigned("key", 32)).alias("probes")
    bit = F.col("probe").bitwiseAND(F.lit(size - 1))
    rows = (
        keys.select(F.explode(probes).alias("probe"))
        .groupBy(F.shiftright(bit, 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(probe & 63 as int))")).alias("bits"))
        .toPandas()
    )
    bits = np.zeros(size >> 6, np.int64)
    bits[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return bits.view(np.uint64)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key (unsigned) whether it may be in the filter."""
    found = np.ones(len(keys), bool)
    for probe in (keys, keys >> np.uint64(32)):
        at = probe & np.uint64(64 * len(bits) - 1)
        found &= (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1
    return found


def blocks(buckets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket, with its values of each column packed as bytes. Rows of single keys would take several times the space."""
    order = buckets.argsort(kind="stable")
    names, start = np.unique(buckets[order], return_index=True)
    packed = [pa.array([part.tobytes() for part in np.split(c[order], start[1:])][: len(names)], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(names.astype(np.int64)), *packed], ["bucket", *(f"c{i}" for i in range(len(columns)))])


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The values of all blocks of a column."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def bucket_bits(keys: int) -> int:
    """Highest bits of a key that name its bucket, so that a bucket has about ``BUCKET_KEYS`` of so many keys."""
    return min(31, max(1, int(keys // BUCKET_KEYS).bit_length()))
