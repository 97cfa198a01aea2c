"""Interleaving document sources in the order that meets their target weights.

Each source is cut into blocks of equal size. A source with weight w must have
its j-th block in the mix within the slots (j - 1) / w to j / w: these are the
block's release time and deadline. Taking, in each slot, the released block with
the earliest deadline meets all of them, so that at any point every source is
less than one block away from its share.

With whole-number weights this schedule repeats itself. One period of it is
worked out on the driver; Spark then places every document by arithmetic.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Slots of one period: weights are met to within one part in so many.
PERIOD = 1000
BLOCK_CHARS = 100_000
# Blocks in the stretch of a source that one window of the running sum covers.
STRETCH_BLOCKS = 10


def whole_shares(weights: dict[str, float], period: int) -> dict[str, int]:
    """``weights`` as slots of a period, at least one each, by largest remainder."""
    period = max(period, 2 * len(weights))
    total = sum(weights.values())
    exact = {s: (period - len(weights)) * w / total for s, w in weights.items()}
    shares = {s: 1 + int(x) for s, x in exact.items()}
    spare = period - sum(shares.values())
    for s in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))[:spare]:
        shares[s] += 1
    return shares


def period_slots(shares: dict[str, int]) -> list[tuple[str, int]]:
    """(source, slot) of one period, by earliest deadline among the released blocks."""
    period = sum(shares.values())
    waiting = [(0, s, 0) for s in sorted(shares)]
    ready: list[tuple[int, str, int]] = []
    slots = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, s, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * period // shares[s]), s, block))
        _, s, block = heapq.heappop(ready)
        slots.append((s, slot))
        if block + 1 < shares[s]:
            heapq.heappush(waiting, ((block + 1) * period // shares[s], s, block + 1))
    return slots


def mix(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block_chars: int = BLOCK_CHARS,
    period: int = PERIOD,
) -> DataFrame:
    """``docs`` with a struct column ``mix``: each document's source, block and slot in the mix.

    Reading the documents by ``mix.slot`` gives the mix. ``weights`` are the
    target shares of the sources by characters; without them, a source weighs
    the square root of its size, which lifts small sources. A source that
    ``weights`` leaves out gets the smallest weight given. No document is
    dropped or repeated: when a source ends, the others go on in proportion.

    Rows without a source form a source of their own, named "". Null and empty
    texts count as one character. Repeated rows are placed each time. Within a
    source, documents are in the order of a hash. A column already named ``mix``
    is replaced.
    """
    placed = docs.withColumns(
        {
            "_mix_source": F.coalesce(F.col(source_col).cast("string"), F.lit("")),
            "_mix_size": F.greatest(F.coalesce(F.char_length(text_col), F.lit(0)), F.lit(1)).cast("long"),
            "_mix_key": F.xxhash64(id_col, text_col),
        }
    )
    sizes = dict(map(tuple, placed.groupBy("_mix_source").agg(F.sum("_mix_size")).collect()))
    weights = weights or {s: n**0.5 for s, n in sizes.items()}
    shares = whole_shares({s: weights.get(s, min(weights.values())) for s in sizes}, period)
    slots: dict[str, list[int]] = {s: [] for s in shares}
    for s, slot in period_slots(shares):
        slots[s].append(slot)
    turns = docs.sparkSession.createDataFrame(list(slots.items()), "_mix_source string, _mix_slots array<long>")

    stretches = 1 + max(sizes.values(), default=0) // (STRETCH_BLOCKS * block_chars)
    placed = placed.withColumn("_mix_stretch", F.pmod("_mix_key", F.lit(stretches)))
    earlier = Window.partitionBy("_mix_source").orderBy("_mix_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("_mix_source", "_mix_stretch")
        .agg(F.sum("_mix_size").alias("size"))
        .select("_mix_source", "_mix_stretch", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("_mix_start"))
    )
    inside = (
        Window.partitionBy("_mix_source", "_mix_stretch")
        .orderBy("_mix_key", id_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    period = sum(shares.values())
    turn = F.col("_mix_block") % F.size("_mix_slots")
    cycle = F.floor(F.col("_mix_block") / F.size("_mix_slots"))
    return (
        placed.withColumn("_mix_inside", F.coalesce(F.sum("_mix_size").over(inside), F.lit(0)))
        .join(starts, ["_mix_source", "_mix_stretch"])
        .join(F.broadcast(turns), "_mix_source")
        .withColumn("_mix_block", F.floor((F.col("_mix_start") + F.col("_mix_inside")) / block_chars))
        .withColumn(
            "mix",
            F.struct(
                F.col("_mix_source").alias("source"),
                F.col("_mix_size").alias("size"),
                F.col("_mix_block").alias("block"),
                (cycle * period + F.get("_mix_slots", turn)).alias("slot"),
            ),
        )
        .select(*[c for c in docs.columns if c != "mix"], "mix")
    )


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """The documents of ``mix`` sorted by slot across all partitions, without the column ``mix``."""
    order = [F.col("mix.slot"), F.xxhash64(*[c for c in mixed.columns if c != "mix"])]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).drop("mix")
