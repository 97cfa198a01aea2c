"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

The rows of a group ascend by id and are the leaves of the group's tree. Every
two consecutive nodes become the digest of both, until one is left. The tops of
all groups form one more tree in the same way, whose top is the root.

Trees are built in aligned blocks, one per task, and the tops of the blocks form
blocks again. Trees are persistent: a row received with other contents makes a
new version of its block that shares every untouched node and copies only the
leaf's ancestors. The version goes on above the block along the ancestors that
came down with it, so no task ever holds more than one block.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlake.session import broadcast_if_small, durable

# Consecutive nodes that become one.
RUN = 2
# Height of a block's tree, and so the number of its leaves.
BLOCK_HEIGHT = 8
BLOCK = RUN**BLOCK_HEIGHT

_PATH = "path array<struct<before: string, after: string>>"
_NODE = "tree string, place long, size long, digest string"
_ABOVE = f"tree string, place long, {_PATH}, subroot string, root string"


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and the value, or a dash for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


class BlockTree:
    """The persistent tree of one block. Nodes are numbered and never change.

    A block that holds a whole tree ends where one node is left; others have the
    full height, so that their tops are nodes of the same level.
    """

    def __init__(self, leaves: list[str], whole: bool) -> None:
        self.digests = list(leaves)
        self.children: list[list[int]] = [[] for _ in leaves]
        self.levels = [list(range(len(leaves)))]
        while len(self.levels[-1]) > 1 or not whole and len(self.levels) <= BLOCK_HEIGHT:
            below = self.levels[-1]
            self.levels.append([self._join(below[i : i + RUN]) for i in range(0, len(below), RUN)])

    def _join(self, children: list[int]) -> int:
        self.digests.append(digest(*[self.digests[c] for c in children]))
        self.children.append(children)
        return len(self.digests) - 1

    @property
    def top(self) -> str:
        return self.digests[self.levels[-1][0]]

    def replaced(self, place: int, leaf: str) -> str:
        """The top of a new version in which the leaf at ``place`` is another."""
        self.digests.append(leaf)
        self.children.append([])
        node = len(self.digests) - 1
        for level in self.levels[1:]:
            place, at = divmod(place, RUN)
            run = self.children[level[place]]
            node = self._join([*run[:at], node, *run[at + 1 :]])
        return self.digests[node]

    def path(self, place: int) -> list[dict[str, str]]:
        """The digests before and after a leaf and each of its ancestors, within their runs."""
        out = []
        for level in self.levels[1:]:
            place, at = divmod(place, RUN)
            run = [self.digests[c] for c in self.children[level[place]]]
            out.append({"before": "".join(run[:at]), "after": "".join(run[at + 1 :])})
        return out


def _block_tree(nodes: pa.Table) -> BlockTree:
    return BlockTree(nodes["digest"].to_pylist(), whole=nodes["size"][0].as_py() <= BLOCK)


def _tops(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    first = nodes.slice(0, 1).to_pylist()[0]
    top = first | {"place": first["place"] // BLOCK, "size": -(-first["size"] // BLOCK), "digest": _block_tree(nodes).top}
    return pa.Table.from_pylist([{k: top[k] for k in ("tree", "place", "size", "digest")}])


def _paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """What stands above each node of a block, given what stands above the block."""
    nodes, over = nodes.sort_by("place"), above.to_pylist()[0]
    tree = _block_tree(nodes)
    rows = [
        over | {"place": place, "path": tree.path(i) + over["path"]} for i, place in enumerate(nodes["place"].to_pylist())
    ]
    return pa.Table.from_pylist(rows, schema=above.schema)


def _proofs(leaves: pa.Table, above: pa.Table) -> pa.Table:
    """Proof of every leaf of a block, and the root that follows from the leaf as received."""
    leaves, over = leaves.sort_by("place"), above.to_pylist()[0]
    tree = _block_tree(leaves)
    proofs, folded = [], []
    for place, leaf in enumerate(leaves["received"].to_pylist()):
        proofs.append(digest(*[p["before"] + p["after"] for p in tree.path(place) + over["path"]]))
        top = tree.replaced(place, leaf)
        for p in over["path"]:
            top = digest(p["before"], top, p["after"])
        folded.append(top)
    count = len(proofs)
    return pa.table(
        {
            "id": leaves["id"], "leaf": leaves["digest"],
            "subroot": pa.array([over["subroot"]] * count), "root": pa.array([over["root"]] * count),
            "proof": pa.array(proofs), "folded_root": pa.array(folded),
        }
    )


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in their tree, from 0, and the tree's ``size``.

    Rows are sorted as a whole and stored, so that a row's number and those of
    the rows before it in the tree follow from one count per task and tree.
    """
    stored = durable(rows.orderBy("tree", *order)).withColumn("at", F.monotonically_increasing_id())
    stored = stored.withColumn("task", F.shiftright("at", 33))
    runs = stored.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")
    runs = broadcast_if_small(durable(runs.select("tree", "task", before.alias("before"), F.sum("n").over(tree).alias("size"))))
    return stored.join(runs, ["tree", "task"]).withColumn("place", F.col("at") + F.col("before")).drop("at", "task", "before")


def _block(place: str = "place") -> Column:
    return F.floor(F.col(place) / BLOCK).alias("block")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Nodes of every level of blocks, up to the one where each tree has a single node."""
    levels = [nodes]
    size = nodes.agg(F.max("size")).first()[0] or 1
    while size > 1:
        levels.append(durable(levels[-1].groupBy("tree", _block()).applyInArrow(_tops, _NODE)))
        size = -(-size // BLOCK)
    return levels


def _descend(levels: list[DataFrame], above: DataFrame, function, schema: str) -> DataFrame:
    """Hand what stands above the trees down to their lowest blocks, where ``function`` takes it."""
    for nodes in reversed(levels):
        lowest = nodes is levels[0]
        above = nodes.groupBy("tree", _block()).cogroup(above.groupBy("tree", F.col("place").alias("block"))).applyInArrow(
            function if lowest else _paths, schema if lowest else _ABOVE
        )
    return above


def verify(rows: DataFrame) -> DataFrame:
    """The manifest of ``rows``, and whether each row as received still leads to its root.

    ``rows`` has the columns ``id`` (integer), ``group`` (string), ``leaf`` and
    ``received``: digests of the row as it was and as it came (see
    ``leaf_digest``). Other columns are not read. Returns ``id``, ``leaf``,
    ``subroot`` (top of the group's tree), ``root``, ``proof`` (digest of the
    siblings of the leaf and of its ancestors, upwards and left to right),
    ``folded_root`` (the root that the received leaf leads to) and ``verified``.

    Groups are ordered by their UTF-8 bytes, the null group first. Within a group
    rows without an id come first, and rows with equal ids are ordered by leaf.
    Repeated rows are leaves of their own. Without rows there is no result.
    """
    # A prefix keeps the null group apart from the empty one, and before it.
    tree = F.coalesce(F.concat(F.lit(":"), "group"), F.lit(""))
    leaves = _placed(rows.select(tree.alias("tree"), F.col("id").cast("long"), F.col("leaf").alias("digest"), "received"), "id", "digest")
    levels = _levels(leaves)
    tops = levels[-1].select("tree", "digest")
    groups = durable(_placed(tops.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), "group"))
    group_levels = _levels(groups)
    root = group_levels[-1].select(
        "tree", F.lit(0).cast("long").alias("place"), F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("path"),
        F.lit("").alias("subroot"), F.col("digest").alias("root"),
    )
    paths = _descend(group_levels, root, _paths, _ABOVE)
    above = groups.join(paths.select("place", "path", "root"), "place").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"), "root"
    )
    schema = "id long, leaf string, subroot string, root string, proof string, folded_root string"
    return _descend(levels, durable(above), _proofs, schema).withColumn("verified", F.col("folded_root") == F.col("root"))
