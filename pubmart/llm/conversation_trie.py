"""What conversations have in common at their start, as a trie of turns.

Every turn gets an id of 16 bytes, a digest of its role and text, and a
conversation is the string of its turns' ids. These strings are sorted and
dealt out in ranges, so a beginning that very many conversations share is
spread over many tasks. Each range becomes an adaptive radix tree. Where paths
branch within an id, or run on for many turns without a branch, the tree has
its own nodes; only depths at which a turn ends are reported.

A beginning that reaches over the edge of a range appears in both. A range
knows the strings next to it, so it can tell such nodes, and count what it
shares with the range before only once. Their figures add up; all other nodes
are complete where they are.

Defined results: null roles and texts count as empty ones; turns come in the
order of their number, nulls first, and of their ids where numbers are equal;
repeated rows are turns of their own; an empty table has no nodes. A
conversation is handled as a whole, in about 40 bytes a turn, however long its
texts are.
"""

from __future__ import annotations

import hashlib
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubmart.llm.common import WORD, text_of
from pubmart.llm.radix_tree import Node, common_length, insert
from pubmart.session import Workspace

WIDTH = 16


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation as (``conv_id``, ``key``, ``words``): its turns' ids in a row, and their numbers of words."""
    role = text_of("role")
    code = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text_of()))
    words = F.size(F.regexp_extract_all(text_of(), F.lit(WORD), F.lit(0)))
    coded = turns.select("conv_id", F.struct("turn", code.alias("code"), words.alias("words")).alias("item"))
    if conversations is not None:
        coded = coded.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    listed = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    return listed.select("conv_id", F.unhex(F.array_join("items.code", "")).alias("key"), F.col("items.words").alias("words"))


def _paths(key: bytes, depth: int) -> list[bytes]:
    """Digests that name the nodes on a key's path, from the root to ``depth``."""
    turns = (key[i * WIDTH : (i + 1) * WIDTH] for i in range(depth))
    return list(accumulate(turns, lambda path, turn: hashlib.md5(path + turn).digest(), initial=b"root"))


def _shared(one: bytes | None, two: bytes) -> int:
    """Depth to which two neighbouring keys run together; -1 without a neighbour."""
    return -1 if one is None else common_length(one, two) // WIDTH


class _Range:
    """The nodes of one range of sorted keys."""

    def __init__(self, rows: pa.Table):
        side = rows.column("side").to_pylist()
        keys, ids = rows.column("key").to_pylist(), rows.column("conv_id").to_pylist()
        order = sorted((i for i, s in enumerate(side) if not s), key=lambda i: (keys[i], ids[i]))
        edge = {s: keys[i] for i, s in enumerate(side) if s}
        words = rows.column("words")
        self._words = lambda number, turn: words[order[number]][turn].as_py()
        first, self._last = keys[order[0]], len(order) - 1
        self._before, self._after = _shared(edge.get(-1), first), _shared(edge.get(1), keys[order[-1]])
        self._first_paths, self._last_paths = _paths(first, self._before), _paths(keys[order[-1]], self._after)
        self.root = Node(b"", 0, ids[order[0]])
        for number, i in enumerate(order):
            insert(self.root, keys[i], number, ids[i])

    def path(self, node: Node, depth: int) -> bytes | None:
        """The name of a trie node that neighbouring ranges have as well."""
        if self.counted_before(node, depth):
            return self._first_paths[depth]
        return self._last_paths[depth] if self.goes_on(node, depth) else None

    def counted_before(self, node: Node, depth: int) -> bool:
        return node.first == 0 and depth <= self._before

    def goes_on(self, node: Node, depth: int) -> bool:
        return node.last == self._last and depth <= self._after

    def nodes(self) -> list[dict]:
        """All trie nodes: one for every depth at which a turn ends within a tree node's label."""
        tour, todo = [], [(self.root, -1, 0, None, None)]
        while todo:
            node, above, start, parent, parent_path = todo.pop()
            end = start + len(node.label)
            tour.append((node, above, start, end, parent, parent_path))
            if end // WIDTH > start // WIDTH or above < 0:
                path = self.path(node, end // WIDTH)
                parent, parent_path = (node.least if path is None else None), path
            todo += [(child, len(tour) - 1, end, parent, parent_path) for child in node.children()]
        out, totals = [], [[0, 0, 0] for _ in tour]
        for at in range(len(tour) - 1, -1, -1):
            node, above, start, end, parent, parent_path = tour[at]
            children, leaves, saved = totals[at]
            top = 0 if above < 0 else start // WIDTH + 1
            for depth in range(end // WIDTH, top - 1, -1):
                stops = depth * WIDTH == end
                words = self._words(node.first, depth - 1) if depth else 0
                again = self.counted_before(node, depth)
                leaves += stops and not node.used and not self.goes_on(node, depth)
                saved += words * (node.count - (not again))
                upper = self.path(node, depth - 1) if depth > top else parent_path
                out.append(
                    {
                        "depth": depth,
                        "conv_id": node.least,
                        "parent": (node.least if upper is None else None) if depth > top else parent,
                        "path": self.path(node, depth),
                        "parent_path": upper,
                        "n_convs": node.count,
                        "n_children": children,
                        "n_leaves": leaves,
                        "saved": saved,
                        "ends": ",".join(map(str, node.ends)) if stops and node.ends else None,
                    }
                )
                children = int(not again)
            if above >= 0:
                totals[above] = [a + b for a, b in zip(totals[above], (children, leaves, saved))]
        return out


def prefix_nodes(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of conversations, down to whole ones, as a node of their trie.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``;
    ``conversations`` may name ids (``conv_id``) that have no turns. A node
    has its ``depth`` in turns, the smallest ``conv_id`` below it and that of
    its ``parent``, the number of conversations (``n_convs``), of children and
    of childless nodes at or below it (``n_leaves``), the words that storing
    each shared turn once would save at or below it (``saved``), and ``ends``,
    the ids of the conversations that end there, in order and comma-joined.
    """
    work = Workspace(spark)
    listed = work.put("sequences", sequences(turns, conversations))
    ranges = listed.repartitionByRange("key", "conv_id").withColumn("range", F.spark_partition_id())
    ranges = work.put("ranges", ranges.withColumn("side", F.lit(0)))

    edges = ranges.groupBy("range").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    in_order = Window.orderBy("range")
    edges = edges.select("range", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after"))
    beside = edges.select("range", F.lit(-1).alias("side"), F.col("before").alias("key")).union(
        edges.select("range", F.lit(1), "after")
    )
    beside = beside.where("key IS NOT NULL")

    kind = turns.schema["conv_id"].dataType.simpleString()
    numbers = ("n_convs", "n_children", "n_leaves", "saved")
    columns = f"range int, depth int, conv_id {kind}, parent {kind}, path binary, parent_path binary, ends string"

    def build(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        id_type = rows.schema.field("conv_id").type
        kinds = [pa.int32(), pa.int32(), id_type, id_type, pa.binary(), pa.binary(), pa.string()] + [pa.int64()] * 4
        names = [part.split()[0] for part in columns.split(", ")] + list(numbers)
        found = [{"range": key[0].as_py(), **node} for node in _Range(rows).nodes()]
        return pa.Table.from_pylist(found, pa.schema(list(zip(names, kinds))))

    dealt = ranges.unionByName(beside, allowMissingColumns=True).groupBy("range")
    nodes = work.put("nodes", dealt.applyInArrow(build, ", ".join([columns, *[f"{n} bigint" for n in numbers]])))

    ended = F.sort_array(F.collect_list(F.when(F.col("ends").isNotNull(), F.struct("range", "ends"))))
    shared = nodes.where("path IS NOT NULL").groupBy("path").agg(
        F.max("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        F.max("parent").alias("parent"),
        F.max("parent_path").alias("parent_path"),
        F.array_join(ended["ends"], ",").alias("ends"),
        *[F.sum(n).alias(n) for n in numbers],
    )
    shared = work.put("shared", shared)
    upper = shared.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("upper"))
    whole = nodes.where("path IS NULL").drop("range").unionByName(shared).join(upper, "parent_path", "left")
    return whole.select(
        "conv_id", "depth", F.coalesce("parent", "upper").alias("parent"), *numbers, F.coalesce("ends", F.lit("")).alias("ends")
    )


def node_report(nodes: DataFrame) -> DataFrame:
    """The nodes of :func:`prefix_nodes` as numbers, with a digest of the conversations that end at each."""
    renamed = {"parent": "parent_conv_id", "saved": "saved_tokens"}
    out = nodes.withColumns({"depth": F.col("depth").cast("long"), "ends_sha256": F.sha2("ends", 256)})
    columns = ["conv_id", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256"]
    return out.select(*columns).withColumnsRenamed(renamed)
