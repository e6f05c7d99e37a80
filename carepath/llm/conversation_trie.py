"""The tree of shared beginnings of conversations.

Conversations that start with the same turns share the nodes of those turns,
so the tree shows how much of a corpus of chats repeats, and how many tokens a
cache of common beginnings would save.

Every turn becomes a 16-byte key once, and only keys travel from then on.
Conversations are sorted by their keys and dealt into range shards, so those
that begin alike lie side by side. Each shard numbers its turns with a
dictionary and inserts its conversations into a ternary search tree, the
middle one of every stretch first, which keeps the tree balanced. One pass
from the last node to the first adds up members, leaves and savings. Nodes on
the first or the last conversation of a shard may continue in the shards
beside it; their partial sums are merged by node. All sums are additive
because each shard knows how many turns its first conversation shares with the
one before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.session import checkpoint_dir, shuffle_partitions

#: Turns that one shard holds on average, over the least number of shards.
SHARD_TURNS = 500_000
TURN = "struct<key:binary,n_bytes:int>"
EMPTY = hashlib.sha256(b"").hexdigest()

_NODES = ("node binary, parent binary, shard int, conv_id long, depth long, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, ends binary")


def turn_lists(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, each as a key and the length of its text in UTF-8 bytes.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Null turn
    numbers come first. Rows with equal numbers are ordered by role, by the
    first 32 characters of their text and then by key, and a repeated row is a
    turn of its own. A null role or text counts as empty; rows with a null
    ``conv_id`` form one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    return turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "turn", role.alias("role"), F.left(text, F.lit(32)).alias("start"), key.alias("key"), F.octet_length(text).alias("n_bytes")))).alias("t")
    ).select("conv_id", F.expr("transform(t, x -> struct(x.key AS key, x.n_bytes AS n_bytes))").alias("turns"))


class TernaryTree:
    """Sequences of turn numbers in a ternary search tree, built without recursion.

    Node 0 is the empty sequence. ``parent`` and ``depth`` describe the tree
    of beginnings; ``less``, ``more`` and ``next`` are the search links.
    Parents always come before their children.
    """

    def __init__(self) -> None:
        self.symbol, self.parent, self.depth = [-1], [-1], [0]
        self.less, self.more, self.next = [0], [0], [0]

    def insert(self, sequence: list[int]) -> int:
        """The node of ``sequence``, made if it is new."""
        symbol, less, more, down = self.symbol, self.less, self.more, self.next
        at = 0
        for s in sequence:
            links, slot = down, at
            node = down[at]
            while node and symbol[node] != s:
                links, slot = (less if s < symbol[node] else more), node
                node = links[slot]
            if not node:
                node = len(symbol)
                links[slot] = node
                symbol.append(s)
                self.parent.append(at)
                self.depth.append(self.depth[at] + 1)
                less.append(0)
                more.append(0)
                down.append(0)
            at = node
        return at


def middle_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every stretch before its halves."""
    stretches = [(0, n)]
    for lo, hi in stretches:
        if lo < hi:
            mid = (lo + hi) // 2
            yield mid
            stretches += [(lo, mid), (mid + 1, hi)]


def _turn_numbers(keys: pa.Array) -> np.ndarray:
    """Each key's rank among the different keys of the shard."""
    coded = keys.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    return rank[coded.indices.to_numpy()] if len(keys) else np.empty(0, dtype=np.int64)


def shard_nodes(ids: np.ndarray, lengths: np.ndarray, keys: pa.Array, n_bytes: np.ndarray, shard: int,
                shared: int, last_continues: bool) -> pa.Table:
    """All nodes of one shard of sorted conversations.

    ``lengths`` counts each conversation's turns, whose ``keys`` and
    ``n_bytes`` follow one another. ``shared`` is the number of turns that the
    first conversation shares with the one before the shard (-1 if there is
    none), ``last_continues`` tells whether the conversation after the shard
    begins with the whole last one.
    """
    numbers = _turn_numbers(keys)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    n = len(ids)
    path = lambda i: numbers[starts[i]:ends[i]]
    # Rows that start another sequence than the row before.
    new = np.array([0] + [i for i in range(1, n) if lengths[i] != lengths[i - 1] or not np.array_equal(path(i), path(i - 1))])
    tree = TernaryTree()
    end_node = np.zeros(len(new), dtype=np.int64)
    text_bytes: dict[int, int] = {}
    first_turn: dict[int, int] = {}
    for j in middle_first(len(new)):
        row, before = new[j], len(tree.symbol)
        end_node[j] = node = tree.insert(path(row).tolist())
        at = ends[row] - 1
        while node >= before:  # the nodes this sequence added are its last ones
            text_bytes[node], first_turn[node] = n_bytes[at], at
            node, at = tree.parent[node], at - 1

    size = len(tree.symbol)
    parent, depth = np.array(tree.parent), np.array(tree.depth)
    length = np.zeros(size, dtype=np.int64)
    length[list(text_bytes)] = list(text_bytes.values())
    edge = np.zeros(size, dtype=bool)  # nodes that other shards may hold too
    spine = {}
    for row in (0, n - 1):
        node = end_node[0 if row == 0 else -1]
        while node >= 0:
            edge[node] = True
            spine[node] = row
            node = parent[node]
    owned = np.ones(size, dtype=bool)
    node = end_node[0]
    while node >= 0:
        owned[node] = depth[node] > shared
        node = parent[node]

    stops = np.append(new[1:], n)
    members = np.zeros(size, dtype=np.int64)
    members[end_node] = stops - new
    smallest = np.full(size, np.iinfo(np.int64).max)
    smallest[end_node] = np.minimum.reduceat(ids, new)
    has_child = np.zeros(size, dtype=bool)
    has_child[parent[1:]] = True
    leaves = np.zeros(size, dtype=np.int64)
    leaves[end_node] = ~has_child[end_node]
    if last_continues:
        leaves[end_node[-1]] = 0
    # A beginning's own savings are (members - 1) times its text, once for the whole corpus.
    saved = np.where(owned, -length, 0)
    children = np.zeros(size, dtype=np.int64)
    np.add.at(children, parent[1:], owned[1:].astype(np.int64))
    order = np.argsort(-depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    for level in levels:  # deepest first
        saved[level] += members[level] * length[level]
        if depth[level[0]] == 0:
            break
        up = parent[level]
        np.add.at(members, up, members[level])
        np.minimum.at(smallest, up, smallest[level])
        np.add.at(leaves, up, leaves[level])
        np.add.at(saved, up, saved[level])

    names: dict[int, bytes] = {0: hashlib.md5(b"").digest()}
    for node in sorted(spine):
        if node:
            names[node] = hashlib.md5(names[parent[node]] + keys[int(first_turn[node])].as_py()).digest()
    texts: list[bytes | None] = [None] * size
    for j, node in enumerate(end_node):
        own = ",".join(map(str, np.sort(ids[new[j]:stops[j]]).tolist())).encode()
        texts[node] = own if edge[node] else hashlib.sha256(own).hexdigest().encode()
    inner_parent = np.append(True, ~edge[parent[1:]])
    inner_parent[0] = False
    up = np.maximum(parent, 0)
    return pa.table({
        "node": pa.array([names.get(i) for i in range(size)], pa.binary()),
        "parent": pa.array([None if i == 0 or inner_parent[i] else names[parent[i]] for i in range(size)], pa.binary()),
        "shard": pa.array(np.full(size, shard), pa.int32()),
        "conv_id": smallest, "depth": depth,
        "parent_conv_id": pa.array(smallest[up], mask=~inner_parent),
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends": pa.array(texts, pa.binary()),
    })


def _range_shards(lists: DataFrame) -> tuple[DataFrame, dict[int, tuple[int, bool]]]:
    """Conversations sorted over shards, and how each shard meets its neighbours.

    Copies of one conversation are sorted by id, so any number of them spreads
    over as many shards as it needs. Two numbers per shard reach the driver.
    """
    spark = lists.sparkSession
    n_turns = lists.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    n_shards = max(shuffle_partitions(spark), -(-n_turns // SHARD_TURNS))
    path = F.expr("transform(turns, x -> x.key)")
    sharded = (lists.withColumn("path", path).repartitionByRange(n_shards, "path", "conv_id")
               .sortWithinPartitions("path", "conv_id").withColumn("shard", F.spark_partition_id())
               .select("shard", "conv_id", "path", F.expr("transform(turns, x -> x.n_bytes)").alias("n_bytes")).checkpoint())
    ends = sharded.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    w = Window.orderBy("shard")  # one row per shard
    met = ends.select("shard", "first", "last", F.lag("last").over(w).alias("before"), F.lead("first").over(w).alias("after"))
    # Turns in common: the place of the first difference, less one.
    common = lambda a, b: F.expr(f"coalesce(nullif(array_position(zip_with({a}, {b}, (x, y) -> x <=> y), false), 0) - 1, size({a}))")
    rows = met.select("shard", F.when(F.col("before").isNull(), -1).otherwise(common("first", "before")).cast("int"),
                      F.when(F.col("after").isNull(), False).otherwise(common("last", "after") == F.size("last")))
    return sharded, {s: (shared, goes_on) for s, shared, goes_on in rows.collect()}


def _ends_digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``ends`` texts, joined by commas in shard order, without holding them all."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = lambda node, h: pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [h.hexdigest()]})
        current, state = None, None
        for batch in batches:
            for node, text in zip(batch.column("node"), batch.column("ends")):
                if (node := node.as_py()) != current:
                    if state is not None:
                        yield done(current, state)
                    current, state = node, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(text.as_py())
        if state is not None:
            yield done(current, state)

    return (pieces.select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


def prefix_tree(lists: DataFrame) -> DataFrame:
    """One row per node of the tree of shared beginnings.

    ``lists`` has ``conv_id`` and ``turns`` as :func:`turn_lists` makes them; a
    null or empty list is a conversation without turns, a member of the root
    alone. A node is named by ``conv_id``, its smallest member, and ``depth``.
    Returns also ``parent_conv_id`` (null for the root), ``n_convs`` members,
    ``n_children``, ``n_leaves`` and ``saved_tokens`` of the whole subtree
    (members but one, times the bytes of the last text), and ``ends_sha256``
    over the ids of the members that end here. Rows with a null ``conv_id``
    are left out, rows with repeated ids count as conversations of their own,
    other columns are ignored, and an empty table gives no node.
    """
    checkpoint_dir(lists.sparkSession)
    whole = lists.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce("turns", F.array().cast(f"array<{TURN}>")).alias("turns"))
    sharded, meets = _range_shards(whole)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        paths, sizes = table.column("path").combine_chunks(), table.column("n_bytes").combine_chunks()
        shard = table.column("shard")[0].as_py()
        yield from shard_nodes(
            table.column("conv_id").to_numpy(), pc.list_value_length(paths).to_numpy(), paths.flatten(),
            sizes.flatten().to_numpy(), shard, *meets[shard]).to_batches(max_chunksize=50_000)

    found = sharded.mapInArrow(nodes, _NODES).checkpoint()
    edge = found.where("node IS NOT NULL")
    sums = edge.groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    merged = sums.join(_ends_digests(edge.where("ends IS NOT NULL")), "node", "left").checkpoint()
    columns = ["parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = found.where("node IS NULL").withColumn("ends_sha256", F.col("ends").cast("string")).select(*columns)
    loose = merged.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns)
    # Parents on a shard's edge get their smallest member only here; the root has none.
    upper = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("_up"))
    hung = inner.where("parent IS NOT NULL").unionByName(loose).join(upper, "parent", "left").withColumn("parent_conv_id", F.col("_up"))
    return inner.where("parent IS NULL").select(*columns).unionByName(hung.select(*columns)).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(EMPTY)).alias("ends_sha256"))
