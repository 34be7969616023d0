"""The trie of all conversations: which openings they share, and what computing each opening once would save.

Conversations are sorted by the digests of their turns. Sorted neighbours share their longest common prefix,
and these links, joined by union-find from the deepest to the shallowest, build the trie from its leaves up: joining components
makes a node where conversations part or end. Each task does so for batches of its sorted range. Only the paths of a
batch's first and last conversation can go on in a neighbouring batch; their nodes are added up by key, less what both
sides of a seam counted. All other nodes are complete at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gazette.session import cut_lineage

KEY_BYTES = 16
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = "depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
#: ``node`` and ``parent`` are keys of nodes that may go on in other batches, ``ids`` the conversations that end there.
#: Rows with a ``path`` are the first and last conversation of a task.
PARTS = f"{NODE}, parent_conv_id long, ends_sha256 string, node binary, parent binary, ids string, first_id long, path binary, sizes array<long>, is_last boolean"
ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}
PARTS_SCHEMA = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (column.split(" ") for column in PARTS.split(", "))])
DIGESTS_SCHEMA = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, path, sizes): the digests of a conversation's turns in a row, and the bytes of their texts."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.left(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(2 * KEY_BYTES))
    said = (turns.select("conv_id", F.struct("turn", digest.alias("key"), F.octet_length(text).cast("long").alias("size")).alias("said"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")))
    return (conversations.select("conv_id").where("conv_id is not null").distinct().join(said, "conv_id", "left")
            .select("conv_id", F.unhex(F.array_join(F.coalesce("said.key", F.array().cast("array<string>")), "")).alias("path"),
                    F.coalesce("said.size", F.array().cast("array<long>")).alias("sizes")))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from the start."""
    low, high = 0, min(len(a), len(b)) // KEY_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        same = slice(low * KEY_BYTES, middle * KEY_BYTES)
        low, high = (middle, high) if a[same] == b[same] else (low, middle - 1)
    return low


def node_keys(path: bytes, depth: int) -> list[bytes]:
    """Keys of the nodes on a path, from the root down to ``depth``."""
    running = hashlib.blake2b(digest_size=KEY_BYTES)
    keys = [running.digest()]
    for at in range(depth):
        running.update(path[at * KEY_BYTES:(at + 1) * KEY_BYTES])
        keys.append(running.copy().digest())
    return keys


@dataclass
class Node:
    depth: int
    first: int  # its conversations are rows first..last of the batch
    last: int
    smallest: int
    n_children: int = 0
    n_leaves: int = 1
    saved: int = 0
    ends: range = field(default_factory=lambda: range(0))
    parent: Node | None = None

    @property
    def n_convs(self) -> int:
        return self.last - self.first + 1


def build_forest(paths: list[bytes], sizes: list[list[int]], ids: list[int]) -> list[Node]:
    """All nodes of the trie of these conversations, which are sorted by path and id."""
    nodes: list[Node] = []
    leader = list(range(len(paths)))
    top: dict[int, Node] = {}

    def find(row: int) -> int:
        while leader[row] != row:
            leader[row] = row = leader[leader[row]]
        return row

    def climb(node: Node, depth: int) -> Node:
        """The node above ``node`` at ``depth``, with one child at each level between them."""
        while node.depth > depth:
            up = Node(node.depth - 1, node.first, node.last, node.smallest, 1, node.n_leaves, node.saved)
            up.saved += (up.n_convs - 1) * (sizes[up.first][up.depth - 1] if up.depth else 0)
            node.parent = up
            nodes.append(up)
            node = up
        return node

    def join(depth: int, rows: list[int]) -> Node:
        """The node at ``depth`` in which the components led by ``rows`` meet."""
        below, ends = [], []
        for row in rows:
            if row not in top and len(sizes[row]) == depth:
                ends.append(row)
                continue
            if row not in top:
                top[row] = Node(len(sizes[row]), row, row, ids[row], ends=range(row, row + 1))
                nodes.append(top[row])
            below.append(climb(top[row], depth + 1))
        last = top[rows[-1]].last if rows[-1] in top else rows[-1]
        node = Node(depth, rows[0], last, min([n.smallest for n in below] + [ids[r] for r in ends]), len(below),
                    sum(n.n_leaves for n in below) or 1, sum(n.saved for n in below), range(ends[0], ends[-1] + 1) if ends else range(0))
        node.saved += (node.n_convs - 1) * (sizes[node.first][depth - 1] if depth else 0)
        for child in below:
            child.parent = node
        nodes.append(node)
        return node

    links = sorted(((shared_turns(paths[i - 1], paths[i]), i) for i in range(1, len(paths))), key=lambda link: -link[0])
    for depth, group in groupby(links, key=lambda link: link[0]):
        meeting: dict[int, list[int]] = {}
        for _, row in group:
            left, right = find(row - 1), find(row)
            leader[right] = left
            meeting.setdefault(left, [left]).append(right)
        for left, rows in meeting.items():
            top[left] = join(depth, rows)
    if 0 not in top or top[0].depth:
        join(0, [0])
    return nodes


def _seam(left: bytes, sizes: list[int], right: bytes) -> list[dict]:
    """What the batches on both sides counted twice, for each node that goes on from one into the other."""
    shared = shared_turns(left, right)
    again = list(accumulate(reversed([0, *sizes[:shared]])))[::-1]
    same_leaf = shared == len(sizes)
    return [{"node": key, "depth": depth, "n_convs": 0, "n_children": -(depth < shared), "n_leaves": -same_leaf, "saved_tokens": again[depth]}
            for depth, key in enumerate(node_keys(left, shared))]


def _node_rows(paths: list[bytes], sizes: list[list[int]], ids: list[int]) -> Iterator[dict]:
    end = len(paths) - 1
    keys = {row: node_keys(paths[row], len(sizes[row])) for row in {0, end}}

    def key(node: Node) -> bytes | None:
        return keys[0][node.depth] if node.first == 0 else keys[end][node.depth] if node.last == end else None

    for node in build_forest(paths, sizes, ids):
        open_key, up = key(node), node.parent
        listed = ",".join(str(ids[row]) for row in node.ends)
        yield {"depth": node.depth, "conv_id": node.smallest, "n_convs": node.n_convs, "n_children": node.n_children, "n_leaves": node.n_leaves,
               "saved_tokens": node.saved, "node": open_key, "parent": key(up) if up else None, "parent_conv_id": up.smallest if up else None,
               "ends_sha256": None if open_key else hashlib.sha256(listed.encode()).hexdigest(),
               "ids": listed if open_key and listed else None, "first_id": ids[node.ends[0]] if listed else None}


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each batch of sorted conversations, the seams between batches, and the task's two ends."""
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, paths, sizes = (batch.column(c).to_pylist() for c in ("conv_id", "path", "sizes"))
        rows = list(_node_rows(paths, sizes, ids))
        if before is None:
            rows.append({"path": paths[0], "sizes": sizes[0], "conv_id": ids[0], "is_last": False})
        else:
            rows += _seam(before["path"], before["sizes"], paths[0])
        before = {"path": paths[-1], "sizes": sizes[-1], "conv_id": ids[-1], "is_last": True}
        yield pa.RecordBatch.from_pylist(rows, PARTS_SCHEMA)
    if before is not None:
        yield pa.RecordBatch.from_pylist([before], PARTS_SCHEMA)


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_pylist():
            yield pa.RecordBatch.from_pylist(_seam(pair["path"], pair["sizes"], pair["next_path"]), PARTS_SCHEMA)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, ends_sha256) from sorted pieces of each node's id list, hashed as they pass."""
    node, running = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if key == node:
                running.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append({"node": node, "ends_sha256": running.hexdigest()})
            node, running = key, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_pylist(done, DIGESTS_SCHEMA)
    if node is not None:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": running.hexdigest()}], DIGESTS_SCHEMA)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening (the first d turns, by role and text) of the conversations.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``, NULL first, and by a digest where that is equal; NULL
    roles and texts count as empty. Conversations named only in ``conversations`` (conv_id) have no turns and end at the
    root. Rows without a conv_id take no part; without any conversation there are no rows. Other columns are ignored.

    Columns: conv_id (smallest of those with this opening), depth, parent_conv_id (that of the opening one turn shorter), n_convs, n_children,
    n_leaves (complete conversations below that none continues), saved_tokens (bytes of text in the subtree that repeat
    an earlier conversation) and ends_sha256 (digest of the ids that end here, ascending and joined by commas).
    """
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))
    paths = cut_lineage(conversation_paths(turns, ids), "conversation-paths")
    parts = cut_lineage(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(_grow, PARTS), "trie-parts")

    # One pair of rows for each task: few enough for a single window.
    ends = parts.where("path is not null")
    pairs = ends.select("path", "sizes", "is_last", F.lead("path").over(Window.orderBy("path", "conv_id", "is_last")).alias("next_path"))
    seams = pairs.where("is_last and next_path is not null").mapInArrow(_seams, PARTS)
    shared = parts.where("path is null and node is not null").unionByName(seams)
    lists = (shared.where("ids is not null").select("node", "first_id", "ids").repartition("node").sortWithinPartitions("node", "first_id")
             .mapInArrow(_digests, "node binary, ends_sha256 string"))
    merged = shared.groupBy("node").agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                        *[F.sum(c).alias(c) for c in COUNTS])
    merged = cut_lineage(merged.join(lists, "node", "left").fillna(hashlib.sha256().hexdigest(), ["ends_sha256"]), "shared-nodes")

    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    names = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_parent"))
    complete = parts.where("path is null and node is null")
    nodes = complete.select("parent", *columns).unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("long")).select("parent", *columns))
    return nodes.join(names, "parent", "left").withColumn("parent_conv_id", F.coalesce("shared_parent", "parent_conv_id")).select(columns)
