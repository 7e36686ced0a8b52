"""Trie of the turns that conversations share from their start.

Conversations that begin alike can share work, such as the tokens of their
common turns.  The trie has a node for each distinct sequence of first turns:

1. Each task cuts its conversations into chunks of a bounded number of turns
   and builds an adaptive radix tree of each.  Its keys are turn numbers of
   ``TURN_BYTES`` big-endian bytes, so that inner nodes branch on bytes, and a
   node of the trie is written only where a whole turn ends.
2. The chunks' nodes are added up by a hash of their turns.  A sequence that
   starts a large share of all conversations has one row per chunk.
3. The totals return to the chunks.  Each holds all ancestors of its nodes, so
   sums over subtrees need no search; a node that several chunks hold counts
   in one of them.  The partial sums are added up again.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.common import written

TURN_BYTES = 4
CHUNK_TURNS = 200_000
BLOCK_BITS = 12  # ids of one block differ in so many low bits
PARTS = "chunk long, row int, up int, node binary, depth long, chars long, n_convs long, conv_id long, inner boolean, ends array<long>"
SUMS = "node binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


class SortedChildren:
    """Up to 16 children, found by a search in their sorted bytes."""

    def __init__(self) -> None:
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int) -> Branch | None:
        at = bisect_left(self.bytes, byte)
        return self.nodes[at] if at < len(self.bytes) and self.bytes[at] == byte else None

    def add(self, byte: int, node: Branch) -> SortedChildren | IndexedChildren:
        if len(self.nodes) == 16:
            return IndexedChildren(self).add(byte, node)
        at = bisect_left(self.bytes, byte)
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def items(self) -> Iterator[tuple[int, Branch]]:
        return zip(self.bytes, self.nodes)


class IndexedChildren:
    """Up to 48 children, found through the place that each byte has in their list."""

    def __init__(self, smaller: SortedChildren) -> None:
        self.places, self.nodes = bytearray(256), []
        for byte, node in smaller.items():
            self.add(byte, node)

    def get(self, byte: int) -> Branch | None:
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def add(self, byte: int, node: Branch) -> IndexedChildren | DirectChildren:
        if len(self.nodes) == 48:
            return DirectChildren(self).add(byte, node)
        self.nodes.append(node)
        self.places[byte] = len(self.nodes)
        return self

    def items(self) -> Iterator[tuple[int, Branch]]:
        return ((byte, self.nodes[place - 1]) for byte, place in enumerate(self.places) if place)


class DirectChildren:
    """Up to 256 children, one place for each byte."""

    def __init__(self, smaller: IndexedChildren) -> None:
        self.nodes = [smaller.get(byte) for byte in range(256)]

    def get(self, byte: int) -> Branch | None:
        return self.nodes[byte]

    def add(self, byte: int, node: Branch) -> DirectChildren:
        self.nodes[byte] = node
        return self

    def items(self) -> Iterator[tuple[int, Branch]]:
        return ((byte, node) for byte, node in enumerate(self.nodes) if node)


class Branch:
    """A radix tree node: the bytes that all keys below it go on with, its children, and the ids of keys that end here."""

    __slots__ = ("path", "children", "ends")

    def __init__(self, path: bytes = b"", ends: list[int] | None = None) -> None:
        self.path, self.children, self.ends = path, SortedChildren(), ends or []


def insert(root: Branch, key: bytes, value: int) -> None:
    node, at = root, 0
    while True:
        path = node.path
        if not key.startswith(path, at):
            same = next(i for i, byte in enumerate(path) if at + i == len(key) or key[at + i] != byte)
            lower = Branch(path[same + 1 :], node.ends)
            lower.children = node.children
            node.path, node.ends, node.children = path[:same], [], SortedChildren().add(path[same], lower)
        at += len(node.path)
        if at == len(key):
            node.ends.append(value)
            return
        child = node.children.get(key[at])
        if child is None:
            node.children = node.children.add(key[at], Branch(key[at + 1 :], [value]))
            return
        node, at = child, at + 1


def whole_turns(root: Branch) -> Iterator[tuple[int, int, int, list[int]]]:
    """The trie's nodes, parents first: the parent's number (-1 for the root), depth, last turn, and ids that end there."""
    yield -1, 0, -1, [] if root.path else root.ends
    count, waiting = 1, [(root, b"", 0, 0)]
    while waiting:
        branch, begun, depth, above = waiting.pop()  # begun: bytes of a turn that the branch goes on with
        path = begun + branch.path
        whole = len(path) - len(path) % TURN_BYTES
        for end in range(TURN_BYTES, whole + 1, TURN_BYTES):
            depth += 1
            yield above, depth, int.from_bytes(path[end - TURN_BYTES : end], "big"), branch.ends if end == len(path) else []
            above, count = count, count + 1
        waiting += [(child, path[whole:] + bytes([byte]), depth, above) for byte, child in branch.children.items()]


def _chunk_rows(chunk: int, ids: list[int], sizes: np.ndarray, turns: np.ndarray, chars: np.ndarray) -> pa.RecordBatch:
    """One chunk's part of the trie.  ``turns`` has two numbers for each turn, of all conversations in a row."""
    distinct, first, number = np.unique(turns, axis=0, return_index=True, return_inverse=True)
    keys = number.ravel().astype(f">u{TURN_BYTES}").tobytes()
    ends = np.cumsum(sizes) * TURN_BYTES
    root = Branch()
    for conv_id, start, end in zip(ids, (ends - sizes * TURN_BYTES).tolist(), ends.tolist()):
        insert(root, keys[start:end], conv_id)
    up, depth, last, found = map(list, zip(*whole_turns(root)))
    names, n_convs, least, inner = [xxhash.xxh3_128_digest(b"")], list(map(len, found)), [min(e, default=None) for e in found], [False] * len(up)
    turn_names = [row.tobytes() for row in distinct]
    for above, turn in zip(up[1:], last[1:]):
        names.append(xxhash.xxh3_128_digest(names[above] + turn_names[turn]))
    for i in range(len(up) - 1, 0, -1):
        above = up[i]
        n_convs[above] += n_convs[i]
        least[above] = least[i] if least[above] is None else min(least[above], least[i])
        inner[above] = True
    size = [0, *chars[first[last[1:]]].tolist()]
    n = len(up)
    columns = [np.full(n, chunk), np.arange(n, dtype=np.int32), np.array(up, np.int32), pa.array(names, pa.binary()), depth, size, n_convs, least, inner]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), *[pa.int64()] * 4, pa.bool_()]
    arrays = [pa.array(c, t) for c, t in zip(columns, types)] + [pa.array(found, pa.list_(pa.int64()))]
    return pa.record_batch(arrays, [c.split()[0] for c in PARTS.split(", ")])


def _build_chunks(batches: Iterator[pa.RecordBatch], chunk_turns: int) -> Iterator[pa.RecordBatch]:
    chunk = TaskContext.get().partitionId() << 32
    ids, sizes, turns, chars, held = [], [], [], [], 0

    def build() -> pa.RecordBatch:
        return _chunk_rows(chunk, ids, np.array(sizes, np.int64), np.concatenate(turns), np.concatenate(chars))

    for batch in batches:
        for conv_id, found in zip(batch.column(0).to_pylist(), batch.column(1)):
            fields = found.values
            ids.append(conv_id)
            sizes.append(len(fields))
            turns.append(np.stack([fields.field(i).to_numpy(zero_copy_only=False) for i in (0, 1)], axis=1))
            chars.append(fields.field(2).to_numpy(zero_copy_only=False))
            held += len(fields) + 1
            if held >= chunk_turns:
                yield build()
                chunk += 1
                ids, sizes, turns, chars, held = [], [], [], [], 0
    if ids:
        yield build()


def _sum_subtrees(rows: pa.Table) -> pa.Table:
    """Of one chunk's nodes: how many children and leaves each has, and what they save.

    Each node counts in the one chunk that owns it, which also tells its totals.
    """
    rows = rows.sort_by("row")
    up, chars, n_convs, conv_id = (rows[c].to_numpy() for c in ("up", "chars", "n_convs", "conv_id"))
    own = rows["owner"].to_numpy() == rows["chunk"].to_numpy()
    children, leaves = [0] * len(up), (own & ~rows["inner"].to_numpy()).astype(int).tolist()
    saved = np.where(own, (n_convs - 1) * chars, 0).tolist()
    for i, above, counted in zip(range(len(up) - 1, 0, -1), up[:0:-1].tolist(), own[:0:-1].astype(int).tolist()):
        children[above] += counted
        leaves[above] += leaves[i]
        saved[above] += saved[i]
    totals = [
        pa.array(conv_id, mask=~own),
        pa.array(rows["depth"].to_numpy(), mask=~own),
        pa.array(conv_id[up], mask=~own | (up < 0)),
        pa.array(n_convs, mask=~own),
    ]
    sums = [pa.array(c, pa.int64()) for c in (children, leaves, saved)]
    return pa.table([rows["node"], *totals, *sums], names=[c.split()[0] for c in SUMS.split(", ")])


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's blocks of ids, which arrive in order."""
    node, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for now, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if now == node:
                digest.update(b",")
            else:
                if digest:
                    nodes.append(node)
                    digests.append(digest.hexdigest())
                node, digest = now, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.record_batch([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if digest:
        yield pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def gather_turns(rows: DataFrame) -> DataFrame:
    """Conversations (``conv_id``, ``turns``) from rows by turn (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are in order of ``turn``, null first; equal ones by role, then text.
    A null role or text is empty.  Rows without ``conv_id`` belong to no
    conversation and are left out.  A turn is kept as 128 bits of hash of its
    role and text, and the number of characters of its text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = rows.where("conv_id is not null").select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("t"))
    found = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    name = lambda t: F.struct(
        F.xxhash64(t.role, t.text).alias("x"), F.xxhash64(F.lit(1), t.role, t.text).alias("y"), F.length(t.text).alias("chars")
    )
    return found.select("conv_id", F.transform("turns", name).alias("turns"))


def conversation_trie(conversations: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """The nodes of the trie of conversations (``conv_id``, ``turns`` as ``gather_turns`` gives them).

    A node stands for ``depth`` first turns; its members are the conversations
    that begin with them, and the root's are all, also those without turns.
    Per node: the smallest member, the parent's smallest member (null for the
    root), the numbers of members, of children and of childless nodes in its
    subtree, the characters that need not be repeated if each node of the
    subtree is stored once for all its members, and the SHA-256 of the ids, in
    order and joined by commas, of members that end at the node.  Without
    conversations there is no node.  A task holds about ``chunk_turns`` turns at
    a time, or one conversation; the result does not depend on it.
    """
    chunks = conversations.select("conv_id", "turns").mapInArrow(lambda batches: _build_chunks(batches, chunk_turns), PARTS)
    parts = written(chunks, "conversation_trie")
    nodes = parts.groupBy("node").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("inner").alias("inner"), F.min("chunk").alias("owner")
    )
    rows = parts.select("chunk", "row", "up", "node", "depth", "chars").join(nodes, "node")
    sums = rows.groupBy("chunk").applyInArrow(_sum_subtrees, SUMS)
    # A node may end any number of conversations: their ids travel in blocks, whose texts are digested one after the other.
    ends = parts.select("node", F.explode("ends").alias("id")).groupBy("node", F.shiftright("id", BLOCK_BITS).alias("block"))
    blocks = ends.agg(F.array_join(F.sort_array(F.collect_list("id")), ",").alias("ids"))
    blocks = blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
    digests = blocks.mapInArrow(_digest_ends, "node binary, ends_sha256 string")
    both = sums.unionByName(digests, allowMissingColumns=True).groupBy("node")
    known = [F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")]
    counted = [F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    result = both.agg(*known, *counted, F.coalesce(F.max("ends_sha256"), F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    return result.drop("node")
