"""The trie of conversation beginnings: which openings are shared, and what sharing them saves.

Conversations are sorted by their turns and cut into shards at splitters, which are conversations
themselves. All conversations with a common beginning stand side by side, so a beginning that
lies on both sides of a cut is also one of the splitter there. The trie of the splitters, a
skeleton, is therefore all that shards have in common: it is sent to every task. A task finishes
all other nodes of its shard in one sweep and hands in a part of each skeleton node, and these
parts are added up. Even a conversation that most rows repeat is cut, since equal ones are
sorted by id.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.session import stored

SHARD_CONVERSATIONS = 2_000
# More conversations than so many shards hold make larger shards, so that the skeleton stays small.
MOST_SHARDS = 4_000
SAMPLED_PER_SHARD = 8
# Characters of a turn's digest, and ids that travel in one row.
DIGEST = 32
IDS_AT_ONCE = 1_000
ROWS_AT_ONCE = 10_000

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
# What a shard reports: its own nodes, whose parent may be in the skeleton, or, of skeleton node
# `node`, either the ids that end there in their order or the sums over everything else.
REPORT = f"{NODE}, parent int, node int, part long, ids string"
_NODE_COLUMNS = [column.split()[0] for column in NODE.split(", ")]
_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}


def assemble(turns: DataFrame) -> DataFrame:
    """Gather rows (conv_id, turn, role, text) into one row per conversation: conv_id, turns.

    Turns are in order, those without a number first, equal ones by role and text. NULL roles and
    texts become empty. Rows without a conv_id are left out.
    """
    numbered = F.struct(F.col("turn").isNotNull().alias("known"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    whole = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(numbered)).alias("turns"))
    return whole.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _digest(turn: Column) -> Column:
    role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
    return F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, DIGEST)


def _n_words(turn: Column) -> Column:
    return F.regexp_count(F.coalesce(turn["text"], F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))


def _turns(path: str) -> list[str]:
    return [path[k : k + DIGEST] for k in range(0, len(path), DIGEST)]


@dataclass
class Node:
    """A beginning, and what is known of the conversations that have it."""

    skeleton: int | None = None  # its number there
    words: int = 0  # of its last turn
    low: int | None = None  # smallest member
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0  # below it
    saved: int = 0  # below it
    ends: list[int] = field(default_factory=list)  # ids that end here and are not in the digest
    digest: hashlib._Hash | None = None
    waiting: list[tuple] = field(default_factory=list)  # finished children that lack only this node's conv_id

    def add(self, low: int | None, n_convs: int, n_children: int = 0, n_leaves: int = 0, saved: int = 0) -> None:
        self.low = min((x for x in (self.low, low) if x is not None), default=None)
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved += saved

    def add_child(self, child: Node) -> None:
        self.add(child.low, child.n_convs, 1, child.n_leaves or 1, child.saved_in_all)

    @property
    def saved_in_all(self) -> int:
        return self.saved + (self.n_convs - 1) * self.words

    def row(self, depth: int, parent_conv_id: int | None, ends_sha256: str) -> tuple:
        return self.low, depth, parent_conv_id, self.n_convs, self.n_children, self.n_leaves or 1, self.saved_in_all, ends_sha256


class Skeleton:
    """The trie of the splitters. Every node has a larger number than its parent; the root is 0."""

    def __init__(self, splitters: list[tuple[str, list[int]]]) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.parents, self.words, self.depths = [0], [0], [0]
        for path, words in splitters:
            at = 0
            for turn, n in zip(_turns(path), words, strict=True):
                if (at, turn) not in self.children:
                    self.children[at, turn] = len(self.parents)
                    self.parents.append(at)
                    self.words.append(n)
                    self.depths.append(self.depths[at] + 1)
                at = self.children[at, turn]

    def sweep(self, shard: int, rows: Iterator[tuple[int, str, list[int]]]) -> Iterator[tuple]:
        """Report all nodes of one shard's conversations (conv_id, path, words), sorted by path and id."""
        branch, before, n_rows = [Node(0)], [], 0

        def ids(node: Node) -> tuple:
            nonlocal n_rows
            n_rows += 1
            joined, node.ends = ",".join(map(str, node.ends)), []
            return *[None] * 8, None, node.skeleton, (shard << 32) + n_rows, joined

        def close(length: int) -> Iterator[tuple]:
            while len(branch) > length:
                node = branch.pop()
                if node.skeleton is not None:
                    if node.ends:
                        yield ids(node)
                    yield node.low, None, None, node.n_convs, node.n_children, node.n_leaves, node.saved, None, None, node.skeleton, None, None
                    continue
                for low, depth, _, *rest in node.waiting:
                    yield low, depth, node.low, *rest
                above = branch[-1]
                above.add_child(node)
                row = *node.row(len(branch), None, node.digest.hexdigest()), above.skeleton, None, None, None
                if above.skeleton is None:
                    above.waiting.append(row)
                else:
                    yield row

        for conv_id, path, words in rows:
            turns = _turns(path)
            shared = next((k for k, (a, b) in enumerate(zip(turns, before)) if a != b), min(len(turns), len(before)))
            yield from close(shared + 1)
            for turn, n in zip(turns[shared:], words[shared:], strict=True):
                known = self.children.get((branch[-1].skeleton, turn))
                branch.append(Node(known, n, digest=hashlib.sha256() if known is None else None))
            end = branch[-1]
            if end.skeleton is None:
                # Conversations that go on after this turn come later.
                end.digest.update(f"{',' if end.n_convs else ''}{conv_id}".encode())
            else:
                end.ends.append(conv_id)
                if len(end.ends) == IDS_AT_ONCE:
                    yield ids(end)
            end.add(conv_id, 1)
            before = turns
        yield from close(0)

    def finish(self, parts: dict[int, tuple], ends: dict[int, str]) -> list[tuple]:
        """The skeleton's own nodes, from the summed parts of the shards and the digests of the ids that end there."""
        nodes = [Node(k, words) for k, words in enumerate(self.words)]
        for k, part in parts.items():
            nodes[k].add(*part)
        for k in range(len(nodes) - 1, 0, -1):
            nodes[self.parents[k]].add_child(nodes[k])
        nothing = hashlib.sha256().hexdigest()
        return [node.row(self.depths[k], nodes[self.parents[k]].low if k else None, ends.get(k, nothing)) for k, node in enumerate(nodes)]


def _batch(rows: list[tuple], fields: str) -> pa.RecordBatch:
    names, types = zip(*(column.split() for column in fields.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[t]) for c, t in zip(columns, types, strict=True)], names)


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ids of each node (node, part, ids), which come in order; only one row is held at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for number, ids in zip(batch.column("node").to_pylist(), batch.column("ids"), strict=True):
            if number != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = number, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.as_py().encode())
        yield _batch(done, "node int, ends string")
    if digest:
        yield _batch([(node, digest.hexdigest())], "node int, ends string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations (conv_id, turns: array of role and text).

    A node is the sequence of the first ``depth`` turns, from the root of no turns. Returns for
    each: conv_id, its smallest member; depth; parent_conv_id, that of the node one turn shorter
    (NULL for the root); n_convs, its members; n_children; n_leaves, the nodes without children
    at or below it; saved_tokens, the words that need not be processed again if every turn at or
    below it is processed once for all its members; ends_sha256, the hash of the ids of members
    that have no further turn, in order and joined by commas.

    Turns are equal if role and text are. NULL roles and texts are empty, NULL turns none.
    Conversations without a conv_id are left out, those that repeat one are members of their
    own. An empty table has no nodes. Other columns are ignored.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    paths = stored(
        conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.array_join(F.transform(turns, _digest), "").alias("path"), F.transform(turns, _n_words).alias("words")
        ),
        "conversation-paths",
    )
    spark, n = paths.sparkSession, paths.count()
    if not n:
        return spark.createDataFrame([], NODE)
    shards = min(MOST_SHARDS, 1 + n // SHARD_CONVERSATIONS)
    every = max(1, n // (shards * SAMPLED_PER_SHARD))
    sample = sorted(tuple(r) for r in paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(every)) == 0).select("path", "conv_id", "words").collect()) if shards > 1 else []
    splitters = [sample[k * len(sample) // shards] for k in range(1, shards)] if sample else []
    cuts, skeleton = [(path, conv_id) for path, conv_id, _ in splitters], Skeleton([(path, words) for path, _, words in splitters])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)
            yield batch.append_column("shard", pa.array([bisect_right(cuts, key) for key in keys], pa.int32()))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for shard, members in groupby(rows, key=itemgetter(3)):
            for found in batched(skeleton.sweep(shard, (row[:3] for row in members)), ROWS_AT_ONCE):
                yield _batch(found, REPORT)

    in_shards = paths.mapInArrow(assign, "conv_id long, path string, words array<int>, shard int").repartitionById(shards, "shard")
    report = stored(in_shards.sortWithinPartitions("shard", "path", "conv_id").mapInArrow(sweep, REPORT), "trie-nodes")

    sums = [F.min("conv_id"), *(F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))]
    parts = {r[0]: tuple(r[1:]) for r in report.where("node is not null and part is null").groupBy("node").agg(*sums).collect()}
    ids = report.where("part is not null").select("node", "part", "ids").repartition("node").sortWithinPartitions("node", "part")
    top = skeleton.finish(parts, dict(map(tuple, ids.mapInArrow(_hash_ids, "node int, ends string").collect())))

    # The skeleton has few nodes by construction.
    names = F.broadcast(spark.createDataFrame([(k, row[0]) for k, row in enumerate(top)], "parent int, above long"))
    below = report.where("node is null").join(names, "parent", "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    return below.select(_NODE_COLUMNS).unionAll(spark.createDataFrame(top, NODE))
