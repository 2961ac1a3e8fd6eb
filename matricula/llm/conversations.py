"""The trie of conversations that begin alike, built from sorted shards around a skeleton.

A conversation is a path of turns, each known by a digest.  Sorted paths are dealt into ranges;
the conversations below one node of the trie are then neighbours, so that a node lies within one
range unless it leads to a place where two ranges meet.  The nodes that do form the skeleton, a
small trie that every task gets.  A task finishes all other nodes of its range by itself and
returns partial figures for the skeleton's nodes, which are summed and rolled up at the end.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.plans.lineage import reliable_checkpoint

#: Bytes of a turn's digest, turns per range as far as conversations can be split among ranges,
#: and conversation ids per row while they are passed on to be hashed.
DIGEST, TURNS, IDS = 16, 500_000, 8192
WORD = r"[^\x20\x09-\x0D]+"
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: Rows of a range: finished nodes, partial figures of skeleton nodes (with ``node``), and the
#: ids of conversations that end at a skeleton node (with ``node`` and ``ids``).
FOUND = f"{NODE}, parent_node int, node int, range int, place int, ids string"

Skeleton = dict[tuple[int, bytes], int]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation, the digests of its turns as one binary ``path`` and their ``words``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(said.schema["said"].dataType).alias("said")))
    said = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return said.select("conv_id", F.unhex(F.array_join("said.digest", "")).alias("path"), F.col("said.words").alias("words"))


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns at the start of two paths that agree."""
    n = min(len(a), len(b)) // DIGEST
    if a[:n * DIGEST] == b[:n * DIGEST]:
        return n
    low, high = 0, n
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[:middle * DIGEST] == b[:middle * DIGEST] else (low, middle)
    return low


def skeleton_of(ranges: list[tuple[bytes, bytes]]) -> Skeleton:
    """Numbers of the nodes that more than one range holds, by their parent's number and last turn.

    ``ranges`` has the first and last path of each range in order.  The root is number 0.
    """
    skeleton: Skeleton = {}
    for (_, last), (first, _) in pairwise(ranges):
        node = 0
        for start in range(0, shared_turns(last, first) * DIGEST, DIGEST):
            node = skeleton.setdefault((node, first[start:start + DIGEST]), len(skeleton) + 1)
    return skeleton


def finish_range(rows: pa.Table, skeleton: Skeleton) -> pa.Table:
    """All nodes of a range: finished ones, and partial figures where the skeleton has the node."""
    rows = rows.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    # One entry per node; a parent always stands before its children.
    parent, depth, number, words = array("q", [-1]), array("q", [0]), array("q", [0]), array("q", [0])
    ends: list[array | None] = [None]
    branch, before = [0], b""
    for conv_id, path, counts in zip(*(rows[c] for c in ("conv_id", "path", "words")), strict=True):
        conv_id, path = conv_id.as_py(), path.as_py()
        shared = shared_turns(before, path)
        del branch[shared + 1:]
        if shared * DIGEST < len(path):
            for turn, count in enumerate(counts.as_py()[shared:], shared):
                above = branch[-1]
                branch.append(len(parent))
                parent.append(above)
                depth.append(turn + 1)
                words.append(count)
                place = (number[above], path[turn * DIGEST:(turn + 1) * DIGEST])
                number.append(skeleton.get(place, -1) if number[above] >= 0 else -1)
                ends.append(None)
        if ends[branch[-1]] is None:
            ends[branch[-1]] = array("q")
        ends[branch[-1]].append(conv_id)
        before = path

    size = len(parent)
    first, convs = array("q", [2**63 - 1]) * size, array("q", [0]) * size
    children, leaves, saved = (array("q", [0]) * size for _ in range(3))
    for node in range(size - 1, -1, -1):
        above, own = parent[node], ends[node]
        if own:
            first[node] = min(first[node], own[0])
            convs[node] += len(own)
        if number[node] < 0:
            leaves[node] += not children[node]
            saved[node] += (convs[node] - 1) * words[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
        if above >= 0:
            first[above] = min(first[above], first[node])
            convs[above] += convs[node]

    found = []
    at = rows["range"][0].as_py()
    for node in range(size):
        own, figures = ends[node] or (), (convs[node], children[node], leaves[node], saved[node])
        if number[node] < 0:
            above = parent[node]
            digest = hashlib.sha256(",".join(map(str, own)).encode()).hexdigest()
            known = (first[above], None) if number[above] < 0 else (None, number[above])
            found.append((first[node], depth[node], known[0], *figures, digest, known[1], None, None, None, None))
            continue
        # ``saved_tokens`` waits for the number of conversations; the words come with ``place``.
        found.append((first[node], depth[node], None, *figures, None, None, number[node], at, words[node], None))
        for start in range(0, len(own), IDS):
            ids = ",".join(map(str, own[start:start + IDS]))
            found.append((None,) * 9 + (number[node], at, start, ids))
    names = [field.split()[0] for field in FOUND.split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    types = [kinds[field.split()[1]] for field in FOUND.split(", ")]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names)


def _hashed_ends(ids: DataFrame) -> DataFrame:
    """SHA-256 of all ids of a node, read piece by piece in order."""
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            for number, text in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if number != node:
                    if node is not None:
                        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], schema)
                    node, digest = number, hashlib.sha256(text.encode())
                else:
                    digest.update(f",{text}".encode())
        if node is not None:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], schema)

    schema = pa.schema([("node", pa.int32()), ("ends_sha256", pa.string())])
    ordered = ids.select("node", "range", "place", "ids").repartition("node").sortWithinPartitions("node", "range", "place")
    return ordered.mapInArrow(stream, "node int, ends_sha256 string")


def _finished_skeleton(found: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """Rows of ``NODE`` with the node's number, from the partial figures of all ranges."""
    figures = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    partial = found.where("node is not null and ids is null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("place").alias("words"),
        *[F.sum(c).alias(c) for c in figures])
    nodes = {row.node: row.asDict() for row in partial.collect()}
    hashes = dict(_hashed_ends(found.where("ids is not null")).collect())
    above = {node: parent for (parent, _), node in skeleton.items()}
    # A child's number is larger than its parent's.
    for number in sorted(nodes, reverse=True):
        node = nodes[number]
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if number:
            parent = nodes[above[number]]
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    nothing = hashlib.sha256().hexdigest()
    return [
        (node["conv_id"], node["depth"], nodes[above[number]]["conv_id"] if number else None,
         *[node[c] for c in figures], hashes.get(number, nothing), number)
        for number, node in nodes.items()]


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may add the
    ``conv_id`` of conversations without turns.  Turns are ordered by ``turn``, null first; equal
    numbers follow by a digest of role and text, and repeated rows count as repeated turns.  Null
    roles and texts are empty; rows without ``conv_id`` are left out.  Turns are the same if role
    and text are.  Without conversations there are no rows.

    Returns ``conv_id`` (the smallest that begins so), ``depth`` (number of turns),
    ``parent_conv_id``, ``n_convs`` (conversations that begin so), ``n_children``, ``n_leaves``
    (nodes without children from here on), ``saved_tokens`` (words that needn't be read again if
    each beginning is read once, from here on) and ``ends_sha256`` (of the ids of the
    conversations that end here, ascending and joined by commas).

    A task holds the digests of one range, or of one conversation if that is longer.  The driver
    and every task hold the skeleton: at most the turns of one conversation per range.
    """
    spark = turns.sparkSession
    paths = reliable_checkpoint(conversation_paths(turns, conversations))
    n_turns = paths.agg(F.sum(F.size("words"))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_turns // TURNS)
    dealt = reliable_checkpoint(
        paths.repartitionByRange(ranges, "path", "conv_id").withColumn("range", F.spark_partition_id()))
    borders = dealt.groupBy("range").agg(F.min("path"), F.max("path")).orderBy("range").collect()
    skeleton = skeleton_of([(bytes(first), bytes(last)) for _, first, last in borders])
    shared = spark.sparkContext.broadcast(skeleton)
    found = reliable_checkpoint(
        dealt.groupBy("range").applyInArrow(lambda rows: finish_range(rows, shared.value), FOUND))
    names = [field.split()[0] for field in NODE.split(", ")]
    top = spark.createDataFrame(_finished_skeleton(found, skeleton), f"{NODE}, number int")
    parents = top.select(F.col("number").alias("parent_node"), F.col("conv_id").alias("above"))
    finished = found.where("node is null").join(F.broadcast(parents), "parent_node", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return finished.select(names).unionByName(top.select(names))
