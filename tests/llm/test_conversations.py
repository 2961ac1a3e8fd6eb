"""The conversation trie against one that is built turn by turn (all turns are made up)."""

import hashlib
import random
import re
from collections import defaultdict

from matricula.llm.conversations import conversation_trie


def plain(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
        ends[turns].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
    return {
        (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, own in members.items()}


def trie(spark, said, ids):
    rows = [(c, i, role, text, "x") for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string"), ids)


def test_trie_equals_a_plain_one(spark):
    r = random.Random(4)
    said = [("user", "hello there"), ("assistant", "hello there"), ("user", "what  is\ta b c?"), ("", ""), ("user", "")]
    conversations = {c * 7: tuple(r.choice(said[:2 + c % 4]) for _ in range(r.choice([1, 2, 3, 6]))) for c in range(600)}
    # One conversation occurs very often, one is very long, and some have no turns.
    conversations |= {10_000 + c: (said[0], said[2]) for c in range(20_000)}
    conversations[50_000] = tuple(r.choice(said) for _ in range(3000))
    empty = {60_000: (), 60_001: (), -3: ()}
    ids = spark.createDataFrame([(c,) for c in [*empty, 0, 7, None]], "conv_id long")
    rows = trie(spark, conversations, ids).collect()
    assert len(rows) == len(set(rows)) and {tuple(row) for row in rows} == plain(conversations | empty)


def test_turns_with_nulls_and_equal_numbers(spark):
    turns = spark.createDataFrame(
        [(1, 5, "user", "b"), (1, None, "user", None), (2, None, "user", ""), (2, 0, "user", "b"), (2, 0, "user", "b"), (None, 1, "user", "b")],
        "conv_id long, turn long, role string, text string")
    rows = {tuple(row) for row in conversation_trie(turns).collect()}
    b, gap = ("user", "b"), ("user", "")
    assert rows == plain({1: (gap, b), 2: (gap, b, b)})
    assert conversation_trie(turns.limit(0)).count() == 0
