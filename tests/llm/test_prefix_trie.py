"""The trie of conversation beginnings against one built turn by turn."""

from __future__ import annotations

import hashlib
import random

import pytest

from tidewatch.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, words string"


def plain_trie(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Nodes as `build_trie` and `digest_members` return them, by looking at every prefix."""
    nodes: dict[tuple, list[int]] = {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    below = lambda p: [q for q in nodes if q[: len(p)] == p]
    children = lambda p: [q for q in nodes if len(q) == len(p) + 1 and q[: len(p)] == p]
    saved = lambda q: (len(nodes[q]) - 1) * (len(q[-1][1].split()) if q else 0)
    ends = lambda p: ",".join(str(c) for c in sorted(nodes[p]) if len(chats[c]) == len(p))
    return {
        (
            min(members),
            len(p),
            min(nodes[p[:-1]]) if p else None,
            len(members),
            len(children(p)),
            sum(not children(q) for q in below(p)),
            sum(map(saved, below(p))),
            hashlib.sha256(ends(p).encode()).hexdigest(),
        )
        for p, members in nodes.items()
    }


def invented_chats(n: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up chats over few turns, so that beginnings and whole chats repeat."""
    r = random.Random(seed)
    turns = [("user", "hello there"), ("user", ""), ("", "hello there"), ("assistant", "one two  three\n"), ("assistant", "é")]
    chats = {c: [r.choice(turns) for _ in range(r.choice([0, 1, 2, 3, 5]))] for c in r.sample(range(10 * n), n)}
    return chats | {c: [turns[0], turns[3]] for c in range(10 * n, 10 * n + n // 2)}


@pytest.mark.parametrize("block", [1, 40, prefix_trie.BLOCK])
def test_nodes_are_those_of_a_plain_trie(spark, block):
    chats = invented_chats(120, seed=block)
    rows = [(c, i, role or None, text or None, "x", "x") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        nodes, ends = prefix_trie.build_trie(spark.createDataFrame(rows, TURNS).repartition(3), ids, block)
        got = nodes.join(prefix_trie.digest_members(ends), ["conv_id", "depth"], "left").fillna(hashlib.sha256(b"").hexdigest()).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = plain_trie(chats)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_odd_tables(spark):
    assert prefix_trie.trie_digest(spark.createDataFrame([], TURNS)).count() == 0
    # A chat without an id, turns without a number, repeated rows, and a very long chat.
    rows = [(None, None, None, None, "", ""), (1, None, "user", "a", "", ""), (1, None, "user", "a", "", "")] + [(2, i, "user", "a", "", "") for i in range(3000)]
    got = {(r.conv_id, r.depth): r for r in prefix_trie.trie_digest(spark.createDataFrame(rows, TURNS)).collect()}
    assert len(got) == 1 + 1 + 3000
    assert got[prefix_trie.NO_ID, 0].n_convs == 3 and got[prefix_trie.NO_ID, 0].n_leaves == 2 and got[prefix_trie.NO_ID, 0].saved_tokens == 2
    assert got[1, 2].n_convs == 2 and got[2, 3].parent_conv_id == 1 and got[2, 3000].n_children == 0


def test_table_without_shared_turns_saves_nothing(spark):
    got = prefix_trie.trie_digest(spark.createDataFrame([(c, 0, "user", f"text {c}", "", "") for c in range(5)], TURNS)).collect()
    assert {r.saved_tokens for r in got} == {0} and max(r.n_children for r in got) == 5
