"""The trie against one built in plain Python; the chat turns are made up."""

import hashlib
import random
import re

import pytest

from clearwatch.llm.prefix_trie import conversation_trie

FIELDS = "conv_id long, turn int, role string, text string"


def plain_trie(sequences):
    """All nodes of ``{conv_id: [(role, text), ...]}``."""
    members, ends = {(): []}, {}
    for conv, turns in sorted(sequences.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    children = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        stack = [node]
        while stack:
            top = stack.pop()
            yield top
            stack += children[top]

    words = lambda node: len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    return sorted(
        (
            m[0], len(node), members[node[:-1]][0] if node else -1, len(m), len(children[node]), sum(not children[x] for x in below(node)),
            sum((len(members[x]) - 1) * words(x) for x in below(node)), hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest(),
        )
        for node, m in members.items()
    )


def trie(spark, rows, size):
    df = spark.createDataFrame(rows, FIELDS).selectExpr("*", "1 AS depth", "'x' AS prefix").repartition(4)
    got = conversation_trie(df, size)
    return sorted(tuple(-1 if v is None else v for v in r) for r in got.collect())


@pytest.mark.parametrize("size", [1, 5, 10_000])
def test_nodes_equal_a_plain_trie(spark, size):
    rng = random.Random(3)
    sequences = {}
    for conv in range(150):
        turns = [(rng.choice("ua"), rng.choice(["a", "b c", "é\tx  y ", ""])) for _ in range(rng.randint(1, 5))]
        sequences[conv] = turns
    # A group of copies, a long conversation, each of whose beginnings is one too, and roles that run into texts.
    sequences |= {conv: sequences[7] for conv in range(200, 240)}
    long = [("u", f"turn {k}") for k in range(40)]
    sequences |= {300 + k: long[: k + 1] for k in range(40)}
    sequences |= {400: [("ab", "c")], 401: [("a", "bc")]}
    rows = [(c, k, *turn) for c, turns in sequences.items() for k, turn in enumerate(turns)]
    assert trie(spark, rows, size) == plain_trie(sequences)


def test_nulls_and_empty_tables(spark):
    rows = [(1, 2, "u", "second"), (1, None, None, None), (2, 0, "", ""), (None, 0, "u", "dropped")]
    assert trie(spark, rows, 10) == plain_trie({1: [("", ""), ("u", "second")], 2: [("", "")]})
    assert trie(spark, [], 10) == []
