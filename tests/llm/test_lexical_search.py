"""Ranking against a plain version that scores every document; texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np

from clearwatch.llm import lexical_search
from clearwatch.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    bags = {d: Counter(terms(t)) for d, t in docs}
    sizes = {d: sum(c.values()) for d, c in bags.items()}
    n, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    df = Counter(t for c in bags.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for d, bag in bags.items():
            m = 25 + (75 * sizes[d] * n) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms(text) if t in bag)
            if score > 0:
                scores.append((-score, d))
        out += [(item, r + 1, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def check(spark, docs, items, k=10):
    got = rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3).selectExpr("*", "1 AS score", "2 AS item_id"),
        spark.createDataFrame(items, "item_id int, text string").selectExpr("*", "1 AS doc_id"), k,
    )
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == plain_ranking(docs, items, k)


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Ação", "AÇÃO", "x-y", "don't", "É", "日本"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(words[min(int(rng.paretovariate(0.6)), len(words)) - 1] for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 40, 300]))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, " .,- \n"), (2003, text(20_000))]
    # Items of up to 150 terms need several runs of mask bits.
    items = [(i, text(rng.choice([1, 8, 30, 150]))) for i in range(25)] + [(100, None), (101, "..."), (102, "absent"), (103, "w1 w1 W1"), (104, " ".join(words))]
    monkeypatch.setattr(lexical_search, "CELLS", 5_000)
    check(spark, docs, items)
    check(spark, docs, items, k=1)


def test_items_in_several_blocks_and_empty_tables(spark, monkeypatch):
    docs, items = [(i, f"a b{i % 3} c{i}") for i in range(9)], [(i, f"b{i} c{i} a") for i in range(7)]
    monkeypatch.setattr(lexical_search, "ITEMS_IN_BLOCK", 3)
    check(spark, docs, items)
    check(spark, [], items)
    check(spark, docs, [])


def test_search_keeps_the_smaller_id_of_equal_scores():
    best = lexical_search.Best(2)
    impact = np.array([[5, 0], [5, 0], [0, 5], [5, 0]])
    lexical_search.search(best, np.array([9, 3, 4, 1]), impact > 0, impact, np.array([1, 1]), impact.max(axis=0))
    assert best.docs.tolist() == [1, 3]
    lexical_search.search(best, np.array([2]), impact[:1] > 0, impact[:1], np.array([1, 1]), np.array([5, 0]))
    assert best.docs.tolist() == [1, 2]
