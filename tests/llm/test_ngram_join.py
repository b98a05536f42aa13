import random
import re

import numpy as np

from clearwatch.llm.groups import components
from clearwatch.llm.ngram_join import _most_common, _sketch, keep_one_of_similar, similar_documents

SCHEMA = "doc_id long, text string, n long, component string"


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width, percent):
    sets = {i: shingles(t, width) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


def made_up_texts(seed=3):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = [rng.choice(vocabulary) for _ in range(12)]
    texts = []
    for _ in range(40):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 8, 40, 90]))] + passage * rng.randint(0, 1)
        for _ in range(rng.choice([1, 1, 2, 9])):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [None, "", " \n\t", "One", "one", "ONE two", "É x y z", "é x y z", "a b c d", "A  b\nC\td", "x " * 5000, texts[0], texts[0]]
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def test_matches_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in rows], SCHEMA)
    for width, percent in ((4, 85), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, width, percent).collect()}
        assert got == brute_force(rows, width, percent)


def test_frequent_shingles_do_not_change_the_result(spark):
    rows = made_up_texts(8)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, 4, 85, frequent=0).collect()}
    assert got == brute_force(rows, 4, 85)


def test_members_of_one_group_that_are_not_similar_to_its_first(spark):
    # Changes behind the prefix: 1 is similar to neither 2 nor 3, which are similar to each other.
    rng = random.Random(5)
    base = [f"v{i}" for i in range(60)]
    rows = []
    for i in range(120):
        copy = list(base)
        for _ in range(2):
            copy[rng.randrange(60)] = f"new{rng.randrange(6)}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, 4, 80).collect()}
    assert got == brute_force(rows, 4, 80)


def test_keeps_one_document_of_each_group(spark):
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(5, text, 1, "k"), (2, text, 2, None), (9, "other words here", 3, "k"), (4, None, 4, "k")], SCHEMA)
    kept = keep_one_of_similar(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 9]


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 90), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 90: 90, 100: 90}


def test_sketches_rule_out_pairs_that_meet_by_chance():
    rng = np.random.default_rng(3)
    for n in (1, 2, 9, 64, 65, 300, 5000):
        for m in (n, n + n // 8):
            for common in (0, n // 2, n):
                values = np.unique(rng.integers(0, 1 << 63, 2 * (n + m), np.uint64))[: n + m - common]
                rng.shuffle(values)
                x, y = values[:n], values[n - common :]
                most = _most_common(_sketch(x), _sketch(y), n, m)
                assert common <= most
                if n >= 64 and common <= n // 2:
                    assert 100 * most < 85 * (n + m - most)
