import random
import re

from clearwatch.llm.decontamination import FingerprintIndex, benchmark_matches, contaminated_documents, remove_contaminated, weighted_similarity

import numpy as np


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def test_finds_every_passage_of_the_stored_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = {r.doc_id: " ".join(words(r.text)) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    items = {r.item_id: " ".join(words(r.text)) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    got = {(r.doc_id, r.item_id): r.similarity for r in contaminated_documents(spark, folder).collect()}
    exact = {(d, i) for d, text in docs.items() for i, item in items.items() if f" {item} " in f" {text} "}
    assert exact and {k for k, s in got.items() if s == 1} == exact


def test_changed_passages_and_odd_rows(spark):
    rng = random.Random(2)
    make = lambda n: [f"w{rng.randrange(10_000)}" for _ in range(n)]
    item, other = make(40), make(12)
    changed = list(item)
    changed[20] = "new"
    half = item[:20] + make(20)
    rows = [
        (1, " ".join(make(50) + item + make(50))), (2, " ".join(make(9) + [w.upper() + "," for w in changed] + make(9))), (3, " ".join(make(30) + half)), (4, None), (5, ""),
        (6, " ".join(item[:38])), (7, "a b c d"), (8, " ".join(make(20_000) + other)),
    ]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, ""), (5, "a b c d"), (1, " ".join(item))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (round(r.similarity, 3), r.first_word, r.n_words) for r in benchmark_matches(docs, benchmark).collect()}
    assert got.keys() == {(1, 1), (2, 1), (6, 1), (8, 2)}
    assert got[1, 1] == (1.0, 50, 40) and got[8, 2] == (1.0, 20_000, 12) and got[6, 1] == (0.974, 0, 38) and got[2, 1] == (0.975, 9, 40)
    stricter = {(r.doc_id, r.item_id) for r in benchmark_matches(docs, benchmark, similarity=0.98).collect()}
    assert stricter == {(1, 1), (8, 2)}
    kept = remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 7]
    assert benchmark_matches(docs, benchmark.limit(0)).collect() == [] and benchmark_matches(docs.limit(0), benchmark).collect() == []


def test_finds_stored_items_with_changed_words(spark, data_root):
    rng = random.Random(3)
    folder = f"{data_root}/sf0.01"
    items = {r.item_id: words(r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    noise = lambda: [f"n{rng.randrange(10_000)}" for _ in range(60)]
    for changes, least in ((0, 1.0), (1, 0.9)):
        rows = []
        for item, text in items.items():
            text = list(text)
            for k in rng.sample(range(len(text)), changes):
                text[k] = "changed"
            rows.append((item, " ".join(noise() + text + noise())))
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = {r.doc_id for r in benchmark_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).collect() if r.doc_id == r.item_id}
        assert len(found) >= least * len(items)


def test_all_fingerprints_within_the_radius():
    rng = np.random.default_rng(1)
    stored = rng.integers(0, 256, (300, 8), np.uint8)
    asked = stored[:50] ^ np.packbits(rng.random((50, 64)) < 0.2, axis=1)
    index = FingerprintIndex(stored)
    distance = np.bitwise_count(asked[:, None] ^ stored).sum(axis=2)
    assert [x.tolist() for x in index.within_radius(asked)] == [x.tolist() for x in np.nonzero(distance <= index.radius)]


def test_weighted_similarity():
    # Eight words and seven: the runs of two words 1 to 3 and 6 to 7 are common.
    x, y = np.array([1, 2, 3, 4, 5, 6, 7], np.uint64), np.array([1, 2, 3, 9, 6, 7], np.uint64)
    assert weighted_similarity(x, y, 2) == (7 + 7) / (8 + 7) and weighted_similarity(x, y[3:4], 2) == 0
