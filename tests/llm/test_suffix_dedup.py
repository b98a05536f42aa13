import hashlib
import random
from pathlib import Path

import numpy as np

from clearwatch.llm import suffix_dedup
from clearwatch.llm.suffix_dedup import documents_without_repeats, remove_repeated_strings, sort_suffixes


def brute_force(rows, length):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            string = data[i : i + length]
            if string in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(string)
        spans, i = [], 0
        while (i := gone.find(1, i)) >= 0:
            end = gone.find(0, i)
            spans.append((i, end if end >= 0 else len(gone)))
            i = spans[-1][1]
        out[doc] = (len(data), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def made_up_texts():
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 9)))
    texts = []
    passages = [" ".join(word() for _ in range(40)) for _ in range(4)]
    for _ in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(1, 60)))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            a = rng.randrange(80)
            parts += [passage[a : a + rng.choice([60, 99, 100, 101, 130, 200])], word()]
        texts.append(" ".join(parts))
    texts += [None, "", "x" * 99, "x" * 100, "x" * 700, "ab" * 300, texts[0], texts[1], texts[1][7:], texts[2][:-1] + "!"]
    rng.shuffle(texts)
    return [(i * 2, t) for i, t in enumerate(texts)]


def test_matches_brute_force(spark, monkeypatch):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, start int").repartition(3)
    for length, cell in ((100, suffix_dedup.CELL_ROWS), (30, 5)):
        monkeypatch.setattr(suffix_dedup, "CELL_ROWS", cell)
        got = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in remove_repeated_strings(docs, length).collect()}
        assert got == brute_force(rows, length)


def test_stored_documents(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in documents_without_repeats(spark, small_dir).collect()}
    for doc, (n, spans, kept) in brute_force(rows, 100).items():
        assert got[doc] == (n, sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept).hexdigest())


def test_empty_table(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_suffix_order():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    starts = rng.integers(0, 2980, 500)
    segments = np.sort(rng.integers(0, 9, 500))
    order, equal = sort_suffixes(data, starts, segments, 12)
    string = lambda i: data[starts[i] : starts[i] + 12].tobytes()
    assert order.tolist() == sorted(range(500), key=lambda i: (segments[i], string(i), i))
    assert equal.tolist() == [k > 0 and segments[order[k]] == segments[order[k - 1]] and string(order[k]) == string(order[k - 1]) for k in range(500)]


def test_steps_take_little_room_on_disk(spark):
    from clearwatch.session import shared_dir

    def room():
        return sum(p.stat().st_size for p in Path(shared_dir(spark).removeprefix("file:")).rglob("*") if p.is_file())

    # Random letters made up for the test; every text comes twice.
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefgh ", k=4_000)) for _ in range(250)]
    before = room()
    gone = suffix_dedup.repeated_strings(spark.createDataFrame(list(enumerate(texts * 2)), "doc_id long, text string"))
    assert gone.where("doc_id >= 250").groupBy().sum("n").first()[0] == 250 * 3_901
    # As whole rows, which don't compress, the steps took 3.2 MB.
    assert room() - before < 3_000_000
