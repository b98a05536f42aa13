import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clearwatch.llm.packing import best_fit_plan, pack, packed_documents, tokenize


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def check(rows, texts, tokenizer, capacity):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for doc, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted(pieces[doc], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and len(own) == -(-len(ids) // capacity)
        assert all(r.length == capacity for r in own[1:]) and sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_odd_texts(spark, tokenizer):
    texts = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a   b", "a \n b", "a\n b\n\n c", "it's 'so 12,5", "x  y", "x  y", "<|endoftext|> z", "é à\tb", "word " * 900, "ab" * 3000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    for capacity in (1024, 7):
        rows = pack(tokenize(docs, os.environ["TOKENIZER_DIR"], capacity), capacity).collect()
        check(rows, dict(enumerate(texts)), tokenizer, capacity)
    assert pack(tokenize(docs.limit(0), os.environ["TOKENIZER_DIR"])).collect() == []


def test_whole_table(spark, small_dir, tokenizer):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = packed_documents(spark, small_dir).collect()
    used = check(rows, texts, tokenizer, 1024)
    assert used <= sum(r.length for r in rows) / 1024 * 1.03 + 1


def test_plan_equals_best_fit_of_single_pieces():
    rng = random.Random(1)
    for _ in range(50):
        capacity = rng.randint(1, 40)
        counts = {n: rng.randint(0, 9) for n in range(1, capacity + 1)}
        room = []
        for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
            fits = [i for i, r in enumerate(room) if r >= length]
            if fits:
                room[min(fits, key=lambda i: room[i])] -= length
            else:
                room.append(capacity - length)
        filled = defaultdict(list)
        plan = best_fit_plan(counts, capacity)
        for length, count in counts.items():
            own = sorted(p.tolist() for p in plan if p[0] == length)
            for rank in range(count):
                _, start, each, first, offset = [p for p in own if p[1] <= rank][-1]
                filled[first + (rank - start) // each].append((offset + (rank - start) % each * length, length))
        for held in filled.values():
            held.sort()
            assert [a for a, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sorted(capacity - sum(n for _, n in held) for held in filled.values()) == sorted(room)
