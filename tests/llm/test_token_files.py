"""Round trips of token files; the texts are made up."""

import os
import zlib

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from clearwatch.llm.token_files import read_token_files, with_checksum, write_token_files


def test_round_trip_of_whole_texts(spark, scratch):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = {i: f"Text {i} é\n\n  dois  " * (i % 7) for i in range(-3, 500)}
    texts |= {900: None, 901: "", 902: "a<|endoftext|> b", 903: " \x00 😀", 904: "palavra mineração " * 40_000, 905: "x" * 100_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string").selectExpr("*", "-1 AS n_tokens", "'pt' AS `the lang`").repartition(5)
    write_token_files(docs, scratch, folder, metadata=["the lang"])
    tokens = read_token_files(spark, scratch)
    assert tokens.columns == ["doc_id", "n_tokens", "ids", "the lang", "start"]
    at, sums = 0, {r.doc_id: r for r in with_checksum(tokens).collect()}
    rows = {r.doc_id: r for r in tokens.collect()}
    assert set(rows) == set(texts)
    for doc, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (rows[doc].ids, rows[doc].n_tokens, rows[doc].start, rows[doc]["the lang"]) == (ids, len(ids), at, "pt")
        assert sums[doc].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes()) and sums[doc].start == at
        at += len(ids)


def test_files_have_the_chosen_encodings_and_page_indexes(spark, scratch):
    write_token_files(spark.range(20_000).selectExpr("id AS doc_id", "concat('word ', id % 50) AS text"), scratch, os.environ["TOKENIZER_DIR"])
    name = next(f for f in sorted(os.listdir(scratch)) if f.endswith(".parquet"))
    group = pq.ParquetFile(f"{scratch}/{name}").metadata.row_group(0)
    columns = {group.column(i).path_in_schema.split(".")[0]: group.column(i) for i in range(group.num_columns)}
    assert columns["doc_id"].encodings[0] == "DELTA_BINARY_PACKED" and columns["ids"].has_dictionary_page
    assert all(c.has_column_index and c.has_offset_index for c in columns.values())
    # Lengths are read without the ids, and one document by its id.
    plan = read_token_files(spark, scratch).where("doc_id = 7").select("n_tokens")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,7)" in plan and "ids" not in plan


def test_empty_table_and_repeated_ids(spark, scratch):
    folder = os.environ["TOKENIZER_DIR"]
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), scratch + "/none", folder)
    assert with_checksum(read_token_files(spark, scratch + "/none")).collect() == []
    write_token_files(spark.createDataFrame([(1, "b b"), (1, "a"), (1, None), (0, "c")], "doc_id long, text string"), scratch + "/same", folder)
    assert sorted((r.doc_id, r.start, r.n_tokens) for r in read_token_files(spark, scratch + "/same").collect()) == [(0, 0, 2), (1, 2, 1), (1, 3, 2), (1, 5, 3)]
