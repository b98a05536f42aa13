import os

from pyspark.sql import functions as F

from clearwatch.llm.language import document_languages, identify_languages, keep_identified, learn_languages
from clearwatch.llm.quality import Rules, document_quality, learn_rules, score_documents, text_statistics
from clearwatch.llm.trees import ensemble_trees, paths


def test_language_accuracy_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = document_languages(spark, folder).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.98


def test_language_of_odd_rows(spark):
    rows = [(1, "the house and the garden", "en", "a"), (2, "das haus und der garten", "de", "b"), (3, None, "en", None), (4, "12 %% 3", "de", ""), (5, "", None, ""), (6, "the garden", None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, learn_languages(docs)).collect()}
    assert [got[i] for i in (3, 4, 5)] == [("und", 0.0)] * 3
    assert (got[1][0], got[2][0], got[6][0]) == ("en", "de", "en") and 0.5 < got[1][1] <= 1
    kept = keep_identified(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 6]
    assert {r.lang_pred for r in identify_languages(docs, {}).collect()} == {"und"}
    assert identify_languages(docs.limit(0), learn_languages(docs.limit(0))).collect() == []


def test_unlabelled_documents_stay(spark):
    rows = [(1, "the house and the garden", None), (2, "das haus", None), (3, None, None), (4, "12 %% 3", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in keep_identified(docs).collect()) == [1, 2]
    assert sorted(r.doc_id for r in keep_identified(docs.withColumn("lang", F.lit("und"))).collect()) == [1, 2]


def test_quality_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = document_quality(spark, folder)
    assert found.count() == 10_000
    rows = found.join(labels, "doc_id").where("held_out").select("score", "predicted", "quality").toPandas()
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    assert (good.predicted == 1).mean() > 0.97 and (bad.predicted == 0).mean() > 0.9


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "One word.", None), (4, "a " * 100_000, "")], "doc_id long, text string, score string")
    rules = Rules(0.5, [(((0, True, 0.1), (8, False, 0.5)), 2.0), (((8, True, 0.5),), -3.0)])
    got = {r.doc_id: round(r.score, 4) for r in score_documents(docs, rules).collect()}
    assert got == {1: 0.6225, 2: 0.6225, 3: 0.9241, 4: 0.0759}
    none = learn_rules(docs, spark.createDataFrame([(3, 1), (None, 0)], "doc_id long, quality int"))
    assert none.rules == [] and none.intercept > 0


def test_reading_trees():
    text = """Model with 1 trees
  Tree 0 (weight 1.0):
    If (feature 2 <= 0.5)
     Predict: 1.0
    Else (feature 2 > 0.5)
     If (feature 0 <= 3.0E-4)
      Predict: 0.0
     Else (feature 0 > 3.0E-4)
      Predict: 2.0
"""
    tree = (2, 0.5, 1.0, (0, 3e-4, 0.0, 2.0))
    assert ensemble_trees(text) == [tree]
    assert paths(tree) == [((2, False, 0.5),), ((2, True, 0.5),), ((2, True, 0.5), (0, False, 3e-4)), ((2, True, 0.5), (0, True, 3e-4))]


def test_statistics_do_not_depend_on_the_next_text(spark):
    texts = ["One. Two.", "next", "One. Two.", " next", "One. Two.", "", None, "One. Two."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = [tuple(r)[1:] for r in text_statistics(docs).orderBy("doc_id").collect()]
    assert rows[0] == rows[2] == rows[4] == rows[7] and rows[5] == rows[6]
