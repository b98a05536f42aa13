"""Language identification with hyperdimensional letter n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwatch.sources.tables import read_table

DIMENSIONS = 512
LETTER_CODES = 128
SHARPNESS = 20.0
UNKNOWN = "und"


def letter_vectors(dimensions: int = DIMENSIONS, seed: int = 7) -> np.ndarray:
    """A random vector of -1 and 1 for each letter code, followed by its rotations by one and by two places."""
    first = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (LETTER_CODES, dimensions))
    return np.stack([first, np.roll(first, 1, axis=1), np.roll(first, 2, axis=1)])


def letter_codes() -> np.ndarray:
    """The code of each character: 0 for a non-letter, else one of ``LETTER_CODES - 1`` that it may share with others."""
    codes = np.zeros(0x110000, np.uint8)
    letters = np.array([i for i in range(0x110000) if chr(i).isalpha()])
    codes[letters] = letters % (LETTER_CODES - 1) + 1
    return codes


def text_vector(text: str | None, codes: np.ndarray, vectors: np.ndarray) -> np.ndarray | None:
    """The bundle of a text's letter trigrams, or None for a text without letters.

    A trigram's vector is the product of its letters' vectors, each rotated by
    its place. White space, digits and signs count as one break between words.
    """
    found = codes[np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)].astype(np.int32)
    found = np.concatenate([[0], found[(found > 0) | np.append(found[1:] > 0, False)], [0]])
    if not found.any():
        return None
    grams, counts = np.unique((found[:-2] * LETTER_CODES + found[1:-1]) * LETTER_CODES + found[2:], return_counts=True)
    bound = vectors[2][grams // LETTER_CODES**2] * vectors[1][grams // LETTER_CODES % LETTER_CODES] * vectors[0][grams % LETTER_CODES]
    total = counts.astype(np.float32) @ bound.astype(np.float32)
    norm = float(np.sqrt(total @ total))
    return total / norm if norm else total


def learn_languages(docs: DataFrame) -> dict[str, np.ndarray]:
    """A prototype for each non-null ``lang``: the mean direction of its texts.

    The sums run on the executors; the driver receives one vector for each
    language. Null texts and texts without letters teach nothing.
    """
    vectors = letter_vectors()

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, sums = letter_codes(), {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                found = text_vector(text.as_py(), codes, vectors)
                if found is not None:
                    sums[lang] = sums.get(lang, 0) + found.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], ["lang", "bundle"]
        )

    parts = docs.where("lang is not null").select("lang", "text").mapInArrow(bundle, "lang string, bundle array<double>")
    rows = parts.select("lang", F.posexplode("bundle").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value").alias("value"))
    rows = rows.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("bundle")).orderBy("lang")
    return {r.lang: np.array([x.value for x in r.bundle]) for r in rows.collect()}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, ``lang_pred`` and ``score``: the language whose
    prototype has the largest cosine with the text's vector, and its share
    after a softmax over the cosines. Ties go to the first language in order.
    Null texts, texts without letters, and all texts when nothing was learned,
    give ``und`` and 0. Other columns are ignored.
    """
    names = sorted(prototypes)
    vectors = letter_vectors()
    matrix = np.array([prototypes[x] / (np.linalg.norm(prototypes[x]) or 1) for x in names])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = letter_codes()
        for batch in batches:
            langs, scores = [], []
            for text in batch.column("text"):
                found = text_vector(text.as_py(), codes, vectors) if names else None
                if found is None:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                near = np.exp(SHARPNESS * (matrix @ found))
                best = int(near.argmax())
                langs.append(names[best])
                scores.append(float(near[best] / near.sum()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def keep_identified(docs: DataFrame, learn_from: DataFrame | None = None) -> DataFrame:
    """``docs`` without those in no language: null texts and texts without letters. Columns stay as they are.

    When no language was learned, all texts with letters count as one.
    """
    prototypes = learn_languages(docs if learn_from is None else learn_from) or {"": np.zeros(DIMENSIONS)}
    # Only the score tells them apart, since documents may be labelled ``und`` themselves.
    found = identify_languages(docs, prototypes).where("score = 0")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, learn_languages(docs.where(~held_out(4, 2))))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
