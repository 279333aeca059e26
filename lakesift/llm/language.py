"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed byte n-grams, weighted by TF-IDF and scaled to length one. Each
language is clustered into a few centroids, as its documents come in several kinds, and a text
gets the language of the most similar one. A text less similar than any text of that language
used to be is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lakesift.llm.texts import text_runs

DIMENSIONS = 4096
GRAM_LENGTHS = (1, 2, 3)
CENTROIDS = 4
# About how many documents are clustered per language, chosen by a hash of their texts.
SAMPLE_PER_LANGUAGE = 1000
UNKNOWN = "und"
# Share of the least similarity seen in the sample below which a text is too far from a language.
FLOOR_SHARE = 0.25
ROWS_AT_ONCE = 256


def gram_counts(texts: list[str]) -> np.ndarray:
    """Counts of hashed byte n-grams of lower-case texts, one row of DIMENSIONS each.

    Only letters count; everything else acts as one space between words.
    """
    rows = []
    for text in texts:
        data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
        data = np.where((data >= 97) & (data <= 122) | (data > 127), data, 32).astype(np.uint32)
        data = data[np.concatenate(([True], (data[1:] != 32) | (data[:-1] != 32)))]
        code, total = np.zeros(len(data), np.uint32), np.zeros(DIMENSIONS, np.int64)
        for n in range(1, max(GRAM_LENGTHS) + 1):
            code = code[:len(data) - n + 1] * np.uint32(257) + data[n - 1:]
            if n in GRAM_LENGTHS and len(code):
                total += np.bincount((code * np.uint32(2654435761)) >> np.uint32(20), minlength=DIMENSIONS)
        rows.append(total)
    return np.array(rows, np.float32).reshape(-1, DIMENSIONS)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one, with damped frequencies."""
    vectors = np.sqrt(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int = CENTROIDS, rounds: int = 10) -> tuple[np.ndarray, float]:
    """Spherical k-means from far-apart starts: unit centroids, and the least similarity of a
    vector to its own."""
    centroids = [vectors.mean(axis=0)]
    for _ in range(min(k, len(vectors)) - 1):
        centroids.append(vectors[np.argmin((vectors @ np.array(centroids).T).max(axis=1))])
    centroids = np.array(centroids)
    for _ in range(rounds):
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.array([vectors[own == i].mean(axis=0) if (own == i).any() else c
                              for i, c in enumerate(centroids)])
    centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids, float((vectors @ centroids.T).max(axis=1).min())


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    floors: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, similarity and whether it is near enough, for each text."""
        similar = weighted(gram_counts(texts), self.idf) @ self.centroids.T
        best = self.owner[similar.argmax(axis=1)]
        score = np.clip(similar.max(axis=1), 0, 1).astype(float)
        lettered = np.array([has_letter(t) for t in texts])
        names = [self.languages[b] if letter else UNKNOWN for b, letter in zip(best.tolist(), lettered)]
        return names, np.where(lettered, score, 0.0), lettered & (score >= self.floors[best])


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Learn centroids from documents with a known language; None when there are none.

    Document frequencies cover all documents. Centroids come from about ``sample`` documents of
    each language, and each language is clustered in a task of its own.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "lang is not null and text is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for run in text_runs(batch.column(0)):
                for i in range(0, len(run), ROWS_AT_ONCE):
                    seen += (gram_counts(run[i:i + ROWS_AT_ONCE]) > 0).sum(axis=0)
                total += len(run)
        yield pa.record_batch({"gram": np.arange(-1, DIMENSIONS), "docs": np.append(total, seen)})

    rows = known.select("text").mapInArrow(frequencies, "gram bigint, docs bigint").groupBy("gram").agg(
        F.sum("docs")).collect()
    counts = dict(rows)
    total = counts.get(-1, 0)
    if not total:
        return None
    idf = np.array([np.log((1 + total) / (1 + counts.get(g, 0))) + 0.1 for g in range(DIMENSIONS)], np.float32)

    # Copies of a text are in the sample together or not at all, so they count once.
    texts = known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n"))
    shares = {r["lang"]: max(1, r["n"] // sample) for r in texts.collect()}
    chosen = known.where(F.pmod(F.xxhash64("text"), F.get(
        F.array(*[F.lit(s) for s in shares.values()]),
        F.array_position(F.array(*[F.lit(name) for name in shares]), F.col("lang")).cast("int") - 1)) == 0)

    @arrow_udf("binary")
    def vector(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([v.astype(np.float32).tobytes() for run in text_runs(column) for i in range(0, len(run), ROWS_AT_ONCE)
                            for v in weighted(gram_counts(run[i:i + ROWS_AT_ONCE]), idf)], pa.binary())

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        found, floor = cluster(np.stack([np.frombuffer(v, np.float32) for v in group["vector"]]))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "floor": floor,
                             "centroid": [c.astype(np.float32).tobytes() for c in found]})

    # Only vectors of one fixed size are gathered by language, however long the texts are.
    learned = sorted(chosen.distinct().select("lang", vector("text").alias("vector")).groupBy("lang").applyInPandas(
        centroids, "lang string, floor double, centroid binary").collect())
    names = sorted({r["lang"] for r in learned})
    return LanguageModel(
        names, idf, np.array([np.frombuffer(r["centroid"], np.float32) for r in learned]),
        np.array([names.index(r["lang"]) for r in learned]),
        FLOOR_SHARE * np.array([min(r["floor"] for r in learned if r["lang"] == name) for name in names]))


def language(text: Column | str, model: LanguageModel | None) -> Column:
    """Struct of ``lang_pred``, ``score`` (similarity, 0 to 1) and ``accepted`` for a text column.

    Texts that are NULL or hold no letter are ``und``, with score 0, and not accepted; without a
    model so is every text.
    """

    @arrow_udf("struct<lang_pred:string,score:double,accepted:boolean>")
    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            names, scores, near = [], [], []
            for run in text_runs(column):
                for i in range(0, len(run), ROWS_AT_ONCE):
                    part = run[i:i + ROWS_AT_ONCE]
                    found = model.predict(part) if model else (
                        [UNKNOWN] * len(part), [0.0] * len(part), [False] * len(part))
                    for kept, new in zip((names, scores, near), found):
                        kept.extend(new)
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(near, pa.bool_())],
                ["lang_pred", "score", "accepted"])

    return identify(text)
