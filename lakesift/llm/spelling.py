"""Spelling variants: rare words tied to the frequent word that they differ from in one letter.

Comparing all words of a large vocabulary is out of reach, and so is listing every string one edit
away from a word over the full alphabet. Letters are therefore hashed to a few symbols first. If two
words are one edit apart, their reduced forms are at most one edit apart too, and all neighbours of a
reduced word can be listed. A join with the reduced vocabulary gives candidates, which are then
compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lakesift.llm.texts import broadcast_small, text_runs
from lakesift.session import stored

SYMBOLS = 8
# Reduced words are compared by a polynomial in this odd number, modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Distinct words that a task counts, and letters whose neighbours it lists, at a time.
HELD_WORDS = 1 << 18
HELD_LETTERS = 1 << 16


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 6) -> DataFrame:
    """How often each word of at least ``min_letters`` letters occurs: ``word`` and ``n``.

    Words are maximal runs of A-Z, a-z and the characters from U+00C0 to U+00FF; A-Z count as a-z.
    """
    word = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for run in text_runs(batch.column(0)):
                for text in run:
                    # Bytes are lower-cased in ASCII only.
                    held.update(word.findall(text.encode().lower().decode()))
                if len(held) > HELD_WORDS:
                    yield pa.record_batch({"word": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})
                    held.clear()
        yield pa.record_batch({"word": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})

    return docs.select(text_col).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class ReducedWords:
    """Words over the reduced alphabet, one after the other, and the codes of their neighbours."""

    def __init__(self, words: list[str]):
        lengths = np.array([len(w) for w in words], np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.symbols = ((letters * np.uint32(2654435761)) >> np.uint32(29)).astype(np.uint64) + np.uint64(1)
        self.word = np.repeat(np.arange(len(words)), lengths)
        starts = np.cumsum(lengths) - lengths
        place = np.arange(len(letters)) - starts[self.word]
        none = np.zeros(1, np.uint64)
        powers = np.full(lengths.max(initial=0) + 1, BASE, np.uint64)
        powers[0] = 1
        powers = np.cumprod(powers, dtype=np.uint64)
        self.power, self.end_power = powers[place], powers[lengths]
        self.term = self.symbols * self.power
        sums = np.concatenate((none, np.cumsum(self.term, dtype=np.uint64)))
        self.codes = sums[starts + lengths] - sums[starts]
        self.before = sums[:-1] - sums[starts][self.word]
        # The symbol to the left; none is 0.
        self.left = np.where(place == 0, np.uint64(0), np.concatenate((none, self.symbols))[:-1])
        self.last = self.symbols[starts + lengths - 1] if len(words) else self.symbols

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Portions of (word, code) for every reduced word at most one edit away, each once.

        Deleting from a run of equal symbols, or adding to it, gives the same word at every place, so
        only the first counts.
        """
        yield np.arange(len(self.codes)), self.codes
        alphabet = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
        appended = alphabet[None, :] != self.last[:, None]
        yield np.nonzero(appended)[0], (self.codes[:, None] + alphabet * self.end_power[:, None])[appended]
        for at in range(0, len(self.symbols), HELD_LETTERS):
            part = slice(at, at + HELD_LETTERS)
            word, symbol, power, before, left = (x[part] for x in (self.word, self.symbols, self.power, self.before, self.left))
            whole = self.codes[word]
            first = symbol != left
            yield word[first], (before + (whole - before - self.term[part]) * np.uint64(INVERSE))[first]
            other = alphabet[None, :] != symbol[:, None]
            yield word[np.nonzero(other)[0]], (whole[:, None] + (alphabet - symbol[:, None]) * power[:, None])[other]
            new = alphabet[None, :] != left[:, None]
            yield word[np.nonzero(new)[0]], (
                (before + (whole - before) * np.uint64(BASE))[:, None] + alphabet * power[:, None])[new]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs (``id``, ``other``) of words exactly one inserted, deleted or replaced letter apart.

    ``vocabulary`` has ``id`` and ``word``, each once. Every pair comes in both directions.
    """

    @arrow_udf("bigint")
    def code(words: pa.Array) -> pa.Array:
        return pa.array(ReducedWords(words.to_pylist()).codes.view(np.int64))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for word, codes in ReducedWords(batch.column(1).to_pylist()).neighbours():
                yield pa.record_batch({"id": ids[word], "code": codes.view(np.int64)})

    reduced = stored(vocabulary.select(F.col("id").alias("other"), code("word").alias("code")), "reduced-words")
    # A word has many neighbours, so even a small vocabulary is dealt out to all tasks.
    tasks = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    neighbours = vocabulary.select("id", "word").repartition(tasks, "id").mapInArrow(listed, "id bigint, code bigint")
    candidates = stored(neighbours.join(broadcast_small(reduced), "code").where("id != other")
                        .select("id", "other").distinct(), "near-words")
    words = broadcast_small(vocabulary.select("id", "word"))
    others = broadcast_small(vocabulary.select(F.col("id").alias("other"), F.col("word").alias("other_word")))
    return candidates.join(words, "id").join(others, "other").where(
        F.levenshtein("word", "other_word", 1) == 1).select("id", "other")


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from ``id`` to the last one (``root``); each round doubles the steps taken.

    A form is several times as frequent as its word, so chains are short and never closed.
    """
    steps = stored(forms.select("id", F.col("form").alias("root"), F.lit(True).alias("open")), "forms")
    while not steps.where("open").isEmpty():
        onward = steps.select(F.col("id").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(onward, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")), "forms")
    return steps.select("id", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """Tie each word to the frequent word that it is probably a misspelling of.

    Words (see ``count_words``) occur at least ``min_count`` times. Two are near if one inserted, deleted
    or replaced letter tells them apart. Returns ``word``; ``form``, the near word with the largest
    count (of equal ones the first in code-point order) if that is at least ``ratio`` times the word's,
    else NULL; ``root``, reached by following the forms, the word itself if it has none; the counts ``n``
    and ``form_n``; and ``n_near``, the number of near words. NULL and empty texts have no words; a
    table without texts gives no rows.
    """
    vocabulary = stored(count_words(docs, text_col, min_letters).where(F.col("n") >= min_count)
                        .withColumn("id", F.monotonically_increasing_id()), "vocabulary")
    other = vocabulary.select(F.col("id").alias("other"), (-F.col("n")).alias("less"), F.col("word").alias("near_word"))
    near = near_words(vocabulary).join(broadcast_small(other), "other").groupBy("id").agg(
        F.count("*").alias("n_near"), F.min(F.struct("less", "near_word", "other")).alias("best"))
    found = stored(vocabulary.join(near, "id", "left").withColumn(
        "best", F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best"))), "word-forms")
    roots = _last_forms(found.where("best is not null").select("id", F.col("best.other").alias("form")))
    names = vocabulary.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    return found.join(roots.join(names, "root").drop("root"), "id", "left").select(
        "word", F.col("best.near_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), (-F.col("best.less")).alias("form_n"))
