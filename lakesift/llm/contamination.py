"""Benchmark passages inside documents, by a prefix-filtered join of word shingles.

A document holds a passage of consecutive words only if it holds the passage's rarest shingle.
So every document is searched once for shingles that occur in the benchmark at all; those hits
give each shingle's frequency, the rarest shingle of each passage proposes where it may lie, and
the passage's other shingles at those places confirm it word for word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesift.llm.texts import broadcast_small
from lakesift.session import stored

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
OTHER_CAPITAL = r"[\p{IsUppercase}\p{Lt}&&[^\x00-\x7F]]"


def words(text: Column | str) -> Column:
    """Words of a text, A-Z in lower case: runs of digits, letters and non-ASCII characters."""
    whole = F.coalesce(text, F.lit(""))
    # The faster lower() changes other capitals too, so it serves texts without any.
    lowered = F.when(whole.rlike(OTHER_CAPITAL), F.translate(
        whole, string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.lower(whole))
    return F.array_remove(F.split(lowered, WORD_BREAK), "")


def _shingles(tokens: str, width: int) -> Column:
    """Every run of ``width`` words of an array column, space-joined, in order."""
    starts = F.when(F.size(tokens) >= width, F.sequence(F.lit(0), F.size(tokens) - width)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.concat_ws(" ", *[F.get(tokens, i + j) for j in range(width)]))


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, shingle: int = 3,
                  id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", share: int = 20) -> DataFrame:
    """Find the words of each document that belong to benchmark passages.

    A passage is ``window`` consecutive words of an item, or all words of a shorter one. Returns
    the id, ``n_words``, ``n_hit`` (words inside any occurrence of a passage), ``n_items`` and
    ``items_sha256`` (number and digest of the sorted, comma-joined ids of items that occur) and
    ``contaminated`` (some word is hit, and at least one in ``share``). NULL texts have no words;
    items without an id count for ``n_hit`` only. Rows with a repeated id are judged each by
    their own text.
    """
    passages = (
        items.select(F.col(item_col).cast("string").alias("item"), words(item_text_col).alias("w"))
        .where(F.size("w") > 0)
        .select("item", F.explode(F.transform(
            F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1))),
            lambda i: F.slice("w", i, window))).alias("w")))
    owners = stored(passages.select("item", "w").distinct(), "passage-items")
    passages = stored(owners.select("w").distinct().withColumn(
        "passage", F.monotonically_increasing_id()), "passages")
    widths = [r[0] for r in passages.select(F.least(F.size("w"), F.lit(shingle))).distinct().collect()]
    # Steps of a shingle's width, and the last one, cover every word of the passage.
    parts = None
    for width in widths:
        own = passages.where(F.least(F.size("w"), F.lit(shingle)) == width).select(
            "passage", F.size("w").alias("length"), F.posexplode(_shingles("w", width)).alias("at", "shingle"))
        own = own.where((F.col("at") % width == 0) | (F.col("at") == F.col("length") - width))
        parts = own if parts is None else parts.union(own)
    key = [F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")]
    counted = docs.select(*key, F.size(F.regexp_extract_all(
        F.coalesce(text_col, F.lit("")), F.lit(WORD), F.lit(0))).cast("bigint").alias("n_words"))
    if parts is None:
        found = counted.withColumns({"n_hit": F.lit(0), "items": F.array().cast("array<string>")})
        return _report(found, id_col, share)
    parts = stored(parts, "passage-parts")
    needles = stored(parts.select("shingle").distinct().withColumn(
        "needle", F.monotonically_increasing_id()), "needles")
    small_needles = broadcast_small(needles)
    parts = broadcast_small(stored(parts.join(small_needles, "shingle").drop("shingle"), "passage-parts"))

    tokens = docs.select(*key, words(text_col).alias("w"))
    hits = None
    for width in widths:
        own = tokens.select("id", "text_hash", F.size("w").alias("size"),
                            F.posexplode(_shingles("w", width)).alias("position", "shingle"))
        own = own.join(small_needles, "shingle").drop("shingle")
        hits = own if hits is None else hits.union(own)
    hits = stored(hits.distinct() if _repeats_ids(docs, id_col) else hits, "shingle-hits")

    frequency = hits.groupBy("needle").agg(F.count("*").alias("hits"))
    rarest = stored(
        parts.join(frequency, "needle", "left").groupBy("passage", "length").agg(
            F.min_by(F.struct("needle", "at"), F.struct(F.coalesce("hits", F.lit(0)), "at")).alias("rare"),
            F.min(F.coalesce("hits", F.lit(0))).alias("hits"), F.count("*").alias("parts"))
        .where("hits > 0").select("passage", "length", "parts", "rare.*"), "rare-shingles")
    places = (
        hits.join(broadcast_small(rarest), "needle").withColumn("start", F.col("position") - F.col("at"))
        .where((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.col("size")))
        .select("id", "text_hash", "start", "passage", "parts"))
    expected = places.join(parts, "passage").withColumn("position", F.col("start") + F.col("at"))
    same = (F.col("e.id").eqNullSafe(F.col("h.id")) & (F.col("e.text_hash") == F.col("h.text_hash"))
            & (F.col("e.position") == F.col("h.position")) & (F.col("e.needle") == F.col("h.needle")))
    occurrences = stored(
        expected.alias("e").join(hits.alias("h"), same, "left_semi")
        .groupBy("id", "text_hash", "start", "passage", "length", "parts").agg(F.count("*").alias("seen"))
        .where("seen = parts").select("id", "text_hash", "start", "passage",
                                      (F.col("start") + F.col("length")).alias("end")), "occurrences")

    before = Window.partitionBy("id", "text_hash").orderBy("start", "end").rowsBetween(
        Window.unboundedPreceding, -1)
    covered = (
        occurrences.select("id", "text_hash", "start", "end").distinct()
        .withColumn("from", F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
        .groupBy("id", "text_hash").agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit")))
    named = (
        occurrences.select("id", "text_hash", "passage").distinct()
        .join(broadcast_small(passages), "passage").join(broadcast_small(owners), "w")
        .groupBy("id", "text_hash").agg(F.array_sort(F.collect_set("item")).alias("items")))
    on_row = lambda a, b: (F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id"))
                           & (F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash")))
    found = (counted.alias("d").join(covered.alias("c"), on_row("d", "c"), "left")
             .join(named.alias("n"), on_row("d", "n"), "left")
             .select("d.id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                     F.coalesce("items", F.array().cast("array<string>")).alias("items")))
    return _report(found, id_col, share)


def _repeats_ids(docs: DataFrame, id_col: str) -> bool:
    """Whether some id has more than one row; only then can two rows give the same hits."""
    return bool(docs.groupBy(id_col).count().where("count > 1").limit(1).count())


def _report(found: DataFrame, id_col: str, share: int) -> DataFrame:
    hit = F.col("n_hit").cast("bigint")
    return found.select(
        F.col("id").alias(id_col), "n_words", hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((hit > 0) & (share * hit >= F.col("n_words"))).alias("contaminated"))
