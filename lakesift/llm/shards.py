"""A uniform shuffle of rows into shards of exact sizes.

How many rows of each source partition go to each shard is drawn first, as the counts of a
uniform permutation would fall: hypergeometrically. Each partition then permutes its rows and
deals them out by those counts, and each shard permutes what it received.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hypergeometric(random: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """Good ones among ``taken`` of ``good + bad``, drawn by inverting the distribution.

    The probabilities are built outwards from the mode over twelve standard deviations, beyond
    which lies less than a double can hold; there is no limit on the counts.
    """
    low, high = max(0, taken - bad), min(taken, good)
    total = good + bad
    if low == high:
        return low
    spread = 12 * int((taken * (good / total) * (bad / total)) ** 0.5 + 4)
    mode = min(high, max(low, (taken + 1) * (good + 1) // (total + 2)))
    k = np.arange(max(low, mode - spread), min(high, mode + spread), dtype=np.float64)
    steps = np.log((good - k) * (taken - k)) - np.log((k + 1) * (bad - taken + k + 1))
    weights = np.concatenate(([0.0], np.cumsum(steps)))
    chances = np.cumsum(np.exp(weights - weights.max()))
    return int(max(low, mode - spread) + np.searchsorted(chances, random.random() * chances[-1]))


def communication_matrix(row_counts: list[int], shard_sizes: list[int], seed: int) -> list[list[int]]:
    """Rows that each source partition sends to each shard; both margins hold exactly."""
    random, room, matrix = np.random.default_rng(seed), list(shard_sizes), []
    for count in row_counts:
        rest, left, row = sum(room), count, []
        for size in room:
            rest -= size
            row.append(hypergeometric(random, size, rest, left))
            left -= row[-1]
        room = [size - sent for size, sent in zip(room, row)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = 16, id_col: str = "doc_id",
                        seed: int = 20250101) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row: a uniform permutation cut into equal shards.

    Shard sizes differ by one row at most; slots run from 0 without gaps in every shard. Source
    partitions and random order are derived from the id and the row's content, so a task that
    runs again deals the same. Columns named ``shard`` or ``slot`` are replaced. Rows that are
    equal in all columns are interchangeable.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The columns travel as one, so their names cannot clash with those used here.
    dealt = rows.drop("shard", "slot").select(F.struct("*").alias("row"), F.col(id_col).alias("id")).withColumn(
        "key", F.xxhash64(F.lit(seed), "row")).withColumn("source", F.pmod("key", F.lit(partitions)).cast("int"))
    counts = {r[0]: r[1] for r in dealt.groupBy("source").count().collect()}
    total = sum(counts.values())
    sizes = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = communication_matrix([counts.get(i, 0) for i in range(partitions)], sizes, seed)
    ends = np.cumsum(np.array(matrix, np.int64).reshape(partitions, shards), axis=1)

    local = Window.partitionBy("source").orderBy(F.xxhash64("key", F.lit(1)), "key", "id")
    bounds = F.element_at(F.from_json(F.lit(json.dumps(ends.tolist())), "array<array<bigint>>"),
                          F.col("source") + 1)
    sent = dealt.withColumn("rank", F.row_number().over(local)).withColumn(
        "shard", F.size(F.filter(bounds, lambda end: end < F.col("rank"))))

    # Within a shard the order is by a random number; ranges of it are numbered separately, and
    # each range starts where those before it end, so no task holds a whole shard.
    ranges = max(1, partitions // shards)
    sent = sent.withColumn("order", F.xxhash64("key", F.lit(2))).withColumn(
        "range", F.pmod("order", F.lit(ranges)).cast("int"))
    filled = np.zeros((shards, ranges), np.int64)
    for shard, part, n in sent.groupBy("shard", "range").count().collect():
        filled[shard, part] = n
    before = np.cumsum(filled, axis=1) - filled
    offset = F.element_at(F.element_at(
        F.from_json(F.lit(json.dumps(before.tolist())), "array<array<bigint>>"), F.col("shard") + 1),
        F.col("range") + 1)
    final = Window.partitionBy("shard", "range").orderBy("order", "key", "id")
    return sent.select("row.*", "shard", (offset + F.row_number().over(final) - 1).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Assign every document a shard and a slot, with its size and checksum.

    ``size`` is the text's UTF-8 bytes plus one and ``text_crc32`` its checksum; a NULL text has
    no bytes. ``law`` names what holds for the shards: ``rows``, counts at most one apart.
    ``grown_shard`` is NULL, as a uniform shuffle is drawn anew for another number of shards.
    """
    narrow = docs.select(
        id_col, (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(narrow, shards, id_col).select(
        id_col, "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
