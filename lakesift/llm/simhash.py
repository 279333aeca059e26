"""Near-duplicates by SimHash fingerprints, found with BK-trees.

Fingerprints that differ in at most ``max_bits`` of 64 bits agree in at least one of
``max_bits + 1`` blocks of bits. Each distinct fingerprint is therefore sent to one shard per
block, named by the block's value, and a shard searches itself with a BK-tree: a child hangs on
its parent's edge numbered with their Hamming distance, and a search at distance ``d`` from a
node follows only the edges from ``d - max_bits`` to ``d + max_bits``. A shard with very many fingerprints is
split in the same way by its other bits, so no task searches a large one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lakesift.operators.components import connected_components
from lakesift.llm.texts import broadcast_small, text_runs
from lakesift.session import stored

BITS = 64
HASH_SEED = 42
# Nodes that a search compares at a time, and rows of whole shards that a task searches at once.
FRONTIER = 1 << 20
SHARD_ROWS = 1 << 18
# Fingerprints in a shard beyond which it is split.
LARGE_SHARD = 1 << 13


def fingerprint_of(text: str, shingle_words: int) -> int:
    """64-bit SimHash over word shingles, repeats included; 0 for a text without words.

    Words are runs without ASCII white space, A-Z in lower case; a text shorter than a shingle
    is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[i:j], HASH_SEED) for i, j in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())])
    table = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(table), 1 << 15):
        ones += np.unpackbits(table[at:at + (1 << 15)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(table)).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a signed 64-bit number; NULL has no words."""

    @arrow_udf("bigint")
    def fingerprints(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([fingerprint_of(t, shingle_words) for run in text_runs(column)
                            for t in run], pa.int64())

    return fingerprints(text)


class BKForest:
    """One BK-tree per shard, all built and searched together level by level."""

    def __init__(self, values: np.ndarray, shards: np.ndarray):
        self.values = values
        self.root = np.zeros(len(values), np.int64)
        edges, nodes = [], []
        members = np.argsort(shards, kind="stable")
        subsets, top = shards[members], True
        while len(members):
            is_head = np.concatenate(([True], subsets[1:] != subsets[:-1]))
            heads = members[is_head]
            parents = heads[np.cumsum(is_head) - 1]
            if top:
                self.root[members] = parents
            else:
                edges.append(subsets[is_head])
                nodes.append(heads)
            members, parents, top = members[~is_head], parents[~is_head], False
            subsets = parents * (BITS + 1) + np.bitwise_count(values[members] ^ values[parents])
            order = np.argsort(subsets, kind="stable")
            members, subsets = members[order], subsets[order]
        edges = np.concatenate(edges) if edges else np.zeros(0, np.int64)
        order = np.argsort(edges)
        # Children in order of parent and edge, so that a range of edges is one slice.
        self.edges = edges[order]
        self.nodes = np.concatenate(nodes)[order] if nodes else np.zeros(0, np.int64)

    def within(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, node) of the same shard at most ``radius`` bits apart, in portions."""
        pending = [(queries, self.root[queries])]
        while pending:
            query, node = pending.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                pending += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            first = np.searchsorted(self.edges, node * (BITS + 1) + np.maximum(distance - radius, 0))
            last = np.searchsorted(self.edges, node * (BITS + 1) + np.minimum(distance + radius, BITS),
                                   side="right")
            width = last - first
            if width.any():
                offsets = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
                pending.append((np.repeat(query, width), self.nodes[np.repeat(first, width) + offsets]))


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked members one label, the smallest of their groups."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        if (low == high).all():
            return
        np.minimum.at(labels, high, low)
        while not np.array_equal(labels, onward := labels[labels]):
            labels[:] = onward


def _shard_links(values: np.ndarray, shards: np.ndarray, radius: int) -> pa.RecordBatch:
    """One link from each fingerprint to its group's first member, for groups within shards."""
    forest, labels = BKForest(values, shards), np.arange(len(values))
    for query, node in forest.within(np.arange(len(values)), radius):
        _merge(labels, query, node)
    tied = np.flatnonzero(labels != np.arange(len(values)))
    return pa.record_batch({"a": values[tied].view(np.int64), "b": values[labels[tied]].view(np.int64)})


def _bits(value: Column, low: int, high: int) -> Column:
    """Bits ``low`` to ``high - 1`` of a 64-bit number."""
    return F.shiftrightunsigned(F.shiftleft(value, BITS - high), BITS - high + low)


def _parts(value: Column, width: int, max_bits: int) -> list[Column]:
    """The lowest ``width`` bits in ``max_bits + 1`` parts, one of which two close numbers share."""
    bounds = [width * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [_bits(value, low, high) for low, high in zip(bounds, bounds[1:])]


def _sharded(fingerprints: DataFrame, column: str, max_bits: int) -> DataFrame:
    """Every fingerprint (``value``) with each of its shards; two close ones meet in at least one.

    Fingerprints that share a block differ by at most ``max_bits`` in the others too, so large shards
    are split by parts of the other bits without losing a pair.
    """
    value, blocks = F.col(column), max_bits + 1
    bounds = [BITS * i // blocks for i in range(blocks + 1)]
    places = []
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        above = F.shiftleft(_bits(value, high, BITS), low) if high < BITS else F.lit(0).cast("bigint")
        rest = above.bitwiseOR(_bits(value, 0, low)) if low else above
        inner = F.array(*[F.xxhash64(F.lit(i), _bits(value, low, high), F.lit(j), part)
                          for j, part in enumerate(_parts(rest, BITS - high + low, max_bits))])
        places.append(F.struct((_bits(value, low, high) * blocks + i).alias("shard"), inner.alias("inner")))
    rows = fingerprints.select(value.alias("value"), F.explode(F.array(*places)).alias("p")).select("value", "p.*")
    # There are no more shards than values of a block, so their list stays small.
    large = rows.groupBy("shard").agg(F.count("*").alias("size")).where(F.col("size") > LARGE_SHARD)
    return rows.join(broadcast_small(stored(large, "large-shards")), "shard", "left").select("value", F.explode(
        F.when(F.col("size").isNull(), F.array("shard")).otherwise(F.col("inner"))).alias("shard"))


def near_links(fingerprints: DataFrame, column: str, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` bits apart.

    They span the same groups as all such pairs do, with at most one link per fingerprint and
    shard, so a large group never becomes all its pairs.
    """
    sharded = _sharded(fingerprints, column, max_bits).repartition("shard").sortWithinPartitions("shard")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append((batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()))
            if sum(len(v) for v, _ in held) >= SHARD_ROWS:
                values, shards = (np.concatenate(part) for part in zip(*held))
                whole = int(np.searchsorted(shards, shards[-1]))
                if whole:
                    yield _shard_links(values[:whole], shards[:whole], max_bits)
                held = [(values[whole:], shards[whole:])]
        if held:
            yield _shard_links(*(np.concatenate(part) for part in zip(*held)), max_bits)

    return sharded.mapInArrow(search, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints link at ``max_bits`` or fewer differing bits.

    Returns the id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id that
    is reachable over links. Texts without words share the fingerprint zero and link like any
    other. A group in which no document has an id has a NULL ``component_id``.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"),
                                fingerprint(text_col, shingle_words).alias("print")), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("least")), "fingerprints")
    groups = connected_components(near_links(distinct, "print", max_bits), "a", "b")
    grouped = distinct.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print"))
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = grouped.join(smallest, "component").select("print", "component_id")
    return prints.join(labels, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")
