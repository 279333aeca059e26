"""Near-duplicates by the share of word shingles in common, found with HyperMinHash sketches.

A sketch draws a minimum hash for each of its buckets and keeps only how many zeros it starts with and
a few bits behind them. Two sets agree in a bucket with a chance equal to their similarity, plus a small
known chance that different minima look alike. Bands of buckets propose pairs, the number of buckets
that agree estimates the similarity, and the whole sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lakesift.llm.texts import broadcast_small, text_runs
from lakesift.operators.components import connected_components
from lakesift.session import stored

# At a similarity of 0.85 all bands of a pair differ once in 10^8 pairs: (1 - 0.85**5)**32.
BANDS, BAND_BUCKETS = 32, 5
BUCKETS = BANDS * BAND_BUCKETS
MANTISSA_BITS = 10
# Rounds in which shingles are thrown over the buckets before empty ones are filled one by one.
THROWS = 8
# Expected share of buckets in which different minima of equally large sets look alike, times
# 2**MANTISSA_BITS; it falls with 4 n m / (n + m)^2 for sets of n and m shingles.
LOOK_ALIKE = 0.17
# Pairs are dropped if their estimate lies so many standard errors below the similarity asked for.
SAFE_ERRORS = 6
# Pairs whose buckets are filled at a time.
HELD_PAIRS = 1 << 16
# Numbers (shingles and registers) in one block of a band, and bytes of whole blocks that a task holds.
BLOCK_NUMBERS = 1 << 21
HELD_BYTES = 1 << 26
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def shingle_sets(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of each text's distinct word shingles, text by text, and how many each has.

    Words are runs without ASCII white space, A-Z in lower case. A text with fewer words than a
    shingle is one shingle; one without words has none.
    """
    words = [t.encode().lower().split() for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    data = np.frombuffer(b"\n".join(b" ".join(w) for w in words if w), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    breaks = np.flatnonzero((data == 32) | (data == 10))
    starts, ends = np.concatenate(([0], breaks + 1)), np.concatenate((breaks, [len(data)]))
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
    lengths = np.minimum(counts, width)[owner]
    first = np.flatnonzero(place + lengths <= counts[owner])
    owner, last = owner[first], first + lengths[first] - 1
    # A shingle's hash is a polynomial over its bytes, taken from running sums over all texts.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(
        (data.astype(np.uint64) + np.uint64(1)) * _powers(int(ODD), len(data)), dtype=np.uint64)))
    back = _powers(pow(int(ODD), -1, 1 << 64), len(data))
    hashes = _mixed((sums[ends[last]] - sums[starts[first]]) * back[starts[first]])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])))
    return hashes[new], np.bincount(owner[new], minlength=len(texts))


def sketches(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Registers of each set, one row of BUCKETS 16-bit numbers for every set with members.

    Shingles are thrown over the buckets again and again until none is empty; a bucket keeps the
    smallest value of the first round that reaches it.
    """
    counts = counts[counts > 0]
    owner, empty = np.repeat(np.arange(len(counts)), counts), np.uint64((1 << 64) - 1)
    table = np.full(len(counts) * BUCKETS, empty)
    for throw in range(THROWS):
        drawn = _mixed(hashes + np.uint64((throw + 1) * int(ODD) % (1 << 64)))
        bucket = ((drawn >> np.uint64(32)) * np.uint64(BUCKETS) >> np.uint64(32)).astype(np.int64)
        least = np.full(len(table), empty)
        np.minimum.at(least, owner * BUCKETS + bucket, drawn & np.uint64(0xFFFFFFFF))
        table = np.where(table == empty, least, table)
        open_sets = (table == empty).reshape(-1, BUCKETS).any(axis=1)
        keep = open_sets[owner]
        hashes, owner = hashes[keep], owner[keep]
    starts = np.searchsorted(owner, np.arange(len(counts)))
    vacant = np.flatnonzero(table == empty)
    for at in range(0, len(vacant), HELD_PAIRS):
        cells = vacant[at:at + HELD_PAIRS]
        sizes = counts[cells // BUCKETS]
        offsets = np.cumsum(sizes) - sizes
        member = np.arange(sizes.sum()) + np.repeat(starts[cells // BUCKETS] - offsets, sizes)
        own = _mixed(hashes[member] ^ np.repeat((cells % BUCKETS + THROWS + 1).astype(np.uint64) * ODD, sizes))
        table[cells] = np.minimum.reduceat(own & np.uint64(0xFFFFFFFF), offsets)
    mantissa, exponent = np.frexp(table.astype(np.float64))
    fraction = np.maximum((2 * mantissa - 1) * (1 << MANTISSA_BITS), 0).astype(np.uint16)
    return (((32 - exponent) << MANTISSA_BITS).astype(np.uint16) | fraction).reshape(-1, BUCKETS)


def similarity(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Estimated share of common shingles from registers, without chance agreements."""
    agreeing = (a == b).mean(axis=1)
    chance = LOOK_ALIKE / (1 << MANTISSA_BITS) * 4.0 * n * m / (n + m) ** 2
    return (agreeing - chance) / (1 - chance)


def _least_estimate(percent: int) -> float:
    share = percent / 100
    return share - SAFE_ERRORS * (share * (1 - share) / BUCKETS) ** 0.5


def _rows(registers: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(registers.to_pylist()), np.uint16).reshape(-1, BUCKETS)


def sketch(text: Column | str, width: int) -> Column:
    """Number of distinct shingles, two hashes of the whole set and the sketch of a text column."""

    @arrow_udf("struct<n: bigint, low: bigint, high: bigint, registers: binary>")
    def sketched(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            counted, low, high, packed = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
            for run in text_runs(column):
                hashes, counts = shingle_sets(run, width)
                ends = np.concatenate(([0], np.cumsum(counts)))
                for parts, values in ((low, _mixed(hashes + ODD)), (high, _mixed(hashes ^ ODD))):
                    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
                    parts.append((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64))
                counted.append(counts)
                rows = iter(sketches(hashes, counts))
                packed += [next(rows).tobytes() if c else None for c in counts]
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(x)) for x in (counted, low, high)] + [pa.array(packed, pa.binary())],
                ["n", "low", "high", "registers"])

    return sketched(text)


def _band_keys(registers: Column | str) -> Column:
    @arrow_udf("array<bigint>")
    def keys(column: pa.Array) -> pa.Array:
        bands = _rows(column).reshape(-1, BANDS, BAND_BUCKETS).astype(np.uint64)
        key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
        for i in range(BAND_BUCKETS):
            key = _mixed(key * ODD + bands[:, :, i])
        return pa.ListArray.from_arrays(np.arange(0, key.size + 1, BANDS, dtype=np.int32), key.ravel().view(np.int64))

    return keys(registers)


def _shingle_set(text: Column | str, width: int) -> Column:
    @arrow_udf("array<bigint>")
    def sets(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [shingle_sets(run, width) for run in text_runs(column)]
            counts = np.concatenate([np.zeros(1, np.int64), *(c for _, c in parts)])
            hashes = np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in parts)])
            yield pa.ListArray.from_arrays(np.cumsum(counts).astype(np.int32), hashes.view(np.int64))

    return sets(text)


def _estimated(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose sketches agree often enough."""
    least = _least_estimate(percent)

    @arrow_udf("boolean")
    def close(a: pa.Array, b: pa.Array, n: pa.Array, m: pa.Array) -> pa.Array:
        return pa.array(similarity(_rows(a), _rows(b), n.to_numpy(), m.to_numpy()) >= least)

    side = lambda c: sets.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}"), F.col("registers").alias(f"r_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(close("r_a", "r_b", "n_a", "n_b")).select("a", "b")


def _shingles_of(nodes: DataFrame, docs: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """The whole shingle sets ``s`` of some nodes, from the text of one document each."""
    wanted = stored(nodes.select("node").distinct().join(sets, "node").select(
        "node", F.col("doc.id").alias("own_id"), F.col("doc.text_hash").alias("own_hash")), "compared-sets")
    same = F.col("id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash"))
    texts = docs.join(broadcast_small(wanted), same).select("node", "text").dropDuplicates(["node"])
    return stored(texts.select("node", _shingle_set("text", width).alias("s")), "shingle-sets")


def _confirmed(pairs: DataFrame, docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose whole sets have enough in common."""
    pairs = stored(pairs, "close-pairs")
    shingles = _shingles_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), docs, sets, width)
    side = lambda c: shingles.select(F.col("node").alias(c), F.col("s").alias(f"s_{c}"))
    common = F.size(F.array_intersect("s_a", "s_b"))
    union = F.size("s_a") + F.size("s_b") - common
    return stored(pairs.join(side("a"), "a").join(side("b"), "b").where(
        100 * common.cast("bigint") >= percent * union.cast("bigint")).select("a", "b"), "links")


def _apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of the bands that hold more than one component of the links, with their component."""
    found = connected_components(links, "a", "b")
    members = stored(members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")), "band-members")
    mixed = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return stored(members.join(mixed.select("band"), "band", "left_semi"), "band-members")


def _block_links(block: pa.Table, percent: int) -> pa.RecordBatch:
    """Links that join the components of each task's members, found by comparing all that ask with all others.

    Sketches rule out most pairs; the whole sets decide on the rest. A pair that shares several bands
    is compared in the first only, and not at all once other links have joined its components.
    """
    task, node, component, n, place = (block.column(c).to_numpy() for c in ("task", "node", "component", "n", "place"))
    asks, registers, least = block.column("asks").to_numpy(), _rows(block.column("registers")), _least_estimate(percent)
    bands = registers.reshape(-1, BANDS, BAND_BUCKETS)
    sets = block.column("s").combine_chunks()
    ends = np.cumsum(n)
    values, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    own, joined = np.zeros(len(values), bool), component.copy()
    first, last = np.searchsorted(task, task), np.searchsorted(task, task, side="right")
    found: list[tuple[int, int]] = []
    for i in np.flatnonzero(asks):
        labels = joined[first[i]:last[i]]
        others = first[i] + np.flatnonzero(labels != joined[i])
        others = others[similarity(registers[i], registers[others], n[i], n[others]) >= least]
        others = others[(bands[i] == bands[others]).all(axis=2).argmax(axis=1) == place[i]]
        own[codes[ends[i] - n[i]:ends[i]]] = True
        for j in others:
            if joined[i] != joined[j]:
                common = np.count_nonzero(own[codes[ends[j] - n[j]:ends[j]]])
                if 100 * common >= percent * (n[i] + n[j] - common):
                    found.append((node[i], node[j]))
                    labels[labels == joined[j]] = joined[i]
        own[codes[ends[i] - n[i]:ends[i]]] = False
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.record_batch({"a": a, "b": b})


def _across(members: DataFrame, sets: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between members of one band that are in different components.

    Members outside the band's largest component are compared with all others. Large bands are dealt
    out in blocks of both, so no task holds a whole one. A task returns no more links than it has
    members, however many pairs are close.
    """
    sizes = members.join(sets.select("node", (F.col("n") + BUCKETS // 4).alias("numbers")), "node").groupBy(
        "band", "component").agg(F.sum("numbers").alias("size")).groupBy("band").agg(
        F.sum("size").alias("all"), F.max(F.struct("size", "component")).alias("largest"))
    blocks = lambda numbers: F.ceil(numbers / BLOCK_NUMBERS)
    sizes = sizes.select("band", F.col("largest.component").alias("largest"), blocks(F.col("all")).alias("columns"),
                         blocks(F.col("all") - F.col("largest.size")).alias("lines"))
    part = lambda count: F.pmod(F.xxhash64("node"), F.col(count))
    every = lambda count: F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1)
    asks = F.col("component") != F.col("largest")
    # In a band of one block, those that ask are among the others already.
    asked = F.transform(every("lines"), lambda line: F.struct(
        line.alias("line"), part("columns").alias("column"), (asks & (F.col("columns") == 1)).alias("asks")))
    asking = F.when(asks & (F.col("columns") > 1), F.transform(every("columns"), lambda column: F.struct(
        part("lines").alias("line"), column.alias("column"), F.lit(True).alias("asks"))))
    none = F.array().cast("array<struct<line:bigint,column:bigint,asks:boolean>>")
    dealt = members.join(sizes, "band").select("*", F.explode(F.concat(asked, F.coalesce(asking, none))).alias("to"))
    # Sets are large, so they join last and move only once more.
    dealt = dealt.select(F.xxhash64("band", "to.line", "to.column").alias("task"), "to.asks", "place", "node", "component").join(
        sets.select("node", "n", "registers").join(shingles, "node"), "node")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if held.nbytes >= HELD_BYTES:
                whole = pc.index(held.column("task"), held.column("task")[-1]).as_py()
                if whole:
                    yield _block_links(held.slice(0, whole), percent)
                    held = held.slice(whole)
        if held is not None and held.num_rows:
            yield _block_links(held, percent)

    return stored(dealt.repartition("task").sortWithinPartitions("task").mapInArrow(search, "a bigint, b bigint"), "links")


def near_duplicates(docs: DataFrame, width: int = 3, percent: int = 85, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents that share at least ``percent`` of their word shingles.

    Two documents are linked if the shingles of both are at least that share of the shingles of either.
    Returns the id, ``n_shingles`` (distinct ones), ``component_id`` (smallest id reachable over links)
    and ``kept``, whether that is the document's own. NULL texts and texts without words have no
    shingles and are linked with nothing. Rows with a repeated id each keep their own text; a group in
    which no document has an id has a NULL ``component_id``, and its rows are not kept.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    rows = stored(docs.select("id", "text_hash", sketch("text", width).alias("s")).select("id", "text_hash", "s.*"), "sketches")
    key = ["n", "low", "high"]
    sets = stored(rows.where("n > 0").groupBy(*key).agg(
        F.min(F.struct("id", "text_hash")).alias("doc"), F.min("id").alias("least"), F.first("registers").alias("registers"))
        .withColumn("node", F.monotonically_increasing_id()), "sets")

    members = stored(sets.select("node", F.posexplode(_band_keys("registers")).alias("place", "band")), "bands")
    shared = members.groupBy("band").count().where("count > 1").select("band")
    members = stored(members.join(shared, "band", "left_semi"), "band-members")
    # Comparing with one member of each band, the same in as many bands as possible, joins most copies.
    heads = members.groupBy("band").agg(F.min("node").alias("head"))
    pairs = members.join(heads, "band").where("node != head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
    links = _confirmed(_estimated(pairs, sets, percent), docs, sets, width, percent)
    members = _apart(members, links)
    links = links.union(_across(members, sets, _shingles_of(members, docs, sets, width), percent))

    grouped = sets.join(connected_components(links, "a", "b"), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = grouped.join(smallest, "component").select(*key, "component_id")
    return rows.join(labels, key, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False)))
