"""Byte strings that repeat across documents, removed from all but the first of them.

Every string of ``length`` bytes (a window) is named by the smallest hash of the short strings
inside it, its anchor. Equal windows have equal anchors, and neighbouring windows mostly share
one, so a document becomes a few runs of windows instead of one row per byte:

1. Runs are dealt out by anchor. A run whose bytes are equal to a run of a smaller document is
   covered as a whole.
2. What remains of an anchor's runs may still share single windows, at the edges of repeated
   passages. Only for those runs the bytes themselves are dealt out by anchor, and their windows
   are sorted to bring equal ones together.
3. An anchor with very many such runs, as at the edges of a passage that a large share of all
   documents holds, would overload one task. Its windows are looked up one by one instead, after
   the smallest document of each has been found by an aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lakesift.llm.texts import broadcast_small
from lakesift.session import stored

LENGTH = 50
ANCHOR_BYTES = 16
# Bytes whose windows are looked at together, and rows whose runs are dealt out together.
BLOCK_BYTES = 1 << 20
ROWS_AT_ONCE = 2000
# Anchors are dealt out by 2**8 to 2**16 buckets.
BUCKET_BITS = range(8, 17)
# An anchor with no more open runs than this is never looked up window by window.
LEAST_FAIR_RUNS = 1000

_random = np.random.default_rng(50)
BYTE_CODES = _random.integers(0, 1 << 64, 256, np.uint64)
BASE = int(_random.integers(0, 1 << 62)) * 2 + 1
RUN = np.dtype([("name", "u8"), ("rest", "u4"), ("id", "i8"), ("tag", "i8"), ("start", "u4"), ("count", "u4")])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class RollingHash:
    """Hashes of any slices of one byte array, from prefix sums of a polynomial modulo 2**64."""

    def __init__(self, data: np.ndarray):
        inverse = pow(BASE, -1, 1 << 64)
        powers, self.inverses = (self._powers(b, len(data) + 1) for b in (BASE, inverse))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * powers[:-1], out=self.sums[1:])

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        out = np.ones(1, np.uint64)
        while len(out) < n:
            out = np.concatenate((out, out * np.uint64(pow(base, len(out), 1 << 64))))
        return out[:n]

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return _mix((self.sums[stops] - self.sums[starts]) * self.inverses[starts])


def window_runs(data: np.ndarray, ends: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: start, count, anchor and hash of the bytes.

    ``ends`` holds, for each byte, where its document ends; no window crosses that.
    """
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64))
    rolling = RollingHash(data)
    width = min(ANCHOR_BYTES, length)
    at = np.arange(len(data) - width + 1)
    least, reach, need = rolling.slices(at, at + width), 1, length - width + 1
    while reach < need:
        step = min(reach, need - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    whole = np.arange(n) + length <= ends[:n]
    edge = np.concatenate(([True], (least[1:] != least[:-1]) | (ends[1:n] != ends[:n - 1])
                           | (whole[1:] != whole[:-1])))
    starts = np.flatnonzero(edge)
    counts = np.diff(np.append(starts, n))
    keep = whole[starts]
    starts, counts = starts[keep], counts[keep]
    # Smallest hashes are all small numbers; mixed again they fill the range evenly.
    return starts, counts, _mix(least[starts]), rolling.slices(starts, starts + counts + length - 1)


def _pack(rows: np.ndarray) -> bytes:
    """Byte planes of each field: equal high bytes lie together and compress well."""
    return b"".join(np.ascontiguousarray(rows[f]).view(np.uint8).reshape(len(rows), -1).T.tobytes()
                    for f in rows.dtype.names)


def _unpack(data: bytes) -> np.ndarray:
    rows, at = np.zeros(len(data) // RUN.itemsize, RUN), 0
    for field in RUN.names:
        size = RUN[field].itemsize * len(rows)
        planes = np.frombuffer(data, np.uint8, size, at).reshape(-1, len(rows))
        rows[field] = np.ascontiguousarray(planes.T).reshape(-1).view(RUN[field])
        at += size
    return rows


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of bytes with each byte's row, offset in its text, and end of text in the block."""
    values = texts.cast(pa.large_binary())
    bounds = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    if not len(bounds) or bounds[-1] == bounds[0]:
        return
    data = np.frombuffer(values.buffers()[2], np.uint8)
    for start in range(int(bounds[0]), int(bounds[-1]), BLOCK_BYTES):
        stop = min(int(bounds[-1]), start + BLOCK_BYTES + LENGTH - 1)
        row = np.repeat(np.arange(len(values)), np.diff(np.clip(bounds, start, stop)))
        yield data[start:stop], row, np.arange(start, stop) - bounds[row], bounds[row + 1] - start


def _scan(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Runs of all texts (columns id, tag, text), packed by bucket of their anchor.

    Of equal runs found together only the one of the smallest document goes to the anchor's bucket.
    The others are known to be covered and go to buckets by document, marked by a negative
    bucket, so copies of one text do not pile up in a few buckets.
    """
    for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
        found = []
        ids, tags = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
        for data, row, offset, ends in _blocks(batch.column(2)):
            starts, counts, anchors, hashes = window_runs(data, ends)
            rows = np.zeros(len(starts), RUN)
            buckets = (anchors >> np.uint64(64 - bits)).astype(np.int64)
            rows["name"] = anchors << np.uint64(8) >> np.uint64(32) << np.uint64(32) | hashes >> np.uint64(32)
            rows["rest"] = hashes & np.uint64(0xFFFFFFFF)
            rows["id"], rows["tag"] = ids[row[starts]], tags[row[starts]]
            rows["start"], rows["count"] = offset[starts], counts
            if len(rows):
                found.append((buckets, rows))
        if not found:
            continue
        buckets, rows = (np.concatenate(part) for part in zip(*found))
        order = np.lexsort((rows["id"], rows["rest"], rows["name"], buckets))
        buckets, rows = buckets[order], rows[order]
        covered = _later(rows, buckets)
        buckets = np.where(covered, -1 - (rows["id"] & ((1 << bits) - 1)), buckets)
        order = np.lexsort((rows["start"], rows["tag"], rows["id"], buckets))
        buckets, rows = buckets[order], rows[order]
        cuts = np.flatnonzero(np.diff(buckets, prepend=buckets[0] - 1))
        yield pa.record_batch({
            "bucket": buckets[cuts].astype(np.int32),
            "runs": pa.array([_pack(part) for part in np.split(rows, cuts[1:])], pa.binary())})


def _later(rows: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Of rows sorted by bucket, name, rest and id: those equal to one of a smaller document."""
    same = ((rows["name"][1:] == rows["name"][:-1]) & (rows["rest"][1:] == rows["rest"][:-1])
            & (buckets[1:] == buckets[:-1]))
    first = np.flatnonzero(np.concatenate(([True], ~same)))
    least = np.repeat(rows["id"][first], np.diff(np.append(first, len(rows))))
    return rows["id"] > least


def _match_runs(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Covered runs as spans, and runs that may share windows with others of their anchor."""
    held: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for bucket, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            rows = _unpack(data)
            if bucket < 0:
                yield _spans(rows)
            else:
                held.setdefault(bucket, []).append(rows)
    for bucket in list(held):
        rows = np.concatenate(held.pop(bucket))
        rows = rows[np.lexsort((rows["id"], rows["rest"], rows["name"]))]
        covered = _later(rows, np.zeros(len(rows), np.int8))
        if covered.any():
            yield _spans(rows[covered])
        rows = rows[~covered]
        anchors = (rows["name"] >> np.uint64(32)).astype(np.int64) | bucket >> (bits - 8) << 32
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        sizes = np.diff(np.append(first, len(rows)))
        # An anchor in one document only has nothing to share.
        several = np.repeat(np.maximum.reduceat(rows["id"], first) > np.minimum.reduceat(rows["id"], first),
                            sizes) if len(first) else np.zeros(0, bool)
        if several.any():
            yield _spans(rows[several], anchors[several])


def _spans(rows: np.ndarray, anchors: np.ndarray | None = None) -> pa.RecordBatch:
    """Spans of bytes per document; without anchors, spans that touch become one."""
    starts = rows["start"].astype(np.int64)
    stops = starts + rows["count"] + LENGTH - 1
    ids, tags = rows["id"], rows["tag"]
    if anchors is None:
        ids, tags, starts, stops = merged(ids, tags, starts, stops)
    return pa.record_batch({"id": ids, "tag": tags, "start": starts, "stop": stops,
                            "anchor": pa.nulls(len(ids), pa.int64()) if anchors is None else anchors})


def merged(ids: np.ndarray, tags: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join touching or overlapping spans of each document."""
    if not len(ids):
        return ids, tags, starts, stops
    order = np.lexsort((starts, tags, ids))
    ids, tags, starts, stops = ids[order], tags[order], starts[order], stops[order]
    new_doc = np.concatenate(([True], (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])))
    # Shifting each document beyond the one before lets one running maximum serve all.
    shift = (np.cumsum(new_doc) - 1) * (int(stops.max()) + 1)
    reach = np.maximum.accumulate(stops + shift)
    first = np.flatnonzero(np.concatenate(([True], (starts + shift)[1:] > reach[:-1])) | new_doc)
    last = np.append(first[1:], len(ids)) - 1
    return ids[first], tags[first], starts[first], (reach - shift)[last]


def _match_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of single windows that a smaller document holds too (columns id, tag, start, bytes)."""
    hashes, ids, tags, starts = [], [], [], []
    for batch in batches:
        if not batch.num_rows:
            continue
        data = pa.array(batch.column(3)).cast(pa.large_binary())
        bounds = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
        text = np.frombuffer(data.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
        counts = np.diff(bounds) - LENGTH + 1
        row = np.repeat(np.arange(len(data)), counts)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = bounds[row] - bounds[0] + inner
        hashes.append(RollingHash(text).slices(at, at + LENGTH))
        ids.append(batch.column(0).to_numpy()[row])
        tags.append(batch.column(1).to_numpy()[row])
        starts.append(batch.column(2).to_numpy()[row] + inner)
    if not hashes:
        return
    hashes, ids, tags, starts = map(np.concatenate, (hashes, ids, tags, starts))
    order = np.lexsort((ids, hashes))
    first = np.flatnonzero(np.concatenate(([True], np.diff(hashes[order]) != 0)))
    least = np.repeat(ids[order][first], np.diff(np.append(first, len(order))))
    covered = order[ids[order] > least]
    ids, tags, starts, stops = merged(ids[covered], tags[covered], starts[covered], starts[covered] + LENGTH)
    yield pa.record_batch({"id": ids, "tag": tags, "start": starts, "stop": stops})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans (id, tag, start, stop) of bytes covered by a string that a smaller id holds too.

    ``docs`` has the columns id (bigint, never NULL), tag (bigint, tells rows of one id apart)
    and text. Spans of a document may overlap.
    """
    span = "id bigint, tag bigint, start bigint, stop bigint"
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = min(max((4 * partitions).bit_length(), BUCKET_BITS[0]), BUCKET_BITS[-1])
    runs = docs.select("id", "tag", "text").mapInArrow(partial(_scan, bits=bits), "bucket int, runs binary")
    found = runs.repartition("bucket").mapInArrow(partial(_match_runs, bits=bits), f"{span}, anchor bigint")
    found = stored(found, "repeated-runs")
    open_runs = found.where("anchor is not null")
    # No more anchors than partitions can have more runs than this, which bounds the broadcast.
    fair = max(LEAST_FAIR_RUNS, open_runs.count() // partitions)
    common = F.broadcast(stored(open_runs.groupBy("anchor").count().where(F.col("count") > fair), "common-anchors"))
    spans = found.where("anchor is null").drop("anchor")
    if not common.isEmpty():
        # Only then, because it deals out all texts once more.
        spans = spans.union(_match_common_windows(_snippets(docs, open_runs.join(common, "anchor", "left_semi"))))
    windows = (_snippets(docs, open_runs.join(common, "anchor", "left_anti")).repartition("anchor")
               .select("id", "tag", "start", "data").mapInArrow(_match_windows, span))
    return spans.union(windows)


def _snippets(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The bytes of runs (id, tag, start, stop, anchor), cut out of their documents."""
    by_document = runs.groupBy("id", "tag").agg(F.collect_list(F.struct("start", "stop", "anchor")).alias("runs"))
    return (
        docs.join(by_document, ["id", "tag"]).select("id", "tag", F.col("text").cast("binary").alias("data"),
                                                     F.explode("runs").alias("run"))
        .select("id", "tag", "run.start", "run.anchor",
                F.substring("data", F.col("run.start").cast("int") + 1,
                            (F.col("run.stop") - F.col("run.start")).cast("int")).alias("data")))


def _match_common_windows(snippets: DataFrame) -> DataFrame:
    """Like ``_match_windows``, for windows that very many documents may hold."""
    hashes = F.transform(F.sequence(F.lit(1), F.octet_length("data") - LENGTH + 1),
                         lambda i: F.xxhash64(F.substring("data", i, LENGTH)))
    windows = stored(snippets.select("id", "tag", "start", F.posexplode(hashes).alias("at", "window")).select(
        "id", "tag", (F.col("start") + F.col("at")).alias("start"), "window"), "common-windows")
    shared = windows.groupBy("window").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("most > least")
    least = broadcast_small(stored(shared.select("window", "least"), "shared-windows"))
    return windows.join(least, "window").where("id > least").select(
        "id", "tag", "start", (F.col("start") + LENGTH).alias("stop"))


def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    removed, counts, digests = [], [], []
    for text, own in zip(texts, spans):
        data = (text.as_py() or "").encode()
        digest, at, gone, runs = hashlib.sha256(), 0, 0, 0
        if own.is_valid:
            starts, stops = (own.values.field(i).to_numpy() for i in range(2))
            none = np.zeros(len(starts), np.int64)
            for start, stop in zip(*(x.tolist() for x in merged(none, none, starts, stops)[2:])):
                digest.update(data[at:start])
                at, gone, runs = stop, gone + stop - start, runs + 1
        digest.update(data[at:])
        removed.append(gone)
        counts.append(runs)
        digests.append(digest.hexdigest())
    return pa.StructArray.from_arrays(
        [pa.array(removed, pa.int64()), pa.array(counts, pa.int64()), pa.array(digests, pa.string())],
        ["n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of 50 bytes that also starts in a smaller document.

    Texts count as UTF-8 bytes, NULL as empty. Returns the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept_sha256`` of the bytes that stay. Rows with the
    same id never take bytes from each other; rows without an id keep all their bytes and take
    none from others.
    """
    own = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    repeated = own.groupBy("id").count().where("count > 1 and id is not null").limit(1).count()
    # Always 0 without repeated ids, yet no constant: Spark drops constants from join keys, and then shuffles again
    # what is already grouped by id and tag.
    own = own.withColumn("tag", F.xxhash64("text") if repeated else F.col("id") % 1)
    # The same rows, columns and conditions as those that are searched, so that texts are shuffled once.
    known = own.where("id is not null and tag is not null").select("id", "tag", "text")
    spans = repeated_spans(known).groupBy("id", "tag").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    nameless = own.where("id is null").select(
        "id", "text", F.lit(None).cast("array<struct<start:bigint,stop:bigint>>").alias("spans"))
    cut = known.join(spans, ["id", "tag"], "left").select("id", "text", "spans").union(nameless)
    result = arrow_udf(_without_spans, "struct<n_removed:bigint,n_spans:bigint,kept_sha256:string>")
    return cut.select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        result("text", "spans").alias("result")).select(id_col, "n_bytes", "result.*")
