"""Exact copies, near-copies and repeated passages against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from lakesift.llm import exact_duplicates, repeats, simhash
from lakesift.operators.components import connected_components
from lakesift.operators.components import connected_components


def _by_id(df):
    return {r[0]: r for r in df.collect()}


def test_exact_copies(documents):
    rows = [(5, "a b"), (3, "a\t\n b"), (9, "a b "), (4, None), (2, ""), (8, "a  b"), (7, "A b")]
    found = _by_id(exact_duplicates.exact_duplicates(documents(rows)))
    even = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    for i, text in even.items():
        same = [j for j, other in even.items() if other == text]
        assert found[i][1:] == (min(same), len(same), i == min(same), hashlib.sha256(text.encode()).hexdigest())


def test_a_text_with_very_many_copies_is_split_and_joined_again(documents):
    rows = [(i, "same text") for i in range(20_000)] + [(30_000, "other")]
    found = exact_duplicates.exact_duplicates(documents(rows))
    assert found.where("kept").count() == 2
    assert found.where("doc_id < 20000 and keep_id = 0 and group_size = 20000").count() == 20_000


def test_odd_rows_keep_one_row_of_each_text(documents, odd_rows):
    found = exact_duplicates.exact_duplicates(documents(odd_rows)).collect()
    texts = {re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in odd_rows}
    assert len(found) == len(odd_rows) and sum(r.kept for r in found) == len(texts)


def _fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(documents, odd_rows):
    rng = random.Random(1)
    base = [" ".join(rng.choices("alpha beta gamma delta epsilon zeta eta".split(), k=200)) for _ in range(6)]
    rows = [(i, base[i % 6].replace("alpha", "omega", i // 40)) for i in range(100, 200)]
    rows += [r for r in odd_rows if r[0] is not None and r[0] != 2]
    found = _by_id(simhash.near_duplicates(documents(rows)))
    prints = {i: _fingerprint(t, 3) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    for i in prints:
        assert found[i][1:] == (f"{prints[i]:016x}", group[i])


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_forest_finds_all_neighbours(radius):
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1 << 12, 300, np.uint64) * np.uint64(0x10001)
    values = np.unique(values)
    shards = rng.integers(0, 3, len(values))
    forest = simhash.BKForest(values, shards)
    pairs = {(int(q), int(n)) for a, b in forest.within(np.arange(len(values)), radius) for q, n in zip(a, b)}
    near = np.bitwise_count(values[:, None] ^ values) <= radius
    assert pairs == {(int(a), int(b)) for a, b in np.argwhere(near & (shards[:, None] == shards))}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {(i, 100) for i in range(100, 141)} | {(i, 7) for i in [7, *range(200, 260)]}


def _without_repeats(rows, length=50):
    first, out = {}, {}
    for i, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - length + 1):
            window = data[p:p + length]
            first[window] = min(first.get(window, i), i)
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - length + 1):
            if first[data[p:p + length]] < i:
                gone[p:p + length] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out[i] = (len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_passages_match_brute_force(documents, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 700)
    rng = random.Random(2)
    passages = ["".join(rng.choices("abcdé ", k=rng.choice([30, 49, 50, 51, 120]))) for _ in range(12)]
    rows = [(i, "".join(rng.choices([*passages, "x" * 90, "yz" * 40], k=rng.randrange(8)))) for i in range(1, 90)]
    rows += [(90, None), (91, ""), (92, rows[40][1])]
    rng.shuffle(rows)
    found = _by_id(repeats.remove_repeats(documents(rows)))
    assert {i: r[1:] for i, r in found.items()} == _without_repeats(rows)


def test_runs_are_equal_only_if_all_bits_of_their_hashes_are(monkeypatch):
    batch = pa.record_batch({"id": [1, 2, 3], "tag": [0, 0, 0], "text": ["x" * 60, "y" * 60, "x" * 60]})
    runs = (np.array([0, 60, 120]), np.full(3, 11), np.full(3, 1 << 40, np.uint64),
            np.array([7 << 40, (7 << 40) + 1, 7 << 40], np.uint64))
    monkeypatch.setattr(repeats, "window_runs", lambda data, ends: runs)
    dealt = [row for part in repeats._scan(iter([batch]), 8) for row in part.to_pylist()]
    covered = [i for row in dealt if row["bucket"] < 0 for i in repeats._unpack(row["runs"])["id"].tolist()]
    assert covered == [3]


def test_a_passage_of_very_many_documents_matches_brute_force(documents, monkeypatch):
    monkeypatch.setattr(repeats, "LEAST_FAIR_RUNS", 5)
    looked_up = []
    match = repeats._match_common_windows
    monkeypatch.setattr(repeats, "_match_common_windows", lambda s: looked_up.append(s.count()) or match(s))
    rng = random.Random(6)
    some = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    passage = some(58)
    rows = [(i, some(rng.randrange(80)) + passage[rng.randrange(5):] + some(rng.randrange(80))) for i in range(300)]
    found = _by_id(repeats.remove_repeats(documents(rows)))
    assert {i: r[1:] for i, r in found.items()} == _without_repeats(rows)
    assert looked_up[0] > 100


def test_texts_are_dealt_out_once_without_very_common_passages(documents, monkeypatch):
    looked_up = []
    monkeypatch.setattr(repeats, "_match_common_windows", looked_up.append)
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdefgh é", k=70))
    rows = [(i, "".join(rng.choices("abcdefgh é", k=60)) + passage[i:]) for i in range(9)]
    found = _by_id(repeats.remove_repeats(documents(rows)))
    assert {i: r[1:] for i, r in found.items()} == _without_repeats(rows)
    assert not looked_up


def test_rows_without_an_id_keep_their_bytes(documents, odd_rows):
    found = repeats.remove_repeats(documents(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    assert all(r.n_removed == 0 for r in found if r.doc_id is None or r.doc_id == 2)
    assert next(r.n_removed for r in found if r.doc_id == 7) >= 190_000


def test_empty_tables(documents):
    none = documents([])
    assert exact_duplicates.exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0


def test_split_shards_lose_no_near_fingerprint(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGE_SHARD", 3)
    draw = random.Random(9)
    # Made-up fingerprints that share their lowest 16 bits, many of them a few bits apart.
    roots = [draw.getrandbits(48) << 16 | 0xABCD for _ in range(40)]
    values = list({r ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(5))) for r in roots for _ in range(8)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    label = {v: v for v in signed}
    for v, x in zip(values, signed):
        for w, y in zip(values, signed):
            if (v ^ w).bit_count() <= 3 and label[x] != label[y]:
                old, new = sorted((label[x], label[y]), reverse=True)
                label = {k: new if c == old else c for k, c in label.items()}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "print bigint"), "print", 3)
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert {v: found.get(v, v) for v in signed} == label
