"""Near-duplicates by shared word shingles, against all pairs of small sets. Texts are made up."""

from __future__ import annotations

import random

import numpy as np

from lakesift.llm import minhash


def _plain(rows, width=3, percent=85):
    """(id, text) rows with their shingle count and component, all pairs compared."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (i, _), x in zip(rows, label):
        if i is not None:
            least[x] = min(least.get(x, i), i)
    found = [(i, len(s), least.get(x) if s else i) for (i, _), s, x in zip(rows, sets, label)]
    return sorted(((i, n, c, i is not None and i == c) for i, n, c in found), key=repr)


def _near_copies(count, seed=1):
    """Texts around one original, each with up to eight changed words, and some unlike all others."""
    draw = random.Random(seed)
    original = [f"w{draw.randrange(500)}" for _ in range(120)]
    rows = []
    for i in range(count):
        words = list(original)
        for _ in range(draw.randrange(9)):
            words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
        rows.append((i, " ".join(words) if i % 5 else " ".join(f"y{draw.randrange(10**6)}" for _ in range(40))))
    return rows


def test_groups_equal_all_pairs(spark, documents, odd_rows):
    rows = odd_rows + [(i + 100, t) for i, t in _near_copies(150)]
    found = minhash.near_duplicates(documents(rows))
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, found.collect()), key=repr) == _plain(rows)


def test_large_bands_are_compared_in_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_NUMBERS", 1000)
    rows = _near_copies(120, seed=2)
    assert sorted(map(tuple, minhash.near_duplicates(documents(rows)).collect()), key=repr) == _plain(rows)


def test_empty_table_and_clashing_columns(spark, documents):
    assert minhash.near_duplicates(documents([(1, "a")]).limit(0)).count() == 0
    clashing = spark.createDataFrame([(1, "a b c d", 7, 8), (2, "a b c d", 7, 8)], "doc_id int, text string, node int, n int")
    assert [r.component_id for r in minhash.near_duplicates(clashing).collect()] == [1, 1]


def test_sketches_estimate_the_similarity():
    for size, shared in ((1, 1), (7, 6), (60, 50), (3000, 2500)):
        errors = []
        for trial in range(20):
            numbers = np.random.default_rng(trial).integers(1, 1 << 63, 2 * size - shared).astype(np.uint64)
            a, b = (minhash.sketches(np.sort(x), np.array([size])) for x in (numbers[:size], numbers[size - shared:]))
            errors.append(minhash.similarity(a, b, np.array([size]), np.array([size]))[0] - shared / (2 * size - shared))
        assert abs(np.mean(errors)) < 0.03 and np.abs(errors).max() < 0.2


def test_look_alike_registers_of_unlike_sets_are_corrected():
    draw = np.random.default_rng(3)
    counts = np.full(400, 500)
    registers = minhash.sketches(draw.integers(1, 1 << 63, 400 * 500).astype(np.uint64), counts)
    agreeing = (registers[:200] == registers[200:]).mean()
    assert 0.5 < agreeing / (minhash.LOOK_ALIKE / (1 << minhash.MANTISSA_BITS)) < 1.6
