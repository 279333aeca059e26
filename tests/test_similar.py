"""The fuzzy join against all pairs. Names and addresses are made up for the test."""

from __future__ import annotations

import random
import time

from helpers import bag
from lakesift.operators import similar


def _edits(a, b):
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, line[0] = line[0], i
        for j, y in enumerate(b, 1):
            before, line[j] = line[j], min(line[j] + 1, line[j - 1] + 1, before + (x != y))
    return line[-1]


def _typed(draw, text):
    for _ in range(draw.randrange(4)):
        at = draw.randrange(len(text) + 1)
        text = text[:at] + draw.choice(["", "e", "é", " "]) + text[at + draw.randrange(2):]
    return text


def test_matches_equal_all_pairs(spark, monkeypatch):
    # One address is shared by more rows than one part may propose.
    monkeypatch.setattr(similar, "COMMON_PART", 5)
    draw = random.Random(5)
    known = [(f"p{i:02}", draw.choice(["ann lee", "bo", "carla", "dan 𐍈 ray"]) + str(i % 7),
              "1 High Street" if i % 3 else f"{i * 37} Long Road\nTown") for i in range(60)]
    known += [("p60", "x", "y"), ("p61", None, "1 High Street"), ("p62", " ", "y"), ("p63", "", ""), ("p01", "ann lee1", "1 High Street")]
    rows = [(i, n and _typed(draw, n), a and _typed(draw, a)) for i, n, a in known] + [("q", "ab", "c"), ("q", None, None)]
    frame = lambda r: spark.createDataFrame(r, "id string, name string, address string")
    expected = []
    for i, n, a in rows:
        near = [(_edits(n, m) + _edits(a, b), j) for j, m, b in known
                if all(t and t.strip(" ") for t in (n, a, m, b)) and _edits(n, m) <= 2 and _edits(a, b) <= 2]
        best = min(near, default=(None, None))
        expected.append((i, best[1], best[0]))
    found = similar.match_similar(frame(rows), frame(known), "id", "name", "address")
    assert found.columns == ["id", "matched_id", "edits"]
    assert bag(found.collect()) == bag(expected) and any(e[1] for e in expected)


def test_errors_anywhere_in_long_texts(spark):
    draw, note = random.Random(7), "Ring twice, leave with the neighbour. " * 8
    pairs = []
    for i in range(300):
        text = f"{i * 7919 % 90000} Long Road " + note[:draw.randrange(60, 300)]
        other = text
        for _ in range(draw.randrange(4)):
            at = draw.choice([0, len(other), draw.randrange(len(other))])
            other = other[:at] + draw.choice(["", "e", "é", "𐍈"]) + other[at + draw.randrange(2):]
        pairs.append((text, other))
    found = spark.createDataFrame(pairs, "a string, b string").select("a", "b", similar.edits("a", "b").alias("n")).collect()
    assert {r.n for r in found} == {-1, 0, 1, 2}
    assert all(r.n == (n if (n := _edits(r.a, r.b)) <= 2 else -1) for r in found)


def test_long_notes_are_matched_quickly(spark):
    # A full edit distance of two such addresses takes about a second.
    draw, note = random.Random(9), "Ring twice, leave with the neighbour. " * 500
    known = [(f"p{i:03}", f"ann {draw.randbytes(8).hex()}", f"{i * 7919} High Street\n{note}") for i in range(200)]
    rows = [(i, n, a[0] + a) for i, n, a in known]
    frame = lambda r: spark.createDataFrame(r, "id string, name string, address string")
    begun = time.monotonic()
    found = similar.match_similar(frame(rows), frame(known), "id", "name", "address").collect()
    assert time.monotonic() - begun < 60
    assert bag(found) == bag((i, i, 1) for i, _, _ in known)
