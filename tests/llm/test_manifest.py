"""The corpus manifest against a tree built node by node. Texts are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from lakesift.llm import manifest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes):
    """Root of the nodes and, for each, the hashes before and after its way up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            start = at // 8 * 8
            paths[i].append(("".join(nodes[start:at]), "".join(nodes[at + 1:start + 8])))
            places[i] = at // 8
        nodes = [_hash(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def _plain(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, _leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(groups[g])]) for g in names]
    root, tops = _tree([t[0] for t in trees])
    return sorted(((i if known else None, leaf, subroot, root, [*path, *top])
                   for g, (subroot, paths), top in zip(names, trees, tops)
                   for (known, i, leaf), path in zip(sorted(groups[g]), paths)), key=repr)


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string")


def _rows(df):
    return sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in df.collect()), key=repr)


# One block, full and ragged runs, several blocks, and a last run that holds one block only.
@pytest.mark.parametrize("sizes", [[1], [3], [8, 1], [9, 64, 65], [513, 5], [4700, 12]])
def test_manifest_equals_plain_tree(spark, sizes):
    rows = [(i, "s", f"l{g}", None, f"text {i}") for g, size in enumerate(sizes) for i in range(size)]
    assert _rows(manifest.build_manifest(_docs(spark, rows))) == _plain(rows)


def test_odd_rows_and_many_groups(spark, odd_rows):
    rows = [(i, None, None if n % 3 else "é", n, t) for n, (i, t) in enumerate(odd_rows)]
    rows += [(i, "s", f"group {i}", 1, "") for i in range(70)]
    assert _rows(manifest.build_manifest(_docs(spark, rows))) == _plain(rows)
    assert manifest.build_manifest(_docs(spark, rows).limit(0)).count() == 0


def test_changed_rows_fail_verification(spark):
    rows = [(i, "s", "ab"[i % 2], 4, f"Text {i}") for i in range(100)]
    docs = _docs(spark, rows).selectExpr("*", "if(doc_id % 10 = 0, lower(text), text) as node")
    found = manifest.verify_received(docs, {"text": "node"}).collect()
    assert {r.doc_id for r in found if not r.verified} == set(range(0, 100, 10))
    assert all((r.folded_root == r.root) == r.verified for r in found)
