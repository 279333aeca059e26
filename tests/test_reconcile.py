"""Reconciliation jobs against brute-force Python versions of their definitions."""

from __future__ import annotations

from collections import Counter

import pytest

from helpers import bag, normalize
from lakesift.operators import reconcile
from lakesift.plans import jobs

KEY = ("property_id", "batch_id")


def _sides(spark, root):
    source = jobs.load(spark, root, "listing_expected")
    target = jobs.landed_listings_since(spark, root)
    return source, target


def _row_counts(df, columns):
    """Counter of (key, row) over the rows of ``df`` aligned by name to ``columns``."""
    counts = Counter()
    for r in df.collect():
        d = r.asDict()
        row = tuple(normalize(d.get(c)) for c in columns)
        counts[(tuple(normalize(d[k]) for k in KEY), row)] += 1
    return counts


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_reconcile_strict_matches_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    source, target = _sides(spark, root)
    columns = sorted(set(source.columns) | set(target.columns))
    s, t = _row_counts(source, columns), _row_counts(target, columns)
    per_key = {}
    for (key, row), n in s.items():
        per_key.setdefault(key, [0, 0, 0])[0] += n
    for (key, row), n in t.items():
        per_key.setdefault(key, [0, 0, 0])[1] += n
    for (key, row), n in s.items():
        per_key[key][2] += min(n, t.get((key, row), 0))
    successes = sum(m for _, _, m in per_key.values())
    failures = sum(max(a - m, b - m) for a, b, m in per_key.values())
    got = jobs.reconcile_listings_strict(spark, root).collect()
    assert len(got) == 1
    row = got[0]
    assert row["source_row_count"] == sum(s.values())
    assert row["target_row_count"] == sum(t.values())
    assert row["success_count"] == successes
    assert row["failure_count"] == failures
    assert row["passed"] == (failures == 0 and successes > 0)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_diff_rows_strict_matches_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    source, target = _sides(spark, root)
    columns = sorted(set(source.columns) | set(target.columns))
    s, t = _row_counts(source, columns), _row_counts(target, columns)
    expected = [key + (s.get(k, 0), t.get(k, 0))
                for k in set(s) | set(t) if s.get(k, 0) != t.get(k, 0)
                for key in [k[0]]]
    got = jobs.diff_rows_strict(spark, root)
    assert got.columns == ["property_id", "batch_id", "row_hash", "source_count", "target_count"]
    rows = got.collect()
    assert bag([(r[0], r[1], r[3], r[4]) for r in rows]) == bag(expected)
    assert all(len(r["row_hash"]) == 32 for r in rows)


def test_strict_fingerprint_separates_lookalike_rows(spark):
    # Made-up rows that the loose encoding cannot tell apart.
    rows = [("a-b", "c", "k"), ("a", "b-c", "k"), (None, "", "k"), ("", None, "k"),
            ("", "", "k"), (None, None, "k"), ("null", None, "k"), ("1:", "x", "k"),
            ("1", ":x", "k"), ("a-b", "c", "k")]
    df = spark.createDataFrame(rows, "x string, y string, key string")
    strict = reconcile.row_fingerprint(df, ["key"], strict=True).collect()
    loose = reconcile.row_fingerprint(df, ["key"]).collect()
    assert len({r["row_text"] for r in strict}) == len(set(rows)) == 9
    assert len({r["row_hash"] for r in strict}) == 9
    assert len({r["row_text"] for r in loose}) < 9


def test_strict_reconcile_tells_duplicates_apart(spark):
    # Made-up tables: key 1 repeats a row on the source side, key 2 differs, key 3 is target-only.
    source = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (4, None)], "id int, v string")
    target = spark.createDataFrame([(1, "a"), (2, "c"), (3, "d"), (4, "")], "id bigint, v string")
    row = reconcile.reconcile(source, target, ["id"], strict=True).collect()[0]
    assert (row["source_row_count"], row["target_row_count"]) == (4, 4)
    assert (row["success_count"], row["failure_count"]) == (1, 4)
    assert row["passed"] is False
    loose = reconcile.reconcile(source, target, ["id"]).collect()[0]
    # Loosely NULL equals '' and the repeated pair hides the extra copy.
    assert loose["failure_count"] == 2


def test_diff_rows_lists_every_pair(spark):
    # Made-up tables: key 1 has two distinct source rows and one target row, key 2 is source-only.
    source = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, "x")], "id int, v string")
    target = spark.createDataFrame([(1, "a"), (3, "y")], "id int, v string")
    got = reconcile.diff_rows(source, target, ["id"]).collect()
    one_sided = [r for r in got if r["source_key"] is None or r["target_key"] is None]
    paired = [r for r in got if r["source_key"] is not None and r["target_key"] is not None]
    assert len(paired) == 2  # both copies of (1, b) against (1, a)
    assert sorted((r["source_key"], r["target_key"]) for r in one_sided
                  if r["source_key"]) == [("2", None)]
    assert [r["target_key"] for r in one_sided if r["target_key"]] == ["3"]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_check_schema_matches_schemas(spark, request, folder):
    root = request.getfixturevalue(folder)
    dropped = ("_rescued_data", "record_created_filename", "record_created_timestamp",
               "record_job_log_key")
    s = {f.name: f.dataType.simpleString()
         for f in jobs.load(spark, root, "listing_expected").schema if f.name not in dropped}
    t = {f.name: f.dataType.simpleString()
         for f in jobs.load(spark, root, "listing_batches").schema if f.name not in dropped}
    expected = []
    for name in set(s) | set(t):
        if name not in t:
            result = "missing"
        elif name not in s:
            result = "extra"
        else:
            result = "match" if s[name] == t[name] else "type"
        expected.append((name, s.get(name), t.get(name), result))
    got = jobs.check_schema(spark, root)
    assert got.columns == ["column_name", "source_type", "target_type", "result"]
    assert bag(got.collect()) == bag(expected)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_batch_rows_add_up_to_whole_table(spark, request, folder):
    root = request.getfixturevalue(folder)
    whole = jobs.reconcile_listings_strict(spark, root).collect()[0]
    rows = jobs.reconcile_listings_by_batch(spark, root).collect()
    for column in ("source_row_count", "target_row_count", "failure_count", "success_count"):
        assert sum(r[column] for r in rows) == whole[column]
    assert len({r["batch_id"] for r in rows}) == len(rows)


def test_grouping_outside_the_key_is_rejected(spark):
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    with pytest.raises(ValueError):
        reconcile.reconcile_by(df, df, ["id"], ["v"])


def _python_diff_columns(source, target, key, columns):
    """Per differing key and column, the values left over on each side after pairing off."""
    def rows_by_key(rows):
        out = {}
        for r in rows:
            out.setdefault(r[key], []).append(r)
        return out

    s, t = rows_by_key(source), rows_by_key(target)
    result = set()
    for k in set(s) | set(t):
        srows, trows = s.get(k, []), t.get(k, [])
        if Counter(tuple(sorted(r.items())) for r in srows) == \
                Counter(tuple(sorted(r.items())) for r in trows):
            continue
        for c in columns:
            sv, tv = Counter(r[c] for r in srows), Counter(r[c] for r in trows)
            s_only, t_only = sum((sv - tv).values()), sum((tv - sv).values())
            if s_only or t_only:
                result.add((k, c, s_only, t_only))
    return result


def test_diff_columns_matches_brute_force(spark):
    # Made-up rows: NULL against '', an extra identical copy, a key on one side only.
    schema = "id int, a string, b string"
    source_rows = [(1, "x", "p"), (1, "x", "p"), (2, None, "q"), (3, "z", "r"), (4, "w", None)]
    target_rows = [(1, "x", "p"), (2, "", "q"), (3, "z", "r"), (5, "v", "s"), (4, "w", None)]
    source = spark.createDataFrame(source_rows, schema)
    target = spark.createDataFrame(target_rows, schema)
    got = {(r["id"], r["column_name"], r["source_only"], r["target_only"])
           for r in reconcile.diff_columns(source, target, ["id"]).collect()}
    def as_dicts(rows):
        return [dict(zip(("id", "a", "b"), r)) for r in rows]

    expected = _python_diff_columns(as_dicts(source_rows), as_dicts(target_rows), "id", ("a", "b"))
    assert got == expected
    assert (1, "a", 1, 0) in got and (2, "a", 1, 1) in got and (5, "b", 0, 1) in got
    assert not any(k in (3, 4) for k, *_ in got)


def test_diff_rows_lists_a_key_with_very_many_pairs(spark):
    left = spark.range(50_000).selectExpr("1 as id", "'a' as v")
    right = spark.range(50_000).selectExpr("1 as id", "'b' as v")
    assert len(reconcile.diff_rows(left, right, ["id"]).limit(10).collect()) == 10
