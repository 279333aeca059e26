"""The smoke suites against a brute-force run of the same check SQL in DuckDB."""

from __future__ import annotations

import pytest

from helpers import bag, duckdb_over
from lakesift.plans import jobs

CHECK_KEY = ("object_type", "zone", "check_type", "rank")


def expected_rows(root: str, scope: dict) -> list:
    """(check_type, check name, successes, failures, status) per selected config row, with any
    failed status cut to its 'Failed: ' prefix."""
    con = duckdb_over(root)
    where = " AND ".join(f"{k} = '{v}'" for k, v in scope.items())
    config = con.sql(f"SELECT {', '.join(CHECK_KEY)} FROM smoke_config WHERE {where}").fetchall()
    queries = {}
    for row in con.sql(f"SELECT {', '.join(CHECK_KEY)}, check_name, query FROM check_queries"
                       ).fetchall():
        queries.setdefault(tuple(row[:4]), (row[4], row[5]))
    out = []
    for key in config:
        name, sql = queries.get(tuple(key), (None, None))
        result = None
        if sql and sql.strip():
            try:
                result = con.sql(sql.replace("${catalog}.${space}.", "")).fetchall()
            except Exception:
                result = None
        if result is not None and len(result) == 1 and len(result[0]) >= 2 \
                and result[0][1] in ("Pass", "Fail"):
            count, status = result[0][0], result[0][1]
            out.append((key[2], name, count if status == "Pass" else 0,
                        count if status == "Fail" else 0, status))
        else:
            out.append((key[2], name, 0, 0, "Failed: "))
    return bag(out)


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job, scope", [
    (jobs.smoke_suite_listings, jobs.SCOPE_LISTINGS),
    (jobs.smoke_suite_contacts, jobs.SCOPE_CONTACTS),
])
def test_suite_matches_brute_force(spark, request, folder, job, scope):
    root = request.getfixturevalue(folder)
    rows = job(spark, root).collect()
    got = bag((r["check_type"], r["validation_type"], r["success_count"], r["failure_count"],
               "Failed: " if r["validation_status"].startswith("Failed: ")
               else r["validation_status"]) for r in rows)
    assert got == expected_rows(root, scope)


def test_software_checks_run_first(spark, small):
    from lakesift.plans import smoke

    catalog, space = jobs.register_root(spark, small)
    rows = smoke.run_smoke_suite(spark, jobs.load(spark, small, "smoke_config"),
                                 jobs.load(spark, small, "check_queries"), jobs.SCOPE_LISTINGS,
                                 jobs.STANDARD_RUN, catalog, space).collect()
    kinds = [r["check_type"] for r in rows]
    assert "software" in kinds and "data_quality" in kinds
    assert kinds == sorted(kinds, key=lambda k: k != "software")


def test_suite_appends_its_rows_in_one_write(spark, small, workdir):
    import os

    location = os.path.join(workdir, "report")
    rows = jobs.smoke_suite_listings(spark, small, report_table=location)
    written = [f for f in os.listdir(location) if f.endswith(".parquet")]
    assert rows.count() == spark.read.parquet(location).count()
    assert len(written) >= 1
    again = jobs.smoke_suite_listings(
        spark, small, run=jobs.Run("20260101000001", jobs.STANDARD_RUN.time, "second-run"),
        report_table=location)
    assert spark.read.parquet(location).count() == rows.count() + again.count()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_single_check_returns_its_rows(spark, request, folder):
    root = request.getfixturevalue(folder)
    blank = duckdb_over(root).sql(
        "SELECT count(*) FROM listing_batches WHERE batch_id = (SELECT max(batch_id) FROM listing_batches) "
        "AND (realtor_phone IS NULL OR trim(realtor_phone) = '')").fetchall()[0][0]
    found = jobs.run_sql_check(spark, root)
    assert found.columns == ["stats", "status"]
    assert [tuple(r) for r in found.collect()] == [(blank, "Fail" if blank else "Pass")]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_every_check_is_scored(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duckdb_over(root)
    expected = []
    for *key, name, sql in con.sql(f"SELECT {', '.join(CHECK_KEY)}, check_name, query FROM check_queries").fetchall():
        try:
            result = con.sql(sql.replace("${catalog}.${space}.", "")).fetchall()
            (count, status), = result
            assert status in ("Pass", "Fail")
            expected.append((*key, name, count if status == "Pass" else 0, count if status == "Fail" else 0, status))
        except Exception:  # no SQL, an error, or a result that is no verdict
            expected.append((*key, name, 0, 0, "Failed: "))
    found = [(*r[:7], "Failed: " if r[7].startswith("Failed: ") else r[7]) for r in jobs.score_check(spark, root).collect()]
    assert bag(found) == bag(expected)
