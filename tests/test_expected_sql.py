"""Every job that has a SQL statement of its result gives exactly the rows DuckDB gives."""

from __future__ import annotations

import pytest

from helpers import bag, duckdb_over, sql_rows
from lakesift.plans import expected_sql, jobs, smoke

STATED = sorted(
    name[: -len("_SQL")].lower() for name in dir(expected_sql)
    if name.endswith("_SQL") and hasattr(jobs, name[: -len("_SQL")].lower())
)


def test_every_statement_has_its_job():
    statements = [n for n in dir(expected_sql) if n.endswith("_SQL")]
    assert len(STATED) == len(statements)


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", STATED)
def test_job_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    if name == "select_checks" and _repeated_ranks(root):
        with pytest.raises(smoke.ScopeError):
            jobs.select_checks(spark, root)
        return
    df = getattr(jobs, name)(spark, root)
    columns, expected = sql_rows(duckdb_over(root), getattr(expected_sql, name.upper() + "_SQL"))
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    assert bag(df.collect()) == expected


def _repeated_ranks(root: str) -> bool:
    """Whether the selected scope configures one check type and rank twice (an error)."""
    _, rows = sql_rows(duckdb_over(root), (
        f"SELECT check_type, rank FROM ({expected_sql.SELECT_CHECKS_SQL}) "
        "GROUP BY check_type, rank HAVING count(*) > 1"))
    return bool(rows)


def test_odd_config_repeats_a_rank(odd):
    assert _repeated_ranks(odd)
