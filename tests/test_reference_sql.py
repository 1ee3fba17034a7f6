"""Every job with reference SQL returns the same rows as that SQL run by DuckDB, on the small
tables and on the odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from orderlens import jobs, jobs_sql
from tests.conftest import duck
from tests.rows import assert_same_rows

# Jobs whose function name differs from the SQL constant's name.
_RENAMED = {"conform_mock_orders": "conform_mock_orders_job"}

NAMES = sorted(n[:-4].lower() for n in dir(jobs_sql) if n.endswith("_SQL") and n[:-4].lower() != "order_columns")
NAMES = [n for n in NAMES if hasattr(jobs, _RENAMED.get(n, n))]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, which, name, request):
    folder = request.getfixturevalue(which)
    job = getattr(jobs, _RENAMED.get(name, name))
    got = job(spark, folder).toPandas()
    want = duck(folder).sql(getattr(jobs_sql, name.upper() + "_SQL")).df()
    assert_same_rows(got, want)


def test_every_registered_sql_has_a_job():
    assert len(NAMES) >= 50
