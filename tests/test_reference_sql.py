"""Each query with reference SQL returns exactly what the SQL returns."""

import pytest

from ledgerflow.plans import ingest, jobs, reference_sql, reports
from tests.compare import assert_same, duck
from tests.conftest import data_dir

SQL = reference_sql()
MODULES = (reports, ingest, jobs)


def _query(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


REPORT_QUERIES = sorted(n for n in SQL if any(hasattr(m, n) for m in MODULES))


@pytest.fixture(scope="module")
def con():
    return duck(data_dir())


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_report_matches_reference_sql(spark, con, name):
    df = _query(name)(spark, data_dir())
    assert_same(df, con, SQL[name])
