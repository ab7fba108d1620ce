"""Every report with a DuckDB reference formulation returns the same rows as it."""

from pathlib import Path

import pytest

import podtrail.operators as ops_pkg
from podtrail.plans import catalog

from helpers import assert_same_rows

SQL_DIR = Path(ops_pkg.__file__).parent
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    df = getattr(catalog, name)(spark, base)
    assert_same_rows(df, (SQL_DIR / f"{name}.sql").read_text(), base)
