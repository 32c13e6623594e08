"""Each job that has reference SQL returns the same bag of rows as DuckDB at sf0.01 and on odd data."""

from __future__ import annotations

import pytest

from tidemark import jobs
from tidemark.operators.sql import reference_sql
from tests.compare import assert_same_bag, duck
from tests.conftest import data_dir

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    got = getattr(jobs, name)(spark, base)
    assert_same_bag(got, duck(base, SQL[name]), f"{name}@{scale}")
