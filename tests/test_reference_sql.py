"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from churnlens.plans.reference_sql import CHECKS
from support import assert_same_rows, duck_views


@pytest.fixture(scope="module")
def duck(sf_dir):
    return duck_views(sf_dir)


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_matches_reference_sql(spark, sf_dir, duck, name):
    job, sql = CHECKS[name]
    df = job(spark, sf_dir)
    rel = duck.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    assert df.columns == duck_cols
    assert_same_rows(df.collect(), duck_rows, df.columns)
