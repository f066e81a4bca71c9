"""The first rows of each class in hash order, splits made of them, and permuted values."""

from __future__ import annotations

import pytest

from churnlens.operators.models import permuted_column
from churnlens.operators.ordering import first_by_hash, hash_positions
from churnlens.operators.sampling import stratified_split
from churnlens.plans import modeling


@pytest.mark.parametrize("quota", [0, 1, 37, 300, 1000])
def test_first_rows_equal_positions_below_the_quota(spark, quota):
    rows = spark.range(600).selectExpr("if(id < 5, null, concat('k', id)) AS k", "cast(id % 2 AS int) AS y", "id")
    quotas = spark.createDataFrame([(0, quota), (1, 7)], "y int, quota long")
    first = {r.k for r in first_by_hash(rows, "k", 3, "y", quotas).filter("first").collect()}
    placed = hash_positions(rows.selectExpr("coalesce(k, 'none') AS name", "k", "y"), "k", 3, ["y"], "p").collect()
    assert first == {r.k for r in placed if r.p < (quota if r.y == 0 else 7)}


def test_a_split_gives_a_quarter_to_the_test_rows(spark):
    rows = spark.range(500).selectExpr("concat('c', id) AS customer_id", "cast(id % 3 = 0 AS int) AS churned", "id * 2 AS payload")
    split = stratified_split(rows)
    assert {(r.split, r["count"]) for r in split.groupBy("split").count().collect()} == {("test", 125), ("train", 375)}


def test_a_stored_split_is_read_by_column(spark, small_dir):
    assert modeling._split_rows(spark, small_dir).inputFiles()


def test_permuted_values_stay_whole_when_keys_repeat_or_are_missing(spark):
    rows = spark.range(90).selectExpr("if(id < 6, null, concat('k', id div 3)) AS customer_id", "id", "id AS value")
    got = permuted_column(rows, "value", "s").collect()
    assert sorted(r.id for r in got) == sorted(r.value for r in got) == list(range(90))
    assert sum(r.id != r.value for r in got) > 70
