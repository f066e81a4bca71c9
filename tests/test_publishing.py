"""Results document, versioned metrics table and the allowlist of the number-trace gate. All inputs are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from churnlens.operators import segments as S
from churnlens.operators import survival as V
from churnlens.plans import reporting
from churnlens.plans.common import staged
from churnlens.session import run_dir
from churnlens.sources import sinks
from churnlens.sources.documents import numbers_in


def leaves(node, path=()):
    if isinstance(node, dict):
        for k, v in node.items():
            yield from leaves(v, (*path, k))
    elif isinstance(node, list):
        for k, v in enumerate(node):
            yield from leaves(v, (*path, str(k)))
    elif isinstance(node, (int, float)) and not isinstance(node, bool) and math.isfinite(node):
        yield ".".join(path), float(node)


def test_numbers_are_found_at_any_depth(spark):
    docs = [{"a": 1, "b": [2.5, [3, {"c": -4e3}], "5", True, None, []], "d": {"e": {"f": [{"g": 6}, {"g": "x", "h": 7}]}}}, [8, [[9]]], 10, "11", {}]
    found = numbers_in(spark.createDataFrame([(json.dumps(d),) for d in docs], "value string")).collect()
    assert sorted(map(tuple, found)) == sorted(x for d in docs for x in leaves(d))


def test_every_number_of_the_results_is_published_once(spark, small_dir):
    st = staged(spark, small_dir)
    found = {r.path: r.value for r in reporting.results_document(spark, small_dir).collect()}
    headline = S.headline_kpis(st).first().asDict()
    assert found["headline.customers"] == headline["customers"] and found["headline.churn_rate"] == pytest.approx(headline["churn_rate"], rel=1e-5)
    segments, curves = S.churn_by_segment(st).collect(), V.km_by_group(st).collect()
    numbers = sum(isinstance(v, (int, float)) for r in segments for v in r) + 2 * len(curves) + sum(v is not None for v in headline.values())
    assert len(found) == numbers
    first = min(segments, key=lambda r: (r.dimension, r.segment is not None, r.segment or ""))
    assert found["segments.0.customers"] == first.customers
    one = sorted((r.t, r.survival) for r in curves if r.group == min(c.group for c in curves))
    assert found["survival.0.timeline.1"] == one[1][0] and found["survival.0.survival.1"] == pytest.approx(one[1][1], rel=1e-5)


def test_metrics_versions_replace_sections_and_stay_readable(spark):
    root, now = run_dir(spark, "metrics-test"), dt.datetime(2026, 1, 1)

    def facts(*rows):
        return spark.createDataFrame([(*r, now) for r in rows], "section string, path string, value double, recorded_at timestamp")

    def values(df):
        return sorted((r.section, r.path, r.value) for r in df.collect())

    first = sinks.upsert_sections(facts(("a", "x", 1.0), ("a", "y", None), ("12", "x", 3.0)), root)
    second = sinks.upsert_sections(facts(("a", "x", 5.0), ("c", "x", 6.0)), root)
    assert values(second) == [("12", "x", 3.0), ("a", "x", 5.0), ("c", "x", 6.0)]
    assert sorted((r.section, r.path) for r in first.collect()) == [("12", "x"), ("a", "x"), ("a", "y")]
    third = sinks.upsert_sections(second.where("section = 'a'"), root)  # a table may be written back to itself
    assert values(third) == values(second)


def test_each_input_has_its_own_metrics(spark, small_dir, sf_dir):
    one = reporting.facts_upsert(spark, small_dir)
    before = one.count()
    two = reporting.facts_upsert(spark, sf_dir)
    again = reporting.facts_upsert(spark, small_dir)
    assert one.count() == again.count() == before and two.count() > 0
