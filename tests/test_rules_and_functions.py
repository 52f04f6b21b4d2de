"""Alarm rules given as text, and the functions that SQL queries may call."""

from __future__ import annotations

import pytest

from leaklens.functions.sql import register_functions
from leaklens.operators.distributions import density_band
from leaklens.operators.rules import BadRule, rule_alarms, rule_condition
from leaklens.operators.yields import channel_yield
from leaklens.sources.tables import load_tests
from tests.helpers import make_tests

GOOD = {
    "p1 < 1": [0],
    "P1<=1.0 and VERDICT='OK'": [0, 1],
    "not p1 < 1": [1, 2],
    "NOT p1 < 1 AND verdict = 'OK' OR verdict = 'NOK'": [1, 2, 3],
    "verdict = 'NOK' OR verdict = 'OK' AND p1 < 1": [0, 2, 3],
    "(verdict = 'NOK' OR verdict = 'OK') AND NOT (NOT p1 < 1)": [0],
    "p1 IS NULL": [3],
    "note = 'it''s AND (odd'": [1],
    "note <> 'x'": [1],
    "test_id >= +2 AND p1 > -1.5": [2],
    "p1 = 99999999999999999999": [],
    "(" * 50 + "p1<1" + ")" * 50: [0],
}
BAD = ["", " ", "p5 > 1", "p1 > 'high'", "verdict = 1", "verdict = 'OK' AND", "p1", "p1 >", "p1 > p2", "1 < p1", "p1 > 1 2", "(p1 > 1", "p1 > 1)",
       "p1 > 1; DROP TABLE t", "p1 + 1 > 2", "p1 != 1", "p1 IS NOT NULL", "p1 IN (1)", "verdict LIKE 'O%'", "note = 'open", "failed_channels = 1",
       "p1_is_range = 1", "tested_at > '2024'", "p1 > 1e3", "p1 > 1.", "p1 BETWEEN 1 AND 2", "(" * 5000 + "p1 > 1", "NOT " * 5000 + "p1 > 1", "p1 > 1 -- x"]


@pytest.fixture(scope="module")
def few(spark):
    return make_tests(spark, [{"p1": 0.5}, {"p1": 1.0, "note": "it's AND (odd"}, {"p1": 2.0, "verdict": "NOK"}, {"p1": None, "verdict": "NOK"}])


def test_rules_that_are_accepted(few):
    found = rule_alarms(few, {rule: rule_condition(rule, few.schema) for rule in GOOD}).collect()
    assert {rule: sorted(r.test_id for r in found if r.rule == rule) for rule in GOOD} == GOOD
    assert rule_alarms(few, {}).collect() == []


@pytest.mark.parametrize("rule", BAD, ids=range(len(BAD)))
def test_rules_that_are_refused(few, rule):
    with pytest.raises(BadRule, match="."):
        rule_condition(rule, few.schema)


def test_functions_give_what_the_operators_give(spark, sf0001):
    tests = load_tests(spark, sf0001)
    register_functions(tests)

    def rows(df):
        return sorted(map(tuple, df.collect()))

    assert rows(spark.sql("SELECT * FROM channel_yields(NULL)")) == rows(channel_yield(tests))
    sheet = tests.first().sheet
    assert rows(spark.sql(f"SELECT * FROM channel_yields('{sheet}')")) == rows(channel_yield(tests.where(f"sheet = '{sheet}'")))
    assert rows(spark.sql("SELECT * FROM passing_bands()")) == rows(density_band(tests))
    band = density_band(tests).where("channel = 1").first()
    query = "SELECT outside_band(1, {lo}), outside_band(1, {hi} + 0.1), outside_band(1, NULL), outside_band(9, 1.0D)"
    assert tuple(spark.sql(query.format(lo=repr(band.lo) + "D", hi=repr(band.hi) + "D")).first()) == (False, True, None, None)
    tests.createOrReplaceTempView("some_tests")
    assert spark.sql("SELECT count(*) AS n FROM some_tests WHERE outside_band(1, p1)").first().n == tests.where(f"p1 < {band.lo} OR p1 > {band.hi}").count()
