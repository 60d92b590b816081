"""Subtotals, table differences, distinct counts and JSON profiles against plain versions."""

from __future__ import annotations

import datetime
import json
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from clientscope.operators.differences import row_changes
from clientscope.operators.distinct_counts import daily_sketches, distinct_in_periods
from clientscope.operators.json_profile import json_profile
from clientscope.operators.subtotals import subtotals


def test_subtotals_keep_null_values_apart(spark):
    pick = random.Random(1)
    rows = [(pick.choice(["x", "y", None]), pick.choice(["u", None]), pick.choice("pqr"), pick.choice([None, 1, 2])) for _ in range(80)]
    want = {}
    for levels in product([True, False], repeat=2):
        for a, b, who, n in rows:
            total = want.setdefault((*levels, a if levels[0] else None, b if levels[1] else None), [0, set()])
            total[0] += n or 0
            total[1].add(who)
    df = spark.createDataFrame(rows, "a string, b string, who string, n int")
    got = subtotals(df, ["a", "b"], {"total": F.col("n")}, {"people": "who"})
    assert got.columns == ["by_a", "by_b", "a", "b", "total", "people"]
    assert {tuple(r[:4]): (r.total or 0, r.people) for r in got.collect()} == {k: (v[0], len(v[1])) for k, v in want.items()}


def test_row_changes_count_copies(spark):
    old = [("a", 1), ("a", 1), ("b", None), (None, None), ("", 3), ("same", 4)]
    new = [("a", 1), ("b", None), ("b", None), (None, None), (None, 3), ("same", 4)]
    tables = [spark.createDataFrame(rows, "x string, y int") for rows in (old, new)]
    of_old, of_new = Counter(old), Counter(new)
    want = {(*row, of_old[row], of_new[row]) for row in {*old, *new} if of_old[row] != of_new[row]}
    assert {tuple(r) for r in row_changes(*tables).collect()} == want
    assert {tuple(r) for r in row_changes(tables[0], tables[1].select("y", "x")).collect()} == want
    assert {(*r[:2], r.n_new, r.n_old) for r in row_changes(*tables[::-1]).collect()} == want
    assert row_changes(tables[0], tables[0]).count() == 0
    with pytest.raises(ValueError):
        row_changes(tables[0], tables[1].drop("y"))


def test_distinct_values_of_periods(spark):
    pick, start = random.Random(4), datetime.date(1969, 11, 1)
    days = pick.sample(range(500), 120)
    rows = [(start + datetime.timedelta(pick.choice(days)), f"c{min(pick.randint(0, 3000), pick.randint(0, 3000))}") for _ in range(6000)] + [(None, "c0")]
    sketches = daily_sketches(spark.createDataFrame(rows, "day date, who string"), "day", "who")
    periods = (1, 7, 30, 365)
    got = distinct_in_periods(sketches, periods, "people").collect()
    assert len(got) == len({d for d, _ in rows if d})
    for r in got:
        for n in periods:
            exact = len({who for d, who in rows if d and 0 <= (r.day - d).days < n})
            assert abs(r[f"people_{n}"] - exact) <= 0.05 * exact


class Member(list):
    """Members of an object in a parsed text, repeated names included."""


def profiled(texts):
    found = {}

    def add(path, kind, number=None):
        found.setdefault((path, kind), []).append(number)

    def visit(path, value):
        if isinstance(value, Member):
            add(path, "object")
            for k, v in value:
                visit(f"{path}/{k.replace('~', '~0').replace('/', '~1')}", v)
        else:
            kind = {list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
            add(path, kind, float(value) if kind == "number" else None)

    def once(pairs):
        if len({k for k, _ in pairs}) < len(pairs):
            raise ValueError
        return Member(pairs)

    for text in texts:
        try:
            visit("", json.loads(text, object_pairs_hook=once)) if text is not None else add("", "missing")
        except ValueError:
            add("", "broken")
    return {(*k, len(v), *((min(v), max(v)) if k[1] == "number" else (None, None))) for k, v in found.items()}


def test_json_profile(spark):
    # Made up: nested and odd values, and texts that aren't one JSON value.
    texts = [None, "", " ", "{", "1 2", "1,2", "1],[2", '1},{"v":2', '1,"w":2', '{"a":1} x', '{"a":1}{"a":1}', '{"a":1,"a":2}', '[{"a":1,"a":2}]', "01", "'a'", "tru",
             "1", ' {"a" : 1.5} ', '{"a":-2e3,"A":true,"x/y~z":null,"":{"a":{"b":{}}}}', '{"a":"1"}', '{"a":[1,{"b":2}]}', "null", '"text"', "[]", "-0.5", '{"v":{"v":7}}', '{"a":1}', '{"a":1}']
    df = spark.createDataFrame([(t,) for t in texts], "`the text` string")
    assert {tuple(r) for r in json_profile(df, "the text").collect()} == profiled(texts)
    assert json_profile(df.limit(0), "the text").count() == 0
