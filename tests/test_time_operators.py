"""Running totals, as-of lookups, interval joins and funnels against plain loops."""

from __future__ import annotations

import datetime
import random
from contextlib import contextmanager

import pytest

from clientscope.operators.funnel import funnel
from clientscope.operators.intervals import interval_join
from clientscope.operators.timeline import as_of, running
from clientscope.plans.bank.history import instalments
from helpers import SCHEMAS
from pyspark.sql import functions as F

DAY = datetime.date(2024, 1, 1)
NOON = datetime.datetime(2024, 1, 1, 12)


@contextmanager
def many_chunks(spark):
    """Keep small range partitions apart, so that keys are cut into chunks as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.unset(name)


@pytest.fixture(scope="module")
def bookings():
    """(account, day, id, amount): one account holds most rows, some values and keys are NULL."""
    pick = random.Random(1)
    account = lambda: pick.choice([1] * 6 + [2, 3, None])
    return [(account(), pick.choice([None, *range(9)]), i, pick.choice([None, 1, 5, 10])) for i in range(400)]


def before(rows, key, until):
    """The rows of a key in order, up to where ``until`` says no."""
    order = lambda r: (r[1] is not None, r[1] or 0, r[2])
    return [r for r in sorted(rows, key=order) if r[0] == key and until(order(r))]


def test_running_totals_of_a_key_in_many_chunks(spark, bookings):
    df = spark.createDataFrame(bookings, "account int, day int, id int, amount int")
    with many_chunks(spark):
        got = running(df, ["account"], ["day", "id"], {"total": F.col("amount"), "n": F.lit(1)}, {"latest": F.col("amount")}).collect()
    assert len(got) == len(bookings)
    for r in got:
        amounts = [b[3] for b in before(bookings, r.account, lambda o: o <= (r.day is not None, r.day or 0, r.id))]
        known = [a for a in amounts if a is not None]
        assert (r.n, r.total, r.latest) == (len(amounts), sum(known) if known else None, known[-1] if known else None)
    assert running(df.limit(0), ["account"], ["day", "id"], {"n": F.lit(1)}).count() == 0


@pytest.mark.parametrize("inclusive", [False, True])
def test_as_of_join(spark, bookings, inclusive):
    left = [(i, k, t) for i, (k, t) in enumerate((k, t) for k in (1, 2, 3, 4, None) for t in (0, 4, 4, 99, None))]
    right = spark.createDataFrame(bookings, "account int, day int, id int, amount int")
    with many_chunks(spark):
        found = as_of(spark.createDataFrame(left, "id int, account int, at int"), right, ["account"], "at", "day", ["id"], {"n": F.lit(1)}, {"row": F.struct("id", "amount")}, inclusive)
        got = {r.id: r for r in found.collect()}
    assert len(got) == len(left)
    for i, key, at in left:
        limit = (at is not None, at or 0)
        rows = before(bookings, key, lambda o: o[:2] < limit or inclusive and o[:2] == limit)
        assert (got[i].n or 0) == len(rows) and (tuple(got[i].row) if got[i].row else None) == (rows[-1][2:] if rows else None)


def test_interval_join_finds_every_pair_once(spark):
    pick = random.Random(2)
    date = lambda: pick.choice([None] + [DAY + datetime.timedelta(pick.randint(-40, 40)) for _ in range(20)])
    periods = [(i, pick.choice([1, 1, 2, None]), date(), date()) for i in range(60)]
    moments = [(pick.choice([1, 1, 2, None]), date(), i) for i in range(60)]
    want = sorted((p[0], m[2]) for p in periods for m in moments if None not in (p[1], *p[2:], m[1]) and p[1] == m[0] and p[2] <= m[1] <= p[3])
    left = spark.createDataFrame(periods, "id int, k int, first date, last date")
    right = spark.createDataFrame(moments, "k int, at date, moment int")
    for days in (1, 7, 32, 1000):
        found = interval_join(left, right, ["k"], "first", "last", "at", days)
        assert found.columns == ["id", "k", "first", "last", "at", "moment"]
        assert sorted((r.id, r.moment) for r in found.collect()) == want


def test_interval_join_broadcasts_no_listed_periods(spark, capsys):
    left = spark.createDataFrame([(1, DAY, DAY + datetime.timedelta(9999))], "k int, first date, last date")
    interval_join(left, spark.createDataFrame([(1, DAY)], "k int, at date"), ["k"], "first", "last", "at").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_instalments_of_odd_loans(spark):
    rows = [(1, 9, "240131", "100", "3", "50.5", "A"), (2, 9, "249931", "100", "3", "50", "A"), (3, 9, "240101", "100", "0", "5", "A"),
            (4, 9, "240101", "100", "1.5", "5", "A"), (5, 9, "240101", "100", "x", "5", "A"), (6, 9, "230228", None, "1", "?", None)]
    got = [tuple(map(str, r)) for r in instalments(spark.createDataFrame(rows, SCHEMAS["loans"])).orderBy("loan_id", "instalment").collect()]
    assert got == [
        ("1", "1", "9", "2024-02-01", "2024-02-29", "50.5"), ("1", "2", "9", "2024-03-01", "2024-03-31", "50.5"), ("1", "3", "9", "2024-04-01", "2024-04-30", "50.5"),
        ("6", "1", "9", "2023-03-01", "2023-03-28", "None"),
    ]


def walk(events, steps, limit):
    """The furthest series of one user's events, by trying every start."""
    best = (0, None)
    for at, step in events:
        if step == steps[0]:
            k, now = 1, at
            ends = [(1, at)]
            while k < len(steps) and (later := [t for t, s in events if s == steps[k] and t > now]) and min(later) - at <= limit:
                k, now = k + 1, min(later)
                ends.append((k, now))
            for k, now in ends:
                if k > best[0] or k == best[0] and now < best[1]:
                    best = (k, now)
    return best


def test_funnel_equals_a_loop_over_each_users_events(spark):
    pick = random.Random(3)
    steps = ("a", "b", "c")
    at = lambda: NOON + datetime.timedelta(hours=pick.randint(0, 60))
    events = [(pick.randint(1, 40), at(), pick.choice([*steps, "x", None])) for _ in range(400)]
    events += events[:50] + [(99, None, "a"), (None, NOON, "a"), (98, NOON, "b")]
    # A series that lasts exactly the limit, one that lasts longer, and steps at one time.
    day = datetime.timedelta(days=1)
    events += [(50, NOON, "a"), (50, NOON + day, "b"), (51, NOON, "a"), (51, NOON + day + datetime.timedelta(seconds=1), "b"), (52, NOON, "a"), (52, NOON, "b")]
    df = spark.createDataFrame(events, "who int, at timestamp_ntz, what string")
    got = {r.who: (r.n_steps, r.completed_at) for r in funnel(df, "who", "at", "what", steps).collect()}
    assert got == {u: walk([(t, s) for v, t, s in events if v == u and t], steps, day) for u in {e[0] for e in events} - {None}}
    assert got[50][0] == 2 and got[51][0] == got[52][0] == 1
