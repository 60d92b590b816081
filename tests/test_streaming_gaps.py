"""Sessions and silences stay right while rows arrive late, twice and over several runs."""

from __future__ import annotations

import datetime
import os
import random
import tempfile

import pytest

from clientscope.plans.bank.dormancy import dormancy_from_arrivals
from clientscope.plans.web.jobs import visits_from_arrivals

START = datetime.datetime(2024, 1, 1)
EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string"


@pytest.fixture
def folders():
    root = tempfile.mkdtemp(prefix="stream-")
    return [os.path.join(root, name) for name in ("arrivals", "summaries", "checkpoint")]


def visits(rows):
    found = set()
    for user in {r[2] for r in rows if r[2] is not None}:
        session = []
        for r in [*sorted({r for r in rows if r[2] == user and r[1]}, key=lambda r: r[1]), None]:
            if session and (r is None or r[1] - session[-1][1] >= datetime.timedelta(minutes=30)):
                found.add((user, session[0][1], session[-1][1], len(session), sum(e[3] == "purchase" for e in session)))
                session = []
            session.append(r)
    return found


def test_visits_over_several_runs(spark, folders):
    arrivals, *state = folders
    pick = random.Random(1)
    moment = lambda: pick.choice([None] + [START + datetime.timedelta(minutes=pick.randint(0, 900)) for _ in range(30)])
    rows = [(i, moment(), pick.choice([1, 1, 1, 2, 3, None]), pick.choice(["purchase", "view", None])) for i in range(240)]
    rows += [(900, START, 7, "view"), (901, START + datetime.timedelta(minutes=30), 7, "view"), (902, START, 8, "view"), (903, START + datetime.timedelta(minutes=29, seconds=59), 8, "view")]
    pick.shuffle(rows)
    seen = []
    for part in (rows[:100], rows[80:160], rows[150:]):  # some rows are delivered again
        seen += part
        spark.createDataFrame(part, EVENTS).repartition(3).write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", 2).parquet(arrivals)
        assert {tuple(r) for r in visits_from_arrivals(stream, *state).collect()} == visits(seen)
    again = visits_from_arrivals(spark.readStream.schema(EVENTS).parquet(arrivals), *state)
    assert again.count() == len(visits(rows))


def silences(rows):
    days = {}
    for account, text in rows:
        try:
            day = datetime.datetime.strptime("20" + (text or ""), "%Y%m%d").date() if len(text or "") == 6 else None
        except ValueError:
            day = None
        if day:
            days.setdefault(account, set()).add(day)
    today = max(max(d) for d in days.values())
    found = set()
    for account, own in days.items():
        own = sorted(own)
        found |= {(account, a, b) for a, b in zip(own, [*own[1:], None]) if ((b or today) - a).days > 365}
    return found


def test_silences_are_corrected_by_late_rows(spark, folders):
    arrivals, *state = folders
    pick = random.Random(2)
    day = lambda: (START + datetime.timedelta(days=pick.randint(-1800, 0))).strftime("%y%m%d")
    rows = [(pick.choice([1, 2, 3, 4, 5, 6]), day()) for _ in range(40)] + [(7, "230101"), (7, "240101"), (8, "230101"), (8, "240102"), (9, "229931"), (9, None), (9, "2301")]
    pick.shuffle(rows)
    for n in (5, 20, len(rows)):
        part = rows[: n // 2] + rows[:n]
        spark.createDataFrame(part, "account_id long, date string").write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema("account_id long, date string").parquet(arrivals)
        got = [tuple(r) for r in dormancy_from_arrivals(stream, *state).collect()]
        assert len(got) == len(set(got)) and set(got) == silences(rows[:n])
