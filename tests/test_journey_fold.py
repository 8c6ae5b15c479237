"""The session replay, composed from per-minute and per-day summaries, equals a plain sequential fold.

The sessions below are made up for the test: long sessions whose clicks cross
minute and day boundaries, same-instant clicks ordered by id, repeated
deliveries, actions in odd case or unknown, and null or off-step arguments.
"""

import random
from datetime import datetime, timedelta

from bridgeledger.operators import journey
from bridgeledger.operators.pricing import DEFAULT_AMOUNT, DEFAULT_DAYS
from bridgeledger.sources.schemas import FEEDS

MOVES = {
    (0, "continue"): 1, (1, "continue"): 2, (1, "back"): 0, (2, "continue"): 3, (2, "back"): 1,
    (3, "continue"): 4, (3, "back"): 2, (4, "back"): 3, (4, "decline"): 0,
}
ACTIONS = ["continue", "back", "set_amount", "set_days", "set_terms", "activate", "decline", "help",
           " CONTINUE ", "Set_Terms"]


def _fold(clicks):
    page, amount, days, consent, acts, reached = 0, DEFAULT_AMOUNT, DEFAULT_DAYS, False, 0, 0
    for _, _, action, arg in sorted(clicks):
        a = action.strip().lower()
        if page == 1 and a == "set_amount" and arg is not None:
            amount = arg
        if page == 2 and a == "set_days" and arg is not None:
            days = arg
        if page == 4 and a == "activate" and consent:
            acts += 1
        if page == 4 and a == "set_terms" and arg is not None:
            consent = arg == 1
        page = MOVES.get((page, a), page)
        reached = max(reached, page)
    return page, amount, days, consent, acts, reached


def _sessions():
    rnd = random.Random(7)
    rows, eid = [], 0
    base = datetime(2025, 11, 30, 23, 50)
    for session in range(1, 13):
        t = base + timedelta(hours=session)
        for _ in range(rnd.choice([1, 5, 40, 300])):
            t += timedelta(seconds=rnd.choice([0, 0, 1, 7, 59, 61, 3600, 90000]))
            action = rnd.choice(ACTIONS)
            arg = rnd.choice([None, 0, 1, 500, 1500, 14, 45])
            eid += 1
            rows.append((eid, session, 100 + session % 3, t, action, arg, t + timedelta(seconds=2)))
            if rnd.random() < 0.05:
                rows.append(rows[-1])
    return rows


def test_composed_replay_equals_sequential_fold(spark):
    rows = _sessions()
    schema = FEEDS["journey_events"]
    order = [f.name for f in schema.fields]
    by_name = {"event_id": 0, "session_id": 1, "account_id": 2, "event_time": 3, "action": 4, "arg": 5,
               "received_at": 6}
    assert set(order) == set(by_name)
    events = spark.createDataFrame([tuple(r[by_name[c]] for c in order) for r in rows], schema)
    got = {r["session_id"]: (r["page"], r["amount"], r["days"], r["consent"], r["activations"], r["reached"])
           for r in journey.replay_sessions(events).collect()}
    expected = {}
    seen = set()
    for r in rows:
        if r[0] in seen:
            continue
        seen.add(r[0])
        expected.setdefault(r[1], []).append((r[3], r[0], r[4], r[5]))
    assert got == {s: _fold(c) for s, c in expected.items()}
    assert any(len({c[0].date() for c in clicks}) > 1 for clicks in expected.values())


def test_no_click_summary_changes_nothing(spark):
    ident = spark.range(1).select(journey._identity().alias("s")).first()["s"]
    assert [(s["page"], s["consent"]) for s in ident] == journey.CONTROL_STATES
