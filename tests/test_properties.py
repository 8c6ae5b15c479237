"""Laws of the ordered folds and of pricing, checked on random inputs against plain sequential folds.

All inputs are made up for the test by ``hypothesis``: a few accounts, event
times on a coarse grid so that ties and exact gaps are common, and repeated
deliveries of the same event.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bridgeledger.operators import activation, pricing
from bridgeledger.sources.schemas import FEEDS
from tests.test_golden import _accounts, _terms

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])

events = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 40), st.sampled_from(["message", "message", "open"]),
              st.booleans()),
    min_size=1, max_size=60,
)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 90), st.integers(0, 23), st.booleans(), st.booleans()),
                min_size=1, max_size=40))
def test_usage_limit_equals_sequential_replay(spark, spec):
    t0 = datetime(2025, 10, 1)
    rows = []
    for i, (day, hour, consent, repeat) in enumerate(spec):
        t = t0 + timedelta(days=day, hours=hour)
        row = (i, 1, t, Decimal("500.00"), 7, consent, t)
        rows.extend([row, row] if repeat else [row])
    df = spark.createDataFrame(rows, FEEDS["activation_attempts"])
    got = {r["attempt_id"]: r["outcome"] for r in
           activation.enforce_usage_limit(df, _accounts(spark), _terms(spark)).collect()}
    expected, taken = {}, []
    for eid, _, t, _, _, consent, _ in sorted({r[0]: r for r in rows}.values(), key=lambda r: (r[2], r[0])):
        if not consent:
            expected[eid] = "no_consent"
        elif sum(1 for d in taken if (t.date() - d).days < 30) >= 2:
            expected[eid] = "usage_limit"
        else:
            taken.append(t.date())
            expected[eid] = "activated"
    assert got == expected
    days = sorted(t.date() for (eid, _, t, *_) in {r[0]: r for r in rows}.values() if got[eid] == "activated")
    assert all((days[i + 2] - days[i]).days >= 30 for i in range(len(days) - 2))


@SETTINGS
@given(st.lists(st.tuples(st.integers(2, 39), st.integers(3, 30)), min_size=1, max_size=30))
def test_total_rises_with_amount_and_days(spark, spec):
    rows = []
    for i, (steps, days) in enumerate(spec):
        for j, (a, d) in enumerate([(steps, days), (steps + 1, days), (steps, min(days + 1, 30))]):
            t = datetime(2026, 2, 9, 8)
            rows.append((i * 3 + j, 1, t, Decimal(50 * a), d, False, "app", t))
    reqs = spark.createDataFrame(rows, FEEDS["loan_requests"])
    q = {r["request_id"]: r for r in pricing.quote_cost(reqs, _accounts(spark), _terms(spark),
                                                         date(2026, 2, 9)).collect()}
    for i in range(len(spec)):
        base, more, longer = q[i * 3], q[i * 3 + 1], q[i * 3 + 2]
        assert more["total"] > base["total"]
        assert longer["total"] >= base["total"]
        for r in (base, more, longer):
            assert r["days_at_buffer_rate"] + r["days_at_standard_rate"] == r["days"]
