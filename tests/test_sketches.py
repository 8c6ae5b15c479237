"""Approximate reports checked against exact counts computed in DuckDB over the same feeds."""

import math

from bridgeledger.operators import reference_sql as ref
from bridgeledger.plans import queries
from bridgeledger.plans.book import DEFAULT_AS_OF
from tests.compare import duck_result

SPEND_SIZES = f"""
WITH {ref.SPEND_CTE}
SELECT category, month, CAST(size AS DOUBLE) AS size, merchant FROM spend
"""


def test_spend_quantiles_rank_within_one_percent(spark, book_medium):
    got = {(r.category, r.month): r for r in queries.approx_spend_quantiles(spark, book_medium).collect()}
    sizes = duck_result(book_medium, ref.render(SPEND_SIZES, DEFAULT_AS_OF))
    groups = sizes.groupby(["category", "month"])["size"]
    assert len(got) == groups.ngroups
    for (category, month), s in groups:
        row = got[(category, month.date() if hasattr(month, "date") else month)]
        values = sorted(s.tolist())
        n = len(values)
        assert row.spends == n
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            lo = sum(1 for v in values if v < est) + 1
            hi = sum(1 for v in values if v <= est)
            assert est in values
            dist = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert dist <= 0.01 * n, (category, month, q, est, target, lo, hi)


DEVICES = f"""
SELECT CAST(login_at AS DATE) AS day, lower({ref._trim('location')}) AS location,
       count(DISTINCT login_id) AS logins, count(DISTINCT device) AS devices,
       count(DISTINCT account_id) AS accounts
FROM logins GROUP BY ALL
"""


def test_distinct_devices_within_five_percent(spark, book_medium):
    got = {(r.day, r.location): r for r in queries.approx_distinct_devices(spark, book_medium).collect()}
    exact = duck_result(book_medium, DEVICES)
    assert len(got) == len(exact)
    for rec in exact.itertuples(index=False):
        day = rec.day.date() if hasattr(rec.day, "date") else rec.day
        loc = None if not isinstance(rec.location, str) else rec.location
        row = got[(day, loc)]
        assert row.logins == rec.logins
        assert abs(row.devices - rec.devices) <= 0.05 * rec.devices
        assert abs(row.accounts - rec.accounts) <= 0.05 * rec.accounts


def test_top_merchants_meet_the_frequency_bounds(spark, book_medium):
    got = queries.approx_top_merchants(spark, book_medium).collect()
    sizes = duck_result(book_medium, ref.render(SPEND_SIZES, DEFAULT_AS_OF))
    sizes = sizes[sizes["merchant"].notna()]
    by_month = {}
    for r in got:
        by_month.setdefault(r.month, {})[r.merchant] = r.purchases
    months = sizes.groupby("month")
    assert len(by_month) == months.ngroups
    for month, rows in months:
        listed = by_month[month.date() if hasattr(month, "date") else month]
        counts = rows["merchant"].value_counts()
        n = len(rows)
        assert len(listed) <= 10
        top20 = set(counts.sort_values(ascending=False).index[:20])
        threshold = counts.sort_values(ascending=False).iloc[min(19, len(counts) - 1)]
        for merchant, est in listed.items():
            assert merchant in top20 or counts[merchant] == threshold
            assert abs(est - counts[merchant]) <= 0.01 * n
        for merchant, c in counts.items():
            if c > 0.05 * n:
                assert merchant in listed
