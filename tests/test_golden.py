"""Worked cases on one demo customer, on both sides of each boundary.

The customer, its debit and its requests are made up for the test: balance
450.00, inflow of 18,500.00 expected on 2026-02-16, a limit of 2,000.00, one
activation used, valued on 2026-02-09.  Quote amounts were worked out from the
pricing formula in exact decimal arithmetic.  A second product with other rates
belongs to a second account, so a wrong join key would show.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from bridgeledger.operators import activation, pricing
from bridgeledger.operators.accounts import ACCOUNT_COLUMNS
from bridgeledger.sources.schemas import ACCOUNT_SNAPSHOTS, FEEDS, PRODUCT_TERMS

AS_OF = date(2026, 2, 9)
D = Decimal

# (amount, days, scenario, interest, fee, total, grace_used, days_beyond_grace, escalation_date, simple interest)
QUOTES = [
    (1250, 3, "on_time", 1.67, 0, 1251.67, 0, None, None, 1.67),
    (1250, 7, "on_time", 3.90, 0, 1253.90, 0, None, None, 3.90),
    (1250, 8, "on_time", 4.46, 0, 1254.46, 1, None, None, 4.45),
    (1250, 10, "on_time", 5.58, 0, 1255.58, 3, None, None, 5.57),
    (1250, 11, "escalated", 8.41, 35, 1293.41, 3, 1, date(2026, 2, 19), 8.38),
    (1250, 14, "escalated", 10.71, 35, 1295.71, 3, 4, date(2026, 2, 19), 10.67),
    (1250, 30, "escalated", 23.06, 35, 1308.06, 3, 20, date(2026, 2, 19), 22.86),
    (100, 3, "on_time", 0.13, 0, 100.13, 0, None, None, 0.13),
    (2000, 30, "escalated", 36.90, 35, 2071.90, 3, 20, date(2026, 2, 19), 36.58),
]


def _terms(spark):
    rows = [
        (1, "buffer", 16.25, 22.25, 3, D("35.00"), 2, 30, D("100.00"), D("50.00"), 3, 30, date(2025, 1, 1)),
        (2, "other", 10.0, 40.0, 1, D("99.00"), 5, 10, D("100.00"), D("50.00"), 3, 30, date(2025, 1, 1)),
    ]
    return spark.createDataFrame(rows, PRODUCT_TERMS)


def _accounts(spark, used=(1,)):
    """The demo customer as account 1 (then 3, 4, ... with other usage counts) and account 2 on product 2."""
    types = {f.name: f for f in ACCOUNT_SNAPSHOTS.fields}
    ts = datetime(2026, 2, 9, 6, 0)

    def row(account_id, product_id, activations_used):
        return (account_id, ts, product_id, "****1234", D("450.00"), date(2026, 2, 16), D("18500.00"),
                D("2000.00"), D("2000.00"), activations_used, "active")

    rows = [row(1, 1, used[0]), row(2, 2, 0)] + [row(3 + i, 1, u) for i, u in enumerate(used[1:])]
    return spark.createDataFrame(rows, T.StructType([types[c] for c in ACCOUNT_COLUMNS]))


def _requests(spark, rows):
    """rows: (request_id, account_id, amount, days, terms_accepted)."""
    t = datetime(2026, 2, 9, 8, 0)
    full = [(rid, acc, t, None if a is None else D(str(a)), d, c, "app", t) for rid, acc, a, d, c in rows]
    return spark.createDataFrame(full, FEEDS["loan_requests"])


def test_quotes_match_worked_amounts(spark):
    reqs = _requests(spark, [(i, 1, a, d, False) for i, (a, d, *_) in enumerate(QUOTES)]
                     + [(100, 2, 1250, 7, False)])
    got = {r["request_id"]: r for r in pricing.quote_cost(reqs, _accounts(spark), _terms(spark), AS_OF).collect()}
    simple = {r["request_id"]: r for r in
              pricing.simple_interest_quote(reqs, _accounts(spark), _terms(spark), AS_OF).collect()}
    for i, (a, d, scen, interest, fee, total, grace, beyond, esc, simple_i) in enumerate(QUOTES):
        q = got[i]
        assert q["scenario"] == scen
        assert round(q["interest"], 2) == pytest.approx(interest, abs=1e-9)
        assert q["activation_fee"] == D(str(fee)).quantize(D("0.01"))
        assert round(q["total"], 2) == pytest.approx(total, abs=1e-9)
        assert (q["grace_used"], q["days_beyond_grace"], q["escalation_date"]) == (grace, beyond, esc)
        assert q["days_at_buffer_rate"] + q["days_at_standard_rate"] == d
        assert round(simple[i]["simple_interest"], 2) == pytest.approx(simple_i, abs=1e-9)
    # Product 2 is priced at its own rate: 10% for 7 days on 1250.
    assert round(got[100]["interest"], 2) == pytest.approx(round(1250 * ((1 + 0.10 / 365) ** 7 - 1), 2))


def test_validation_fills_defaults_and_names_the_first_rule_broken(spark):
    amounts = [50, 100, 125, 2000, 2050, None]
    days = [2, 3, 30, 31, None]
    rows = [(i, 1, a, 7, False) for i, a in enumerate(amounts)] + [(10 + i, 1, 1250, d, False)
                                                                    for i, d in enumerate(days)]
    out = {r["request_id"]: r for r in
           pricing.validate_requests(_requests(spark, rows), _accounts(spark), _terms(spark)).collect()}
    assert [out[i]["status"] for i in range(6)] == ["amount_range", "ok", "amount_step", "ok", "amount_range", "ok"]
    assert out[5]["amount"] == D("1250.00")
    assert [out[10 + i]["status"] for i in range(5)] == ["days_range", "ok", "ok", "days_range", "ok"]
    assert out[14]["days"] == 7 and out[14]["terms_accepted"] is False


def test_decisions_and_receipt(spark):
    accounts = _accounts(spark, used=(1, 2, 2))
    reqs = _requests(spark, [(1, 3, 1250, 7, False), (2, 4, 1250, 7, True), (3, 1, 1250, 7, True)])
    decided = {r["request_id"]: r["decision"]
               for r in activation.activation_decision(reqs, accounts, _terms(spark)).collect()}
    assert decided == {1: "no_consent", 2: "usage_limit", 3: "activated"}
    receipt = activation.activation_receipt(reqs, accounts, _terms(spark), AS_OF).collect()
    assert len(receipt) == 1
    r = receipt[0]
    assert (r["request_id"], r["new_balance"], r["new_activations_used"], r["repay_date"]) == (
        3, D("1700.00"), 2, date(2026, 2, 16))
    assert round(r["repay_total"], 2) == pytest.approx(1253.90)


def test_amount_options_truncate_the_debit(spark):
    debits = spark.createDataFrame([(7, D("1234.99"))], "debit_id long, amount decimal(18,2)")
    got = [(r["position"], r["option_amount"]) for r in pricing.amount_options(debits).orderBy("position").collect()]
    assert got == [(1, D("1234.00")), (2, D("1000.00")), (3, D("1500.00")), (4, D("2000.00"))]


def test_usage_limit_counts_only_accepted_attempts(spark):
    t0 = datetime(2026, 1, 1, 9, 0)
    rows = [(i, 1, t0 + timedelta(days=d), D("500.00"), 7, True, t0 + timedelta(days=d, seconds=5))
            for i, d in enumerate([0, 1, 29, 30, 31, 32])]
    attempts = spark.createDataFrame(rows, FEEDS["activation_attempts"])
    out = {r["attempt_id"]: r["outcome"] for r in
           activation.enforce_usage_limit(attempts, _accounts(spark), _terms(spark)).collect()}
    assert [out[i] for i in range(6)] == ["activated", "activated", "usage_limit", "activated", "activated",
                                          "usage_limit"]
