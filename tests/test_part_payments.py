"""Loans repaid in parts, against a plain sequential replay of each account."""

from collections import defaultdict
from decimal import Decimal

import pytest

from bridgeledger.plans import queries
from bridgeledger.plans.book import Book


def _replay(loans, incomes, as_of):
    """{loan_id: (payments, balance owed, end date)} with each account's incomes taken in order."""
    by_account = defaultdict(list)
    for loan in loans:
        by_account[loan.account_id].append([loan.start_date, loan.loan_id, loan.amount, 0, as_of])
    for day, _, _, account, amount in sorted(incomes):
        for loan in sorted(by_account[account], key=lambda x: x[:2]):
            paid = min(amount, loan[2])
            if loan[0] < day and paid > 0:
                amount -= paid
                loan[2] -= paid
                loan[3] += 1
                loan[4] = day
    return {i: (n, owed, end if owed == 0 else as_of)
            for rows in by_account.values() for _, i, owed, n, end in rows}


@pytest.mark.parametrize("book", ["book_medium", "odd_book"])
def test_parts_equal_a_sequential_replay(spark, request, book):
    folder = request.getfixturevalue(book)
    b = Book(spark, folder)
    loans = [r for r in b.loans.collect() if r.amount and r.amount > 0 and r.start_date <= b.as_of]
    salaries = {(r.value_date, 0, r.txn_id, r.account_id, r.amount) for r in b.income_rows.collect()}
    casual = {(r.value_date, 1, r.income_id, r.account_id, r.amount) for r in b.feed("casual_incomes").collect()}
    incomes = [i for i in salaries | casual if i[4] is not None and i[4] > 0 and i[0] <= b.as_of]
    got = {r.loan_id: (r.payments, r.balance_owed, r.end_date)
           for r in queries.settle_loans_partial(spark, folder).collect()}
    assert got == _replay(loans, incomes, b.as_of)
    assert any(n > 1 for n, _, _ in got.values()) and any(owed > Decimal(0) for _, owed, _ in got.values())
