"""Every report that a reference statement states exactly, compared on the sf0.01 book."""

import pytest

from bridgeledger.operators import reference_sql as ref
from bridgeledger.plans import queries
from bridgeledger.plans.book import DEFAULT_AS_OF
from tests.compare import assert_same, duck_result


def test_price_grid_matches_reference(spark, book_small):
    df = queries.price_grid(spark, book_small)
    expected = duck_result(book_small, ref.render(ref.PRICE_GRID, DEFAULT_AS_OF))
    assert_same(df, expected, ["account_id", "amount", "days"])
