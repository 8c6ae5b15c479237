"""A book of accounts stored as one Parquet dataset per feed in a folder.

``Book`` reads each feed once with its declared schema and exposes the cleaned
tables that most operators start from.  It holds DataFrames (plans), not data:
nothing is computed until a result is written or collected.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeledger.functions.text import norm_key
from bridgeledger.operators import accounts as acc
from bridgeledger.sources.feeds import read_feed

#: Valuation date used when the caller gives none: the day after the stored
#: history of the book ends.
DEFAULT_AS_OF = date(2026, 2, 1)


class Book:
    """Feeds and cleaned tables of one book folder, valued at ``as_of``."""

    def __init__(self, spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF):
        self.spark = spark
        self.folder = folder
        self.as_of = as_of
        self._feeds: dict[str, DataFrame] = {}

    def feed(self, name: str) -> DataFrame:
        """Raw feed ``name`` read with its declared schema."""
        if name not in self._feeds:
            self._feeds[name] = read_feed(self.spark, self.folder, name)
        return self._feeds[name]

    @cached_property
    def terms(self) -> DataFrame:
        return self.feed("product_terms")

    @cached_property
    def templates(self) -> DataFrame:
        return self.feed("message_templates")

    @cached_property
    def accounts(self) -> DataFrame:
        """Current state of each account: its newest snapshot."""
        return acc.current_accounts(self.feed("account_snapshots"))

    @cached_property
    def transactions(self) -> DataFrame:
        """Clean transactions: postings once each, with an amount and a normalised category."""
        return acc.clean_transactions(self.feed("postings"))

    def transactions_where(self, condition) -> DataFrame:
        """Clean transactions limited to postings that meet ``condition`` (on raw columns).

        Repeated deliveries are exact copies, so filtering before the
        de-duplication keeps the same rows; the filter then reaches the Parquet
        scan where it can, and only the matching rows are shuffled.
        """
        return acc.clean_transactions(self.feed("postings").where(condition))

    @cached_property
    def income_rows(self) -> DataFrame:
        """Clean transactions with category 'income'."""
        return self.transactions_where(F.col("category").isNotNull() & (norm_key("category") == "income"))

    @cached_property
    def spend_rows(self) -> DataFrame:
        """Clean transactions that are spend: money out in a category other than savings."""
        return self.transactions_where((F.col("amount") < 0) & F.col("category").isNotNull()
                                       & (norm_key("category") != "savings"))

    @cached_property
    def savings_rows(self) -> DataFrame:
        """Clean transactions moving money to savings."""
        return self.transactions_where((F.col("amount") < 0) & F.col("category").isNotNull()
                                       & (norm_key("category") == "savings"))

    @cached_property
    def debit_orders(self) -> DataFrame:
        return acc.clean_debit_orders(self.feed("debit_orders"))

    @cached_property
    def debits(self) -> DataFrame:
        """Scheduled debit orders with a known amount."""
        return acc.scheduled_debits(self.debit_orders)

    @cached_property
    def requests(self) -> DataFrame:
        return self.feed("loan_requests")

    @cached_property
    def loans(self) -> DataFrame:
        return self.feed("bridging_loans")
