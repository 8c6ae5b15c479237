"""Cleaning of the raw feeds into the tables every other operator reads.

* ``current_accounts``: one row per account, the newest snapshot of the change feed.
* ``clean_transactions``: postings once each, category normalised, null amounts held back.
* ``clean_debit_orders``: debit orders once each, payee and status normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeledger.functions.dates import month_start
from bridgeledger.functions.text import norm_key, squash_spaces, trim_all

ACCOUNT_COLUMNS = [
    "account_id", "snapshot_ts", "product_id", "account_number", "current_balance",
    "inflow_date", "predicted_inflow", "buffer_limit", "buffer_available",
    "activations_used", "status",
]

TRANSACTION_COLUMNS = [
    "txn_id", "account_id", "posted_at", "value_date", "amount", "category",
    "merchant", "description", "channel",
]

DEBIT_COLUMNS = [
    "debit_id", "account_id", "recipient", "payee_key", "amount", "due_date", "status",
    "created_at",
]


def current_accounts(snapshots: DataFrame) -> DataFrame:
    """Newest snapshot per account; status trimmed and lower-cased.

    ``max_by`` is a partial aggregate: each task keeps only its newest row per
    account before the shuffle, so an account with many snapshots costs one row
    per task, and the result does not depend on input order or re-deliveries.
    Fields of the newest row are kept as they are, nulls included.
    """
    value_cols = [c for c in ACCOUNT_COLUMNS if c not in ("account_id",)]
    newest = (
        snapshots
        .groupBy("account_id")
        .agg(F.max_by(F.struct(*value_cols), F.col("snapshot_ts")).alias("_s"))
    )
    return newest.select(
        "account_id",
        *[F.col(f"_s.{c}").alias(c) for c in value_cols if c != "status"],
        norm_key(F.col("_s.status")).alias("status"),
    ).select(*ACCOUNT_COLUMNS)


HISTORY_STATE = ["product_id", "account_number", "current_balance", "inflow_date", "predicted_inflow",
                 "buffer_limit", "buffer_available", "activations_used", "status"]


def account_history(snapshots: DataFrame) -> DataFrame:
    """Each account's past states with the time each was valid; the last one has no ``valid_to``.

    A snapshot opens a period unless it repeats the state before it.  Nulls are part of the state.
    """
    in_order = Window.partitionBy("account_id").orderBy("valid_from")
    state = F.struct(*HISTORY_STATE)
    rows = (
        snapshots.dropDuplicates(["account_id", "snapshot_ts"])
        .withColumn("status", norm_key("status"))
        .select("account_id", F.col("snapshot_ts").alias("valid_from"), state.alias("_state"))
        .withColumn("_before", F.lag("_state").over(in_order))
    )
    return (
        rows.where(~F.col("_state").eqNullSafe(F.col("_before")))
        .select("account_id", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "_state.*")
    )


def normalise_transactions(postings: DataFrame, repeats: bool = True) -> DataFrame:
    """Postings once each by txn_id, category trimmed and lower-cased, merchant trimmed.

    With ``repeats=False`` the caller has dropped the copies already, as a stream does within its watermark."""
    return (
        (postings.dropDuplicates(["txn_id"]) if repeats else postings)
        .withColumn("category", norm_key("category"))
        .withColumn("merchant", trim_all("merchant"))
        .select(*TRANSACTION_COLUMNS)
    )


def clean_transactions(postings: DataFrame) -> DataFrame:
    """Clean transactions: distinct txn_id with a non-null amount.

    Copies of a txn_id are exact, so the amount filter runs before the
    de-duplication and reaches the Parquet scan.
    """
    return normalise_transactions(postings.where(F.col("amount").isNotNull()))


def quarantined_transactions(postings: DataFrame) -> DataFrame:
    """Postings held back from the clean table because they carry no amount."""
    return normalise_transactions(postings).where(F.col("amount").isNull())


def clean_debit_orders(debit_orders: DataFrame) -> DataFrame:
    """Debit orders once each: payee squashed, ``payee_key`` lower-cased, status normalised."""
    return (
        debit_orders.dropDuplicates(["debit_id"])
        .withColumn("recipient", squash_spaces("recipient"))
        .withColumn("payee_key", F.lower(F.col("recipient")))
        .withColumn("status", norm_key("status"))
        .select(*DEBIT_COLUMNS)
    )


def scheduled_debits(clean_debits: DataFrame) -> DataFrame:
    """Debits that will be collected: status 'scheduled' and a known amount."""
    return clean_debits.where((F.col("status") == "scheduled") & F.col("amount").isNotNull())


def income(transactions: DataFrame) -> DataFrame:
    """Salary credits among clean transactions."""
    return transactions.where(F.col("category") == "income")


def spend(transactions: DataFrame) -> DataFrame:
    """Money out in any category but savings, with ``size`` = -amount and ``month``."""
    return (
        transactions
        .where((F.col("amount") < 0) & F.col("category").isNotNull() & (F.col("category") != "savings"))
        .withColumn("size", -F.col("amount"))
        .withColumn("month", month_start("value_date"))
    )
