"""Servicing views that combine the other reports: inbox candidates, the account line and feed checks."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeledger.functions.dates import as_date
from bridgeledger.sources.feeds import require_columns
from bridgeledger.sources.schemas import EVENT_TIME, FEEDS, MONEY, RECORD_KEYS

#: Feeds checked by the quality report.
CHECKED_FEEDS = ("account_snapshots", "debit_orders", "loan_requests", "activation_attempts", "postings",
                 "meter_readings", "logins", "inbox_events", "journey_events")

#: A row is late when it arrives more than this many seconds after its event time.
LATE_AFTER_SECONDS = 3600

CANDIDATE_COLUMNS = ["account_id", "msg_type", "ref", "amount"]


def _candidates(df: DataFrame, msg_type: str, ref, amount) -> DataFrame:
    return df.select(
        "account_id", F.lit(msg_type).alias("msg_type"),
        (F.col(ref).cast("string") if isinstance(ref, str) else F.lit(None).cast("string")).alias("ref"),
        (F.col(amount) if isinstance(amount, str) else F.lit(None)).cast(MONEY).alias("amount"),
    )


def last_month(as_of) -> date:
    """First day of the calendar month before the valuation date's month."""
    d = as_of if isinstance(as_of, date) else date.fromisoformat(str(as_of))
    return date(d.year - 1, 12, 1) if d.month == 1 else date(d.year, d.month - 1, 1)


def insight_messages(*, alerts: DataFrame, spend_change: DataFrame, roundups: DataFrame,
                     prepaid: DataFrame, milestones: DataFrame, logins: DataFrame,
                     reschedules: DataFrame, offers: DataFrame, as_of) -> DataFrame:
    """Inbox candidates of every message type, one row per triggering fact.

    ``spend_change`` and ``roundups`` are the rows of the month before the
    valuation month; milestones count in the valuation quarter or the one before.
    """
    a = as_date(as_of)
    prev_month = as_date(last_month(as_of))
    quarter = F.trunc(a, "quarter")
    parts = [
        _candidates(alerts, "alert", None, "current_balance"),
        _candidates(spend_change.where((F.col("month") == prev_month) & (F.col("change") > 0)),
                    "insight", "category", "spend"),
        _candidates(roundups.where((F.col("month") == prev_month) & (F.col("roundup") > 0)),
                    "tip", None, "roundup"),
        _candidates(prepaid, "reminder", "meter_id", "units"),
        _candidates(milestones.where((F.col("quarter_start") == quarter)
                                     | (F.col("quarter_start") == F.add_months(quarter, -3))),
                    "achievement", "txn_id", "saved"),
        _candidates(logins, "security", "login_id", None),
        _candidates(reschedules, "suggestion", "debit_id", "balance_after"),
        _candidates(offers, "action", "debit_id", "debit_amount"),
    ]
    return reduce(DataFrame.unionByName, parts)


def account_summary(*, accounts: DataFrame, shortfalls: DataFrame, offers: DataFrame, usage: DataFrame,
                    inflows: DataFrame, settled: DataFrame) -> DataFrame:
    """One servicing line per account: balance, shortfall, offer, remaining usage, next inflow, open loans.

    Every input holds at most one row per account except ``settled``, which is
    counted per account first; all joins are on account_id, so the planner keeps
    one hash partitioning of the accounts through the chain of joins.
    """
    open_loans = settled.where(~F.col("repaid")).groupBy("account_id").agg(F.count(F.lit(1)).alias("open_loans"))
    return (
        accounts.select("account_id", "current_balance")
        .join(shortfalls.select("account_id", F.col("shortfall").alias("_short"), F.lit(True).alias("_has")),
              "account_id", "left")
        .join(offers.select("account_id", F.col("status").alias("offer_status")), "account_id", "left")
        .join(usage.select("account_id", "remaining"), "account_id", "left")
        .join(inflows.select("account_id", "next_inflow_date", "next_inflow_amount"), "account_id", "left")
        .join(open_loans, "account_id", "left")
        .select(
            "account_id", "current_balance",
            F.when(F.col("_has").isNull(), F.lit(0)).otherwise(F.col("_short")).cast(MONEY).alias("shortfall"),
            "offer_status", F.col("remaining").cast("long").alias("remaining"),
            "next_inflow_date", F.col("next_inflow_amount").cast(MONEY).alias("next_inflow_amount"),
            F.coalesce("open_loans", F.lit(0)).cast("long").alias("open_loans"),
        )
    )


def feed_quality_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows, repeated deliveries, nulls per column and late rows of each raw feed.

    Each feed is scanned by one aggregation that computes every column's null
    count at once; the result is unpivoted to one row per (table, column).  A feed
    that lacks a declared column fails the run.
    """
    parts = []
    for name, df in feeds.items():
        expected = [f.name for f in FEEDS[name].fields]
        require_columns(df, name, expected)
        keys = RECORD_KEYS[name]
        event = EVENT_TIME[name]
        late = (
            F.count_if(F.col("received_at") > F.col(event) + F.expr(f"INTERVAL {LATE_AFTER_SECONDS} SECONDS"))
            if "received_at" in expected else F.lit(0)
        )
        stats = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(*keys).alias("_ids"),
            late.cast("long").alias("late"),
            *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in expected],
        )
        nulls = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").alias("nulls"))
                                    for c in expected]))
        parts.append(stats.select(
            F.lit(name).alias("table_name"), nulls.alias("_c"), "rows",
            (F.col("rows") - F.col("_ids")).alias("repeats"), "late",
        ).select("table_name", "_c.column_name", "rows", "repeats", "_c.nulls", "late"))
    return reduce(DataFrame.unionByName, parts)
