"""Daily and nightly batch jobs: compute the reports of one valuation date and store them.

Each job reads a book folder and writes its tables under an output root.  Tables
of a dated job are partitioned by ``as_of`` and a rerun replaces only its own
date's partition; the transaction load merges by txn_id, so overlapping loads
keep each transaction once.

Run one from the command line::

    python -m bridgeledger.plans.jobs price_requests <book folder> <output root> [YYYY-MM-DD]
"""

from __future__ import annotations

import sys
from datetime import date, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from bridgeledger.functions.dates import as_date, month_start, utc_date
from bridgeledger.operators import accounts as acc
from bridgeledger.operators import activation, cashflow, inbox, origination, part_payments, requests, settlement
from bridgeledger.plans import queries
from bridgeledger.plans.book import DEFAULT_AS_OF, Book
from bridgeledger.sources.sinks import merge_new_rows, read_table, write_partition, write_table


def load_transactions(spark: SparkSession, folder: str, out: str) -> None:
    """Merge the postings feed into the clean table (partitioned by month) and the quarantine."""
    postings = Book(spark, folder).feed("postings")
    clean = acc.clean_transactions(postings).withColumn("month", month_start("value_date"))
    merge_new_rows(clean, f"{out}/clean_transactions", ["txn_id"], ["month"])
    merge_new_rows(acc.quarantined_transactions(postings), f"{out}/quarantined_transactions", ["txn_id"])


def load_accounts(spark: SparkSession, folder: str, out: str) -> None:
    """Merge the account change feed; keep one current row per account and each account's past states.

    The snapshots themselves are kept, so one that arrives late corrects the periods around it."""
    merge_new_rows(Book(spark, folder).feed("account_snapshots"), f"{out}/account_snapshots",
                   ["account_id", "snapshot_ts"])
    seen = spark.read.parquet(f"{out}/account_snapshots")
    write_table(acc.current_accounts(seen), f"{out}/accounts")
    write_table(acc.account_history(seen), f"{out}/account_history")


def load_debit_orders(spark: SparkSession, folder: str, out: str) -> None:
    """Replace the clean debit orders, partitioned by due date."""
    write_table(Book(spark, folder).debit_orders, f"{out}/debit_orders", ["due_date"])


def price_requests(spark: SparkSession, folder: str, out: str, as_of: date = DEFAULT_AS_OF) -> None:
    """Store the day's quotes, and rejected requests with their reason in a separate table."""
    b = Book(spark, folder, as_of)
    priced = requests.price_requests(b.requests, b.accounts, b.terms, b.as_of).cache()
    write_partition(priced.where(F.col("status") == "ok"), f"{out}/quotes", "as_of", b.as_of)
    write_partition(priced.where(F.col("status") != "ok").select("request_id", "account_id", "status", "amount",
                                                                 "days"),
                    f"{out}/rejected_requests", "as_of", b.as_of)
    priced.unpersist()


def activate_bridges(spark: SparkSession, folder: str, out: str, as_of: date = DEFAULT_AS_OF) -> None:
    """Store the day's decisions, receipts of activations and their automatic repayment debits."""
    b = Book(spark, folder, as_of)
    decided = requests.activate_bridges(b.requests, b.accounts, b.terms, b.as_of)
    write_partition(decided.select("request_id", "account_id", "decision"), f"{out}/decisions", "as_of", b.as_of)
    receipts = activation.activation_receipt(b.requests, b.accounts, b.terms, b.as_of)
    write_partition(receipts, f"{out}/receipts", "as_of", b.as_of)
    write_partition(activation.auto_repay_instruction(receipts), f"{out}/auto_repay", "as_of", b.as_of)


def daily_shortfall_offers(spark: SparkSession, folder: str, out: str, as_of: date = DEFAULT_AS_OF) -> None:
    """Store the day's pre-approved offers with their pinned debit, and an action message for each."""
    b = Book(spark, folder, as_of)
    offers = cashflow.shortfall_offers(b.debits, b.accounts, b.terms, b.as_of).cache()
    write_partition(offers, f"{out}/shortfall_offers", "as_of", b.as_of)
    actions = offers.select("account_id", F.lit("action").alias("msg_type"), F.col("debit_id").cast("string").alias("ref"),
                            "recipient", F.col("debit_amount").alias("amount"), F.col("due_date").alias("ref_date"))
    write_partition(inbox.candidate_events(actions, b.as_of), f"{out}/inbox_events/source=offers", "as_of", b.as_of)
    offers.unpersist()


def settle_loans(spark: SparkSession, folder: str, out: str, as_of: date = DEFAULT_AS_OF) -> None:
    """Store each loan's status for the date and its repayment notices."""
    b = Book(spark, folder, as_of)
    settled = settlement.settled_loans(b.loans, b.income_rows, b.terms, b.as_of).cache()
    write_partition(settled.select(*settlement.SETTLEMENT_COLUMNS), f"{out}/loan_status", "as_of", b.as_of)
    write_partition(settlement.repayment_notices(settled), f"{out}/repayment_notices", "as_of", b.as_of)
    settled.unpersist()


def insight_messages(spark: SparkSession, folder: str, out: str, as_of: date = DEFAULT_AS_OF) -> None:
    """Add the day's insights to the inbox event feed; ``daily_shortfall_offers`` adds the action messages."""
    facts = queries.insight_messages(spark, folder, as_of).where("msg_type <> 'action'").select(
        "*", F.lit(None).cast("string").alias("recipient"), F.lit(None).cast("date").alias("ref_date"))
    write_partition(inbox.candidate_events(facts, as_of), f"{out}/inbox_events/source=insights", "as_of", as_of)


def settle_loans_partial(spark: SparkSession, folder: str, out: str, as_of: date = DEFAULT_AS_OF) -> None:
    """Store each loan's balance when incomes repay it in parts, and every payment."""
    b = Book(spark, folder, as_of)
    parts = part_payments.payments(b.loans, b.income_rows, b.feed("casual_incomes"), b.as_of).cache()
    write_partition(part_payments.settle_loans_partial(b.loans, parts, b.terms, b.as_of), f"{out}/loan_balances",
                    "as_of", b.as_of)
    write_partition(parts.where("paid_on IS NOT NULL"), f"{out}/loan_payments", "as_of", b.as_of)
    parts.unpersist()


def daily_accruals(spark: SparkSession, folder: str, out: str, as_of: date = DEFAULT_AS_OF) -> None:
    """Store what each product's loans earned on each day, as known at the date."""
    write_partition(queries.daily_accruals(spark, folder, as_of), f"{out}/daily_accruals", "as_of", as_of)


def inbox_feed(spark: SparkSession, folder: str, out: str, as_of: date = DEFAULT_AS_OF) -> None:
    """Replace every account's visible inbox, with the messages that the daily jobs have added to the feed."""
    b = Book(spark, folder, as_of)
    events = b.feed("inbox_events")
    added = read_table(spark, f"{out}/inbox_events")
    if added is not None:
        events = events.unionByName(added.select(events.columns))
    sections = inbox.inbox_sections(inbox.render_messages(events, b.templates))
    feed = inbox.inbox_feed(sections, cashflow.shortfall_offers(b.debits, b.accounts, b.terms, b.as_of))
    write_table(feed, f"{out}/inbox_feed")


def deliver_messages(spark: SparkSession, folder: str, out: str, as_of: date = DEFAULT_AS_OF) -> None:
    """Store the day's messages that entered the inboxes, and what each account then sees.

    Earlier deliveries count towards a full inbox; a rerun replaces its own."""
    facts = queries.insight_messages(spark, folder, as_of).cache()
    delivered = read_table(spark, f"{out}/delivered_messages")
    held = inbox.held_messages(Book(spark, folder, as_of).feed("inbox_events"), as_of, delivered).cache()
    entering = inbox.entering_messages(facts, held).cache()
    write_table(inbox.shown_inbox(entering, held, facts), f"{out}/shown_inbox")
    write_partition(entering, f"{out}/delivered_messages", "as_of", as_of)
    for table in (facts, held, entering):
        table.unpersist()


def funding_forecast(spark: SparkSession, folder: str, out: str, as_of: date = DEFAULT_AS_OF) -> None:
    """Store the forecast of money lent and repaid for the date."""
    write_partition(queries.funding_forecast(spark, folder, as_of), f"{out}/funding_forecast", "as_of", as_of)


def monthly_statements(spark: SparkSession, folder: str, out: str, as_of: date = DEFAULT_AS_OF) -> None:
    """Store the statements of the month before the date's; a rerun replaces that month's."""
    month = (as_of.replace(day=1) - timedelta(days=1)).replace(day=1)
    statements = queries.monthly_statements(spark, folder, as_of).where(F.col("month") == month)
    write_partition(statements, f"{out}/monthly_statements", "month", month)


def originate_bridges(spark: SparkSession, folder: str, out: str, as_of: date = DEFAULT_AS_OF) -> None:
    """Store the bridges granted on the requests up to the date, and the refused requests with their reason.

    An outcome depends on earlier requests only, but one that arrives late may change those after it, so both
    tables are written anew; a rerun on the same feeds leaves them as they were."""
    b = Book(spark, folder, as_of)
    asked = b.requests.where(utc_date("requested_at") <= as_date(as_of))
    judged = origination.judged_requests(asked, b.feed("account_snapshots"), b.terms).cache()
    write_table(origination.new_bridges(judged), f"{out}/new_bridges")
    write_table(judged.where("outcome <> 'granted'").select("request_id", "account_id", "requested_at", "amount", "days",
                                                            "outcome"), f"{out}/refused_requests")
    judged.unpersist()


JOBS = {
    "load_transactions": load_transactions,
    "load_accounts": load_accounts,
    "load_debit_orders": load_debit_orders,
    "price_requests": price_requests,
    "activate_bridges": activate_bridges,
    "daily_shortfall_offers": daily_shortfall_offers,
    "settle_loans": settle_loans,
    "settle_loans_partial": settle_loans_partial,
    "daily_accruals": daily_accruals,
    "insight_messages": insight_messages,
    "inbox_feed": inbox_feed,
    "deliver_messages": deliver_messages,
    "funding_forecast": funding_forecast,
    "monthly_statements": monthly_statements,
    "originate_bridges": originate_bridges,
}


def main(argv: list[str]) -> None:
    if len(argv) < 3 or argv[0] not in JOBS:
        raise SystemExit(f"usage: jobs <{'|'.join(JOBS)}> <book folder> <output root> [YYYY-MM-DD]")
    name, folder, out = argv[:3]
    spark = SparkSession.builder.appName(f"bridgeledger-{name}").getOrCreate()
    if name.startswith("load_"):
        JOBS[name](spark, folder, out)
    else:
        JOBS[name](spark, folder, out, date.fromisoformat(argv[3]) if len(argv) > 3 else DEFAULT_AS_OF)


if __name__ == "__main__":
    main(sys.argv[1:])
