"""What lies ahead of accounts and lender: late incomes, money running out, funding needs, and monthly statements.

Debits, spend and postings are summed per account and day (or month) first, as partial aggregates, so the
windows that follow see at most one row per account and day before its next income, however busy it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeledger.functions.dates import as_date, month_start, utc_date
from bridgeledger.functions.text import squash_spaces
from bridgeledger.operators.cashflow import offers, upcoming
from bridgeledger.operators.pricing import quote_columns
from bridgeledger.sources.schemas import MONEY

#: Longest delay of an income that is looked at, in days.
MAX_DELAY_DAYS = 14
#: Days of past spending that the usual spending is taken from.
SPEND_DAYS = 90
#: Length of the funding forecast, from as_of.
FORECAST_DAYS = 30


def late_income_impact(debits: DataFrame, accounts: DataFrame, terms: DataFrame, as_of,
                       max_delay: int = MAX_DELAY_DAYS) -> DataFrame:
    """Per product and delay: accounts short of money, by how much, and the offers they would get.

    A debit starts to count at the delay that moves the income past its due date, so each account's debits are
    summed per such delay once, instead of once for every delay."""
    known = accounts.where(F.col("inflow_date").isNotNull())
    counts_from = F.greatest(F.lit(0), F.datediff("due_date", "inflow_date") + 1)
    due = (
        debits.where(F.col("due_date") >= as_date(as_of))
        .join(known.where(F.col("current_balance").isNotNull()).select("account_id", "inflow_date", "current_balance"), "account_id")
        .withColumn("_from", counts_from).where(F.col("_from") <= max_delay)
        .groupBy("account_id", "current_balance", "_from").agg(F.sum("amount").alias("amount"))
    )
    short = (
        due.select("account_id", "current_balance", "amount", F.explode(F.sequence("_from", F.lit(max_delay))).alias("delay_days"))
        .groupBy("account_id", "delay_days", "current_balance").agg(F.sum("amount").alias("_due"))
        .select("account_id", "delay_days", (F.col("_due") - F.col("current_balance")).cast(MONEY).alias("shortfall"))
        .where(F.col("shortfall") > 0)
    )
    late = (
        known.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_delay))).alias("delay_days"))
        .withColumn("inflow_date", F.date_add("inflow_date", F.col("delay_days")))
    )
    offered = offers(short, late, terms, as_of, by=["account_id", "delay_days"])
    approved = F.col("status") == "approved"
    per_product = (
        offered.join(known.select("account_id", "product_id"), "account_id").groupBy("product_id", "delay_days")
        .agg(F.count("*").alias("short_accounts"), F.sum("shortfall").alias("shortfall"), F.count_if(approved).alias("approved"),
             F.sum(F.when(approved, F.col("offer_amount"))).alias("offered"))
    )
    grid = known.select("product_id").distinct().select("product_id", F.explode(F.sequence(F.lit(0), F.lit(max_delay))).alias("delay_days"))

    def amount(name, kind):
        return F.coalesce(name, F.lit(0)).cast(kind).alias(name)

    return grid.join(per_product, ["product_id", "delay_days"], "left").select(
        "product_id", "delay_days", amount("short_accounts", "long"), amount("shortfall", MONEY),
        amount("approved", "long"), amount("offered", MONEY))


def run_out_dates(accounts: DataFrame, debits: DataFrame, spend: DataFrame, as_of) -> DataFrame:
    """Per account with a balance and an income ahead: the first day whose projected balance is below zero.

    Between two due dates the balance falls by the same amount each day, so the day is computed per stretch
    between them.  Spending at a payee of the account's debits is left out: the debits already count it."""
    a = as_date(as_of)
    ahead = accounts.where(F.col("current_balance").isNotNull() & (F.col("inflow_date") > a)).select(
        "account_id", "current_balance", "inflow_date")
    by_payee = (
        spend.where(F.datediff(a, "value_date").between(1, SPEND_DAYS))
        .groupBy("account_id", F.lower(squash_spaces("merchant")).alias("payee_key")).agg(F.sum(-F.col("amount")).alias("size"))
    )
    daily = (
        by_payee.join(debits.select("account_id", "payee_key").distinct(), ["account_id", "payee_key"], "left_anti")
        .groupBy("account_id").agg(F.round(F.sum("size") / SPEND_DAYS, 2).cast(MONEY).alias("daily_spend"))
    )
    due = (
        upcoming(debits, accounts, as_of).select("account_id", F.col("due_date").alias("day"), "amount")
        .unionByName(ahead.select("account_id", a.alias("day"), F.lit(0).cast(MONEY).alias("amount")))
        .groupBy("account_id", "day").agg(F.sum("amount").alias("amount"))
    )
    in_order = Window.partitionBy("account_id").orderBy("day")
    spent = F.coalesce("daily_spend", F.lit(0)).cast(MONEY)
    stretches = (
        due.withColumn("paid", F.sum("amount").over(in_order)).withColumn("until", F.lead("day").over(in_order))
        .join(ahead, "account_id").join(daily, "account_id", "left").withColumn("daily_spend", spent)
        .withColumn("left", F.col("current_balance") - F.col("paid"))
    )
    first, last = F.datediff("day", a) + 1, F.datediff(F.coalesce("until", "inflow_date"), a)
    broke = F.when(F.col("daily_spend") > 0, F.greatest(first, F.floor(F.col("left") / F.col("daily_spend")) + 1)).when(F.col("left") < 0, first)
    return (
        stretches.withColumn("_n", broke.cast("int"))
        .groupBy("account_id", "inflow_date", "daily_spend")
        .agg(F.min(F.when(F.col("_n") <= last, F.date_add(a, F.col("_n") - 1))).alias("run_out_date"), F.min_by("left", F.struct(-F.datediff("day", a))).alias("_left"))
        .select("account_id", "inflow_date", "daily_spend", "run_out_date",
                (F.col("_left") - F.col("daily_spend") * F.datediff("inflow_date", a)).cast(MONEY).alias("balance_before_inflow"))
    )


def funding_forecast(shortfall_offers: DataFrame, settled: DataFrame, accounts: DataFrame, terms: DataFrame, as_of,
                     days: int = FORECAST_DAYS) -> DataFrame:
    """Money lent and repaid on each coming day, if every approved offer is taken when its debit is due and
    offers and open loans are repaid with the account's next income."""
    a = as_date(as_of)
    none = F.lit(None)
    next_income = accounts.where(F.col("inflow_date") >= a).select("account_id", F.col("inflow_date").alias("day"))
    approved = shortfall_offers.where(F.col("status") == "approved")
    columns = {"paid_out": MONEY, "offers_repaid": "double", "loans_repaid": "double"}

    def flow(rows: DataFrame, name: str, value) -> DataFrame:
        return rows.select("day", *[(value if c == name else none).cast(t).alias(c) for c, t in columns.items()])

    rates = terms.select("product_id", "interest_rate", "standard_rate", "activation_fee_standard")
    open_loans = (
        settled.where(~F.col("repaid")).join(next_income, "account_id").join(rates, "product_id")
        .withColumn("_term", F.datediff("day", "start_date"))
    )
    flows = (
        flow(approved.withColumn("day", F.col("due_date")), "paid_out", F.col("offer_amount"))
        .unionByName(flow(approved.join(next_income, "account_id"), "offers_repaid", F.col("total")))
        .unionByName(flow(open_loans, "loans_repaid", quote_columns("amount", "_term", F.col("start_date"))["total"]))
        .groupBy("day").agg(*[F.sum(c).alias(c) for c in columns])
    )
    calendar = accounts.sparkSession.range(days).select(F.date_add(a, F.col("id").cast("int")).alias("day"))
    full = calendar.join(flows, "day", "left").select("day", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in columns.items()])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day of the forecast
    return full.withColumn("position", F.sum(F.col("offers_repaid") + F.col("loans_repaid") - F.col("paid_out").cast("double")).over(so_far))


def monthly_statements(transactions: DataFrame, settled: DataFrame, snapshots: DataFrame, as_of) -> DataFrame:
    """Per account and past month: money in and out, bridges taken and repaid, their cost, and the closing balance."""
    amount = F.col("amount")
    money = {"money_in": MONEY, "money_out": MONEY, "borrowed": MONEY, "repaid": "double", "interest": "double", "fees": MONEY}

    def part(rows: DataFrame, day: str, **values) -> DataFrame:
        return (rows.groupBy("account_id", month_start(day).alias("month"))
                .agg(*[F.sum(values.get(c, F.lit(None).cast(t))).alias(c) for c, t in money.items()]))

    repaid = settled.where(F.col("repaid"))
    moved = (
        part(transactions, "value_date", money_in=F.when(amount > 0, amount), money_out=F.when(amount < 0, -amount))
        .unionByName(part(settled, "start_date", borrowed=amount))
        .unionByName(part(repaid, "end_date", repaid=F.col("total"), interest=F.col("interest"), fees=F.col("activation_fee")))
        .groupBy("account_id", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in money.items()])
        .where(F.col("month") < month_start(as_date(as_of)))
    )
    newest = (snapshots.groupBy("account_id", month_start(utc_date("snapshot_ts")).alias("month"))
              .agg(F.max_by(F.struct("current_balance"), "snapshot_ts").alias("_closing")))
    so_far = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # a row per month
    return (
        moved.withColumn("_moved", F.lit(True)).join(newest, ["account_id", "month"], "full")
        .withColumn("_closing", F.last("_closing", ignorenulls=True).over(so_far)).where(F.col("_moved"))
        .select("account_id", "month", *money, F.col("_closing.current_balance").alias("closing_balance"))
    )
