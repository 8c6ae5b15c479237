"""Settlement of loans from several incomes in parts.

Each income pays the account's loans started before it, oldest first, and what is left over is lost.
So the debt after each step is a running total that never falls below zero.  Laid end to end, the
loans' principals and the payments cover the same line from zero: where a payment's stretch overlaps
a loan's, it pays that loan.  The line is cut at the end of every loan and payment, and each piece
takes the next loan and the next payment.  No step compares loans with incomes pair by pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeledger.functions.dates import as_date, month_start
from bridgeledger.functions.money import compound_interest
from bridgeledger.functions.scans import floored_running_total, running_sum
from bridgeledger.operators.accounts import income
from bridgeledger.sources.schemas import MONEY

#: Order of rows on one day: salaries, then casual incomes, then new loans.
SALARY, CASUAL, LOAN = 0, 1, 2


def _payable(rows: DataFrame, kind: int, key: str, as_of) -> DataFrame:
    return rows.where((F.col("amount") > 0) & (F.col("value_date") <= as_date(as_of))).select(
        "account_id", F.col("value_date").alias("_day"), F.lit(kind).alias("_kind"), F.col(key).alias("_id"), "amount")


def payments(loans: DataFrame, transactions: DataFrame, casual_incomes: DataFrame, as_of) -> DataFrame:
    """Parts of loans: loan_id, account_id, ``part`` of the principal, and the income that paid it
    (``source`` 0 salary or 1 casual, ``income_id``, ``paid_on``), null for what is still owed."""
    incomes = _payable(income(transactions), SALARY, "txn_id", as_of).unionByName(
        _payable(casual_incomes.dropDuplicates(["income_id"]), CASUAL, "income_id", as_of))
    taken = loans.where((F.col("amount") > 0) & (F.col("start_date") <= as_date(as_of))).select(
        "account_id", F.col("start_date").alias("_day"), F.lit(LOAN).alias("_kind"), F.col("loan_id").alias("_id"),
        "amount")
    is_loan = F.col("_kind") == LOAN
    steps = (
        taken.unionByName(incomes)
        .withColumn("_month", month_start("_day"))
        .withColumn("_change", F.when(is_loan, F.col("amount")).otherwise(-F.col("amount")))
        .withColumn("_lent", F.when(is_loan, F.col("amount")).otherwise(F.lit(0).cast(MONEY)))
    )
    order = ["_day", "_kind", "_id"]
    steps = running_sum(steps, ["account_id"], "_month", order, "_lent", "_principal")
    steps = floored_running_total(steps, ["account_id"], "_month", order, "_change", 0, "_debt")
    end = F.when(is_loan, F.col("_principal")).otherwise(F.col("_principal") - F.col("_debt"))
    # An income that paid nothing ends where the payment before it ended, so the first at each end is the payer.
    cuts = (
        steps.withColumn("_end", end).where(F.col("_end") > 0)
        .groupBy("account_id", "_end")
        .agg(F.min(F.when(is_loan, F.col("_id"))).alias("loan_id"),
             F.min(F.when(~is_loan, F.struct(F.col("_day").alias("paid_on"), F.col("_kind").alias("source"),
                                             F.col("_id").alias("income_id")))).alias("_paid"))
    )
    from_end = Window.partitionBy("account_id").orderBy(F.col("_end").desc())
    onwards = from_end.rowsBetween(Window.unboundedPreceding, 0)
    return cuts.select(
        F.last("loan_id", ignorenulls=True).over(onwards).alias("loan_id"), "account_id",
        (F.col("_end") - F.coalesce(F.lead("_end").over(from_end), F.lit(0))).cast(MONEY).alias("part"),
        F.last("_paid", ignorenulls=True).over(onwards).alias("_paid"),
    ).select("loan_id", "account_id", "part", "_paid.*")


def settle_loans_partial(loans: DataFrame, parts: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """Balance owed, status and actual cost of each loan paid in ``parts`` (see ``payments``)."""
    a = as_date(as_of)
    t = terms.select("product_id", "interest_rate", "standard_rate", "grace_days", "activation_fee_standard")
    held = F.datediff(F.coalesce("paid_on", a), "start_date")
    owed = F.sum(F.when(F.col("paid_on").isNull(), F.col("part")).otherwise(0)).cast(MONEY)
    last_day = F.date_add("inflow_date", F.col("grace_days"))
    escalated = F.col("status") == "escalated"
    return (
        parts.join(loans.select("loan_id", "product_id", "start_date", "inflow_date"), "loan_id").join(t, "product_id")
        .groupBy("loan_id", "account_id", "inflow_date", "grace_days", "activation_fee_standard")
        .agg(F.count("paid_on").alias("payments"), owed.alias("balance_owed"), F.max("paid_on").alias("_last"),
             F.sum(compound_interest("part", "interest_rate", held)).alias("_low"),
             F.sum(compound_interest("part", "standard_rate", held)).alias("_high"))
        .withColumn("repaid", F.col("balance_owed") == 0)
        .withColumn("end_date", F.when(F.col("repaid"), F.col("_last")).otherwise(a))
        .withColumn("status", F.when(F.col("end_date") <= F.col("inflow_date"), "on_time")
                    .when(F.col("end_date") <= last_day, "grace").otherwise("escalated"))
        .select("loan_id", "account_id", "payments", "balance_owed", "repaid", "end_date", "status",
                F.when(escalated, F.col("_high")).otherwise(F.col("_low")).alias("interest"),
                F.when(escalated, F.col("activation_fee_standard")).otherwise(0).cast(MONEY).alias("activation_fee"))
    )
