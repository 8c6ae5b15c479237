"""Settlement of bridging loans against the income that repays them, and the views built on it.

``settle_loans`` is a forward as-of join: each loan is repaid by the account's
first income after its start date that covers the principal.  Income arrives
about once a month, so the income rows of one account are bounded by the length
of the history, not by the size of the book.  They are gathered into one small
array per account, joined to the loans on the account (adaptive execution splits
the loans of a busy account over several tasks), and the repaying income is
picked with array functions, without emitting loan-income pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeledger.functions.dates import as_date, month_start
from bridgeledger.operators.accounts import income
from bridgeledger.operators.pricing import quote_columns
from bridgeledger.sources.schemas import MONEY

SETTLEMENT_COLUMNS = ["loan_id", "account_id", "repaid", "end_date", "term_days", "status",
                      "interest", "activation_fee", "total"]


def settled_loans(loans: DataFrame, transactions: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """Loans started on or before ``as_of`` with their settlement, terms and loan fields."""
    a = as_date(as_of)
    paid_in = (
        income(transactions).where(F.col("value_date") <= a)
        .groupBy("account_id")
        .agg(F.collect_list(F.struct("value_date", "txn_id", "amount")).alias("_inc"))
    )
    t = terms.select("product_id", "interest_rate", "standard_rate", "grace_days", "activation_fee_standard")
    covering = F.filter(
        "_inc", lambda i: (i["value_date"] > F.col("start_date")) & (i["amount"] >= F.col("amount")))
    repay = F.array_min(covering)
    joined = (
        loans.where(F.col("start_date") <= a)
        .join(paid_in, "account_id", "left")
        .withColumn("_inc", F.coalesce("_inc", F.array()))
        .join(t, "product_id")
        .withColumn("_repay", repay)
        .withColumn("repaid", F.col("_repay").isNotNull())
        .withColumn("end_date", F.coalesce(F.col("_repay.value_date"), a))
        .withColumn("repaid_by", F.col("_repay.txn_id"))
        .withColumn("term_days", F.datediff("end_date", "start_date"))
    )
    q = quote_columns("amount", "term_days", F.col("start_date"))
    status = (
        F.when(F.col("end_date") <= F.col("inflow_date"), "on_time")
        .when(F.col("end_date") <= F.date_add("inflow_date", F.col("grace_days")), "grace")
        .otherwise("escalated")
    )
    return joined.select(
        "loan_id", "account_id", "product_id", "start_date", "amount", "days", "inflow_date", "grace_days",
        "repaid", "end_date", "repaid_by", F.col("term_days").cast("int").alias("term_days"),
        status.alias("status"), q["interest"].alias("interest"),
        q["activation_fee"].alias("activation_fee"), q["total"].alias("total"),
    )


def settle_loans(loans: DataFrame, transactions: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """Repayment, end date, term, status and actual cost of each loan started on or before ``as_of``."""
    return settled_loans(loans, transactions, terms, as_of).select(*SETTLEMENT_COLUMNS)


def repayment_notices(settled: DataFrame) -> DataFrame:
    """Reminders per loan: two days before the inflow, on it, when grace starts and before the
    rate changes; kept from the start date up to the repayment date of a repaid loan."""
    notices = F.array(
        F.struct(F.lit("two_days_before").alias("notice"), F.date_sub("inflow_date", 2).alias("notice_date")),
        F.struct(F.lit("due_today").alias("notice"), F.col("inflow_date").alias("notice_date")),
        F.struct(F.lit("grace_started").alias("notice"), F.date_add("inflow_date", 1).alias("notice_date")),
        F.struct(F.lit("rate_change").alias("notice"),
                 F.date_add("inflow_date", F.col("grace_days")).alias("notice_date")),
    )
    return (
        settled.select("loan_id", "account_id", "start_date", "repaid", "end_date",
                       F.inline(notices))
        .where((F.col("notice_date") >= F.col("start_date"))
               & (~F.col("repaid") | (F.col("notice_date") <= F.col("end_date"))))
        .select("loan_id", "account_id", "notice", "notice_date")
    )


def repayment_cohorts(settled: DataFrame) -> DataFrame:
    """Loans per month of start and product: repaid on time, in grace, escalated, or still open."""
    repaid = F.col("repaid")
    return (
        settled.groupBy(month_start("start_date").alias("start_month"), "product_id")
        .agg(F.count(F.lit(1)).alias("loans"),
             F.count_if(repaid & (F.col("status") == "on_time")).alias("on_time"),
             F.count_if(repaid & (F.col("status") == "grace")).alias("grace"),
             F.count_if(repaid & (F.col("status") == "escalated")).alias("escalated"),
             F.count_if(~repaid).alias("open"))
        .withColumn("repaid_share",
                    (F.col("on_time") + F.col("grace") + F.col("escalated")) / F.col("loans"))
    )


def interest_income_monthly(settled: DataFrame) -> DataFrame:
    """Interest and fees earned on repaid loans per month of repayment and product."""
    return (
        settled.where(F.col("repaid"))
        .groupBy(month_start("end_date").alias("month"), "product_id")
        .agg(F.count(F.lit(1)).alias("loans"),
             F.sum("amount").cast(MONEY).alias("principal"),
             F.sum("interest").alias("interest"),
             F.sum("activation_fee").cast(MONEY).alias("fees"),
             F.count_if(F.col("status") == "escalated").alias("escalated"))
    )


def book_exposure(settled: DataFrame) -> DataFrame:
    """Loans, principal and cost by product, repaid flag and status at the valuation date."""
    return (
        settled.groupBy("product_id", "repaid", "status")
        .agg(F.count(F.lit(1)).alias("loans"),
             F.sum("amount").cast(MONEY).alias("principal"),
             F.sum("interest").alias("interest"),
             F.sum("activation_fee").cast(MONEY).alias("fees"),
             F.sum("total").alias("total"))
    )
