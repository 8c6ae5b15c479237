"""Views for lending review: earnings by day, other grace periods, loans as seen when taken, offers taken up.

All but ``offer_conversion`` start from ``settlement.settled_loans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeledger.functions.dates import as_date, month_start, utc_date
from bridgeledger.functions.money import compound_interest
from bridgeledger.functions.scans import last_known, running_sum
from bridgeledger.functions.text import norm_key
from bridgeledger.operators.accounts import income
from bridgeledger.operators.pricing import quote_columns
from bridgeledger.sources.schemas import MONEY

#: Longest grace period that ``grace_policy_impact`` tries, in days.
LONGEST_GRACE = 14


def daily_accruals(settled: DataFrame, terms: DataFrame) -> DataFrame:
    """Interest and fees that each product's loans earned on each day of their terms.

    A day earns the loan's cost up to it less the cost up to the day before, so the first day past
    grace carries the activation fee and the step up to the standard rate for all days before it.
    """
    rates = terms.select("product_id", "interest_rate", "standard_rate", "activation_fee_standard")
    days = (
        settled.where(F.col("term_days") > 0)
        .select("product_id", "start_date", "amount", "inflow_date", "grace_days",
                F.explode(F.sequence(F.lit(1), "term_days")).alias("_n"))
        .join(rates, "product_id")
    )
    today = quote_columns("amount", "_n", F.col("start_date"))
    before = quote_columns("amount", F.col("_n") - 1, F.col("start_date"))
    first = F.col("_n") == 1

    def earned(name):
        return today[name] - F.when(first, F.lit(0).cast(MONEY)).otherwise(before[name])

    return (
        days.groupBy(F.date_add("start_date", F.col("_n")).alias("day"), "product_id")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum("amount").cast(MONEY).alias("principal"),
             F.sum(earned("interest")).alias("interest"), F.sum(earned("activation_fee")).cast(MONEY).alias("fees"))
    )


def grace_policy_impact(settled: DataFrame, terms: DataFrame) -> DataFrame:
    """Escalations, interest and fees of each product's loans under every grace period from 0 to 14 days.

    A loan escalates under each period shorter than its days past the inflow.  Loans are summed by those
    days first, at both rates, so the periods are tried on a few rows per product.
    """
    t = terms.select("product_id", "interest_rate", "standard_rate", "activation_fee_standard",
                     F.col("grace_days").alias("_own"))
    late = F.greatest(F.lit(0), F.least(F.lit(LONGEST_GRACE + 1), F.datediff("end_date", "inflow_date")))
    by_lateness = (
        settled.join(t, "product_id")
        .groupBy("product_id", "_own", F.coalesce(late, F.lit(LONGEST_GRACE + 1)).alias("_late"))
        .agg(F.count(F.lit(1)).alias("_n"),
             F.sum(compound_interest("amount", "interest_rate", "term_days")).alias("_low"),
             F.sum(compound_interest("amount", "standard_rate", "term_days")).alias("_high"),
             F.sum("activation_fee_standard").alias("_fees"))
    )
    escalated = F.col("_late") > F.col("grace_days")
    return (
        by_lateness.withColumn("grace_days", F.explode(F.sequence(F.lit(0), F.lit(LONGEST_GRACE))))
        .groupBy("product_id", "grace_days", "_own")
        .agg(F.sum("_n").alias("loans"),
             F.sum(F.when(escalated, F.col("_n")).otherwise(0)).cast("long").alias("escalated"),
             F.sum(F.when(escalated, F.col("_high")).otherwise(F.col("_low"))).alias("interest"),
             F.sum(F.when(escalated, F.col("_fees")).otherwise(0)).cast(MONEY).alias("fees"))
        .withColumn("is_current", F.col("grace_days") == F.col("_own")).drop("_own")
    )


def loans_at_start(settled: DataFrame, loans: DataFrame, snapshots: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each settled loan with what was known of its account when it was taken, and how it ended.

    The balance is that of the newest snapshot up to the activation, however old.  Income has about one
    row a month and account, and escalated loans are few per account, so both join as small arrays.
    """
    taken = settled.join(loans.select("loan_id", "activated_at"), "loan_id")
    state = F.struct("snapshot_ts", "current_balance", "buffer_limit")
    moments = (
        snapshots.select("account_id", F.col("snapshot_ts").alias("_at"), F.lit(0).alias("_kind"),
                         F.lit(None).cast("long").alias("loan_id"), state.alias("_state"))
        .unionByName(taken.select("account_id", F.col("activated_at").alias("_at"), F.lit(1).alias("_kind"), "loan_id"),
                     allowMissingColumns=True)
        .withColumn("_month", month_start(utc_date("_at")))
    )
    known = last_known(moments, ["account_id"], "_month", ["_at", "_kind"], "_state", "_known")
    numbered = running_sum(taken.select("account_id", "loan_id", "activated_at", F.lit(1).alias("_one"),
                                        month_start(utc_date("activated_at")).alias("_month")),
                           ["account_id"], "_month", ["activated_at", "loan_id"], "_one", "_position")
    paid_in = income(transactions).groupBy("account_id").agg(
        F.collect_list(F.struct("value_date", "amount")).alias("_inc"))
    escalated = settled.where("status = 'escalated'").select("loan_id", "inflow_date", "grace_days").join(
        taken.select("loan_id", "account_id", "activated_at"), "loan_id").groupBy("account_id").agg(
        F.collect_list(F.struct("activated_at", "loan_id", F.date_add("inflow_date", F.col("grace_days")).alias("last")))
        .alias("_esc"))
    recent = F.filter("_inc", lambda i: F.datediff("start_date", i["value_date"]).between(1, 90))
    zero = F.lit(0).cast(MONEY)
    me = F.struct("activated_at", "loan_id")
    prior = F.filter("_esc", lambda e: (F.struct(e["activated_at"], e["loan_id"]) < me) & (e["last"] < F.col("start_date")))
    return (
        taken.join(known.where("_kind = 1").select("loan_id", "_known"), "loan_id")
        .join(numbered.select("loan_id", "_position"), "loan_id")
        .join(paid_in, "account_id", "left").join(escalated, "account_id", "left")
        .select("loan_id", "account_id", "start_date", "_known.current_balance", "_known.buffer_limit",
                F.datediff("start_date", utc_date("_known.snapshot_ts")).alias("balance_age"),
                F.coalesce(F.aggregate(recent, zero, lambda a, i: (a + i["amount"]).cast(MONEY)), zero)
                .alias("income_90d"),
                (F.col("_position") - 1).cast("long").alias("prior_loans"),
                F.when(F.col("_esc").isNull(), 0).otherwise(F.size(prior)).cast("long").alias("prior_escalated"),
                "repaid", "status")
    )


def offer_conversion(offers: DataFrame, loans: DataFrame, as_of) -> DataFrame:
    """Pinned offers per day and status, and how many a bridge of the account followed within the offer's term.

    An offer converts if the account's next start of a loan, on the offer's day or later, lies within the
    term.  Offers and loans are reduced to one row per account and day before that search.
    """
    a = as_date(as_of)
    made = (
        offers.where(F.col("offer_date") <= a).dropDuplicates(["offer_id"])
        .groupBy("account_id", F.col("offer_date").alias("_day"), norm_key("status").alias("status"), "offer_days")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    starts = loans.where(F.col("start_date") <= a).select(
        "account_id", F.col("start_date").alias("_day"), F.col("start_date").alias("_start")).distinct()
    # From the latest day back; on the same day a loan comes before the offers that it converts.
    onwards = (Window.partitionBy("account_id").orderBy(F.col("_day").desc(), F.col("_start").desc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, 0))
    ends = F.date_add("_day", F.col("offer_days"))
    found = (
        made.unionByName(starts, allowMissingColumns=True)
        .withColumn("_next", F.last("_start", ignorenulls=True).over(onwards))
        .where(F.col("_n").isNotNull())
        .withColumn("_converted", F.coalesce(F.col("_next") < ends, F.lit(False)))
    )

    def offers_where(condition):
        return F.sum(F.when(condition, F.col("_n")).otherwise(0)).cast("long")

    return (
        found.groupBy(F.col("_day").alias("offer_date"), "status")
        .agg(F.sum("_n").alias("offers"), offers_where(F.col("_converted")).alias("converted"),
             offers_where(~F.col("_converted") & (ends > a)).alias("running"))
        .withColumn("share", F.col("converted") / F.col("offers"))
    )
