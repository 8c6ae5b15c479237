"""Activation of bridges: decisions, receipts, repayment instructions and usage limits.

A request is activated when the customer consented and the account has not used
its allowance.  ``enforce_usage_limit`` replays attempts under "at most L
activations in any W days", where refused attempts use no quota; because each
outcome depends on the earlier *accepted* attempts it runs as a fold over each
account's daily counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeledger.functions.dates import as_date, day_index, utc_date
from bridgeledger.operators.pricing import valid_quotes, validated_requests, with_terms
from bridgeledger.sources.schemas import MONEY


def decision_column():
    """'no_consent', 'usage_limit' or 'activated' for a valid request joined to its account and terms."""
    return (
        F.when(~F.col("terms_accepted"), "no_consent")
        .when(F.col("activations_used") >= F.col("activations_limit"), "usage_limit")
        .otherwise("activated")
    )


def activation_decision(requests: DataFrame, accounts: DataFrame, terms: DataFrame) -> DataFrame:
    """Decision of each valid request, judged alone against the account's current state."""
    valid = validated_requests(requests, accounts, terms).where(F.col("status") == "ok")
    return valid.select("request_id", "account_id", decision_column().alias("decision"))


def decided_quotes(requests: DataFrame, accounts: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """Valid requests with their quote, decision and, when activated, the receipt fields."""
    q = valid_quotes(requests, accounts, terms, as_of).withColumn("decision", decision_column())
    activated = F.col("decision") == "activated"
    return q.select(
        "*",
        F.when(activated, (F.col("current_balance") + F.col("amount")).cast(MONEY)).alias("new_balance"),
        F.when(activated, F.col("activations_used") + 1).cast("int").alias("new_activations_used"),
        F.when(activated, F.col("inflow_date")).alias("repay_date"),
        F.when(activated, F.col("total")).alias("repay_total"),
    )


def activation_receipt(requests: DataFrame, accounts: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """For each activated request: balance and usage after activation, repayment date and total."""
    return (
        decided_quotes(requests, accounts, terms, as_of)
        .where(F.col("decision") == "activated")
        .select("request_id", "account_id", "new_balance", "new_activations_used", "repay_date",
                "repay_total", "escalation_date")
    )


def auto_repay_instruction(receipts: DataFrame) -> DataFrame:
    """A debit of the quoted total on the inflow date, for each activation receipt."""
    return receipts.select("request_id", "account_id", F.col("repay_date").alias("debit_date"),
                           F.col("repay_total").alias("debit_amount"))


def usage_count(loans: DataFrame, accounts: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """Loans each account took in its usage window before ``as_of`` and how many remain.

    Loans are first counted per (account, start date) with a partial aggregate, so
    an account with many loans shrinks to one row per day before it meets the
    account table.
    """
    as_of_c = as_date(as_of)
    acct = with_terms(accounts.select("account_id", "product_id"), terms).select(
        "account_id", "activations_limit", "usage_window_days")
    per_day = (
        loans.where(F.col("start_date") <= as_of_c)
        .groupBy("account_id", "start_date").agg(F.count(F.lit(1)).alias("n"))
    )
    age = F.datediff(as_of_c, F.col("start_date"))
    used = (
        per_day.join(acct, "account_id")
        .where((age >= 0) & (age < F.col("usage_window_days")))
        .groupBy("account_id").agg(F.sum("n").alias("used"))
    )
    return acct.join(used, "account_id", "left").select(
        "account_id",
        F.coalesce(F.col("used"), F.lit(0)).cast("long").alias("used"),
        F.greatest(F.lit(0), F.col("activations_limit") - F.coalesce(F.col("used"), F.lit(0)))
        .cast("long").alias("remaining"),
    )


def _attempts_with_limits(attempts: DataFrame, accounts: DataFrame, terms: DataFrame) -> DataFrame:
    acct = with_terms(accounts.select("account_id", "product_id"), terms).select(
        "account_id", F.col("activations_limit").alias("lim"), F.col("usage_window_days").alias("win"))
    return (
        attempts.dropDuplicates(["attempt_id"])
        .join(acct, "account_id", "inner")
        .withColumn("day", day_index(utc_date("attempted_at")))
    )


def _taken_per_day(consenting: DataFrame) -> DataFrame:
    """(account_id, day, taken): how many of each day's consenting attempts the limit lets through.

    The rule compares days only, so the fold runs over daily counts: one entry per account and day."""
    days = (
        consenting.groupBy("account_id", "day", "lim", "win").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("account_id", "lim", "win").agg(F.array_sort(F.collect_list(F.struct("day", "n"))).alias("_days"))
    )
    none = F.lit(0).cast("long")

    def accept(earlier, today):
        recent = F.filter(earlier, lambda d: today["day"] - d["day"] < F.col("win"))
        used = F.aggregate(recent, none, lambda total, d: total + d["taken"])
        taken = F.greatest(none, F.least(today["n"], F.col("lim") - used))
        return F.concat(earlier, F.array(F.struct(today["day"].alias("day"), taken.alias("taken"))))

    start = F.array().cast("array<struct<day: int, taken: bigint>>")
    return days.select("account_id", F.inline(F.aggregate("_days", start, accept)))


def enforce_usage_limit(attempts: DataFrame, accounts: DataFrame, terms: DataFrame) -> DataFrame:
    """Outcome of each activation attempt replayed in (attempted_at, attempt_id) order.

    'no_consent' without consent; else 'usage_limit' when ``activations_limit``
    earlier activated attempts lie within ``usage_window_days`` days (by UTC date);
    else 'activated'.  Refused attempts use no quota, so a day's activations are its
    first consenting attempts, as many as the days before leave free.
    """
    base = _attempts_with_limits(attempts, accounts, terms)
    taken = _taken_per_day(base.where("terms_accepted"))
    in_day = Window.partitionBy("account_id", "day", "terms_accepted").orderBy("attempted_at", "attempt_id")
    return (
        base.withColumn("_rank", F.row_number().over(in_day))
        .join(taken, ["account_id", "day"], "left")
        .select(
            "attempt_id", "account_id", "attempted_at",
            F.when(~F.col("terms_accepted"), "no_consent")
            .when(F.col("_rank") <= F.col("taken"), "activated")
            .otherwise("usage_limit").alias("outcome"),
        )
    )


def loan_limit_audit(loans: DataFrame, terms: DataFrame) -> DataFrame:
    """Loans taken although the account already had ``activations_limit`` other loans
    ordered before it within ``usage_window_days`` days (limits of the loan's product).

    Loans are counted per (account, start date) first; the window runs over those
    daily counts (one row per account and day), and the position within the day
    comes from a window over (account, day), so no task sees a whole account.
    """
    t = terms.select("product_id", "activations_limit", "usage_window_days")
    # Window frames need literal lengths: the distinct usage windows of the product catalogue
    # (one per product at most) are read once, and each becomes one running count.
    windows = sorted({r["usage_window_days"] for r in t.select("usage_window_days").distinct().collect()})
    per_day = loans.groupBy("account_id", "start_date").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "d", day_index("start_date"))
    w_base = Window.partitionBy("account_id").orderBy("d")
    for win in windows:
        frame = w_base.rangeBetween(-(win - 1), -1) if win > 1 else None
        per_day = per_day.withColumn(
            f"_before_{win}", F.coalesce(F.sum("n").over(frame), F.lit(0)) if frame is not None else F.lit(0))
    w_day = Window.partitionBy("account_id", "start_date").orderBy("loan_id")
    ranked = loans.select("loan_id", "account_id", "product_id", "start_date").withColumn(
        "_rank", F.row_number().over(w_day))
    joined = ranked.join(per_day, ["account_id", "start_date"]).join(t, "product_id")
    before = F.lit(None)
    for win in windows:
        before = F.when(F.col("usage_window_days") == win, F.col(f"_before_{win}")).otherwise(before)
    prior = (before + F.col("_rank") - 1).cast("long")
    return (
        joined.withColumn("prior_loans", prior)
        .where(F.col("prior_loans") >= F.col("activations_limit"))
        .select("loan_id", "account_id", "start_date", "prior_loans")
    )
