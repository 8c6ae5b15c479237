"""Cash flow before the next inflow: upcoming debits, shortfalls, offers and forecasts.

A debit is *upcoming* when as_of <= due_date < inflow_date (a debit on the inflow
day is covered by the inflow).  Sums per account are partial aggregates; running
balances use the day-chunked scan of ``bridgeledger.functions.scans`` so an
account with very many debits is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeledger.functions.dates import as_date, utc_date
from bridgeledger.functions.scans import running_sum
from bridgeledger.operators.accounts import income
from bridgeledger.operators.pricing import quote_columns, with_terms
from bridgeledger.sources.schemas import MONEY

FLAGGED_REASON = "Upcoming debit order"
#: Length of the projected cash-flow calendar, in days from as_of.
CALENDAR_DAYS = 30
#: Median gaps in this range of days are read as one calendar month.
MONTHLY_GAP_DAYS = (28, 31)


def upcoming(debits: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Debits due from as_of up to the day before the account's inflow, with the
    account's balance and inflow fields attached."""
    acct = accounts.where(F.col("inflow_date").isNotNull()).select(
        "account_id", "current_balance", "inflow_date", "predicted_inflow")
    a = as_date(as_of)
    return (
        debits.where(F.col("due_date") >= a)
        .join(acct, "account_id", "inner")
        .where(F.col("due_date") < F.col("inflow_date"))
    )


def upcoming_debits(debits: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Scheduled debits due before the next inflow, flagged for the customer."""
    return upcoming(debits, accounts, as_of).select(
        "debit_id", "account_id", "recipient", "amount", "due_date", "inflow_date",
        F.lit(FLAGGED_REASON).alias("flagged_reason"))


def predicted_shortfall(debits: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """How far the debits due before the next inflow exceed each account's balance."""
    per_account = (
        upcoming(debits, accounts, as_of)
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("debit_count"), F.sum("amount").cast(MONEY).alias("due_total"))
    )
    bal = accounts.select("account_id", "current_balance")
    short = F.col("due_total") - F.col("current_balance")
    return per_account.join(bal, "account_id", "inner").select(
        "account_id", "debit_count", "due_total", "current_balance",
        F.when(F.col("current_balance").isNotNull(), F.greatest(F.lit(0), short)).cast(MONEY).alias("shortfall"),
    )


def projected(debits: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Upcoming debits with ``balance_after``: the balance minus the running sum of the
    account's upcoming debits in (due_date, debit_id) order, this one included."""
    up = upcoming(debits, accounts, as_of)
    run = running_sum(up, ["account_id"], "due_date", ["debit_id"], "amount", "_paid")
    return run.withColumn("balance_after", (F.col("current_balance") - F.col("_paid")).cast(MONEY)).drop("_paid")


def projected_balance(debits: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """The balance left after each upcoming debit, in due order."""
    return projected(debits, accounts, as_of).select(
        "debit_id", "account_id", "due_date", "amount", "balance_after")


def reschedule_suggestions(debits: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Debits that would overdraw the account, with a proposed date the day after the inflow."""
    return (
        projected(debits, accounts, as_of)
        .where(F.col("balance_after") < 0)
        .select("debit_id", "account_id", "recipient", "due_date", "balance_after",
                F.date_add("inflow_date", 1).alias("proposed_date"))
    )


def payee_shortfall_summary(debits: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Per payee: upcoming debits, distinct accounts, total amount and debits that overdraw."""
    return (
        projected(debits, accounts, as_of)
        .groupBy("payee_key")
        .agg(
            F.count(F.lit(1)).alias("debits"),
            F.countDistinct("account_id").alias("accounts"),
            F.sum("amount").cast(MONEY).alias("total_amount"),
            F.count(F.when(F.col("balance_after") < 0, 1)).alias("at_risk"),
        )
    )


def offers(shortfalls: DataFrame, accounts: DataFrame, terms: DataFrame, as_of, by=("account_id",)) -> DataFrame:
    """A pre-approved, priced bridge for each account with a shortfall above 0, or the reason
    it cannot be offered.

    The amount is the shortfall rounded up to the product's step, at least the
    minimum; the term runs to the inflow, clamped to the product's range.  ``by`` names
    the columns that tell rows apart, where an account is looked at in several ways.
    """
    by = list(by)
    acct = with_terms(
        accounts.select(*by, "product_id", "inflow_date", "predicted_inflow", "buffer_limit",
                        "activations_used"),
        terms,
    )
    s = shortfalls.where(F.col("shortfall") > 0).select(*by, "shortfall").join(acct, by)
    step = F.col("amount_step")
    amount = F.greatest(F.col("min_amount"), F.ceil(F.col("shortfall") / step) * step).cast(MONEY)
    days = F.least(F.col("max_days"), F.greatest(F.col("min_days"), F.datediff("inflow_date", as_date(as_of))))
    s = s.withColumn("offer_amount", amount).withColumn("offer_days", days.cast("int"))
    q = quote_columns("offer_amount", "offer_days", as_of)
    status = (
        F.when(F.col("activations_used") >= F.col("activations_limit"), "usage_limit")
        .when(F.col("offer_amount") > F.col("buffer_limit"), "over_limit")
        .when(F.col("predicted_inflow").isNull() | (F.col("predicted_inflow") < q["total"]), "inflow_too_small")
        .otherwise("approved")
    )
    return s.select(*by, "shortfall", "offer_amount", "offer_days",
                    q["scenario"].alias("scenario"), q["total"].alias("total"), status.alias("status"))


def preapproved_offers(debits: DataFrame, accounts: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """For each account with a shortfall, a priced bridge or the reason it cannot be offered."""
    return offers(predicted_shortfall(debits, accounts, as_of), accounts, terms, as_of)


def shortfall_offers(debits: DataFrame, accounts: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """Accounts with a shortfall: the pinned (earliest uncovered) debit beside the offer.

    The pinned debit is the minimum of (due_date, debit_id), a partial aggregate.
    """
    up = upcoming(debits, accounts, as_of)
    pinned = up.groupBy("account_id").agg(
        F.min(F.struct("due_date", "debit_id", "recipient", "amount")).alias("_p"))
    off = preapproved_offers(debits, accounts, terms, as_of)
    return off.join(pinned, "account_id", "inner").select(
        "account_id", F.col("_p.debit_id").alias("debit_id"), F.col("_p.recipient").alias("recipient"),
        F.col("_p.amount").alias("debit_amount"), F.col("_p.due_date").alias("due_date"),
        "shortfall", "offer_amount", "offer_days", "total", "status")


def cashflow_calendar(debits: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Projected closing balance per account for each of the next 30 days.

    Debits are summed per (account, due date) inside the horizon first, so each
    account contributes at most 30 rows to the join; the running sum then runs over
    exactly 30 rows per account.
    """
    a = as_date(as_of)
    due = (
        debits.where((F.col("due_date") >= a) & (F.col("due_date") < F.date_add(a, CALENDAR_DAYS)))
        .groupBy("account_id", F.col("due_date").alias("day"))
        .agg(F.sum("amount").alias("debits_due"))
    )
    days = (
        accounts.where(F.col("current_balance").isNotNull())
        .select("account_id", "current_balance", "inflow_date", "predicted_inflow",
                F.explode(F.sequence(F.lit(0), F.lit(CALENDAR_DAYS - 1))).alias("_k"))
        .withColumn("day", F.date_add(a, F.col("_k")))
    )
    inflow = F.when((F.col("day") == F.col("inflow_date")) & F.col("predicted_inflow").isNotNull(),
                    F.col("predicted_inflow")).otherwise(F.lit(0)).cast(MONEY)
    cal = (
        days.join(due, ["account_id", "day"], "left")
        .withColumn("debits_due", F.coalesce(F.col("debits_due"), F.lit(0)).cast(MONEY))
        .withColumn("inflow", inflow)
    )
    w = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    closing = (F.col("current_balance") + F.sum(F.col("inflow") - F.col("debits_due")).over(w)).cast(MONEY)
    return cal.select("account_id", "day", "debits_due", "inflow", closing.alias("closing_balance")).withColumn(
        "short", F.col("closing_balance") < 0)


def income_days(transactions: DataFrame, as_of=None) -> DataFrame:
    """Income summed per account and value date (one row per income day)."""
    inc = income(transactions)
    if as_of is not None:
        inc = inc.where(F.col("value_date") <= as_date(as_of))
    return inc.groupBy("account_id", "value_date").agg(F.sum("amount").alias("day_amount"))


def _lower_median(df: DataFrame, by: str, value: str, out: str, count_out: str) -> DataFrame:
    """Lower median (the ceil(n/2)-th smallest) of ``value`` per ``by``, with n."""
    w = Window.partitionBy(by).orderBy(value)
    ranked = df.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(by)))
    return ranked.where(F.col("_rn") == F.ceil(F.col("_n") / 2)).select(
        by, F.col(value).alias(out), F.col("_n").alias(count_out))


def predict_inflow(transactions: DataFrame, as_of) -> DataFrame:
    """Date and amount of each account's next income, from its past income days.

    Amount: lower median of daily income.  Period: lower median gap between
    income days, read as one calendar month when 28 to 31 days.  Next date: the
    first date after as_of that is a whole number of periods after the last income.
    Accounts with fewer than two income days give no row.  Each account has at
    most one row per day of history, so the windows here are bounded per account.
    """
    a = as_date(as_of)
    days = income_days(transactions, as_of)
    amount = _lower_median(days, "account_id", "day_amount", "next_inflow_amount", "income_days")
    w = Window.partitionBy("account_id").orderBy("value_date")
    gaps = (
        days.withColumn("gap", F.datediff(F.col("value_date"), F.lag("value_date").over(w)))
        .where(F.col("gap").isNotNull())
    )
    period = _lower_median(gaps, "account_id", "gap", "period", "_gaps")
    last = days.groupBy("account_id").agg(F.max("value_date").alias("last_income_date"))
    lo, hi = MONTHLY_GAP_DAYS
    j = amount.where(F.col("income_days") >= 2).join(period, "account_id").join(last, "account_id")
    monthly = F.col("period").between(lo, hi)
    last_d = F.col("last_income_date")
    k_days = F.floor(F.datediff(a, last_d) / F.col("period")) + 1
    months_apart = (F.year(a) - F.year(last_d)) * 12 + F.month(a) - F.month(last_d)
    k0 = F.greatest(F.lit(1), months_apart)
    month_next = F.when(F.add_months(last_d, k0) > a, F.add_months(last_d, k0)).otherwise(
        F.add_months(last_d, k0 + 1))
    next_date = F.when(monthly, month_next).otherwise(F.date_add(last_d, (k_days * F.col("period")).cast("int")))
    return j.select(
        "account_id",
        F.col("income_days").cast("int").alias("income_days"),
        "last_income_date",
        F.when(~monthly, F.col("period")).cast("int").alias("period_days"),
        monthly.alias("period_is_month"),
        next_date.alias("next_inflow_date"),
        F.col("next_inflow_amount").cast(MONEY).alias("next_inflow_amount"),
    )


def inflow_forecast_accuracy(snapshots: DataFrame, transactions: DataFrame, as_of) -> DataFrame:
    """Back-test of the feed's inflow forecasts against the income that arrived.

    For each distinct snapshot with a forecast due by as_of, the first income day on
    or after the snapshot's UTC date (up to as_of).  The match is a forward as-of
    join done with one window over the union of snapshots and income days per
    account, ordered by date, instead of pairing every snapshot with every income.
    """
    a = as_date(as_of)
    snaps = (
        snapshots.dropDuplicates(["account_id", "snapshot_ts"])
        .where(F.col("inflow_date").isNotNull() & F.col("predicted_inflow").isNotNull()
               & (F.col("inflow_date") <= a))
        .select("account_id", "snapshot_ts", "inflow_date", "predicted_inflow",
                utc_date("snapshot_ts").alias("d"))
    )
    days = income_days(transactions, as_of).select(
        "account_id", F.col("value_date").alias("d"),
        F.struct(F.col("value_date").alias("date"), F.col("day_amount").alias("amount")).alias("inc"))
    both = snaps.withColumn("inc", F.lit(None).cast("struct<date:date,amount:decimal(28,2)>")).withColumn(
        "_kind", F.lit(0)).unionByName(
        days.select("account_id", "d", F.col("inc").cast("struct<date:date,amount:decimal(28,2)>").alias("inc"))
        .withColumn("_kind", F.lit(1)), allowMissingColumns=True)
    w = Window.partitionBy("account_id").orderBy("d", "_kind").rowsBetween(0, Window.unboundedFollowing)
    matched = both.withColumn("_next", F.first("inc", ignorenulls=True).over(w)).where(F.col("_kind") == 0)
    actual_date = F.col("_next.date")
    actual_amount = F.col("_next.amount").cast(MONEY)
    return matched.select(
        "account_id", "snapshot_ts", "inflow_date", "predicted_inflow",
        actual_date.alias("actual_date"), actual_amount.alias("actual_amount"),
        F.datediff(actual_date, F.col("inflow_date")).alias("day_error"),
        (actual_amount - F.col("predicted_inflow")).cast(MONEY).alias("amount_error"),
    )
