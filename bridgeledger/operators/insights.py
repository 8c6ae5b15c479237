"""Spending insights and simple alerts over clean transactions, meters and sign-ins.

Each operator is one or two aggregations.  All of them group first with partial
(map-side) aggregation, so a hot account or merchant is reduced inside every task
before any shuffle; windows run only over the already aggregated rows, or over
day-sized chunks of an account's history (see ``bridgeledger.functions.scans``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeledger.functions.dates import as_date, quarter_start, utc_date
from bridgeledger.functions.scans import running_sum
from bridgeledger.functions.text import norm_key
from bridgeledger.operators.accounts import spend
from bridgeledger.sources.schemas import MONEY


def low_balance_alerts(accounts: DataFrame, threshold: float = 500.0) -> DataFrame:
    """Accounts whose current balance is strictly below ``threshold``; a null balance never alerts."""
    return (
        accounts.where(F.col("current_balance") < F.lit(threshold).cast(MONEY))
        .select("account_id", "current_balance")
    )


def _month_index(col) -> F.Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return F.year(col) * 12 + F.month(col)


def spend_vs_last_month(transactions: DataFrame, month=None) -> DataFrame:
    """Spend per account, category and month beside the previous calendar month's spend.

    The window runs over the monthly totals, which have one row per account,
    category and month, so even the hottest account adds only a handful of rows.
    With ``month`` (a first-of-month date) only that month's rows are returned,
    and only it and the month before are read.
    """
    rows = spend(transactions)
    if month is not None:
        m = as_date(month)
        rows = rows.where((F.col("value_date") >= F.add_months(m, -1)) & (F.col("value_date") < F.add_months(m, 1)))
    monthly = (
        rows
        .groupBy("account_id", "category", "month")
        .agg(F.sum("size").cast(MONEY).alias("spend"))
        .withColumn("_mi", _month_index("month"))
    )
    prev = Window.partitionBy("account_id", "category").orderBy("_mi").rangeBetween(-1, -1)
    out = (
        monthly
        .withColumn("previous_spend", F.coalesce(F.sum("spend").over(prev), F.lit(0)).cast(MONEY))
        .select("account_id", "category", "month", "spend", "previous_spend",
                (F.col("spend") - F.col("previous_spend")).cast(MONEY).alias("change"))
    )
    return out if month is None else out.where(F.col("month") == as_date(month))


def roundup_savings(transactions: DataFrame, unit: int = 5) -> DataFrame:
    """Per account and month, the sum of each purchase's distance up to a multiple of ``unit``."""
    u = F.lit(unit).cast(MONEY)
    gap = F.ceil(F.col("size") / u).cast(MONEY) * u - F.col("size")
    return (
        spend(transactions)
        .groupBy("account_id", "month")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum(gap).cast(MONEY).alias("roundup"))
    )


def savings_milestones(transactions: DataFrame, goal: float = 5000.0) -> DataFrame:
    """First transfer per account and calendar quarter at which money moved to savings reaches ``goal``.

    The running total per (account, quarter) is computed in day chunks, so an
    account with many transfers is spread over as many tasks as it has days.
    """
    moved = (
        transactions
        .where((F.col("category") == "savings") & (F.col("amount") < 0))
        .select("account_id", "txn_id", "posted_at",
                quarter_start("value_date").alias("quarter_start"),
                (-F.col("amount")).alias("moved"),
                utc_date("posted_at").alias("_day"))
    )
    saved = running_sum(moved, ["account_id", "quarter_start"], "_day", ["posted_at", "txn_id"],
                        "moved", "saved")
    first = (
        saved.where(F.col("saved") >= F.lit(goal).cast(MONEY))
        .groupBy("account_id", "quarter_start")
        .agg(F.min_by(F.struct("txn_id", "posted_at", "saved"),
                      F.struct("posted_at", "txn_id")).alias("_m"))
    )
    return first.select("account_id", "quarter_start", "_m.txn_id", "_m.posted_at",
                        F.col("_m.saved").cast(MONEY).alias("saved"))


def low_prepaid_reminders(readings: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Meters whose latest reading by (read_at, reading_id) is below ``threshold`` units.

    Readings without units are ignored.  ``max_by`` keeps one row per meter in
    every task before the shuffle, and re-delivered copies cannot change it.
    """
    latest = (
        readings.where(F.col("units").isNotNull())
        .groupBy("meter_id")
        .agg(F.max_by(F.struct("account_id", "reading_id", "read_at", "units"),
                      F.struct("read_at", "reading_id")).alias("_r"))
    )
    return (
        latest.select("meter_id", "_r.account_id", "_r.reading_id", "_r.read_at", "_r.units")
        .where(F.col("units") < F.lit(threshold).cast(MONEY))
    )


def merchant_spend_monthly(transactions: DataFrame) -> DataFrame:
    """Purchases, distinct accounts and spend per merchant (case-folded) and month."""
    return (
        spend(transactions)
        .withColumn("merchant", F.lower("merchant"))
        .groupBy("merchant", "month")
        .agg(F.count(F.lit(1)).alias("purchases"),
             F.countDistinct("account_id").alias("accounts"),
             F.sum("size").cast(MONEY).alias("spend"))
    )


def approx_spend_quantiles(transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of spend size per category and month.

    ``percentile_approx`` keeps a bounded summary per group in every task (rank
    error about 1/``accuracy`` of the group's count), so no group is ever sorted whole.
    """
    return (
        spend(transactions)
        .groupBy("category", "month")
        .agg(F.count(F.lit(1)).alias("spends"),
             F.percentile_approx(F.col("size").cast("double"), [0.5, 0.9], accuracy).alias("_q"))
        .select("category", "month", "spends",
                F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_distinct_devices(logins: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day and town: exact sign-ins, and HyperLogLog estimates of distinct devices and accounts.

    Repeated deliveries are dropped by login id first, so the sign-ins are a plain
    count and each task keeps one pair of sketches per (day, town).  Counting
    distinct ids in the same aggregation as the sketches would make Spark group by
    (day, town, login id) first and carry a sketch for every sign-in.
    """
    return (
        logins
        .select("login_id", "account_id", "device", "login_at", "location")
        .dropDuplicates(["login_id"])
        .select("account_id", "device",
                utc_date("login_at").alias("day"), norm_key("location").alias("location"))
        .groupBy("day", "location")
        .agg(F.count(F.lit(1)).alias("logins"),
             F.approx_count_distinct("device", rsd).alias("devices"),
             F.approx_count_distinct("account_id", rsd).alias("accounts"))
    )


def approx_top_merchants(transactions: DataFrame, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """Per month, the ``k`` merchants with most purchases, from a frequent-items sketch.

    ``approx_top_k`` merges fixed-size sketches per month, so memory does not grow
    with the number of merchants; with ``tracked`` items the count error is a small
    fraction of the month's purchases.
    """
    top = (
        spend(transactions).where(F.col("merchant").isNotNull())
        .groupBy("month")
        .agg(F.expr(f"approx_top_k(merchant, {int(k)}, {int(tracked)})").alias("_top"))
    )
    return (
        top.select("month", F.explode("_top").alias("_t"))
        .select("month", F.col("_t.item").alias("merchant"), F.col("_t.count").cast("long").alias("purchases"))
    )


def new_logins(logins: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """First sign-in from each (account, device, location) the account had not used before.

    Without ``known``, the combination of an account's very first sign-in is its
    baseline; with ``known``, every first sign-in of a combination not listed there
    is new.  A null location is a value of its own.
    """
    firsts = (
        logins.withColumn("location", norm_key("location"))
        .groupBy("account_id", "device", "location")
        .agg(F.min(F.struct("login_at", "login_id")).alias("_f"))
        .select("_f.login_id", "account_id", "_f.login_at", "device", "location")
    )
    if known is None:
        baseline = (
            firsts.groupBy("account_id")
            .agg(F.min(F.struct("login_at", "login_id")).alias("_b"))
            .select("account_id", F.col("_b.login_id").alias("_base"))
        )
        return (
            firsts.join(baseline, "account_id", "left")
            .where(F.col("_base").isNull() | (F.col("login_id") != F.col("_base")))
            .select("login_id", "account_id", "login_at", "device", "location")
        )
    k = known.select("account_id", "device", norm_key("location").alias("location")).alias("k")
    f = firsts.alias("f")
    cond = ((F.col("f.account_id") == F.col("k.account_id"))
            & (F.col("f.device") == F.col("k.device"))
            & F.col("f.location").eqNullSafe(F.col("k.location")))
    return f.join(k, cond, "left_anti")
