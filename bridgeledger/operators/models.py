"""Risk models trained with Spark MLlib on the book's own history.

* ``escalation_risk_scores``: the chance that a bridge runs past its grace days
  and escalates to the standard rate, learned from settled loans and applied to
  loans still open and to requests activated today.
* ``shortfall_forecast``: the chance that debits exceed an account's balance before
  its next income, learned from the states of all accounts in past weeks.

Features are built with equi-joins and partial aggregates on (account, date)
or account, so every step is a shuffle on bounded keys; training is MLlib's
distributed logistic regression.  Both functions take ``as_of`` and use only
history before it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeledger.functions.dates import as_date
from bridgeledger.operators.accounts import income

LOAN_FEATURES = ["amount_d", "days_d", "inflow_known", "inflow_days", "planned_overrun", "grace_days_d",
                 "income_days", "income_mean", "amount_to_income"]
SHORTFALL_FEATURES = ["balance_known", "balance_in", "balance_age", "income_known", "income_mean", "days_to_income",
                      "debits_due", "due_before_income", "planned_shortfall"]

#: Days ahead in which debits count, and the wait for an income when an account has had none.
HORIZON_DAYS = 31
#: Past weeks whose account states train the shortfall model.
TRAINING_WEEKS = 4


def _pipeline(features: list[str]) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def _score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("_p", vector_to_array("probability")[1])


def fit_model(rows: DataFrame, features: list[str]) -> PipelineModel:
    """Fit the scaled logistic regression on rows with the ``features`` columns and ``label``.

    The scaler and each optimiser iteration read the training rows again, so they
    are persisted (memory, spilling to disk) for the fit instead of being rebuilt
    from the feeds on every pass; a lost block is rebuilt from its lineage.
    """
    train = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _pipeline(features).fit(train)
    finally:
        train.unpersist()


def _income_profile(transactions: DataFrame, as_of) -> DataFrame:
    """Per account: its days with income before ``as_of``, each with that day's income.

    The list has at most one entry per day of history."""
    per_day = (
        income(transactions).where(F.col("value_date") < as_date(as_of))
        .groupBy("account_id", "value_date").agg(F.sum("amount").alias("_day_income"))
    )
    return per_day.groupBy("account_id").agg(F.collect_list(F.struct(
        "value_date", F.col("_day_income").cast("double").alias("amount"))).alias("_incomes"))


def _loan_features(rows: DataFrame, profile: DataFrame, terms: DataFrame, start_col: str) -> DataFrame:
    """Features known when each loan starts: later income doesn't count, and a missing inflow date is a feature."""
    t = terms.select("product_id", "grace_days")
    inflow_days = F.coalesce(F.datediff("inflow_date", start_col), F.lit(0))
    earlier = F.filter("_incomes", lambda x: x["value_date"] < F.col(start_col))
    total = F.aggregate("_earlier", F.lit(0.0), lambda a, x: a + x["amount"])
    return (
        rows.drop("grace_days").join(t, "product_id").join(profile, "account_id", "left")
        .withColumn("_earlier", F.coalesce(earlier, F.array().cast("array<struct<value_date: date, amount: double>>")))
        .withColumn("income_days", F.size("_earlier").cast("double"))
        .withColumn("income_mean", F.when(F.size("_earlier") > 0, total / F.size("_earlier")).otherwise(0.0))
        .drop("_incomes", "_earlier")
        .withColumn("inflow_known", F.col("inflow_date").isNotNull().cast("double"))
        .withColumn("amount_d", F.col("amount").cast("double"))
        .withColumn("days_d", F.col("days").cast("double"))
        .withColumn("grace_days_d", F.col("grace_days").cast("double"))
        .withColumn("inflow_days", inflow_days.cast("double"))
        .withColumn("planned_overrun", (F.col("days") - inflow_days - F.col("grace_days")).cast("double"))
        .withColumn("amount_to_income", F.log1p("amount_d") - F.log1p(F.greatest("income_mean", F.lit(0.0))))
    )


def escalation_training_rows(settled: DataFrame, transactions: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """Repaid loans with their features and label 1 when the loan escalated."""
    profile = _income_profile(transactions, as_of)
    repaid = settled.where(F.col("repaid")).withColumn(
        "label", (F.col("status") == "escalated").cast("double"))
    return _loan_features(repaid, profile, terms, "start_date")


def escalation_risk_scores(settled: DataFrame, activated: DataFrame, transactions: DataFrame,
                           terms: DataFrame, as_of) -> DataFrame:
    """Escalation risk of each open loan and each request activated at ``as_of``.

    An open loan already past its last grace day at ``as_of`` has escalated, so
    its risk is 1; the others are scored by the model.

    ``settled`` are the settlement rows with loan fields; ``activated`` holds
    request_id, account_id, product_id, amount, days and inflow_date of today's
    activations.
    """
    train = escalation_training_rows(settled, transactions, terms, as_of)
    model = fit_model(train, LOAN_FEATURES)
    profile = _income_profile(transactions, as_of)
    open_loans = settled.where(~F.col("repaid")).select(
        F.col("loan_id").alias("ref_id"), F.lit("open").alias("kind"), "account_id", "product_id",
        "amount", "days", "inflow_date", "start_date")
    new = activated.select(
        F.col("request_id").alias("ref_id"), F.lit("new").alias("kind"), "account_id", "product_id",
        "amount", "days", "inflow_date", as_date(as_of).alias("start_date"))
    rows = _loan_features(open_loans.unionByName(new), profile, terms, "start_date")
    past_grace = F.coalesce(F.date_add("inflow_date", F.col("grace_days")) < as_date(as_of), F.lit(False))
    risk = F.when((F.col("kind") == "open") & past_grace, F.lit(1.0)).otherwise(F.col("_p"))
    return _score(model, rows).select("ref_id", "kind", "account_id", "product_id", "amount", "days",
                                      risk.alias("escalation_risk"))


def _before(rows: DataFrame, moment, dates: list[date]) -> DataFrame:
    """``rows`` once for each of ``dates`` that ``moment`` lies before, named in ``at``."""
    at = F.explode(F.array(*[as_date(d) for d in dates]))
    return rows.withColumn("at", at).where(moment < F.col("at"))


def account_states(snapshots: DataFrame, accounts: DataFrame, debits: DataFrame, incomes: DataFrame,
                   dates: list[date]) -> DataFrame:
    """Features of every account at each of ``dates``, from what was known before that day.

    The balance is the newest known one, however old (zero if there was none).  The next income is
    expected a month after the last.  Debits count if they had been ordered by then.
    """
    key = ["account_id", "at"]
    balances = _before(snapshots.where(F.col("current_balance").isNotNull()), F.col("snapshot_ts"), dates).groupBy(
        *key).agg(F.max_by("current_balance", "snapshot_ts").cast("double").alias("_balance"),
                  F.max("snapshot_ts").alias("_since"))
    earned = _before(incomes, F.col("value_date"), dates).groupBy(*key).agg(
        F.max("value_date").alias("_last"), F.avg("amount").cast("double").alias("_mean"))
    states = (
        accounts.select("account_id", F.explode(F.array(*[as_date(d) for d in dates])).alias("at"))
        .join(balances, key, "left").join(earned, key, "left")
        .withColumn("_expected", F.greatest("at", F.coalesce(F.add_months("_last", 1), F.date_add("at", HORIZON_DAYS))))
    )
    ahead = F.datediff("due_date", "at")
    due = (
        _before(debits, F.col("created_at"), dates).where((ahead >= 0) & (ahead < HORIZON_DAYS))
        .join(states.select(*key, "_expected"), key)
        .groupBy(*key).agg(F.sum("amount").cast("double").alias("debits_due"),
                           F.sum(F.when(F.col("due_date") < F.col("_expected"), F.col("amount"))).cast("double")
                           .alias("due_before_income"))
    )
    zero = F.lit(0.0)
    return states.join(due, key, "left").select(
        *key,
        F.col("_balance").isNotNull().cast("double").alias("balance_known"),
        F.coalesce("_balance", zero).alias("balance_in"),
        F.coalesce(F.datediff("at", "_since").cast("double"), zero).alias("balance_age"),
        F.col("_last").isNotNull().cast("double").alias("income_known"),
        F.coalesce("_mean", zero).alias("income_mean"),
        F.datediff("_expected", "at").cast("double").alias("days_to_income"),
        F.coalesce("debits_due", zero).alias("debits_due"),
        F.coalesce("due_before_income", zero).alias("due_before_income"),
        (F.coalesce("due_before_income", zero) > F.coalesce("_balance", zero)).cast("double").alias("planned_shortfall"),
    )


def shortfall_training_rows(snapshots: DataFrame, accounts: DataFrame, debits: DataFrame, incomes: DataFrame,
                            as_of) -> DataFrame:
    """Account states one to four weeks before ``as_of`` with label 1 if the debits due before the income
    that came next exceeded the balance.  States whose next income hasn't come yet have no label and are left out."""
    dates = [as_of - timedelta(weeks=w) for w in range(1, TRAINING_WEEKS + 1)]
    states = account_states(snapshots, accounts, debits, incomes, dates)
    at = F.explode(F.array(*[as_date(d) for d in dates])).alias("at")
    came = (
        incomes.where(F.col("value_date") < as_date(as_of)).select("account_id", "value_date", at)
        .where(F.col("value_date") >= F.col("at")).groupBy("account_id", "at").agg(F.min("value_date").alias("_next"))
    )
    due = (
        debits.select("account_id", "due_date", "amount", at).where(F.col("due_date") >= F.col("at"))
        .join(came, ["account_id", "at"]).where(F.col("due_date") < F.col("_next"))
        .groupBy("account_id", "at").agg(F.sum("amount").cast("double").alias("_due"))
    )
    short = F.coalesce("_due", F.lit(0.0)) > F.greatest("balance_in", F.lit(0.0))
    return (
        states.join(came, ["account_id", "at"]).join(due, ["account_id", "at"], "left")
        .withColumn("label", short.cast("double")).drop("_next", "_due")
    )


def shortfall_forecast(snapshots: DataFrame, accounts: DataFrame, debits: DataFrame, incomes: DataFrame,
                       as_of) -> DataFrame:
    """Probability per current account that debits exceed the balance before its next income."""
    model = fit_model(shortfall_training_rows(snapshots, accounts, debits, incomes, as_of), SHORTFALL_FEATURES)
    now = account_states(snapshots, accounts, debits, incomes, [as_of])
    return _score(model, now).select("account_id", "balance_in", "debits_due", "due_before_income", "days_to_income",
                                     F.col("_p").alias("shortfall_probability"))
