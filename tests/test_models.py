"""The risk models are checked on held-out rows: a fifth of the history, chosen by a hash of its id."""

from datetime import date

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from bridgeledger.operators import activation, models, settlement
from bridgeledger.plans import queries
from bridgeledger.plans.book import Book


def _held_out_auc(rows, features, key):
    rows = rows.cache()
    held = F.abs(F.xxhash64(key)) % 5 == 0
    model = models.fit_model(rows.where(~held), features)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return evaluator.evaluate(model.transform(rows.where(held)))


def test_escalation_model_ranks_held_out_loans(spark, book_medium):
    b = Book(spark, book_medium)
    settled = settlement.settled_loans(b.loans, b.transactions, b.terms, b.as_of)
    rows = models.escalation_training_rows(settled, b.transactions, b.terms, b.as_of)
    assert _held_out_auc(rows, models.LOAN_FEATURES, "loan_id") > 0.6


def test_shortfall_model_ranks_held_out_accounts(spark, book_medium):
    b = Book(spark, book_medium)
    rows = models.shortfall_training_rows(b.feed("account_snapshots"), b.accounts, b.debits, b.income_rows, b.as_of)
    assert _held_out_auc(rows, models.SHORTFALL_FEATURES, "account_id") > 0.6


def test_features_ignore_what_came_later(spark, book_small):
    b, then = Book(spark, book_small), date(2026, 1, 11)
    feeds = b.feed("account_snapshots"), b.debits, b.income_rows
    cut = [df.where(F.col(c) < F.lit(then)) for df, c in zip(feeds, ("snapshot_ts", "created_at", "value_date"))]
    whole, past = (models.account_states(s, b.accounts, d, i, [then]) for s, d, i in (feeds, cut))
    assert whole.exceptAll(past).count() == 0 and whole.where("debits_due > 0").count() > 0


@pytest.mark.parametrize("name,key", [("escalation_risk_scores", "ref_id"),
                                      ("shortfall_forecast_model", "account_id")])
def test_scores_are_probabilities_one_per_item(spark, book_small, name, key):
    df = getattr(queries, name)(spark, book_small)
    col = [c for c in df.columns if c.endswith("risk") or c.endswith("probability")][0]
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(key).alias("k"),
                   F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    assert stats.n == stats.k and stats.n > 0
    assert 0.0 <= stats.lo <= stats.hi <= 1.0


def test_every_open_loan_is_scored(spark, book_small):
    b = Book(spark, book_small)
    settled = settlement.settled_loans(b.loans, b.transactions, b.terms, b.as_of)
    scored = queries.escalation_risk_scores(spark, book_small).where("kind = 'open'")
    assert scored.count() == settled.where("NOT repaid").count()


def test_every_new_bridge_is_scored(spark, book_medium):
    b = Book(spark, book_medium)
    new = activation.decided_quotes(b.requests, b.accounts, b.terms, b.as_of).where("decision = 'activated'")
    assert new.where("inflow_date IS NULL").count() > 0
    assert queries.escalation_risk_scores(spark, book_medium).where("kind = 'new'").count() == new.count()


def test_old_balances_count(spark, book_medium):
    b = Book(spark, book_medium)
    known = b.feed("account_snapshots").where("current_balance IS NOT NULL AND snapshot_ts < DATE'2026-02-01'")
    scored = queries.shortfall_forecast_model(spark, book_medium)
    assert scored.where("balance_in <> 0").count() >= 0.95 * known.select("account_id").distinct().count()
