"""Daily handling of loan requests: every request priced or rejected, and every valid one decided."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeledger.functions.dates import utc_date
from bridgeledger.functions.text import norm_key
from bridgeledger.operators.activation import decided_quotes, decision_column
from bridgeledger.operators.pricing import quote_columns, validated_requests
from bridgeledger.sources.schemas import MONEY


def price_requests(requests: DataFrame, accounts: DataFrame, terms: DataFrame, as_of,
                   dedupe: bool = True) -> DataFrame:
    """Every request of a known account with its status; valid ones carry their scenario and total.

    With ``dedupe`` False the caller has already dropped repeated deliveries (a
    stream does so within its watermark).
    """
    v = validated_requests(requests, accounts, terms, dedupe)
    q = quote_columns("amount", "days", as_of)
    ok = F.col("status") == "ok"
    return v.select("request_id", "account_id", "status", "amount", "days",
                    F.when(ok, q["scenario"]).alias("scenario"), F.when(ok, q["total"]).alias("total"))


def activate_bridges(requests: DataFrame, accounts: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """Decision of every valid request, with the receipt fields of activated ones.

    Each request is judged alone against the account's current state, so
    activations decided in the same run do not raise each other's usage.
    """
    return decided_quotes(requests, accounts, terms, as_of).select(
        "request_id", "account_id", "decision", "new_balance", "new_activations_used",
        "repay_date", "repay_total")


def request_funnel_daily(requests: DataFrame, accounts: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """Per UTC day of request and channel: how requests of known accounts fare from pricing to activation.

    ``requests`` counts each request once; ``amount_range``, ``amount_step`` and
    ``days_range`` count those rejected for that (first broken) rule; ``valid`` the
    rest, of which ``escalating`` would be priced past grace at the standard rate.
    Valid requests are decided as in ``activate_bridges`` (each alone against the
    account's current state): ``no_consent``, ``usage_limit`` and ``activated``,
    with ``activated_amount`` the principal of the activated ones.

    The key (day, channel) is small, so every count is a partial aggregate that a
    busy account or channel reduces inside each task before the shuffle.
    """
    v = validated_requests(requests, accounts, terms, keep=("requested_at", "channel"))
    q = quote_columns("amount", "days", as_of)
    ok = F.col("status") == "ok"
    rows = v.select(
        utc_date("requested_at").alias("day"), norm_key("channel").alias("channel"), "status", "amount",
        F.when(ok, q["scenario"]).alias("scenario"), F.when(ok, decision_column()).alias("decision"),
    )
    status, decision = F.col("status"), F.col("decision")
    return rows.groupBy("day", "channel").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status == "amount_range").alias("amount_range"),
        F.count_if(status == "amount_step").alias("amount_step"),
        F.count_if(status == "days_range").alias("days_range"),
        F.count_if(ok).alias("valid"),
        F.count_if(F.col("scenario") == "escalated").alias("escalating"),
        F.count_if(decision == "no_consent").alias("no_consent"),
        F.count_if(decision == "usage_limit").alias("usage_limit"),
        F.count_if(decision == "activated").alias("activated"),
        F.coalesce(F.sum(F.when(decision == "activated", F.col("amount"))), F.lit(0))
        .cast(MONEY).alias("activated_amount"),
    )
