"""Origination: requests turned into bridges in the order they came.

Each request is judged on its account as it was at that moment, and against the bridges granted to the
account before.  Later snapshots and requests never change an earlier outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeledger.functions.dates import month_start, utc_date
from bridgeledger.functions.scans import last_known
from bridgeledger.operators.pricing import filled_requests, quote_columns, request_status


def _with_account_then(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Requests with the product, inflow date and limit of their account's newest snapshot up to the request."""
    state = F.struct("product_id", "inflow_date", "buffer_limit")
    moments = (
        snapshots.select("account_id", F.col("snapshot_ts").alias("requested_at"), F.lit(0).alias("_kind"),
                         state.alias("_state"))
        .unionByName(requests.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
        .withColumn("_month", month_start(utc_date("requested_at")))
    )
    known = last_known(moments, ["account_id"], "_month", ["requested_at", "_kind"], "_state", "_known")
    return known.where("_kind = 1").select(*requests.columns, "_known.*")


def _granted_per_run(candidates: DataFrame) -> DataFrame:
    """(account_id, day, _run, _granted): how many of each run of requests the usage limit lets through.

    A run is a stretch of one day's requests under the same limit.  Only runs with a grant are kept while
    folding, and the limit bounds those, so the fold is linear in the account's runs."""
    runs = (
        candidates.groupBy("account_id", "day", "_run", "activations_limit", "usage_window_days")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("account_id")
        .agg(F.array_sort(F.collect_list(F.struct(
            "day", "_run", "n", F.col("activations_limit").alias("lim"), F.col("usage_window_days").alias("win"))))
            .alias("_runs"))
    )
    none = F.lit(0).cast("long")

    def grant(before, run):
        recent = F.filter(before, lambda g: F.datediff(run["day"], g["day"]) < run["win"])
        used = F.aggregate(recent, none, lambda total, g: total + g["_granted"])
        granted = F.greatest(none, F.least(run["n"], run["lim"] - used))
        now = F.array(F.struct(run["day"].alias("day"), run["_run"].alias("_run"), granted.alias("_granted")))
        return F.concat(before, F.filter(now, lambda g: g["_granted"] > 0))

    start = F.array().cast("array<struct<day: date, _run: bigint, _granted: bigint>>")
    return runs.select("account_id", F.inline(F.aggregate("_runs", start, grant)))


def judged_requests(requests: DataFrame, snapshots: DataFrame, terms: DataFrame) -> DataFrame:
    """Every request once, with its account and product terms as they were, and its ``outcome``.

    The outcome is the first that applies: 'no_account' (no snapshot yet), the first rule that the request
    breaks, 'no_consent', 'usage_limit' (too many grants within the product's window), else 'granted'."""
    asked = filled_requests(requests.dropDuplicates(["request_id"]), keep=("requested_at",))
    status = request_status()
    judged = (
        _with_account_then(asked, snapshots).join(terms, "product_id", "left")
        .withColumn("day", utc_date("requested_at"))
        .withColumn("_reason", F.when(F.col("activations_limit").isNull(), "no_account")
                    .when(status != "ok", status).when(~F.col("terms_accepted"), "no_consent"))
        .withColumn("_candidate", F.col("_reason").isNull())
    )
    in_day = Window.partitionBy("account_id", "day", "_candidate").orderBy("requested_at", "request_id")
    limit = F.struct("activations_limit", "usage_window_days")
    ranked = (
        judged.withColumn("_changed", (limit != F.lag(limit).over(in_day)).cast("long"))
        .withColumn("_run", F.coalesce(F.sum("_changed").over(in_day), F.lit(0)))
        .withColumn("_rank", F.row_number().over(
            Window.partitionBy("account_id", "day", "_candidate", "_run").orderBy("requested_at", "request_id")))
    )
    return (
        ranked.join(_granted_per_run(ranked.where("_candidate")), ["account_id", "day", "_run"], "left")
        .withColumn("outcome", F.coalesce("_reason", F.when(F.col("_rank") <= F.col("_granted"), "granted"),
                                          F.lit("usage_limit")))
        .drop("_reason", "_candidate", "_changed", "_run", "_rank", "_granted")
    )


def originate_bridges(judged: DataFrame) -> DataFrame:
    """Outcome of each of the ``judged_requests``, with the price of the granted ones on their day.

    A granted request of an account without an expected inflow has no price."""
    quote = quote_columns("amount", "days", F.col("day"))

    def if_granted(column):
        return F.when(F.col("outcome") == "granted", column)

    return judged.select(
        "request_id", "account_id", "day", "amount", "days", "outcome",
        if_granted(F.col("inflow_date")).alias("inflow_date"), if_granted(quote["scenario"]).alias("scenario"),
        if_granted(quote["total"]).alias("total"))


def new_bridges(judged: DataFrame) -> DataFrame:
    """The granted requests as loans, in the columns of the ``bridging_loans`` feed."""
    return judged.where("outcome = 'granted'").select(
        F.col("request_id").alias("loan_id"), "account_id", "product_id", F.col("requested_at").alias("activated_at"),
        F.col("day").alias("start_date"), "amount", "days", "inflow_date")
