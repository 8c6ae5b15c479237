"""Pricing of bridging loans.

A bridge of ``amount`` for ``days`` is priced against the account's expected
inflow.  With inflow_days = inflow_date - as_of and grace_end = inflow_days +
grace_days, a term up to grace_end is *on time* and accrues the buffer rate; a
longer term is *escalated*: the standard rate applies to the whole term and the
activation fee is charged.  Interest compounds daily on a 365-day year.

All operators here are narrow transformations plus one equi-join to accounts
and a broadcast of the (tiny, fixed) product catalogue, so they scale with the
number of requests and never shuffle more than the request rows once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgeledger.functions.dates import as_date
from bridgeledger.functions.money import compound_interest, simple_interest
from bridgeledger.sources.schemas import MONEY

# Values the loan screens start from when a request leaves them out.
DEFAULT_AMOUNT = 1250
DEFAULT_DAYS = 7
# Terms every quote is compared against, and the one labelled as recommended.
COMPARISON_TERMS = (3, 7, 14, 30)
RECOMMENDED_TERM = 7
# Suggested amounts offered beside the debit itself.
FIXED_AMOUNT_OPTIONS = (1000, 1500, 2000)

TERMS_PRICING = ["product_id", "interest_rate", "standard_rate", "grace_days", "activation_fee_standard"]
TERMS_LIMITS = ["product_id", "min_amount", "amount_step", "min_days", "max_days",
                "activations_limit", "usage_window_days"]

QUOTE_FIELDS = [
    "scenario", "rate", "interest", "activation_fee", "total", "days_at_buffer_rate",
    "days_at_standard_rate", "grace_used", "days_beyond_grace", "escalation_date",
]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _as_of(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else as_date(as_of)


def quote_columns(amount, days, as_of, inflow_date="inflow_date", grace_days="grace_days",
                  interest_rate="interest_rate", standard_rate="standard_rate",
                  fee="activation_fee_standard") -> dict[str, Column]:
    """The ten quote fields as column expressions, keyed by name.

    A null inflow date makes every field null rather than falling into the
    escalated branch.
    """
    amount, days, as_of = _c(amount), _c(days), _as_of(as_of)
    inflow_date, grace_days = _c(inflow_date), _c(grace_days)
    known = inflow_date.isNotNull()
    inflow_days = F.datediff(inflow_date, as_of)
    grace_end = inflow_days + grace_days
    on_time = days <= grace_end

    def tier(on_time_value, escalated_value):
        return F.when(known & on_time, on_time_value).when(known, escalated_value)

    rate = tier(_c(interest_rate), _c(standard_rate))
    interest = compound_interest(amount, rate, days)
    fee_value = tier(F.lit(0).cast(MONEY), _c(fee).cast(MONEY)).cast(MONEY)
    return {
        "scenario": tier(F.lit("on_time"), F.lit("escalated")),
        "rate": rate,
        "interest": interest,
        "activation_fee": fee_value,
        "total": amount.cast("double") + interest + fee_value.cast("double"),
        "days_at_buffer_rate": tier(days, F.lit(0)).cast("int"),
        "days_at_standard_rate": tier(F.lit(0), days).cast("int"),
        "grace_used": tier(F.greatest(F.lit(0), days - inflow_days), grace_days).cast("int"),
        "days_beyond_grace": tier(F.lit(None), days - grace_end).cast("int"),
        "escalation_date": tier(F.lit(None).cast("date"), F.date_add(as_of, grace_end)),
    }


def with_terms(accounts: DataFrame, terms: DataFrame) -> DataFrame:
    """Accounts joined with their product terms (the planner broadcasts a small catalogue by its file size)."""
    return accounts.join(terms, "product_id", "inner")


def filled_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Requests with the defaults filled in; ``keep`` names further columns to carry along."""
    return requests.select(
        "request_id", "account_id", *keep,
        F.coalesce(F.col("amount"), F.lit(DEFAULT_AMOUNT).cast(MONEY)).cast(MONEY).alias("amount"),
        F.coalesce(F.col("days"), F.lit(DEFAULT_DAYS)).cast("int").alias("days"),
        F.coalesce(F.col("terms_accepted"), F.lit(False)).alias("terms_accepted"),
    )


def request_status() -> Column:
    """The first rule that a request joined to its account and terms breaks, or 'ok'."""
    a, d = F.col("amount"), F.col("days")
    return (
        F.when((a < F.col("min_amount")) | (a > F.col("buffer_limit")), "amount_range")
        .when(a % F.col("amount_step") != 0, "amount_step")
        .when((d < F.col("min_days")) | (d > F.col("max_days")), "days_range")
        .otherwise("ok")
    )


def validated_requests(requests: DataFrame, accounts: DataFrame, terms: DataFrame,
                       dedupe: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Requests once each, with defaults filled, their account and terms, and a status.

    Requests of unknown accounts give no row.  The status is the first rule broken,
    in the order amount range, amount step, days range, else 'ok'.  ``keep`` names
    further request columns to carry along.
    """
    req = filled_requests(requests.dropDuplicates(["request_id"]) if dedupe else requests, keep)
    acct = accounts.select(
        "account_id", "product_id", "current_balance", "inflow_date", "predicted_inflow",
        "buffer_limit", "activations_used",
    )
    return req.join(with_terms(acct, terms), "account_id", "inner").withColumn("status", request_status())


def validate_requests(requests: DataFrame, accounts: DataFrame, terms: DataFrame) -> DataFrame:
    """Each request with defaults filled and its status ('ok' or the first rule broken)."""
    return validated_requests(requests, accounts, terms).select(
        "request_id", "account_id", "amount", "days", "terms_accepted", "status")


def priced(df: DataFrame, as_of, amount="amount", days="days") -> DataFrame:
    """Add the ten quote fields to rows that carry an amount, a term, the inflow date and terms."""
    cols = quote_columns(amount, days, as_of)
    return df.select("*", *[cols[k].alias(k) for k in QUOTE_FIELDS])


def valid_quotes(requests: DataFrame, accounts: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """Valid requests priced, still carrying account and terms columns for later steps."""
    valid = validated_requests(requests, accounts, terms).where(F.col("status") == "ok")
    return priced(valid, as_of)


QUOTE_COLUMNS = ["request_id", "account_id", "amount", "days", "inflow_date"] + QUOTE_FIELDS


def quote_cost(requests: DataFrame, accounts: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """Price each valid request: scenario, rate, interest, fee, total and the day split."""
    return valid_quotes(requests, accounts, terms, as_of).select(*QUOTE_COLUMNS)


def simple_interest_quote(requests: DataFrame, accounts: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """Each quote beside the simple-interest price of the same tier, and the gap between them."""
    q = valid_quotes(requests, accounts, terms, as_of)
    simple = simple_interest("amount", "rate", "days")
    return q.select(
        "request_id", "scenario",
        simple.alias("simple_interest"),
        (F.col("amount").cast("double") + simple + F.col("activation_fee").cast("double")).alias("simple_total"),
        F.col("interest").alias("compound_interest"),
        (F.col("interest") - simple).alias("gap"),
    )


def compare_scenarios(requests: DataFrame, accounts: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """Each valid request priced at 3, 7, 14 and 30 days and at its own term (each term once)."""
    valid = validated_requests(requests, accounts, terms).where(F.col("status") == "ok")
    terms_arr = F.array_distinct(F.array(*[F.lit(t) for t in COMPARISON_TERMS], F.col("days")))
    rows = valid.select("*", F.explode(terms_arr).alias("term"))
    cols = quote_columns("amount", "term", as_of)
    return rows.select(
        "request_id",
        F.col("term").alias("days"),
        cols["scenario"].alias("scenario"),
        cols["interest"].alias("interest"),
        cols["total"].alias("total"),
        (F.col("term") == F.col("days")).alias("is_selected"),
        (F.col("term") == RECOMMENDED_TERM).alias("is_recommended"),
    )


def price_grid(accounts: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """Every (amount, term) the account's sliders reach, priced.

    Amounts run from min_amount to buffer_limit by amount_step and terms from
    min_days to max_days.  Rows are generated next to the account row they
    belong to (a narrow explode), so the fan-out never shuffles.
    """
    acct = with_terms(
        accounts.where(F.col("inflow_date").isNotNull())
        .select("account_id", "product_id", "inflow_date", "buffer_limit"),
        terms,
    ).where(F.col("buffer_limit") >= F.col("min_amount"))
    steps = F.floor((F.col("buffer_limit") - F.col("min_amount")) / F.col("amount_step")).cast("int")
    grid = (
        acct.select("*", F.explode(F.sequence(F.lit(0), steps)).alias("_k"))
        .withColumn("amount", (F.col("min_amount") + F.col("_k") * F.col("amount_step")).cast(MONEY))
        .select("*", F.explode(F.sequence(F.col("min_days"), F.col("max_days"))).alias("days"))
    )
    cols = quote_columns("amount", "days", as_of)
    return grid.select("account_id", "amount", "days", cols["scenario"].alias("scenario"),
                       cols["interest"].alias("interest"), cols["total"].alias("total"))


def _line(item, value, warning, ref_date=None, keep=None):
    return F.struct(
        F.lit(item).alias("item"),
        _c(value).cast("double").alias("value"),
        F.lit(warning).alias("is_warning"),
        (ref_date if ref_date is not None else F.lit(None).cast("date")).alias("ref_date"),
        (keep if keep is not None else F.lit(True)).alias("keep"),
    )


def cost_breakdown(quotes: DataFrame) -> DataFrame:
    """Itemised statement lines of each quote, with warning flags, ending in the total.

    On time: amount, interest, rate, grace days used (only when above 0), activation
    fee 0, monthly fee 0, total; no warnings.  Escalated: amount, interest, rate,
    activation fee, days beyond grace, total; all but the amount are warnings and the
    total line carries the escalation date.
    """
    on_time = F.array(
        _line("amount", "amount", False),
        _line("interest", "interest", False),
        _line("rate", "rate", False),
        _line("grace_days_used", "grace_used", False, keep=F.col("grace_used") > 0),
        _line("activation_fee", F.lit(0), False),
        _line("monthly_fee", F.lit(0), False),
        _line("total", "total", False),
    )
    escalated = F.array(
        _line("amount", "amount", False),
        _line("interest", "interest", True),
        _line("rate", "rate", True),
        _line("activation_fee", "activation_fee", True),
        _line("days_beyond_grace", "days_beyond_grace", True),
        _line("total", "total", True, ref_date=F.col("escalation_date")),
    )
    lines = F.when(F.col("scenario") == "on_time", on_time).otherwise(escalated)
    kept = F.filter(lines, lambda x: x["keep"])
    return (
        quotes.where(F.col("scenario").isNotNull())
        .select("request_id", F.posexplode(kept).alias("_pos", "_line"))
        .select(
            "request_id",
            (F.col("_pos") + 1).cast("int").alias("line_no"),
            F.col("_line.item").alias("item"),
            F.col("_line.value").alias("value"),
            F.col("_line.is_warning").alias("is_warning"),
            F.col("_line.ref_date").alias("ref_date"),
        )
    )


def fee_disclosure(accounts: DataFrame, terms: DataFrame) -> DataFrame:
    """Five disclosure lines per account: both rates, daily compounding, the on-time
    activation fee (0) and the monthly fee (0)."""
    acct = with_terms(accounts.select("account_id", "product_id"), terms)

    def line(no, item, value, note):
        return F.struct(F.lit(no).alias("line_no"), F.lit(item).alias("item"),
                        _c(value).cast("double").alias("value"), F.lit(note).cast("string").alias("note"))

    lines = F.array(
        line(1, "buffer_rate", F.col("interest_rate"), None),
        line(2, "standard_rate", F.col("standard_rate"), None),
        line(3, "compounding", F.lit(None), "daily"),
        line(4, "activation_fee", F.lit(0), "on_time"),
        line(5, "monthly_fee", F.lit(0), None),
    )
    return acct.select("account_id", F.inline(lines))


def repayment_calendar(accounts: DataFrame, terms: DataFrame, as_of) -> DataFrame:
    """Days to the expected inflow, and the last grace day as an offset and a date."""
    acct = with_terms(
        accounts.where(F.col("inflow_date").isNotNull()).select("account_id", "product_id", "inflow_date"),
        terms,
    )
    inflow_days = F.datediff(F.col("inflow_date"), _as_of(as_of))
    return acct.select(
        "account_id", "inflow_date",
        inflow_days.alias("inflow_days"),
        (inflow_days + F.col("grace_days")).alias("grace_end_days"),
        F.date_add(F.col("inflow_date"), F.col("grace_days")).alias("grace_end_date"),
    )


def amount_options(debits: DataFrame) -> DataFrame:
    """Four suggested amounts per debit: the debit truncated to whole rand, then 1000, 1500, 2000."""
    opts = F.array(
        F.col("amount").cast("long").cast(MONEY),
        *[F.lit(v).cast(MONEY) for v in FIXED_AMOUNT_OPTIONS],
    )
    return debits.select("debit_id", F.posexplode(opts).alias("_pos", "option_amount")).select(
        "debit_id", (F.col("_pos") + 1).cast("int").alias("position"), "option_amount")
