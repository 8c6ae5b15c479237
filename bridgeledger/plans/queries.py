"""Every report of the library as a function of (spark, folder).

Each function reads the feeds of the book stored in ``folder`` and returns the
result DataFrame at the default valuation date; callers that need another date
use the operators directly or pass ``as_of``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bridgeledger.operators import (
    accounts, activation, cashflow, insights, journey, lending, models, origination, outlook, part_payments, pricing,
    requests, servicing, settlement,
)
from bridgeledger.plans.book import DEFAULT_AS_OF, Book


def current_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Newest snapshot per account."""
    return Book(spark, folder).accounts


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Postings once each with a normalised category; rows without an amount held back."""
    return Book(spark, folder).transactions


def clean_debit_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Debit orders once each with normalised payee and status."""
    return Book(spark, folder).debit_orders


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Loan requests with defaults filled and the first rule each breaks."""
    b = Book(spark, folder)
    return pricing.validate_requests(b.requests, b.accounts, b.terms)


def quote_cost(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Price of each valid loan request."""
    b = Book(spark, folder, as_of)
    return pricing.quote_cost(b.requests, b.accounts, b.terms, b.as_of)


def simple_interest_quote(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Simple-interest price of each valid request beside the compounded one."""
    b = Book(spark, folder, as_of)
    return pricing.simple_interest_quote(b.requests, b.accounts, b.terms, b.as_of)


def compare_scenarios(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Each valid request priced at the comparison terms and its own."""
    b = Book(spark, folder, as_of)
    return pricing.compare_scenarios(b.requests, b.accounts, b.terms, b.as_of)


def price_grid(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Every quote each account's sliders reach."""
    b = Book(spark, folder, as_of)
    return pricing.price_grid(b.accounts, b.terms, b.as_of)


def cost_breakdown(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Statement lines of each valid request's quote."""
    b = Book(spark, folder, as_of)
    return pricing.cost_breakdown(pricing.quote_cost(b.requests, b.accounts, b.terms, b.as_of))


def fee_disclosure(spark: SparkSession, folder: str) -> DataFrame:
    """Five fee disclosure lines per account."""
    b = Book(spark, folder)
    return pricing.fee_disclosure(b.accounts, b.terms)


def repayment_calendar(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Days to inflow and end of grace per account."""
    b = Book(spark, folder, as_of)
    return pricing.repayment_calendar(b.accounts, b.terms, b.as_of)


def amount_options(spark: SparkSession, folder: str) -> DataFrame:
    """Four suggested bridge amounts per scheduled debit."""
    return pricing.amount_options(Book(spark, folder).debits)


def activation_decision(spark: SparkSession, folder: str) -> DataFrame:
    """Decision of each valid request: no consent, usage limit or activated."""
    b = Book(spark, folder)
    return activation.activation_decision(b.requests, b.accounts, b.terms)


def activation_receipt(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Receipt of each activated request."""
    b = Book(spark, folder, as_of)
    return activation.activation_receipt(b.requests, b.accounts, b.terms, b.as_of)


def auto_repay_instruction(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Automatic repayment debit of each activated request."""
    b = Book(spark, folder, as_of)
    return activation.auto_repay_instruction(
        activation.activation_receipt(b.requests, b.accounts, b.terms, b.as_of))


def usage_count(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Bridges used in the usage window and bridges remaining, per account."""
    b = Book(spark, folder, as_of)
    return activation.usage_count(b.loans, b.accounts, b.terms, b.as_of)


def enforce_usage_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Activation attempts replayed under the rolling usage limit."""
    b = Book(spark, folder)
    return activation.enforce_usage_limit(b.feed("activation_attempts"), b.accounts, b.terms)


def loan_limit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Loans taken beyond the usage allowance."""
    b = Book(spark, folder)
    return activation.loan_limit_audit(b.loans, b.terms)


def upcoming_debits(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Debits due before each account's next inflow."""
    b = Book(spark, folder, as_of)
    return cashflow.upcoming_debits(b.debits, b.accounts, b.as_of)


def predicted_shortfall(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Shortfall of the balance against debits due before the inflow."""
    b = Book(spark, folder, as_of)
    return cashflow.predicted_shortfall(b.debits, b.accounts, b.as_of)


def projected_balance(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Balance after each upcoming debit."""
    b = Book(spark, folder, as_of)
    return cashflow.projected_balance(b.debits, b.accounts, b.as_of)


def reschedule_suggestions(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Debits that would overdraw, with a date after the inflow."""
    b = Book(spark, folder, as_of)
    return cashflow.reschedule_suggestions(b.debits, b.accounts, b.as_of)


def payee_shortfall_summary(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Upcoming debits and overdrawing debits per payee."""
    b = Book(spark, folder, as_of)
    return cashflow.payee_shortfall_summary(b.debits, b.accounts, b.as_of)


def preapproved_offers(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Pre-approved priced bridge, or the reason not, per account with a shortfall."""
    b = Book(spark, folder, as_of)
    return cashflow.preapproved_offers(b.debits, b.accounts, b.terms, b.as_of)


def daily_shortfall_offers(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Offers with the pinned first uncovered debit, per account with a shortfall."""
    b = Book(spark, folder, as_of)
    return cashflow.shortfall_offers(b.debits, b.accounts, b.terms, b.as_of)


def cashflow_calendar(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Projected closing balance per account for the next 30 days."""
    b = Book(spark, folder, as_of)
    return cashflow.cashflow_calendar(b.debits, b.accounts, b.as_of)


def predict_inflow(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Forecast date and amount of each account's next income."""
    b = Book(spark, folder, as_of)
    return cashflow.predict_inflow(b.income_rows, b.as_of)


def inflow_forecast_accuracy(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Inflow forecasts of the feed against the income that arrived."""
    b = Book(spark, folder, as_of)
    return cashflow.inflow_forecast_accuracy(b.feed("account_snapshots"), b.income_rows, b.as_of)


def low_balance_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose balance is below R500."""
    return insights.low_balance_alerts(Book(spark, folder).accounts)


def spend_vs_last_month(spark: SparkSession, folder: str) -> DataFrame:
    """Category spend per account and month beside the month before."""
    return insights.spend_vs_last_month(Book(spark, folder).spend_rows)


def roundup_savings(spark: SparkSession, folder: str) -> DataFrame:
    """What rounding purchases up to R5 would have saved, per account and month."""
    return insights.roundup_savings(Book(spark, folder).spend_rows)


def savings_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer at which a quarter's savings reach R5,000."""
    return insights.savings_milestones(Book(spark, folder).savings_rows)


def low_prepaid_reminders(spark: SparkSession, folder: str) -> DataFrame:
    """Prepaid meters whose latest reading is under 50 units."""
    return insights.low_prepaid_reminders(Book(spark, folder).feed("meter_readings"))


def merchant_spend_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, purchases and buyers per merchant and month."""
    return insights.merchant_spend_monthly(Book(spark, folder).spend_rows)


def approx_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of spend per category and month."""
    return insights.approx_spend_quantiles(Book(spark, folder).spend_rows)


def approx_distinct_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct devices and accounts signing in per day and town."""
    return insights.approx_distinct_devices(Book(spark, folder).feed("logins"))


def approx_top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Most-bought merchants per month, from a frequent-items sketch."""
    return insights.approx_top_merchants(Book(spark, folder).spend_rows)


def new_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-ins from a device and location new to the account."""
    return insights.new_logins(Book(spark, folder).feed("logins"))


def _settled(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    b = Book(spark, folder, as_of)
    return settlement.settled_loans(b.loans, b.income_rows, b.terms, b.as_of)


def settle_loans(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Repayment, status and actual cost of each loan."""
    b = Book(spark, folder, as_of)
    return settlement.settle_loans(b.loans, b.income_rows, b.terms, b.as_of)


def repayment_notices(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Repayment reminders of each loan."""
    return settlement.repayment_notices(_settled(spark, folder, as_of))


def repayment_cohorts(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Repayment outcomes per month of start and product."""
    return settlement.repayment_cohorts(_settled(spark, folder, as_of))


def interest_income_monthly(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Interest and fees earned per month of repayment and product."""
    return settlement.interest_income_monthly(_settled(spark, folder, as_of))


def book_exposure(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Loans, principal and cost by product and repayment status."""
    return settlement.book_exposure(_settled(spark, folder, as_of))


def journey_state(spark: SparkSession, folder: str) -> DataFrame:
    """Final page, choices and step statuses of each app session."""
    return journey.journey_state(Book(spark, folder).feed("journey_events"))


def journey_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily funnel of app sessions through the flow."""
    return journey.journey_funnel(Book(spark, folder).feed("journey_events"))


def price_requests(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Every loan request priced or rejected with its reason."""
    b = Book(spark, folder, as_of)
    return requests.price_requests(b.requests, b.accounts, b.terms, b.as_of)


def activate_bridges(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Decision and receipt of every valid loan request."""
    b = Book(spark, folder, as_of)
    return requests.activate_bridges(b.requests, b.accounts, b.terms, b.as_of)


def request_funnel_daily(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Requests per day and channel, from rejection reasons through decisions to the amount activated."""
    b = Book(spark, folder, as_of)
    return requests.request_funnel_daily(b.requests, b.accounts, b.terms, b.as_of)


def insight_messages(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Inbox candidates of every message type from the day's account activity."""
    b = Book(spark, folder, as_of)
    month = servicing.last_month(b.as_of)
    return servicing.insight_messages(
        alerts=insights.low_balance_alerts(b.accounts),
        spend_change=insights.spend_vs_last_month(b.spend_rows, month),
        roundups=insights.roundup_savings(b.spend_rows),
        prepaid=insights.low_prepaid_reminders(b.feed("meter_readings")),
        milestones=insights.savings_milestones(b.savings_rows),
        logins=insights.new_logins(b.feed("logins")),
        reschedules=cashflow.reschedule_suggestions(b.debits, b.accounts, b.as_of),
        offers=cashflow.shortfall_offers(b.debits, b.accounts, b.terms, b.as_of),
        as_of=b.as_of,
    )


def account_summary(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """One servicing line per account."""
    b = Book(spark, folder, as_of)
    return servicing.account_summary(
        accounts=b.accounts,
        shortfalls=cashflow.predicted_shortfall(b.debits, b.accounts, b.as_of),
        offers=cashflow.preapproved_offers(b.debits, b.accounts, b.terms, b.as_of),
        usage=activation.usage_count(b.loans, b.accounts, b.terms, b.as_of),
        inflows=cashflow.predict_inflow(b.income_rows, b.as_of),
        settled=settlement.settled_loans(b.loans, b.income_rows, b.terms, b.as_of),
    )


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, repeats, nulls and late rows of each raw feed."""
    b = Book(spark, folder)
    return servicing.feed_quality_report({name: b.feed(name) for name in servicing.CHECKED_FEEDS})


def escalation_risk_scores(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Escalation risk of open loans and today's activations, learned from settled loans."""
    b = Book(spark, folder, as_of)
    settled = settlement.settled_loans(b.loans, b.income_rows, b.terms, b.as_of)
    activated = activation.decided_quotes(b.requests, b.accounts, b.terms, b.as_of).where(
        "decision = 'activated'")
    return models.escalation_risk_scores(settled, activated, b.income_rows, b.terms, b.as_of)


def shortfall_forecast_model(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Probability per account of a shortfall before its next income, learned from past weeks."""
    b = Book(spark, folder, as_of)
    return models.shortfall_forecast(b.feed("account_snapshots"), b.accounts, b.debits, b.income_rows, b.as_of)


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Past states of each account with the time each was valid."""
    return accounts.account_history(Book(spark, folder).feed("account_snapshots"))


def daily_accruals(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """What the bridges of each product earned on each day."""
    b = Book(spark, folder, as_of)
    return lending.daily_accruals(settlement.settled_loans(b.loans, b.income_rows, b.terms, b.as_of), b.terms)


def grace_policy_impact(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Escalations, interest and fees under each grace period from 0 to 14 days."""
    b = Book(spark, folder, as_of)
    return lending.grace_policy_impact(settlement.settled_loans(b.loans, b.income_rows, b.terms, b.as_of), b.terms)


def loans_at_start(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Each bridge with what was known of its account when it was taken, beside how it ended."""
    b = Book(spark, folder, as_of)
    settled = settlement.settled_loans(b.loans, b.income_rows, b.terms, b.as_of)
    return lending.loans_at_start(settled, b.loans, b.feed("account_snapshots"), b.income_rows)


def offer_conversion(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Share of pinned offers that a bridge followed within the offer's term, per day and status."""
    b = Book(spark, folder, as_of)
    return lending.offer_conversion(b.feed("pinned_offers"), b.loans, b.as_of)


def settle_loans_partial(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Balance owed, status and cost of each bridge repaid in parts by several incomes."""
    b = Book(spark, folder, as_of)
    parts = part_payments.payments(b.loans, b.income_rows, b.feed("casual_incomes"), b.as_of)
    return part_payments.settle_loans_partial(b.loans, parts, b.terms, b.as_of)


def late_income_impact(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Shortfalls and offers if everyone's next income came up to two weeks late."""
    b = Book(spark, folder, as_of)
    return outlook.late_income_impact(b.debits, b.accounts, b.terms, b.as_of)


def run_out_dates(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The day on which each account's money runs out before its next income."""
    b = Book(spark, folder, as_of)
    return outlook.run_out_dates(b.accounts, b.debits, b.spend_rows, b.as_of)


def funding_forecast(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Money that the lender pays out and gets back on each of the next 30 days."""
    b = Book(spark, folder, as_of)
    return outlook.funding_forecast(
        cashflow.shortfall_offers(b.debits, b.accounts, b.terms, b.as_of),
        settlement.settled_loans(b.loans, b.income_rows, b.terms, b.as_of), b.accounts, b.terms, b.as_of)


def monthly_statements(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Each account's statement for every past month."""
    b = Book(spark, folder, as_of)
    return outlook.monthly_statements(
        b.transactions, settlement.settled_loans(b.loans, b.income_rows, b.terms, b.as_of), b.feed("account_snapshots"), b.as_of)


def originate_bridges(spark: SparkSession, folder: str) -> DataFrame:
    """Every loan request judged in its turn, on the account as it was and the bridges granted before."""
    b = Book(spark, folder)
    return origination.originate_bridges(
        origination.judged_requests(b.requests, b.feed("account_snapshots"), b.terms))
