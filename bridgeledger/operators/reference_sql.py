"""Reference SQL (DuckDB dialect) stating what the batch reports return.

Each constant is an independent statement of a report over the raw feeds,
registered as views under their table names.  The test suite runs it in DuckDB
and compares the result with the Spark operator; ``render`` fills in the
valuation date.  These statements are specifications, not the implementation:
they favour clarity over speed.
"""

from __future__ import annotations

from datetime import date


def render(sql: str, as_of: date) -> str:
    """Fill the valuation date into a reference statement."""
    return sql.replace("{as_of}", f"DATE '{as_of.isoformat()}'")


# Shared views: cleaned feeds, as common table expressions.
_TRIM = r"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


ACCOUNTS_CTE = f"""
accounts AS (
  SELECT account_id, snapshot_ts, product_id, account_number, current_balance, inflow_date,
         predicted_inflow, buffer_limit, buffer_available, activations_used,
         lower({_trim('status')}) AS status
  FROM account_snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY snapshot_ts DESC) = 1
)"""

TRANSACTIONS_CTE = f"""
transactions AS (
  SELECT txn_id, account_id, posted_at, value_date, amount,
         lower({_trim('category')}) AS category, {_trim('merchant')} AS merchant,
         description, channel
  FROM (SELECT * FROM postings QUALIFY row_number() OVER (PARTITION BY txn_id) = 1)
  WHERE amount IS NOT NULL
)"""

DEBITS_CTE = f"""
debit_clean AS (
  SELECT debit_id, account_id,
         regexp_replace({_trim('recipient')}, '[\\s\\p{{Z}}]+', ' ', 'g') AS recipient,
         lower(regexp_replace({_trim('recipient')}, '[\\s\\p{{Z}}]+', ' ', 'g')) AS payee_key,
         amount, due_date, lower({_trim('status')}) AS status, created_at
  FROM (SELECT * FROM debit_orders QUALIFY row_number() OVER (PARTITION BY debit_id) = 1)
),
debits AS (
  SELECT * FROM debit_clean WHERE status = 'scheduled' AND amount IS NOT NULL
)"""

VALID_CTE = """
req AS (
  SELECT request_id, account_id,
         CAST(coalesce(amount, 1250) AS DECIMAL(18,2)) AS amount,
         CAST(coalesce(days, 7) AS INTEGER) AS days,
         coalesce(terms_accepted, false) AS terms_accepted
  FROM (SELECT * FROM loan_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
),
checked AS (
  SELECT r.*, a.current_balance, a.inflow_date, a.predicted_inflow, a.buffer_limit,
         a.activations_used, t.*,
         CASE WHEN r.amount < t.min_amount OR r.amount > a.buffer_limit THEN 'amount_range'
              WHEN r.amount % t.amount_step <> 0 THEN 'amount_step'
              WHEN r.days < t.min_days OR r.days > t.max_days THEN 'days_range'
              ELSE 'ok' END AS status
  FROM req r JOIN accounts a USING (account_id) JOIN product_terms t ON t.product_id = a.product_id
)"""


def quote_sql(amount: str, days: str, as_of: str) -> str:
    """Select-list fragment pricing ``amount`` for ``days`` against inflow_date at ``as_of``."""
    ie = f"date_diff('day', {as_of}, inflow_date)"
    ge = f"({ie} + grace_days)"
    on = f"({days} <= {ge})"
    rate = f"CASE WHEN inflow_date IS NULL THEN NULL WHEN {on} THEN interest_rate ELSE standard_rate END"
    interest = f"(CAST({amount} AS DOUBLE) * pow(1 + ({rate}) / 100.0 / 365.0, {days}) - CAST({amount} AS DOUBLE))"
    fee = f"CAST(CASE WHEN inflow_date IS NULL THEN NULL WHEN {on} THEN 0 ELSE activation_fee_standard END AS DECIMAL(18,2))"

    def tier(a, b, typ):
        return f"CAST(CASE WHEN inflow_date IS NULL THEN NULL WHEN {on} THEN {a} ELSE {b} END AS {typ})"

    return f"""
      {tier("'on_time'", "'escalated'", 'VARCHAR')} AS scenario,
      {rate} AS rate,
      {interest} AS interest,
      {fee} AS activation_fee,
      CAST({amount} AS DOUBLE) + {interest} + CAST({fee} AS DOUBLE) AS total,
      {tier(days, '0', 'INTEGER')} AS days_at_buffer_rate,
      {tier('0', days, 'INTEGER')} AS days_at_standard_rate,
      {tier(f'greatest(0, {days} - {ie})', 'grace_days', 'INTEGER')} AS grace_used,
      {tier('NULL', f'{days} - {ge}', 'INTEGER')} AS days_beyond_grace,
      {tier('NULL', f'{as_of} + CAST({ge} AS INTEGER)', 'DATE')} AS escalation_date"""


VALIDATE_REQUESTS = f"""
WITH {ACCOUNTS_CTE}, {VALID_CTE}
SELECT request_id, account_id, amount, days, terms_accepted, status FROM checked
"""

QUOTE_COST = f"""
WITH {ACCOUNTS_CTE}, {VALID_CTE}
SELECT request_id, account_id, amount, days, inflow_date, {quote_sql('amount', 'days', '{as_of}')}
FROM checked WHERE status = 'ok'
"""

CURRENT_ACCOUNTS = f"""
WITH {ACCOUNTS_CTE}
SELECT * FROM accounts
"""

CLEAN_TRANSACTIONS = f"""
WITH {TRANSACTIONS_CTE}
SELECT * FROM transactions
"""

CLEAN_DEBIT_ORDERS = f"""
WITH {DEBITS_CTE}
SELECT * FROM debit_clean
"""

# --- activation -------------------------------------------------------------

_DECISION = """CASE WHEN NOT terms_accepted THEN 'no_consent'
                 WHEN activations_used >= activations_limit THEN 'usage_limit'
                 ELSE 'activated' END"""

ACTIVATION_DECISION = f"""
WITH {ACCOUNTS_CTE}, {VALID_CTE}
SELECT request_id, account_id, {_DECISION} AS decision FROM checked WHERE status = 'ok'
"""

_QUOTED_CTE = f"""
quoted AS (
  SELECT *, {quote_sql('amount', 'days', '{as_of}')} FROM checked WHERE status = 'ok'
)"""

ACTIVATION_RECEIPT = f"""
WITH {ACCOUNTS_CTE}, {VALID_CTE}, {_QUOTED_CTE}
SELECT request_id, account_id, CAST(current_balance + amount AS DECIMAL(18,2)) AS new_balance,
       CAST(activations_used + 1 AS INTEGER) AS new_activations_used, inflow_date AS repay_date,
       total AS repay_total, escalation_date
FROM quoted WHERE {_DECISION} = 'activated'
"""

AUTO_REPAY_INSTRUCTION = f"""
WITH {ACCOUNTS_CTE}, {VALID_CTE}, {_QUOTED_CTE}
SELECT request_id, account_id, inflow_date AS debit_date, total AS debit_amount
FROM quoted WHERE {_DECISION} = 'activated'
"""

USAGE_COUNT = f"""
WITH {ACCOUNTS_CTE}
SELECT a.account_id, count(l.loan_id) AS used,
       greatest(0, t.activations_limit - count(l.loan_id)) AS remaining
FROM accounts a JOIN product_terms t ON t.product_id = a.product_id
LEFT JOIN bridging_loans l ON l.account_id = a.account_id
  AND date_diff('day', l.start_date, {{as_of}}) >= 0
  AND date_diff('day', l.start_date, {{as_of}}) < t.usage_window_days
GROUP BY a.account_id, t.activations_limit
"""

LOAN_LIMIT_AUDIT = """
SELECT l.loan_id, l.account_id, l.start_date, count(*) AS prior_loans
FROM bridging_loans l
JOIN product_terms t ON t.product_id = l.product_id
JOIN bridging_loans o ON o.account_id = l.account_id
  AND (o.start_date < l.start_date OR (o.start_date = l.start_date AND o.loan_id < l.loan_id))
  AND date_diff('day', o.start_date, l.start_date) < t.usage_window_days
GROUP BY l.loan_id, l.account_id, l.start_date, t.activations_limit
HAVING count(*) >= t.activations_limit
"""

# --- cash flow ----------------------------------------------------------------

UPCOMING_CTE = """
upcoming AS (
  SELECT d.debit_id, d.account_id, d.recipient, d.payee_key, d.amount, d.due_date,
         a.inflow_date, a.current_balance, a.predicted_inflow
  FROM debits d JOIN accounts a ON a.account_id = d.account_id
  WHERE a.inflow_date IS NOT NULL AND d.due_date >= {as_of} AND d.due_date < a.inflow_date
),
projected AS (
  SELECT *, CAST(current_balance - sum(amount) OVER (PARTITION BY account_id ORDER BY due_date, debit_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS balance_after
  FROM upcoming
),
shortfalls AS (
  SELECT account_id, count(*) AS debit_count, CAST(sum(amount) AS DECIMAL(18,2)) AS due_total,
         any_value(current_balance) AS current_balance,
         CAST(CASE WHEN any_value(current_balance) IS NULL THEN NULL
                   ELSE greatest(0, sum(amount) - any_value(current_balance)) END AS DECIMAL(18,2)) AS shortfall
  FROM upcoming GROUP BY account_id
)"""

_CASHFLOW_WITH = f"WITH {ACCOUNTS_CTE}, {DEBITS_CTE}, {UPCOMING_CTE}"

UPCOMING_DEBITS = f"""
{_CASHFLOW_WITH}
SELECT debit_id, account_id, recipient, amount, due_date, inflow_date,
       'Upcoming debit order' AS flagged_reason
FROM upcoming
"""

PREDICTED_SHORTFALL = f"""
{_CASHFLOW_WITH}
SELECT * FROM shortfalls
"""

PROJECTED_BALANCE = f"""
{_CASHFLOW_WITH}
SELECT debit_id, account_id, due_date, amount, balance_after FROM projected
"""

RESCHEDULE_SUGGESTIONS = f"""
{_CASHFLOW_WITH}
SELECT debit_id, account_id, recipient, due_date, balance_after, CAST(inflow_date + 1 AS DATE) AS proposed_date
FROM projected WHERE balance_after < 0
"""

PAYEE_SHORTFALL_SUMMARY = f"""
{_CASHFLOW_WITH}
SELECT payee_key, count(*) AS debits, count(DISTINCT account_id) AS accounts,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount,
       count(*) FILTER (WHERE balance_after < 0) AS at_risk
FROM projected GROUP BY payee_key
"""

_OFFERS_CTE = f"""
offer_base AS (
  SELECT s.account_id, s.shortfall, a.inflow_date, a.predicted_inflow, a.buffer_limit,
         a.activations_used, t.interest_rate, t.standard_rate, t.grace_days,
         t.activation_fee_standard, t.activations_limit,
         CAST(greatest(t.min_amount, ceil(s.shortfall / t.amount_step) * t.amount_step) AS DECIMAL(18,2)) AS offer_amount,
         CAST(least(t.max_days, greatest(t.min_days, date_diff('day', {{as_of}}, a.inflow_date))) AS INTEGER) AS offer_days
  FROM shortfalls s JOIN accounts a ON a.account_id = s.account_id
  JOIN product_terms t ON t.product_id = a.product_id
  WHERE s.shortfall > 0
),
offer_priced AS (
  SELECT *, {quote_sql('offer_amount', 'offer_days', '{as_of}')} FROM offer_base
),
offers AS (
  SELECT account_id, shortfall, offer_amount, offer_days, scenario, total,
         CASE WHEN activations_used >= activations_limit THEN 'usage_limit'
              WHEN offer_amount > buffer_limit THEN 'over_limit'
              WHEN predicted_inflow IS NULL OR predicted_inflow < total THEN 'inflow_too_small'
              ELSE 'approved' END AS status
  FROM offer_priced
)"""

PREAPPROVED_OFFERS = f"""
{_CASHFLOW_WITH}, {_OFFERS_CTE}
SELECT * FROM offers
"""

DAILY_SHORTFALL_OFFERS = f"""
{_CASHFLOW_WITH}, {_OFFERS_CTE},
pinned AS (
  SELECT account_id, debit_id, recipient, amount AS debit_amount, due_date FROM upcoming
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY due_date, debit_id) = 1
)
SELECT o.account_id, p.debit_id, p.recipient, p.debit_amount, p.due_date, o.shortfall,
       o.offer_amount, o.offer_days, o.total, o.status
FROM offers o JOIN pinned p ON p.account_id = o.account_id
"""

CASHFLOW_CALENDAR = f"""
WITH {ACCOUNTS_CTE}, {DEBITS_CTE},
cal AS (
  SELECT a.account_id, a.current_balance, a.inflow_date, a.predicted_inflow,
         CAST({{as_of}} + CAST(r.k AS INTEGER) AS DATE) AS day
  FROM accounts a CROSS JOIN range(30) r(k) WHERE a.current_balance IS NOT NULL
),
due AS (SELECT account_id, due_date AS day, sum(amount) AS debits_due FROM debits GROUP BY 1, 2),
flows AS (
  SELECT c.account_id, c.day, c.current_balance,
         CAST(coalesce(d.debits_due, 0) AS DECIMAL(18,2)) AS debits_due,
         CAST(CASE WHEN c.day = c.inflow_date AND c.predicted_inflow IS NOT NULL THEN c.predicted_inflow ELSE 0 END
              AS DECIMAL(18,2)) AS inflow
  FROM cal c LEFT JOIN due d ON d.account_id = c.account_id AND d.day = c.day
)
SELECT account_id, day, debits_due, inflow,
       CAST(current_balance + sum(inflow - debits_due) OVER w AS DECIMAL(18,2)) AS closing_balance,
       current_balance + sum(inflow - debits_due) OVER w < 0 AS short
FROM flows WINDOW w AS (PARTITION BY account_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

INCOME_DAYS_CTE = """
income_days AS (
  SELECT account_id, value_date, sum(amount) AS day_amount FROM transactions
  WHERE category = 'income' AND value_date <= {as_of} GROUP BY 1, 2
)"""

PREDICT_INFLOW = f"""
WITH {TRANSACTIONS_CTE}, {INCOME_DAYS_CTE},
amounts AS (
  SELECT account_id, day_amount, count(*) OVER (PARTITION BY account_id) AS n,
         row_number() OVER (PARTITION BY account_id ORDER BY day_amount) AS rn,
         max(value_date) OVER (PARTITION BY account_id) AS last_income_date
  FROM income_days
),
gaps AS (
  SELECT account_id, date_diff('day', lag(value_date) OVER (PARTITION BY account_id ORDER BY value_date),
                               value_date) AS gap
  FROM income_days
),
gap_ranked AS (
  SELECT account_id, gap, count(*) OVER (PARTITION BY account_id) AS m,
         row_number() OVER (PARTITION BY account_id ORDER BY gap) AS rn
  FROM gaps WHERE gap IS NOT NULL
),
base AS (
  SELECT a.account_id, a.n, a.last_income_date, a.day_amount, g.gap AS period
  FROM amounts a JOIN gap_ranked g ON g.account_id = a.account_id AND g.rn = CAST(ceil(g.m / 2.0) AS BIGINT)
  WHERE a.n >= 2 AND a.rn = CAST(ceil(a.n / 2.0) AS BIGINT)
)
SELECT account_id, CAST(n AS INTEGER) AS income_days, last_income_date,
       CAST(CASE WHEN period BETWEEN 28 AND 31 THEN NULL ELSE period END AS INTEGER) AS period_days,
       period BETWEEN 28 AND 31 AS period_is_month,
       CASE WHEN period BETWEEN 28 AND 31 THEN
              (SELECT min(CAST(last_income_date + to_months(CAST(k AS INTEGER)) AS DATE)) FROM range(1, 600) r(k)
               WHERE CAST(last_income_date + to_months(CAST(k AS INTEGER)) AS DATE) > {{as_of}})
            ELSE
              (SELECT min(CAST(last_income_date + CAST(k * period AS INTEGER) AS DATE)) FROM range(1, 4000) r(k)
               WHERE CAST(last_income_date + CAST(k * period AS INTEGER) AS DATE) > {{as_of}})
       END AS next_inflow_date,
       CAST(day_amount AS DECIMAL(18,2)) AS next_inflow_amount
FROM base
"""

INFLOW_FORECAST_ACCURACY = f"""
WITH {TRANSACTIONS_CTE}, {INCOME_DAYS_CTE},
snaps AS (
  SELECT DISTINCT account_id, snapshot_ts, inflow_date, predicted_inflow FROM account_snapshots
  WHERE inflow_date IS NOT NULL AND predicted_inflow IS NOT NULL AND inflow_date <= {{as_of}}
),
matched AS (
  SELECT s.*, (SELECT min(d.value_date) FROM income_days d
               WHERE d.account_id = s.account_id
                 AND d.value_date >= CAST(timezone('UTC', s.snapshot_ts) AS DATE)) AS actual_date
  FROM snaps s
)
SELECT m.account_id, m.snapshot_ts, m.inflow_date, m.predicted_inflow, m.actual_date,
       CAST(d.day_amount AS DECIMAL(18,2)) AS actual_amount,
       CAST(date_diff('day', m.inflow_date, m.actual_date) AS INTEGER) AS day_error,
       CAST(d.day_amount - m.predicted_inflow AS DECIMAL(18,2)) AS amount_error
FROM matched m LEFT JOIN income_days d ON d.account_id = m.account_id AND d.value_date = m.actual_date
"""

# --- spending insights and simple alerts --------------------------------------

SPEND_CTE = f"""{TRANSACTIONS_CTE},
spend AS (
  SELECT *, -amount AS size, date_trunc('month', value_date)::DATE AS month
  FROM transactions WHERE amount < 0 AND category IS NOT NULL AND category <> 'savings'
)"""

LOW_BALANCE_ALERTS = f"""
WITH {ACCOUNTS_CTE}
SELECT account_id, current_balance FROM accounts WHERE current_balance < 500
"""

SPEND_VS_LAST_MONTH = f"""
WITH {SPEND_CTE},
m AS (SELECT account_id, category, month, CAST(sum(size) AS DECIMAL(18,2)) AS spend
      FROM spend GROUP BY ALL)
SELECT a.account_id, a.category, a.month, a.spend,
       CAST(coalesce(b.spend, 0) AS DECIMAL(18,2)) AS previous_spend,
       CAST(a.spend - coalesce(b.spend, 0) AS DECIMAL(18,2)) AS change
FROM m a LEFT JOIN m b
  ON a.account_id = b.account_id AND a.category = b.category
 AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

ROUNDUP_SAVINGS = f"""
WITH {SPEND_CTE}
SELECT account_id, month, count(*) AS purchases,
       CAST(sum(ceil(size / 5) * 5 - size) AS DECIMAL(18,2)) AS roundup
FROM spend GROUP BY ALL
"""

SAVINGS_MILESTONES = f"""
WITH {TRANSACTIONS_CTE},
s AS (
  SELECT account_id, txn_id, posted_at, date_trunc('quarter', value_date)::DATE AS quarter_start,
         sum(-amount) OVER (PARTITION BY account_id, date_trunc('quarter', value_date)
                            ORDER BY posted_at, txn_id ROWS UNBOUNDED PRECEDING) AS saved
  FROM transactions WHERE category = 'savings' AND amount < 0
)
SELECT account_id, quarter_start, txn_id, posted_at, CAST(saved AS DECIMAL(18,2)) AS saved
FROM s WHERE saved >= 5000
QUALIFY row_number() OVER (PARTITION BY account_id, quarter_start ORDER BY posted_at, txn_id) = 1
"""

LOW_PREPAID_REMINDERS = """
SELECT meter_id, account_id, reading_id, read_at, units
FROM meter_readings WHERE units IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY read_at DESC, reading_id DESC) = 1
   AND units < 50
"""

MERCHANT_SPEND_MONTHLY = f"""
WITH {SPEND_CTE}
SELECT lower(merchant) AS merchant, month, count(*) AS purchases,
       count(DISTINCT account_id) AS accounts, CAST(sum(size) AS DECIMAL(18,2)) AS spend
FROM spend GROUP BY ALL
"""

NEW_LOGINS = f"""
WITH l AS (
  SELECT login_id, account_id, login_at, device, lower({_trim('location')}) AS location
  FROM logins
),
firsts AS (
  SELECT * FROM l
  QUALIFY row_number() OVER (PARTITION BY account_id, device, location ORDER BY login_at, login_id) = 1
)
SELECT * FROM firsts
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY login_at, login_id) > 1
"""

# --- inbox ---------------------------------------------------------------------

# The throttle as a recursive chain: each accepted message is the first one at
# least 5 s after the previous accepted one, starting 5 s after the clock start,
# for at most 15 messages.
THROTTLE_CTE = f"""
msgs AS (
  SELECT * FROM inbox_events WHERE lower({_trim('kind')}) = 'message'
  QUALIFY row_number() OVER (PARTITION BY event_id) = 1
),
m AS (SELECT event_id, account_id, event_time, epoch_us(event_time) AS t FROM msgs),
chain AS (
  WITH RECURSIVE c(account_id, event_id, t, held) AS (
    SELECT account_id, arg_min(event_id, (t, event_id)), min(t), 1 FROM m
    WHERE t >= epoch_us(TIMESTAMP '2025-08-01 00:00:00') + 5000000 GROUP BY account_id
    UNION ALL
    SELECT c.account_id, arg_min(m.event_id, (m.t, m.event_id)), min(m.t), any_value(c.held) + 1
    FROM c JOIN m ON m.account_id = c.account_id AND m.t >= c.t + 5000000
    WHERE c.held < 15 GROUP BY c.account_id
  )
  SELECT * FROM c
),
labelled AS (
  SELECT m.event_id, m.account_id, m.event_time,
         CASE WHEN EXISTS (SELECT 1 FROM chain c WHERE c.event_id = m.event_id) THEN 'accepted'
              WHEN (SELECT count(*) FROM chain c WHERE c.account_id = m.account_id
                      AND (c.t, c.event_id) < (m.t, m.event_id)) >= 15 THEN 'full'
              ELSE 'throttled' END AS status,
         CAST((SELECT count(*) FROM chain c WHERE c.account_id = m.account_id
                 AND (c.t, c.event_id) <= (m.t, m.event_id)) AS INTEGER) AS held
  FROM m
)"""

THROTTLE_INBOX = f"""
WITH {THROTTLE_CTE}
SELECT * FROM labelled
"""

UNREAD_COUNT = f"""
WITH {THROTTLE_CTE},
moves AS (
  SELECT event_id, account_id, event_time, 1 AS chg FROM labelled WHERE status = 'accepted'
  UNION ALL
  SELECT event_id, account_id, event_time, -1 FROM (
    SELECT * FROM inbox_events WHERE lower({_trim('kind')}) = 'open'
    QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
),
s AS (
  SELECT *, 1 + sum(chg) OVER w AS s FROM moves
  WINDOW w AS (PARTITION BY account_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING)
),
u AS (
  SELECT *, CAST(s - least(0, min(s) OVER w) AS INTEGER) AS unread FROM s
  WINDOW w AS (PARTITION BY account_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING)
)
SELECT event_id, account_id, event_time, unread, unread > 0 AS badge FROM u
"""

RENDERED_CTE = f"""{THROTTLE_CTE},
rendered AS (
  SELECT x.event_id, x.account_id, x.event_time, lower({_trim('x.msg_type')}) AS msg_type, t.title,
         replace(replace(replace(t.subtitle,
           '{{recipient}}', coalesce(x.recipient, '')),
           '{{amount}}', coalesce('R' || format('{{:,.2f}}', CAST(x.amount AS DOUBLE)), '')),
           '{{date}}', coalesce(strftime(x.ref_date, '%d %b'), '')) AS subtitle,
         t.detail, coalesce(t.icon, 'insight') AS icon, 'Today' AS category, false AS is_read
  FROM msgs x JOIN labelled l ON l.event_id = x.event_id AND l.status = 'accepted'
  LEFT JOIN message_templates t ON lower({_trim('t.msg_type')}) = lower({_trim('x.msg_type')})
),
sections AS (
  SELECT event_id, account_id, CAST(rank AS INTEGER) AS rank,
         CASE WHEN rank <= 3 THEN 'Recent' ELSE 'Earlier' END AS section
  FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY event_time DESC, event_id DESC) AS rank
        FROM rendered)
  WHERE rank <= 6
)"""

RENDER_MESSAGES = f"""
WITH {RENDERED_CTE}
SELECT * FROM rendered
"""

INBOX_SECTIONS = f"""
WITH {RENDERED_CTE}
SELECT * FROM sections
"""

INBOX_FEED = f"""
{_CASHFLOW_WITH}, {_OFFERS_CTE}, {RENDERED_CTE},
pinned AS (
  SELECT account_id, debit_id FROM upcoming
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY due_date, debit_id) = 1
),
items AS (
  SELECT account_id, section, event_id, CAST(NULL AS BIGINT) AS debit_id,
         rank + CASE WHEN section = 'Earlier' THEN 1 ELSE 0 END AS slot FROM sections
  UNION ALL
  SELECT o.account_id, 'Today', NULL, p.debit_id, 3.5 FROM offers o JOIN pinned p USING (account_id)
)
SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY slot) AS INTEGER) AS position,
       section, event_id, debit_id
FROM items
"""

ALERT_VOLUME_DAILY = f"""
WITH {THROTTLE_CTE}
SELECT CAST(l.event_time AS DATE) AS day, coalesce(lower({_trim('x.msg_type')}), 'unknown') AS msg_type,
       count(*) AS candidates, count_if(status = 'accepted') AS accepted,
       count_if(status = 'throttled') AS throttled, count_if(status = 'full') AS "full"
FROM labelled l JOIN msgs x USING (event_id)
GROUP BY ALL
"""

# --- settlement ------------------------------------------------------------------

SETTLED_CTE = f"""{TRANSACTIONS_CTE},
inc AS (SELECT * FROM transactions WHERE category = 'income' AND value_date <= {{as_of}}),
l AS (
  SELECT b.*, t.interest_rate, t.standard_rate, t.grace_days, t.activation_fee_standard
  FROM bridging_loans b JOIN product_terms t USING (product_id) WHERE b.start_date <= {{as_of}}
),
rep AS (
  SELECT l.loan_id, i.value_date AS repaid_on FROM l JOIN inc i
    ON i.account_id = l.account_id AND i.value_date > l.start_date AND i.amount >= l.amount
  QUALIFY row_number() OVER (PARTITION BY l.loan_id ORDER BY i.value_date, i.txn_id) = 1
),
s0 AS (
  SELECT l.*, rep.repaid_on IS NOT NULL AS repaid, coalesce(rep.repaid_on, {{as_of}}) AS end_date
  FROM l LEFT JOIN rep USING (loan_id)
),
s1 AS (SELECT *, CAST(date_diff('day', start_date, end_date) AS INTEGER) AS term_days FROM s0),
settled AS (
  SELECT *, CASE WHEN end_date <= inflow_date THEN 'on_time'
                 WHEN end_date <= inflow_date + grace_days THEN 'grace' ELSE 'escalated' END AS status,
         {quote_sql('amount', 'term_days', 'start_date')}
  FROM s1
)"""

SETTLE_LOANS = f"""
WITH {SETTLED_CTE}
SELECT loan_id, account_id, repaid, end_date, term_days, status, interest, activation_fee, total FROM settled
"""

REPAYMENT_NOTICES = f"""
WITH {SETTLED_CTE},
n AS (
  SELECT loan_id, account_id, start_date, repaid, end_date, 'two_days_before' AS notice,
         CAST(inflow_date - 2 AS DATE) AS notice_date FROM settled
  UNION ALL SELECT loan_id, account_id, start_date, repaid, end_date, 'due_today', inflow_date FROM settled
  UNION ALL SELECT loan_id, account_id, start_date, repaid, end_date, 'grace_started',
                   CAST(inflow_date + 1 AS DATE) FROM settled
  UNION ALL SELECT loan_id, account_id, start_date, repaid, end_date, 'rate_change',
                   CAST(inflow_date + grace_days AS DATE) FROM settled
)
SELECT loan_id, account_id, notice, notice_date FROM n
WHERE notice_date >= start_date AND (NOT repaid OR notice_date <= end_date)
"""

REPAYMENT_COHORTS = f"""
WITH {SETTLED_CTE}
SELECT date_trunc('month', start_date)::DATE AS start_month, product_id, count(*) AS loans,
       count_if(repaid AND status = 'on_time') AS on_time, count_if(repaid AND status = 'grace') AS grace,
       count_if(repaid AND status = 'escalated') AS escalated, count_if(NOT repaid) AS open,
       count_if(repaid) / count(*) AS repaid_share
FROM settled GROUP BY ALL
"""

INTEREST_INCOME_MONTHLY = f"""
WITH {SETTLED_CTE}
SELECT date_trunc('month', end_date)::DATE AS month, product_id, count(*) AS loans,
       CAST(sum(amount) AS DECIMAL(18,2)) AS principal, sum(interest) AS interest,
       CAST(sum(activation_fee) AS DECIMAL(18,2)) AS fees, count_if(status = 'escalated') AS escalated
FROM settled WHERE repaid GROUP BY ALL
"""

BOOK_EXPOSURE = f"""
WITH {SETTLED_CTE}
SELECT product_id, repaid, status, count(*) AS loans, CAST(sum(amount) AS DECIMAL(18,2)) AS principal,
       sum(interest) AS interest, CAST(sum(activation_fee) AS DECIMAL(18,2)) AS fees, sum(total) AS total
FROM settled GROUP BY ALL
"""

# --- app journey -----------------------------------------------------------------

JOURNEY_CTE = f"""
clicks AS (
  SELECT session_id, account_id, event_time, event_id, lower({_trim('action')}) AS action,
         CAST(arg AS INTEGER) AS arg,
         row_number() OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS k
  FROM (SELECT * FROM journey_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
),
replay AS (
  WITH RECURSIVE r(session_id, k, page, amount, days, consent, activations, reached) AS (
    SELECT DISTINCT session_id, 0, 0, 1250, 7, false, 0, 0 FROM clicks
    UNION ALL
    SELECT r.session_id, r.k + 1, n.page,
           CASE WHEN r.page = 1 AND c.action = 'set_amount' AND c.arg IS NOT NULL THEN c.arg ELSE r.amount END,
           CASE WHEN r.page = 2 AND c.action = 'set_days' AND c.arg IS NOT NULL THEN c.arg ELSE r.days END,
           CASE WHEN r.page = 4 AND c.action = 'set_terms' AND c.arg IS NOT NULL THEN c.arg = 1
                ELSE r.consent END,
           r.activations + CASE WHEN r.page = 4 AND c.action = 'activate' AND r.consent THEN 1 ELSE 0 END,
           greatest(r.reached, n.page)
    FROM r JOIN clicks c ON c.session_id = r.session_id AND c.k = r.k + 1,
    LATERAL (SELECT CASE
        WHEN r.page = 0 AND c.action = 'continue' THEN 1
        WHEN r.page = 1 AND c.action = 'continue' THEN 2 WHEN r.page = 1 AND c.action = 'back' THEN 0
        WHEN r.page = 2 AND c.action = 'continue' THEN 3 WHEN r.page = 2 AND c.action = 'back' THEN 1
        WHEN r.page = 3 AND c.action = 'continue' THEN 4 WHEN r.page = 3 AND c.action = 'back' THEN 2
        WHEN r.page = 4 AND c.action = 'back' THEN 3 WHEN r.page = 4 AND c.action = 'decline' THEN 0
        ELSE r.page END AS page) n
  )
  SELECT * FROM r QUALIFY k = max(k) OVER (PARTITION BY session_id)
),
sessions AS (
  SELECT r.*, s.account_id, s.session_date FROM replay r JOIN (
    SELECT session_id, min(account_id) AS account_id, CAST(min(event_time) AS DATE) AS session_date
    FROM clicks GROUP BY 1) s USING (session_id)
)"""


def _step_sql(k: int) -> str:
    return (f"CASE WHEN page > {k} THEN 'completed' WHEN page = {k} THEN 'active' "
            f"ELSE 'pending' END AS step{k}")


JOURNEY_STATE = f"""
WITH {JOURNEY_CTE}
SELECT session_id, account_id, CAST(page AS INTEGER) AS page, CAST(amount AS INTEGER) AS amount,
       CAST(days AS INTEGER) AS days, consent AS terms_accepted, CAST(activations AS INTEGER) AS activations,
       {_step_sql(1)}, {_step_sql(2)}, {_step_sql(3)}, {_step_sql(4)}
FROM sessions
"""

JOURNEY_FUNNEL = f"""
WITH {JOURNEY_CTE}
SELECT session_date, count(*) AS sessions, count_if(reached >= 1) AS reached_amount,
       count_if(reached >= 2) AS reached_term, count_if(reached >= 3) AS reached_disclosure,
       count_if(reached >= 4) AS reached_review, count_if(activations > 0) AS activated
FROM sessions GROUP BY 1
"""

# --- daily request jobs ------------------------------------------------------------

PRICE_REQUESTS = f"""
WITH {ACCOUNTS_CTE}, {VALID_CTE},
q AS (SELECT request_id, status, {quote_sql('amount', 'days', '{as_of}')} FROM checked)
SELECT c.request_id, c.account_id, c.status, c.amount, c.days,
       CASE WHEN c.status = 'ok' THEN q.scenario END AS scenario,
       CASE WHEN c.status = 'ok' THEN q.total END AS total
FROM checked c JOIN q USING (request_id)
"""

ACTIVATE_BRIDGES = f"""
WITH {ACCOUNTS_CTE}, {VALID_CTE}, {_QUOTED_CTE.strip()},
decided AS (SELECT *, {_DECISION} AS decision FROM quoted)
SELECT request_id, account_id, decision,
       CASE WHEN decision = 'activated' THEN CAST(current_balance + amount AS DECIMAL(18,2)) END AS new_balance,
       CASE WHEN decision = 'activated' THEN CAST(activations_used + 1 AS INTEGER) END AS new_activations_used,
       CASE WHEN decision = 'activated' THEN inflow_date END AS repay_date,
       CASE WHEN decision = 'activated' THEN total END AS repay_total
FROM decided
"""

# --- servicing views ---------------------------------------------------------------

# Requests per UTC day and channel, from rejection reasons to decisions and the amount activated.
REQUEST_FUNNEL_DAILY = f"""
WITH {ACCOUNTS_CTE}, {VALID_CTE},
dated AS (
  SELECT c.*, CAST(r.requested_at AS DATE) AS day, lower({_trim('r.channel')}) AS channel,
         CASE WHEN c.status = 'ok' THEN {_DECISION} END AS decision
  FROM checked c
  JOIN (SELECT request_id, requested_at, channel FROM loan_requests
        QUALIFY row_number() OVER (PARTITION BY request_id) = 1) r USING (request_id)
),
quoted_ok AS (
  SELECT request_id, {quote_sql('amount', 'days', '{as_of}')} FROM checked WHERE status = 'ok'
)
SELECT day, channel, count(*) AS requests,
       count(*) FILTER (WHERE status = 'amount_range') AS amount_range,
       count(*) FILTER (WHERE status = 'amount_step') AS amount_step,
       count(*) FILTER (WHERE status = 'days_range') AS days_range,
       count(*) FILTER (WHERE status = 'ok') AS valid,
       count(*) FILTER (WHERE q.scenario = 'escalated') AS escalating,
       count(*) FILTER (WHERE decision = 'no_consent') AS no_consent,
       count(*) FILTER (WHERE decision = 'usage_limit') AS usage_limit,
       count(*) FILTER (WHERE decision = 'activated') AS activated,
       CAST(coalesce(sum(amount) FILTER (WHERE decision = 'activated'), 0) AS DECIMAL(18,2)) AS activated_amount
FROM dated LEFT JOIN quoted_ok q USING (request_id)
GROUP BY day, channel
"""

INSIGHT_MESSAGES = f"""
SELECT account_id, 'alert' AS msg_type, CAST(NULL AS VARCHAR) AS ref,
       CAST(current_balance AS DECIMAL(18,2)) AS amount FROM ({LOW_BALANCE_ALERTS})
UNION ALL
SELECT account_id, 'insight', category, spend FROM ({SPEND_VS_LAST_MONTH})
WHERE month = date_trunc('month', {{as_of}} - INTERVAL 1 MONTH)::DATE AND change > 0
UNION ALL
SELECT account_id, 'tip', NULL, roundup FROM ({ROUNDUP_SAVINGS})
WHERE month = date_trunc('month', {{as_of}} - INTERVAL 1 MONTH)::DATE AND roundup > 0
UNION ALL
SELECT account_id, 'reminder', meter_id, units FROM ({LOW_PREPAID_REMINDERS})
UNION ALL
SELECT account_id, 'achievement', CAST(txn_id AS VARCHAR), saved FROM ({SAVINGS_MILESTONES})
WHERE quarter_start >= date_trunc('quarter', {{as_of}} - INTERVAL 3 MONTH)::DATE
  AND quarter_start <= date_trunc('quarter', {{as_of}})::DATE
UNION ALL
SELECT account_id, 'security', CAST(login_id AS VARCHAR), NULL FROM ({NEW_LOGINS})
UNION ALL
SELECT account_id, 'suggestion', CAST(debit_id AS VARCHAR), balance_after FROM ({RESCHEDULE_SUGGESTIONS})
UNION ALL
SELECT account_id, 'action', CAST(debit_id AS VARCHAR), debit_amount FROM ({DAILY_SHORTFALL_OFFERS})
"""

ACCOUNT_SUMMARY = f"""
SELECT a.account_id, a.current_balance,
       CAST(CASE WHEN s.account_id IS NULL THEN 0 ELSE s.shortfall END AS DECIMAL(18,2)) AS shortfall,
       o.status AS offer_status, CAST(u.remaining AS BIGINT) AS remaining,
       i.next_inflow_date, CAST(i.next_inflow_amount AS DECIMAL(18,2)) AS next_inflow_amount,
       CAST(coalesce(l.open_loans, 0) AS BIGINT) AS open_loans
FROM ({CURRENT_ACCOUNTS}) a
LEFT JOIN ({PREDICTED_SHORTFALL}) s USING (account_id)
LEFT JOIN ({PREAPPROVED_OFFERS}) o USING (account_id)
LEFT JOIN ({USAGE_COUNT}) u USING (account_id)
LEFT JOIN ({PREDICT_INFLOW}) i USING (account_id)
LEFT JOIN (SELECT account_id, count(*) AS open_loans FROM ({SETTLE_LOANS}) WHERE NOT repaid GROUP BY 1) l
  USING (account_id)
"""


def _quality_sql() -> str:
    from bridgeledger.sources.schemas import EVENT_TIME, FEEDS, RECORD_KEYS
    feeds = ("account_snapshots", "debit_orders", "loan_requests", "activation_attempts", "postings",
             "meter_readings", "logins", "inbox_events", "journey_events")
    parts = []
    for name in feeds:
        cols = [f.name for f in FEEDS[name].fields]
        keys = ", ".join(RECORD_KEYS[name])
        late = (f"count_if(received_at > {EVENT_TIME[name]} + INTERVAL 1 HOUR)"
                if "received_at" in cols else "0")
        for c in cols:
            parts.append(
                f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {name})) AS repeats, "
                f"count_if({c} IS NULL) AS nulls, CAST({late} AS BIGINT) AS late FROM {name}")
    return "\nUNION ALL\n".join(parts)


# Row, repeat, null and late counts of every column of every checked feed.
FEED_QUALITY_REPORT = _quality_sql()

# --- streaming jobs: their final tables equal these statements over the whole feeds --------

STREAM_QUOTES = PRICE_REQUESTS

STREAM_TRANSACTIONS_INGEST = CLEAN_TRANSACTIONS

STREAM_ACCOUNT_STATE = f"""
SELECT account_id, snapshot_ts, product_id, current_balance, inflow_date, predicted_inflow, buffer_limit,
       activations_used, status
FROM ({CURRENT_ACCOUNTS})
"""

STREAM_LOW_PREPAID = LOW_PREPAID_REMINDERS

STREAM_SHORTFALL_OFFERS = f"""
SELECT account_id, debit_id, shortfall, offer_amount, offer_days, total, status FROM ({DAILY_SHORTFALL_OFFERS})
"""

# Alerts with no known devices: every first sign-in of a device and town alerts.
STREAM_ALERTS = f"""
SELECT 'alert' AS alert_type, account_id, CAST(NULL AS BIGINT) AS login_id,
       arg_min(current_balance, snapshot_ts) AS current_balance
FROM account_snapshots WHERE current_balance < 500 GROUP BY account_id
UNION ALL
SELECT 'security', account_id, login_id, NULL
FROM (SELECT account_id, device, lower({_trim('location')}) AS town, arg_min(login_id, (login_at, login_id)) AS login_id
      FROM logins GROUP BY ALL) f
WHERE NOT EXISTS (SELECT 1 FROM known_devices k WHERE k.account_id = f.account_id AND k.device = f.device
                  AND lower({_trim('k.location')}) IS NOT DISTINCT FROM f.town)
"""

# --- pricing views ---------------------------------------------------------------

SIMPLE_INTEREST_QUOTE = f"""
WITH {ACCOUNTS_CTE}, {VALID_CTE}, {_QUOTED_CTE.strip()},
s AS (SELECT *, CAST(amount AS DOUBLE) * rate / 100.0 * days / 365.0 AS simple_interest FROM quoted)
SELECT request_id, scenario, simple_interest,
       CAST(amount AS DOUBLE) + simple_interest + CAST(activation_fee AS DOUBLE) AS simple_total,
       interest AS compound_interest, interest - simple_interest AS gap
FROM s
"""

COMPARE_SCENARIOS = f"""
WITH {ACCOUNTS_CTE}, {VALID_CTE},
terms_of AS (
  SELECT DISTINCT c.*, t.term FROM checked c,
    (SELECT unnest([3, 7, 14, 30]) AS term UNION ALL SELECT NULL) t0,
    LATERAL (SELECT coalesce(t0.term, c.days) AS term) t
  WHERE c.status = 'ok'
),
q AS (SELECT request_id, term, days, {quote_sql('amount', 'term', '{as_of}')} FROM terms_of)
SELECT request_id, CAST(term AS INTEGER) AS days, scenario, interest, total,
       term = days AS is_selected, term = 7 AS is_recommended
FROM q
"""

PRICE_GRID = f"""
WITH {ACCOUNTS_CTE},
g AS (
  SELECT a.account_id, a.inflow_date, t.*,
         CAST(t.min_amount + k * t.amount_step AS DECIMAL(18,2)) AS amount, CAST(d AS INTEGER) AS days
  FROM accounts a JOIN product_terms t USING (product_id),
       range(0, CAST(floor((a.buffer_limit - t.min_amount) / t.amount_step) AS BIGINT) + 1) r(k),
       range(t.min_days, t.max_days + 1) s(d)
  WHERE a.inflow_date IS NOT NULL AND a.buffer_limit >= t.min_amount
)
SELECT account_id, amount, days, scenario, interest, total
FROM (SELECT account_id, amount, days, {quote_sql('amount', 'days', '{as_of}')} FROM g)
"""

COST_BREAKDOWN = f"""
WITH q AS ({QUOTE_COST}),
lines AS (
  SELECT request_id, 1 AS o, 'amount' AS item, CAST(amount AS DOUBLE) AS value, false AS is_warning,
         CAST(NULL AS DATE) AS ref_date FROM q WHERE scenario IS NOT NULL
  UNION ALL SELECT request_id, 2, 'interest', interest, scenario = 'escalated', NULL FROM q WHERE scenario IS NOT NULL
  UNION ALL SELECT request_id, 3, 'rate', rate, scenario = 'escalated', NULL FROM q WHERE scenario IS NOT NULL
  UNION ALL SELECT request_id, 4, 'grace_days_used', grace_used, false, NULL FROM q
            WHERE scenario = 'on_time' AND grace_used > 0
  UNION ALL SELECT request_id, 5, 'activation_fee', CAST(activation_fee AS DOUBLE), scenario = 'escalated', NULL
            FROM q WHERE scenario IS NOT NULL
  UNION ALL SELECT request_id, 6, 'monthly_fee', 0, false, NULL FROM q WHERE scenario = 'on_time'
  UNION ALL SELECT request_id, 6, 'days_beyond_grace', days_beyond_grace, true, NULL FROM q
            WHERE scenario = 'escalated'
  UNION ALL SELECT request_id, 7, 'total', total, scenario = 'escalated',
            CASE WHEN scenario = 'escalated' THEN escalation_date END FROM q WHERE scenario IS NOT NULL
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY o) AS INTEGER) AS line_no,
       item, value, is_warning, ref_date
FROM lines
"""

FEE_DISCLOSURE = f"""
WITH {ACCOUNTS_CTE},
a AS (SELECT a.account_id, t.interest_rate, t.standard_rate FROM accounts a JOIN product_terms t USING (product_id))
SELECT account_id, 1 AS line_no, 'buffer_rate' AS item, interest_rate AS value, CAST(NULL AS VARCHAR) AS note FROM a
UNION ALL SELECT account_id, 2, 'standard_rate', standard_rate, NULL FROM a
UNION ALL SELECT account_id, 3, 'compounding', NULL, 'daily' FROM a
UNION ALL SELECT account_id, 4, 'activation_fee', 0, 'on_time' FROM a
UNION ALL SELECT account_id, 5, 'monthly_fee', 0, NULL FROM a
"""

REPAYMENT_CALENDAR = f"""
WITH {ACCOUNTS_CTE}
SELECT a.account_id, a.inflow_date, CAST(date_diff('day', {{as_of}}, a.inflow_date) AS INTEGER) AS inflow_days,
       CAST(date_diff('day', {{as_of}}, a.inflow_date) + t.grace_days AS INTEGER) AS grace_end_days,
       CAST(a.inflow_date + t.grace_days AS DATE) AS grace_end_date
FROM accounts a JOIN product_terms t USING (product_id) WHERE a.inflow_date IS NOT NULL
"""

AMOUNT_OPTIONS = f"""
WITH {DEBITS_CTE}
SELECT debit_id, 1 AS position, CAST(trunc(amount) AS DECIMAL(18,2)) AS option_amount FROM debits
UNION ALL SELECT debit_id, 2, 1000 FROM debits
UNION ALL SELECT debit_id, 3, 1500 FROM debits
UNION ALL SELECT debit_id, 4, 2000 FROM debits
"""

# The usage limit replayed per account as a recursive chain over consenting attempts in
# (attempted_at, attempt_id) order, keeping the UTC days of accepted attempts.
ENFORCE_USAGE_LIMIT = f"""
WITH {ACCOUNTS_CTE},
att AS (
  SELECT x.attempt_id, x.account_id, x.attempted_at, x.terms_accepted,
         date_diff('day', DATE '1970-01-01', CAST(x.attempted_at AS DATE)) AS day,
         t.activations_limit AS lim, t.usage_window_days AS win
  FROM (SELECT * FROM activation_attempts QUALIFY row_number() OVER (PARTITION BY attempt_id) = 1) x
  JOIN accounts a USING (account_id) JOIN product_terms t USING (product_id)
),
cons AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY attempted_at, attempt_id) AS k
  FROM att WHERE terms_accepted
),
replay AS (
  WITH RECURSIVE r(account_id, k, accepted, attempt_id, outcome) AS (
    SELECT DISTINCT account_id, 0, CAST([] AS BIGINT[]), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR) FROM cons
    UNION ALL
    SELECT r.account_id, r.k + 1,
           CASE WHEN ok THEN list_append(r.accepted, c.day) ELSE r.accepted END,
           c.attempt_id, CASE WHEN ok THEN 'activated' ELSE 'usage_limit' END
    FROM r JOIN cons c ON c.account_id = r.account_id AND c.k = r.k + 1,
    LATERAL (SELECT c.lim > 0 AND len(list_filter(r.accepted, lambda d: c.day - d < c.win)) < c.lim AS ok) o
  )
  SELECT attempt_id, outcome FROM r WHERE k > 0
)
SELECT a.attempt_id, a.account_id, a.attempted_at,
       CASE WHEN NOT a.terms_accepted THEN 'no_consent' ELSE r.outcome END AS outcome
FROM att a LEFT JOIN replay r USING (attempt_id)
"""

ORIGINATE_BRIDGES = f"""
WITH req AS (
  SELECT request_id, account_id, requested_at, CAST(requested_at AS DATE) AS day,
         CAST(coalesce(amount, 1250) AS DECIMAL(18,2)) AS amount, CAST(coalesce(days, 7) AS INTEGER) AS days,
         coalesce(terms_accepted, false) AS terms_accepted
  FROM loan_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
seen AS (
  SELECT r.*, a.product_id, a.inflow_date, a.buffer_limit
  FROM req r ASOF LEFT JOIN account_snapshots a ON a.account_id = r.account_id AND a.snapshot_ts <= r.requested_at
),
checked AS (
  SELECT *, CASE WHEN activations_limit IS NULL THEN 'no_account'
                 WHEN amount < min_amount OR amount > buffer_limit THEN 'amount_range'
                 WHEN amount % amount_step <> 0 THEN 'amount_step'
                 WHEN days < min_days OR days > max_days THEN 'days_range'
                 WHEN NOT terms_accepted THEN 'no_consent' END AS reason
  FROM seen LEFT JOIN product_terms USING (product_id)
),
cand AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY requested_at, request_id) AS k
  FROM checked WHERE reason IS NULL
),
replay AS (
  WITH RECURSIVE r(account_id, k, granted, request_id, outcome) AS (
    SELECT DISTINCT account_id, 0, CAST([] AS DATE[]), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR) FROM cand
    UNION ALL
    SELECT r.account_id, r.k + 1, CASE WHEN ok THEN list_append(r.granted, c.day) ELSE r.granted END,
           c.request_id, CASE WHEN ok THEN 'granted' ELSE 'usage_limit' END
    FROM r JOIN cand c ON c.account_id = r.account_id AND c.k = r.k + 1,
    LATERAL (SELECT len(list_filter(r.granted, lambda d: date_diff('day', d, c.day) < c.usage_window_days))
                    < c.activations_limit AS ok) o
  )
  SELECT request_id, outcome FROM r WHERE k > 0
),
priced AS (SELECT *, {quote_sql('amount', 'days', 'day')} FROM cand)
SELECT c.request_id, c.account_id, c.day, c.amount, c.days, coalesce(c.reason, r.outcome) AS outcome,
       CASE WHEN r.outcome = 'granted' THEN p.inflow_date END AS inflow_date,
       CASE WHEN r.outcome = 'granted' AND p.inflow_date IS NOT NULL THEN p.scenario END AS scenario,
       CASE WHEN r.outcome = 'granted' AND p.inflow_date IS NOT NULL THEN p.total END AS total
FROM checked c LEFT JOIN replay r USING (request_id) LEFT JOIN priced p USING (request_id)
"""

# --- lending review --------------------------------------------------------------

ACCOUNT_HISTORY = f"""
WITH s AS (
  SELECT DISTINCT account_id, snapshot_ts AS valid_from, product_id, account_number, current_balance, inflow_date,
         predicted_inflow, buffer_limit, buffer_available, activations_used, lower({_trim('status')}) AS status
  FROM account_snapshots
),
c AS (
  SELECT *, {{'a': product_id, 'b': account_number, 'c': current_balance, 'd': inflow_date, 'e': predicted_inflow,
             'f': buffer_limit, 'g': buffer_available, 'h': activations_used, 'i': status}} AS state FROM s
),
p AS (
  SELECT * FROM c
  WINDOW w AS (PARTITION BY account_id ORDER BY valid_from)
  QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w
)
SELECT * EXCLUDE (state), lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS valid_to FROM p
"""

DAILY_ACCRUALS = f"""
WITH {SETTLED_CTE},
base AS (
  SELECT loan_id, product_id, start_date, amount, inflow_date, grace_days, interest_rate, standard_rate,
         activation_fee_standard, CAST(unnest(range(0, term_days + 1)) AS INTEGER) AS n
  FROM s1 WHERE term_days > 0
),
cost AS (SELECT *, {quote_sql('amount', 'n', 'start_date')} FROM base),
fixed AS (SELECT * REPLACE (CASE WHEN n = 0 THEN 0 ELSE activation_fee END AS activation_fee) FROM cost),
earned AS (
  SELECT *, interest - lag(interest) OVER w AS i, activation_fee - lag(activation_fee) OVER w AS f
  FROM fixed WINDOW w AS (PARTITION BY loan_id ORDER BY n)
)
SELECT CAST(start_date + n AS DATE) AS day, product_id, count(*) AS loans, CAST(sum(amount) AS DECIMAL(18,2)) AS principal,
       sum(i) AS interest, CAST(sum(f) AS DECIMAL(18,2)) AS fees
FROM earned WHERE n > 0 GROUP BY ALL
"""

GRACE_POLICY_IMPACT = f"""
WITH {SETTLED_CTE},
tried AS (
  SELECT s1.* REPLACE (CAST(g.range AS INTEGER) AS grace_days), s1.grace_days AS own FROM s1, range(0, 15) g
),
priced AS (SELECT *, {quote_sql('amount', 'term_days', 'start_date')} FROM tried)
SELECT product_id, grace_days, count(*) AS loans, count_if(end_date > inflow_date + grace_days) AS escalated,
       sum(interest) AS interest, CAST(sum(activation_fee) AS DECIMAL(18,2)) AS fees, grace_days = own AS is_current
FROM priced GROUP BY product_id, grace_days, own
"""

LOANS_AT_START = f"""
WITH {SETTLED_CTE}
SELECT s.loan_id, s.account_id, s.start_date, a.current_balance, a.buffer_limit,
       date_diff('day', CAST(a.snapshot_ts AS DATE), s.start_date) AS balance_age,
       coalesce((SELECT sum(i.amount) FROM inc i WHERE i.account_id = s.account_id
                 AND date_diff('day', i.value_date, s.start_date) BETWEEN 1 AND 90), 0) AS income_90d,
       (SELECT count(*) FROM settled e WHERE e.account_id = s.account_id
        AND (e.activated_at, e.loan_id) < (s.activated_at, s.loan_id)) AS prior_loans,
       (SELECT count(*) FROM settled e WHERE e.account_id = s.account_id
        AND (e.activated_at, e.loan_id) < (s.activated_at, s.loan_id) AND e.status = 'escalated'
        AND e.inflow_date + e.grace_days < s.start_date) AS prior_escalated,
       s.repaid, s.status
FROM settled s ASOF LEFT JOIN account_snapshots a
  ON a.account_id = s.account_id AND a.snapshot_ts <= s.activated_at
"""

OFFER_CONVERSION = f"""
WITH o AS (
  SELECT DISTINCT offer_id, account_id, offer_date, offer_days, lower({_trim('status')}) AS status
  FROM pinned_offers WHERE offer_date <= {{as_of}}
),
c AS (
  SELECT *, EXISTS (SELECT 1 FROM bridging_loans b WHERE b.account_id = o.account_id AND b.start_date <= {{as_of}}
                    AND b.start_date >= offer_date AND b.start_date < offer_date + offer_days) AS done
  FROM o
)
SELECT offer_date, status, count(*) AS offers, count_if(done) AS converted,
       count_if(NOT done AND offer_date + offer_days > {{as_of}}) AS running, count_if(done) / count(*) AS share
FROM c GROUP BY ALL
"""

# The live inbox ends equal to the batch throttle, with the badge after each accepted message.
STREAM_INBOX = f"""
SELECT t.event_id, t.account_id, t.event_time, t.status, t.held,
       CASE WHEN t.status = 'accepted' THEN u.unread END AS unread
FROM ({THROTTLE_INBOX}) t LEFT JOIN ({UNREAD_COUNT}) u USING (event_id)
"""

# The live usage limit ends equal to the batch replay of all attempts.
STREAM_ACTIVATIONS = ENFORCE_USAGE_LIMIT

# The live session table ends equal to the batch replay.
STREAM_JOURNEY_STATE = f"""
SELECT session_id, account_id, page, amount, days, terms_accepted, activations FROM ({JOURNEY_STATE})
"""

LATE_INCOME_IMPACT = f"""
WITH {ACCOUNTS_CTE}, {DEBITS_CTE},
late AS (
  SELECT a.account_id, a.product_id, a.current_balance, a.predicted_inflow, a.buffer_limit, a.activations_used,
         CAST(a.inflow_date + CAST(d AS INTEGER) AS DATE) AS inflow_date, CAST(d AS INTEGER) AS delay_days
  FROM accounts a, range(15) r(d) WHERE a.inflow_date IS NOT NULL
),
offer_base AS (
  SELECT l.*, t.* EXCLUDE (product_id), s.shortfall,
         CAST(greatest(t.min_amount, ceil(s.shortfall / t.amount_step) * t.amount_step) AS DECIMAL(18,2)) AS offer_amount,
         CAST(least(t.max_days, greatest(t.min_days, date_diff('day', {{as_of}}, l.inflow_date))) AS INTEGER) AS offer_days
  FROM late l JOIN product_terms t USING (product_id)
  JOIN (SELECT l.account_id, l.delay_days, sum(d.amount) - any_value(l.current_balance) AS shortfall
        FROM late l JOIN debits d ON d.account_id = l.account_id AND d.due_date >= {{as_of}} AND d.due_date < l.inflow_date
        GROUP BY ALL) s ON s.account_id = l.account_id AND s.delay_days = l.delay_days AND s.shortfall > 0
),
priced AS (SELECT *, {quote_sql('offer_amount', 'offer_days', '{as_of}')} FROM offer_base),
judged AS (
  SELECT *, activations_used < activations_limit AND offer_amount <= buffer_limit AND predicted_inflow >= total AS approved FROM priced
)
SELECT g.product_id, g.delay_days, count(j.account_id) AS short_accounts,
       CAST(coalesce(sum(j.shortfall), 0) AS DECIMAL(18,2)) AS shortfall, count_if(coalesce(j.approved, false)) AS approved,
       CAST(coalesce(sum(j.offer_amount) FILTER (j.approved), 0) AS DECIMAL(18,2)) AS offered
FROM (SELECT DISTINCT product_id, delay_days FROM late) g LEFT JOIN judged j USING (product_id, delay_days) GROUP BY ALL
"""

RUN_OUT_DATES = f"""
WITH {ACCOUNTS_CTE}, {DEBITS_CTE}, {SPEND_CTE},
daily AS (
  SELECT account_id, CAST(round(sum(size) / 90, 2) AS DECIMAL(18,2)) AS daily_spend FROM spend s
  WHERE {{as_of}} - value_date BETWEEN 1 AND 90 AND NOT EXISTS (
    SELECT 1 FROM debits d WHERE d.account_id = s.account_id
      AND d.payee_key = lower(regexp_replace(s.merchant, '[\\s\\p{{Z}}]+', ' ', 'g')))
  GROUP BY account_id
),
days AS (
  SELECT a.account_id, a.inflow_date, coalesce(y.daily_spend, 0) AS daily_spend, CAST({{as_of}} + CAST(k AS INTEGER) AS DATE) AS day,
         a.current_balance - coalesce(y.daily_spend, 0) * (k + 1) - coalesce((
           SELECT sum(amount) FROM debits d WHERE d.account_id = a.account_id AND d.due_date BETWEEN {{as_of}} AND {{as_of}} + CAST(k AS INTEGER)), 0) AS balance
  FROM accounts a LEFT JOIN daily y USING (account_id), range(400) r(k)
  WHERE a.current_balance IS NOT NULL AND {{as_of}} + CAST(k AS INTEGER) < a.inflow_date
)
SELECT account_id, inflow_date, CAST(daily_spend AS DECIMAL(18,2)) AS daily_spend, min(day) FILTER (balance < 0) AS run_out_date,
       CAST(arg_max(balance, day) AS DECIMAL(18,2)) AS balance_before_inflow
FROM days GROUP BY ALL
"""

FUNDING_FORECAST = f"""
WITH {ACCOUNTS_CTE}, offers AS ({DAILY_SHORTFALL_OFFERS}), {SETTLED_CTE},
owed AS (
  SELECT a.inflow_date AS day, s.* EXCLUDE (scenario, rate, interest, activation_fee, total, term_days, status),
         CAST(date_diff('day', s.start_date, a.inflow_date) AS INTEGER) AS term_days
  FROM settled s JOIN accounts a USING (account_id) WHERE NOT s.repaid AND a.inflow_date >= {{as_of}}
),
repaid AS (SELECT day, total FROM (SELECT *, {quote_sql('amount', 'term_days', 'start_date')} FROM owed)),
flows AS (
  SELECT due_date AS day, offer_amount AS paid_out, 0.0 AS offers_repaid, 0.0 AS loans_repaid FROM offers WHERE status = 'approved'
  UNION ALL SELECT a.inflow_date, 0, o.total, 0 FROM offers o JOIN accounts a USING (account_id) WHERE o.status = 'approved'
  UNION ALL SELECT day, 0, 0, total FROM repaid
),
days AS (
  SELECT CAST({{as_of}} + CAST(k AS INTEGER) AS DATE) AS day, CAST(coalesce(sum(paid_out), 0) AS DECIMAL(18,2)) AS paid_out,
         CAST(coalesce(sum(offers_repaid), 0) AS DOUBLE) AS offers_repaid, CAST(coalesce(sum(loans_repaid), 0) AS DOUBLE) AS loans_repaid
  FROM range(30) r(k) LEFT JOIN flows f ON f.day = {{as_of}} + CAST(k AS INTEGER) GROUP BY k
)
SELECT *, sum(offers_repaid + loans_repaid - CAST(paid_out AS DOUBLE)) OVER (ORDER BY day) AS position FROM days
"""

MONTHLY_STATEMENTS = f"""
WITH {SETTLED_CTE},
moved AS (
  SELECT account_id, value_date AS day, greatest(amount, 0) AS money_in, greatest(-amount, 0) AS money_out,
         0 AS borrowed, 0.0::DOUBLE AS repaid, 0.0::DOUBLE AS interest, 0 AS fees FROM transactions
  UNION ALL SELECT account_id, start_date, 0, 0, amount, 0, 0, 0 FROM settled
  UNION ALL SELECT account_id, end_date, 0, 0, 0, total, interest, activation_fee FROM settled WHERE repaid
),
months AS (
  SELECT account_id, date_trunc('month', day)::DATE AS month, CAST(sum(money_in) AS DECIMAL(18,2)) AS money_in,
         CAST(sum(money_out) AS DECIMAL(18,2)) AS money_out, CAST(sum(borrowed) AS DECIMAL(18,2)) AS borrowed,
         sum(repaid) AS repaid, sum(interest) AS interest, CAST(sum(fees) AS DECIMAL(18,2)) AS fees
  FROM moved WHERE day < date_trunc('month', {{as_of}}) GROUP BY ALL
)
SELECT m.*, (SELECT arg_max_null(current_balance, snapshot_ts) FROM account_snapshots s
             WHERE s.account_id = m.account_id AND s.snapshot_ts < m.month + INTERVAL 1 MONTH) AS closing_balance
FROM months m
"""

DELIVER_MESSAGES = f"""
WITH facts AS ({INSIGHT_MESSAGES}), {THROTTLE_CTE},
older AS (
  SELECT l.account_id, lower({_trim('e.msg_type')}) AS msg_type, l.event_id, l.event_time
  FROM labelled l JOIN msgs e USING (event_id) WHERE l.status = 'accepted' AND l.event_time < {{as_of}}
),
ranked AS (
  SELECT account_id, msg_type, ref, row_number() OVER (PARTITION BY account_id ORDER BY list_position(
           ['security', 'alert', 'suggestion', 'reminder', 'achievement', 'insight', 'tip'], msg_type), ref) AS place
  FROM facts WHERE msg_type <> 'action'
),
items AS (
  SELECT account_id, msg_type, NULL::BIGINT AS event_id, ref, 0 AS old, place, NULL::TIMESTAMP AS event_time FROM ranked r
  WHERE place + (SELECT count(*) FROM older o WHERE o.account_id = r.account_id) <= 15
  UNION ALL SELECT account_id, msg_type, event_id, NULL, 1, 0, event_time FROM older
),
listed AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY old, place, event_time DESC, event_id DESC) AS slot FROM items
),
shown AS (
  SELECT account_id, slot, CASE WHEN slot <= 3 THEN 'Recent' ELSE 'Earlier' END AS section, msg_type, event_id, ref FROM listed WHERE slot <= 6
  UNION ALL SELECT account_id, 3.5, 'Today', msg_type, NULL, ref FROM facts WHERE msg_type = 'action'
)
SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY slot) AS INTEGER) AS position, section, msg_type, event_id, ref
FROM shown
"""
