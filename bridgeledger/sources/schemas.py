"""Declared schemas of the raw feeds of a bridging-loan book.

Feeds are always read with these schemas, never inferred, so a file that drifts
from its declared schema fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_DT = T.DateType()
_TS = T.TimestampType()
_B = T.BooleanType()


def _schema(*fields):
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


PRODUCT_TERMS = _schema(
    ("product_id", _I), ("product_name", _S), ("interest_rate", _D), ("standard_rate", _D),
    ("grace_days", _I), ("activation_fee_standard", MONEY), ("activations_limit", _I),
    ("usage_window_days", _I), ("min_amount", MONEY), ("amount_step", MONEY),
    ("min_days", _I), ("max_days", _I), ("valid_from", _DT),
)

MESSAGE_TEMPLATES = _schema(
    ("msg_type", _S), ("title", _S), ("subtitle", _S), ("detail", _S), ("icon", _S),
)

ACCOUNT_SNAPSHOTS = _schema(
    ("account_id", _L), ("snapshot_ts", _TS), ("product_id", _I), ("account_number", _S),
    ("holder_name", _S), ("current_balance", MONEY), ("inflow_date", _DT),
    ("predicted_inflow", MONEY), ("buffer_limit", MONEY), ("buffer_available", MONEY),
    ("activations_used", _I), ("status", _S),
)

DEBIT_ORDERS = _schema(
    ("debit_id", _L), ("account_id", _L), ("recipient", _S), ("amount", MONEY),
    ("due_date", _DT), ("status", _S), ("created_at", _TS),
)

LOAN_REQUESTS = _schema(
    ("request_id", _L), ("account_id", _L), ("requested_at", _TS), ("amount", MONEY),
    ("days", _I), ("terms_accepted", _B), ("channel", _S), ("received_at", _TS),
)

ACTIVATION_ATTEMPTS = _schema(
    ("attempt_id", _L), ("account_id", _L), ("attempted_at", _TS), ("amount", MONEY),
    ("days", _I), ("terms_accepted", _B), ("received_at", _TS),
)

BRIDGING_LOANS = _schema(
    ("loan_id", _L), ("account_id", _L), ("product_id", _I), ("start_date", _DT),
    ("amount", MONEY), ("days", _I), ("inflow_date", _DT), ("activated_at", _TS),
)

POSTINGS = _schema(
    ("txn_id", _L), ("account_id", _L), ("posted_at", _TS), ("value_date", _DT),
    ("amount", MONEY), ("category", _S), ("merchant", _S), ("description", _S),
    ("channel", _S), ("received_at", _TS),
)

METER_READINGS = _schema(
    ("reading_id", _L), ("account_id", _L), ("meter_id", _S), ("read_at", _TS), ("units", MONEY),
)

LOGINS = _schema(
    ("login_id", _L), ("account_id", _L), ("login_at", _TS), ("device", _S),
    ("location", _S), ("received_at", _TS),
)

INBOX_EVENTS = _schema(
    ("event_id", _L), ("account_id", _L), ("event_time", _TS), ("kind", _S),
    ("msg_type", _S), ("recipient", _S), ("amount", MONEY), ("ref_date", _DT),
    ("received_at", _TS),
)

JOURNEY_EVENTS = _schema(
    ("event_id", _L), ("session_id", _L), ("account_id", _L), ("event_time", _TS),
    ("action", _S), ("arg", _I), ("received_at", _TS),
)

KNOWN_DEVICES = _schema(("known_id", _L), ("account_id", _L), ("device", _S), ("location", _S))

PINNED_OFFERS = _schema(
    ("offer_id", _L), ("account_id", _L), ("offer_date", _DT), ("due_date", _DT),
    ("offer_amount", MONEY), ("offer_days", _I), ("status", _S),
)

CASUAL_INCOMES = _schema(
    ("income_id", _L), ("account_id", _L), ("value_date", _DT), ("amount", MONEY), ("kind", _S),
)

#: Every feed by table name.
FEEDS = {
    "product_terms": PRODUCT_TERMS,
    "message_templates": MESSAGE_TEMPLATES,
    "account_snapshots": ACCOUNT_SNAPSHOTS,
    "debit_orders": DEBIT_ORDERS,
    "loan_requests": LOAN_REQUESTS,
    "activation_attempts": ACTIVATION_ATTEMPTS,
    "bridging_loans": BRIDGING_LOANS,
    "postings": POSTINGS,
    "meter_readings": METER_READINGS,
    "logins": LOGINS,
    "inbox_events": INBOX_EVENTS,
    "journey_events": JOURNEY_EVENTS,
    "known_devices": KNOWN_DEVICES,
    "pinned_offers": PINNED_OFFERS,
    "casual_incomes": CASUAL_INCOMES,
}

#: Identity of a delivered record: rows equal in these columns are re-deliveries.
RECORD_KEYS = {
    "account_snapshots": ["account_id", "snapshot_ts"],
    "debit_orders": ["debit_id"],
    "loan_requests": ["request_id"],
    "activation_attempts": ["attempt_id"],
    "bridging_loans": ["loan_id"],
    "postings": ["txn_id"],
    "meter_readings": ["reading_id"],
    "logins": ["login_id"],
    "inbox_events": ["event_id"],
    "journey_events": ["event_id"],
    "product_terms": ["product_id"],
    "message_templates": ["msg_type"],
    "known_devices": ["known_id"],
    "pinned_offers": ["offer_id"],
    "casual_incomes": ["income_id"],
}

#: Event-time column of each event feed.
EVENT_TIME = {
    "account_snapshots": "snapshot_ts",
    "debit_orders": "created_at",
    "loan_requests": "requested_at",
    "activation_attempts": "attempted_at",
    "bridging_loans": "activated_at",
    "postings": "posted_at",
    "meter_readings": "read_at",
    "logins": "login_at",
    "inbox_events": "event_time",
    "journey_events": "event_time",
}
