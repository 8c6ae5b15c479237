"""Replay of app sessions through the amount, term, disclosure and review pages.

The flow is a small state machine: page 0 (inbox), 1 (amount), 2 (term),
3 (disclosure), 4 (review).  Each click moves the page or sets a value, and what
a click does depends on the page it lands on, so a session is replayed as an
ordered fold.

The fold is not handed whole to one task.  What a run of clicks does depends only
on the page and consent it starts from (ten control states); amount and term are
overwritten, activations add up and the highest page is a maximum.  So each run
of clicks is summarised, once for every control state, as ten end states, and two
consecutive summaries compose into one.  Clicks are summarised per (session,
minute), minutes are composed per (session, day) and days per session, each with
Spark's ``aggregate`` higher-order function inside the JVM.  No group holds more
than a minute's clicks, the 1,440 minutes of a day or the days of the history,
however many clicks one session has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgeledger.functions.dates import utc_date
from bridgeledger.functions.text import norm_key
from bridgeledger.operators.pricing import DEFAULT_AMOUNT, DEFAULT_DAYS

#: Pages of the flow, in order.
PAGES = ("inbox", "amount", "term", "disclosure", "review")
STEPS = 4


def _replay(state: Column, e: Column) -> Column:
    page, action, arg = state["page"], e["action"], e["arg"]

    def on(p: int, a: str) -> Column:
        return (page == p) & (action == a)

    new_page = (
        F.when(on(0, "continue"), 1)
        .when(on(1, "continue"), 2).when(on(1, "back"), 0)
        .when(on(2, "continue"), 3).when(on(2, "back"), 1)
        .when(on(3, "continue"), 4).when(on(3, "back"), 2)
        .when(on(4, "back"), 3).when(on(4, "decline"), 0)
        .otherwise(page)
    )
    has_arg = arg.isNotNull()
    return F.struct(
        new_page.alias("page"),
        F.when(on(1, "set_amount") & has_arg, arg).otherwise(state["amount"]).alias("amount"),
        F.when(on(2, "set_days") & has_arg, arg).otherwise(state["days"]).alias("days"),
        F.when(on(4, "set_terms") & has_arg, arg == 1).otherwise(state["consent"]).alias("consent"),
        (state["activations"] + F.when(on(4, "activate") & state["consent"], 1).otherwise(0)).alias("activations"),
        F.greatest(state["reached"], new_page).alias("reached"),
    )


#: Control states of a summary: (page, consent), stored at index page * 2 + consent.
CONTROL_STATES = [(p, c) for p in range(len(PAGES)) for c in (False, True)]


def _identity() -> Column:
    """Summary of no clicks: every control state ends where it starts, nothing set."""
    return F.array(*[
        F.struct(F.lit(p).alias("page"), F.lit(None).cast("int").alias("amount"),
                 F.lit(None).cast("int").alias("days"), F.lit(c).alias("consent"),
                 F.lit(0).alias("activations"), F.lit(-1).alias("reached"))
        for p, c in CONTROL_STATES])


def _after(summary: Column, click: Column) -> Column:
    """``summary`` extended by one more click."""
    return F.transform(summary, lambda x: _replay(x, click))


def _then(first: Column, second: Column) -> Column:
    """Summary of the clicks of ``first`` followed by those of ``second``."""
    def one(a: Column) -> Column:
        b = F.get(second, a["page"] * 2 + a["consent"].cast("int"))
        return F.struct(
            b["page"].alias("page"), F.coalesce(b["amount"], a["amount"]).alias("amount"),
            F.coalesce(b["days"], a["days"]).alias("days"), b["consent"].alias("consent"),
            (a["activations"] + b["activations"]).alias("activations"),
            F.greatest(a["reached"], b["reached"]).alias("reached"),
        )
    return F.transform(first, one)


def _compose(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Per ``keys``, the summaries ``_s`` of ``df`` composed in ``order``."""
    return df.groupBy(*keys).agg(
        F.min("account_id").alias("account_id"), F.min("_first").alias("_first"),
        F.array_sort(F.collect_list(F.struct(order, "_s"))).alias("_parts"),
    ).select(*keys, "account_id", "_first",
             F.aggregate("_parts", _identity(), lambda acc, part: _then(acc, part["_s"])).alias("_s"))


def replay_sessions(journey_events: DataFrame) -> DataFrame:
    """Final state of every session: page, amount, days, consent, activations, the highest page
    reached and the UTC date of its first click."""
    # Repeated deliveries are exact copies with the same session and minute, so the
    # per-minute set drops them without a shuffle of the clicks by event id.
    clicks = journey_events.select(
        "session_id", "account_id", "event_time", "event_id",
        norm_key("action").alias("action"), F.col("arg").cast("int").alias("arg"),
        F.date_trunc("minute", "event_time").alias("_minute"),
        F.date_trunc("day", "event_time").alias("_day"))
    per_minute = clicks.groupBy("session_id", "_day", "_minute").agg(
        F.min("account_id").alias("account_id"),
        F.min("event_time").alias("_first"),
        F.array_sort(F.collect_set(F.struct("event_time", "event_id", "action", "arg"))).alias("_clicks"),
    ).select("session_id", "_day", "_minute", "account_id", "_first",
             F.aggregate("_clicks", _identity(), _after).alias("_s"))
    per_day = _compose(per_minute, ["session_id", "_day"], "_minute")
    per_session = _compose(per_day, ["session_id"], "_day")
    end = F.get("_s", 0)
    return per_session.select(
        "session_id", "account_id", utc_date("_first").alias("session_date"),
        end["page"].alias("page"),
        F.coalesce(end["amount"], F.lit(DEFAULT_AMOUNT)).alias("amount"),
        F.coalesce(end["days"], F.lit(DEFAULT_DAYS)).alias("days"),
        end["consent"].alias("consent"), end["activations"].alias("activations"),
        F.greatest(F.lit(0), end["reached"]).alias("reached"),
    )


def _step(k: int) -> Column:
    page = F.col("page")
    return F.when(page > k, "completed").when(page == k, "active").otherwise("pending").alias(f"step{k}")


def journey_state(journey_events: DataFrame) -> DataFrame:
    """Each session's final page, amount, term, consent, activations and step statuses."""
    return replay_sessions(journey_events).select(
        "session_id", "account_id", "page", "amount", "days",
        F.col("consent").alias("terms_accepted"), "activations", *[_step(k) for k in range(1, STEPS + 1)],
    )


def journey_funnel(journey_events: DataFrame) -> DataFrame:
    """Per day of a session's first click: sessions, sessions reaching each page, and activating."""
    s = replay_sessions(journey_events)
    reached = F.col("reached")
    return s.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(reached >= 1).alias("reached_amount"),
        F.count_if(reached >= 2).alias("reached_term"),
        F.count_if(reached >= 3).alias("reached_disclosure"),
        F.count_if(reached >= 4).alias("reached_review"),
        F.count_if(F.col("activations") > 0).alias("activated"),
    )
