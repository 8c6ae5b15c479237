"""The streaming jobs: each reads a feed as it arrives and keeps its result table current.

Every job keeps its progress and state in a checkpoint folder, so a restarted job
resumes where it stopped.  Output is written exactly once: either by Spark's file
sink (append-only tables, committed through its metadata log) or by micro-batch
writes into ``batch_id`` partitions that a replayed batch overwrites (keyed
tables, see ``bridgeledger.streaming.tables``).  Repeated deliveries are dropped
by id within the allowed delay with ``dropDuplicatesWithinWatermark``.

``trigger`` is passed to ``DataStreamWriter.trigger``: by default the jobs run
continuously; ``{"availableNow": True}`` processes what has arrived and stops.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from bridgeledger.functions.dates import as_date, day_index, month_start, utc_date
from bridgeledger.functions.text import norm_key
from bridgeledger.operators import accounts as acc
from bridgeledger.operators import cashflow
from bridgeledger.operators.inbox import DEFAULT_START
from bridgeledger.operators.pricing import DEFAULT_AMOUNT, DEFAULT_DAYS, with_terms
from bridgeledger.operators.requests import price_requests
from bridgeledger.sources.feeds import is_folder, table_path
from bridgeledger.sources.schemas import FEEDS, MONEY
from bridgeledger.streaming import folds
from bridgeledger.streaming.tables import COMPACT_EVERY, DELETED, compact, lookup, read_keyed, write_batch

#: Largest lateness of an event behind the newest one seen.
DEFAULT_DELAY = "4 days"


def feed_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                files: str | None = None) -> DataFrame:
    """Stream of feed ``name``: Parquet files arriving in ``folder`` (a path or a glob of folders)
    whose names match ``files``, by default ``name*.parquet``.

    Without ``files``, a feed stored as a folder ``name.parquet`` is streamed from the files in that
    folder, whatever their names: the same ones that a batch report reads."""
    reader = spark.readStream.schema(FEEDS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files is None and is_folder(spark, table_path(folder, name)):
        return reader.parquet(table_path(folder, name))
    return reader.option("pathGlobFilter", files or f"{name}*.parquet").parquet(folder)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


#: State in RocksDB, with one bound on its memory for all partitions of an executor.
ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on the executors' disks instead of in their heap.

    A stream takes the session's settings when it starts, so they are put back afterwards."""
    before = {k: spark.conf.get(k, None) for k in ON_DISK}
    try:
        for k, v in ON_DISK.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _to_files(df: DataFrame, path: str, checkpoint: str, trigger, partition_by=None) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _start(w.outputMode("append"), trigger)


def _write_keyed(rows: DataFrame, path: str, batch_id: int, key: list[str], order: list[str]) -> None:
    write_batch(rows, path, batch_id)
    if (batch_id + 1) % COMPACT_EVERY == 0:
        compact(rows.sparkSession, path, batch_id, key, order)


def _to_keyed(df: DataFrame, path: str, checkpoint: str, trigger, transform, key: list[str],
              order: list[str]) -> StreamingQuery:
    def each(batch: DataFrame, batch_id: int) -> None:
        _write_keyed(transform(batch), path, batch_id, key, order)
    w = df.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _start(w, trigger)


def _dedupe(df: DataFrame, event_time: str, key: list[str], delay: str) -> DataFrame:
    return df.withWatermark(event_time, delay).dropDuplicatesWithinWatermark(key)


# --- stateless and deduplicating jobs ------------------------------------------------

def start_quotes(requests: DataFrame, accounts: DataFrame, terms: DataFrame, as_of, path: str,
                 checkpoint: str, delay: str = DEFAULT_DELAY, trigger=None) -> StreamingQuery:
    """Price each request once, when first seen, against static accounts and terms; append quotes.

    The accounts are worked out once, when the stream starts."""
    deduped = _dedupe(requests, "requested_at", ["request_id"], delay)
    return _to_files(price_requests(deduped, lookup(accounts, "accounts"), terms, as_of, dedupe=False), path, checkpoint, trigger)


def start_transactions_ingest(postings: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str,
                              delay: str = DEFAULT_DELAY, trigger=None) -> list[StreamingQuery]:
    """Load postings once each into the clean table (partitioned by month) and the quarantine.

    Copies of a txn_id are exact, so postings are told apart before the de-duplication and each table's
    stream remembers only its own ids.  Those of a whole delay can be more than memory holds; they are kept on disk."""
    def rows(of: Column) -> DataFrame:
        return acc.normalise_transactions(_dedupe(postings.where(of), "posted_at", ["txn_id"], delay), repeats=False)
    clean = rows(F.col("amount").isNotNull()).withColumn("month", month_start("value_date"))
    held = rows(F.col("amount").isNull())
    with _state_on_disk(postings.sparkSession):
        return [
            _to_files(clean, clean_path, f"{checkpoint}/clean", trigger, ["month"]),
            _to_files(held, quarantine_path, f"{checkpoint}/quarantine", trigger),
        ]


def read_clean_transactions(spark: SparkSession, clean_path: str) -> DataFrame:
    return spark.read.parquet(clean_path).select(*acc.TRANSACTION_COLUMNS)


ACCOUNT_STATE_COLUMNS = ["account_id", "snapshot_ts", "product_id", "current_balance", "inflow_date",
                         "predicted_inflow", "buffer_limit", "activations_used", "status"]
#: Key and order of the keyed tables.
ACCOUNT_STATE_KEY = ["account_id"], ["snapshot_ts"]
PREPAID_KEY = ["meter_id"], ["read_at", "reading_id"]
JOURNEY_KEY = ["session_id"], ["seq"]


def start_account_state(snapshots: DataFrame, path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Merge the account change feed into a table keyed by account: the newest snapshot wins,
    whatever order snapshots arrive in."""
    def newest(batch: DataFrame) -> DataFrame:
        return acc.current_accounts(batch).select(*ACCOUNT_STATE_COLUMNS)
    return _to_keyed(snapshots, path, checkpoint, trigger, newest, *ACCOUNT_STATE_KEY)


def read_account_state(spark: SparkSession, path: str) -> DataFrame:
    return read_keyed(spark, path, *ACCOUNT_STATE_KEY).select(*ACCOUNT_STATE_COLUMNS)


PREPAID_COLUMNS = ["meter_id", "account_id", "reading_id", "read_at", "units"]


def start_low_prepaid(readings: DataFrame, path: str, checkpoint: str, delay: str = DEFAULT_DELAY,
                      trigger=None) -> StreamingQuery:
    """Keep the latest reading of every meter; the table view keeps meters below the threshold."""
    def latest(batch: DataFrame) -> DataFrame:
        return (
            batch.where(F.col("units").isNotNull()).groupBy("meter_id")
            .agg(F.max_by(F.struct(*PREPAID_COLUMNS[1:]), F.struct("read_at", "reading_id")).alias("_r"))
            .select("meter_id", *[F.col(f"_r.{c}").alias(c) for c in PREPAID_COLUMNS[1:]])
        )
    deduped = _dedupe(readings, "read_at", ["reading_id"], delay)
    return _to_keyed(deduped, path, checkpoint, trigger, latest, *PREPAID_KEY)


def read_low_prepaid(spark: SparkSession, path: str, threshold: float = 50.0) -> DataFrame:
    """Meters whose latest reading is below ``threshold``; a meter that rose to it has left."""
    latest = read_keyed(spark, path, *PREPAID_KEY)
    return latest.where(F.col("units") < F.lit(threshold).cast(MONEY)).select(*PREPAID_COLUMNS)


def alert_outcomes(snapshots: DataFrame, logins: DataFrame, known: DataFrame, threshold: float = 500.0,
                   delay: str = DEFAULT_DELAY) -> DataFrame:
    """Streaming alerts, each once: 'alert' for an account's first balance below ``threshold``, and 'security' for the
    first sign-in from a device and location that the static table ``known`` doesn't list.

    Rows without an account carry no fact; they only move the watermark (a heartbeat).  The fold skips them: a
    filter here would be pushed down to where the watermark doesn't see them."""
    columns = ["alert_type", "account_id", "device", "location", "event_time", "login_id", "current_balance"]
    none = F.lit(None)
    low = (
        snapshots.withWatermark("snapshot_ts", delay)
        .where(F.col("account_id").isNull() | (F.col("current_balance") < F.lit(threshold).cast(MONEY)))
        .select(F.lit("alert").alias("alert_type"), "account_id", none.cast("string").alias("device"),
                none.cast("string").alias("location"), F.col("snapshot_ts").alias("event_time"), none.cast("long").alias("login_id"),
                F.col("current_balance").cast(MONEY).alias("current_balance"))
    )
    place = ["account_id", "device", norm_key("location").alias("location")]
    listed = known.select(*place).distinct().withColumn("_known", F.lit(True)).alias("k")
    ins = logins.withWatermark("login_at", delay).select("login_at", "login_id", *place).alias("f")
    same = ((F.col("f.account_id") == F.col("k.account_id")) & F.col("f.device").eqNullSafe(F.col("k.device"))
            & F.col("f.location").eqNullSafe(F.col("k.location")))
    new = (
        ins.join(listed, same, "left").where(F.col("_known").isNull())
        .select(F.lit("security").alias("alert_type"), "f.account_id", "f.device", "f.location",
                F.col("f.login_at").alias("event_time"), "f.login_id", none.cast(MONEY).alias("current_balance"))
    )
    rows = low.select(columns).unionByName(new.select(columns))
    return (rows.withColumn("_t", F.unix_micros("event_time")).groupBy("alert_type", "account_id", "device", "location")
            .applyInPandasWithState(folds.alert_fold, folds.ALERT_OUT, folds.ALERT_STATE, "append", GroupStateTimeout.EventTimeTimeout))


def start_alerts(snapshots: DataFrame, logins: DataFrame, known: DataFrame, path: str, checkpoint: str,
                 threshold: float = 500.0, delay: str = DEFAULT_DELAY, trigger=None) -> StreamingQuery:
    """Append low-balance and sign-in alerts to one table; none is repeated or taken back."""
    return _to_files(alert_outcomes(snapshots, logins, known, threshold, delay), path, checkpoint, trigger)


OFFER_COLUMNS = ["account_id", "debit_id", "shortfall", "offer_amount", "offer_days", "total", "status"]
OFFER_KEY = ["account_id"], []
#: What a shortfall offer depends on: fields of the account's newest snapshot and of its open debits.
_OFFER_ACCOUNT = ["product_id", "current_balance", "inflow_date", "predicted_inflow", "buffer_limit", "activations_used"]
_OFFER_DEBIT = ["debit_id", "recipient", "amount", "due_date"]


def offer_facts(debit_orders: DataFrame, snapshots: DataFrame, as_of) -> DataFrame:
    """(account_id, account, debits): what is known of an account after each micro-batch that brings news of it.

    State holds one snapshot and the open debits due from ``as_of`` per account, with only the fields that offers need.
    Repeated deliveries are copies, so the set of debits has each once."""
    due = acc.scheduled_debits(debit_orders.withColumn("status", norm_key("status"))).where(F.col("due_date") >= as_date(as_of))
    debits = due.select("account_id", F.struct(*_OFFER_DEBIT).alias("debit"))
    states = snapshots.select("account_id", "snapshot_ts", F.struct(*_OFFER_ACCOUNT).alias("account"))
    return debits.unionByName(states, allowMissingColumns=True).groupBy("account_id").agg(
        F.max_by("account", "snapshot_ts").alias("account"), F.collect_set("debit").alias("debits"))


def start_shortfall_offers(debit_orders: DataFrame, snapshots: DataFrame, terms: DataFrame, as_of, root: str,
                           checkpoint: str, trigger=None) -> StreamingQuery:
    """Re-evaluate the shortfall offer of every account touched by new debit orders or snapshots.

    What offers depend on is kept per account in the stream's state, so a trigger works on the accounts that it
    touches and reads no history.  Their rows in the offers table are replaced, or marked deleted when the
    shortfall is gone.  Repeated deliveries are copies and change nothing.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        known = batch.persist()  # read several times; the state is updated once
        accounts = known.where(F.col("account").isNotNull()).select("account_id", "account.*")
        debits = known.select("account_id", F.inline("debits"))
        offers = cashflow.shortfall_offers(debits, accounts, terms, as_of).select(*OFFER_COLUMNS)
        marks = known.select("account_id").join(offers, "account_id", "left").withColumn(DELETED, F.col("status").isNull())
        _write_keyed(marks, f"{root}/offers", batch_id, *OFFER_KEY)
        known.unpersist()

    w = (offer_facts(debit_orders, snapshots, as_of).writeStream.outputMode("update").foreachBatch(each)
         .option("checkpointLocation", checkpoint))
    return _start(w, trigger)


def read_shortfall_offers(spark: SparkSession, root: str) -> DataFrame:
    """Current offers: per account the latest evaluation, minus accounts whose shortfall is gone."""
    return read_keyed(spark, f"{root}/offers", *OFFER_KEY).select(*OFFER_COLUMNS)


# --- event-time folds ------------------------------------------------------------------

def _micros(value: datetime) -> int:
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return int(value.timestamp() * 1_000_000)


def inbox_outcomes(inbox_events: DataFrame, start=DEFAULT_START, gap: int = 5, cap: int = 15,
                   delay: str = DEFAULT_DELAY) -> DataFrame:
    """Streaming throttle, cap and unread badge per account, folded on event time.

    Rows without an account carry no event; they only move the watermark (a heartbeat).
    """
    rows = (
        _dedupe(inbox_events, "event_time", ["event_id"], delay)
        .where(F.col("account_id").isNotNull())
        .select("account_id", "event_id", "event_time", F.unix_micros("event_time").alias("_t"),
                F.when(norm_key("kind") == "message", 1).otherwise(0).alias("_kind"))
    )
    fold = folds.inbox_fold(_micros(start), int(gap * 1_000_000), cap)
    return rows.groupBy("account_id").applyInPandasWithState(
        fold, folds.INBOX_OUT, folds.INBOX_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def start_inbox(inbox_events: DataFrame, path: str, checkpoint: str, delay: str = DEFAULT_DELAY,
                trigger=None, **throttle) -> StreamingQuery:
    """Append the throttle outcome of every message, with the unread badge after accepted ones."""
    return _to_files(inbox_outcomes(inbox_events, delay=delay, **throttle), path, checkpoint, trigger)


def usage_outcomes(attempts: DataFrame, accounts: DataFrame, terms: DataFrame,
                   delay: str = DEFAULT_DELAY) -> DataFrame:
    """Streaming usage-limit enforcement per account over a rolling window, folded on event time."""
    limits = with_terms(accounts.select("account_id", "product_id"), terms).select(
        "account_id", F.col("activations_limit").alias("lim"), F.col("usage_window_days").alias("win"))
    limits = lookup(limits, "usage-limits")
    rows = (
        _dedupe(attempts, "attempted_at", ["attempt_id"], delay)
        .where(F.col("account_id").isNotNull())
        .join(limits, "account_id")
        .select("account_id", "attempt_id", "attempted_at", F.unix_micros("attempted_at").alias("_t"),
                day_index(utc_date("attempted_at")).alias("_day"), "terms_accepted", "lim", "win")
    )
    return rows.groupBy("account_id").applyInPandasWithState(
        folds.usage_fold, folds.USAGE_OUT, folds.USAGE_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def start_activations(attempts: DataFrame, accounts: DataFrame, terms: DataFrame, path: str, checkpoint: str,
                      delay: str = DEFAULT_DELAY, trigger=None) -> StreamingQuery:
    """Append the outcome of every activation attempt."""
    return _to_files(usage_outcomes(attempts, accounts, terms, delay), path, checkpoint, trigger)


def journey_updates(journey_events: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Streaming session state, one row each time a session's folded state moves."""
    rows = (
        _dedupe(journey_events, "event_time", ["event_id"], delay)
        .where(F.col("session_id").isNotNull())
        .select("session_id", "account_id", "event_id", "event_time", F.unix_micros("event_time").alias("_t"),
                norm_key("action").alias("action"), F.col("arg").cast("int").alias("arg"))
    )
    fold = folds.journey_fold(DEFAULT_AMOUNT, DEFAULT_DAYS)
    return rows.groupBy("session_id").applyInPandasWithState(
        fold, folds.JOURNEY_OUT, folds.JOURNEY_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def start_journey_state(journey_events: DataFrame, path: str, checkpoint: str, delay: str = DEFAULT_DELAY,
                        trigger=None) -> StreamingQuery:
    """Upsert each session's state into a table keyed by session_id."""
    return _to_keyed(journey_updates(journey_events, delay), path, checkpoint, trigger, lambda b: b, *JOURNEY_KEY)


def read_journey_state(spark: SparkSession, path: str) -> DataFrame:
    return read_keyed(spark, path, *JOURNEY_KEY).drop("seq")
