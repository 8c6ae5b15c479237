"""Stored jobs: a rerun for the same date replaces its partition, and loads merge without duplicates."""

from datetime import date

import pytest
from bridgeledger.plans import jobs, queries
from bridgeledger.sources.feeds import read_feed
from bridgeledger.sources.schemas import FEEDS
from bridgeledger.sources.sinks import merge_new_rows, write_partition, write_table


def test_price_requests_rerun_replaces_its_partition(spark, book_small, scratch_dir):
    jobs.price_requests(spark, book_small, scratch_dir, date(2026, 2, 1))
    jobs.price_requests(spark, book_small, scratch_dir, date(2026, 2, 1))
    jobs.price_requests(spark, book_small, scratch_dir, date(2026, 2, 2))
    quotes = spark.read.parquet(f"{scratch_dir}/quotes")
    rejected = spark.read.parquet(f"{scratch_dir}/rejected_requests")
    expected = queries.price_requests(spark, book_small)
    day1 = quotes.where("as_of = DATE'2026-02-01'").count() + rejected.where("as_of = DATE'2026-02-01'").count()
    assert day1 == expected.count()
    assert quotes.select("as_of").distinct().count() == 2


def test_transaction_load_merges_by_id(spark, book_small, scratch_dir):
    jobs.load_transactions(spark, book_small, scratch_dir)
    jobs.load_transactions(spark, book_small, scratch_dir)
    clean = spark.read.parquet(f"{scratch_dir}/clean_transactions")
    assert clean.count() == clean.select("txn_id").distinct().count()
    assert clean.count() == queries.clean_transactions(spark, book_small).count()
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantined_transactions")
    assert quarantine.where("amount IS NOT NULL").count() == 0


def _rows(df):
    return sorted(map(str, df.collect()))


def test_accounts_and_history_do_not_depend_on_how_snapshots_arrive(spark, book_small, scratch_dir):
    feed = read_feed(spark, book_small, "account_snapshots")
    late = feed.snapshot_ts < "2025-08-20"
    for number, part in enumerate([feed.where(~late), feed.where(late), feed]):
        part.write.parquet(f"{scratch_dir}/{number}/account_snapshots.parquet")
        jobs.load_accounts(spark, f"{scratch_dir}/{number}", f"{scratch_dir}/out")
    assert _rows(spark.read.parquet(f"{scratch_dir}/out/accounts")) == _rows(queries.current_accounts(spark, book_small))
    assert (_rows(spark.read.parquet(f"{scratch_dir}/out/account_history"))
            == _rows(queries.account_history(spark, book_small)))


def test_originated_bridges_and_refusals_cover_every_request(spark, book_small, scratch_dir):
    stored = []
    for _ in range(2):
        jobs.originate_bridges(spark, book_small, scratch_dir)
        stored.append([_rows(spark.read.parquet(f"{scratch_dir}/{name}")) for name in ("new_bridges", "refused_requests")])
    assert stored[0] == stored[1] and all(stored[0])
    bridges = spark.read.parquet(f"{scratch_dir}/new_bridges")
    assert set(bridges.columns) == set(FEEDS["bridging_loans"].names)
    expected = queries.originate_bridges(spark, book_small)
    assert len(stored[0][0]) + len(stored[0][1]) == expected.count()


def test_a_partition_has_few_files(spark, scratch_dir):
    table = spark.range(0, 4000, 1, 8).selectExpr("id", "id % 5 AS part")
    write_table(table, f"{scratch_dir}/replaced", ["part"])
    merge_new_rows(table, f"{scratch_dir}/merged", ["id"], ["part"])
    merge_new_rows(table, f"{scratch_dir}/merged", ["id"], ["part"])
    for name in ("replaced", "merged"):
        found = spark.read.parquet(f"{scratch_dir}/{name}")
        assert found.count() == 4000
        assert found.select("part", "_metadata.file_path").distinct().count() == 5


def test_an_empty_rerun_clears_its_partition_only(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    for day in (1, 2):
        write_partition(spark.range(3), path, "as_of", date(2026, 2, day))
    write_partition(spark.range(0), path, "as_of", date(2026, 2, 1))
    rows = spark.read.parquet(path).collect()
    assert [(r.id, r.as_of) for r in sorted(rows)] == [(i, date(2026, 2, 2)) for i in range(3)]


def test_a_feed_without_an_expected_column_fails(spark, book_small, scratch_dir):
    spark.read.parquet(f"{book_small}/logins.parquet").drop("device").write.parquet(f"{scratch_dir}/logins.parquet")
    with pytest.raises(ValueError, match="device"):
        read_feed(spark, scratch_dir, "logins")
