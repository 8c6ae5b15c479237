"""What the loading of postings remembers: each table's stream its own ids, and not in memory."""

from datetime import datetime
from decimal import Decimal

from bridgeledger.sources.schemas import FEEDS
from bridgeledger.streaming import jobs

AT = datetime(2026, 1, 21, 8)


def test_ids_are_kept_on_disk_per_table(spark, scratch_dir):
    # Rows made up for the test: posting 4 has no amount, and posting 1 comes twice.
    rows = [(i, 1, AT, AT.date(), None if i == 4 else Decimal(-i), "Food", "Shop", "card", "pos", AT) for i in (1, 1, 2, 3, 4)]
    spark.createDataFrame(rows, FEEDS["postings"]).write.parquet(f"{scratch_dir}/postings.parquet")
    before = {k: spark.conf.get(k, None) for k in jobs.ON_DISK}
    started = jobs.start_transactions_ingest(
        jobs.feed_stream(spark, scratch_dir, "postings"), f"{scratch_dir}/clean", f"{scratch_dir}/held",
        f"{scratch_dir}/checkpoint", trigger={"availableNow": True})
    assert {k: spark.conf.get(k, None) for k in jobs.ON_DISK} == before
    for query, path, ids in zip(started, ("clean", "held"), ([1, 2, 3], [4])):
        query.awaitTermination()
        state = [p["stateOperators"][0] for p in query.recentProgress]
        assert max(s["numRowsTotal"] for s in state) == len(ids)
        assert any(name.startswith("rocksdb") for name in state[0]["customMetrics"])
        assert sorted(r.txn_id for r in spark.read.parquet(f"{scratch_dir}/{path}").collect()) == ids
