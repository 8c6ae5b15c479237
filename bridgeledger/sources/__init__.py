"""Reading the raw feeds and writing results."""

from bridgeledger.sources.feeds import read_feed, table_path
from bridgeledger.sources.schemas import FEEDS, RECORD_KEYS, EVENT_TIME

__all__ = ["read_feed", "table_path", "FEEDS", "RECORD_KEYS", "EVENT_TIME"]
