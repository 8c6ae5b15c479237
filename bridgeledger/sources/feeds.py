"""Scans of the raw feeds, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bridgeledger.sources.schemas import FEEDS


def table_path(folder: str, name: str) -> str:
    """Location of feed ``name`` inside a book folder (one Parquet dataset per feed)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, or any path that it matches as a glob, is a folder in its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return any(status.isDirectory() for status in found or [])


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``folder`` with its declared schema.

    A declared column that the stored files lack is an error, so a drifted file fails
    the job instead of producing nulls.
    """
    schema, path = FEEDS[name], table_path(folder, name)
    require_columns(spark.read.parquet(path), name, schema.names)
    return spark.read.schema(schema).parquet(path)


def require_columns(df: DataFrame, name: str, columns) -> None:
    """Fail with a clear message when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"feed {name!r} lacks expected columns: {', '.join(missing)}")
