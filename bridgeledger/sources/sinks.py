"""Writing results: partitions replaced on rerun, whole tables replaced, incremental merges by key.

Every writer first asks adaptive execution to rebalance the rows (the
``rebalance`` hint): output partitions are merged or split to the advisory size,
so a small daily table is a few files and a large or skewed one is spread evenly,
whatever partitioning the plan happened to end with.  A table with partition columns is
rebalanced by them: a partition's rows come together in a few files instead of one from every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_partition(df: DataFrame, path: str, column: str, value) -> None:
    """Write ``df`` as the partition ``column=value`` of the Parquet table at ``path``.

    Only that partition is replaced, also by an empty result, so rerunning a daily job for
    the same date gives the same table and other dates are untouched.
    """
    df.drop(column).hint("rebalance").write.mode("overwrite").parquet(f"{path}/{column}={value}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole Parquet table at ``path`` with ``df``."""
    writer = df.hint("rebalance", *map(F.col, partition_by or [])).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when it has not been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def merge_new_rows(df: DataFrame, path: str, key: list[str], partition_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose ``key`` is not yet in the table at ``path``.

    Repeated rows are exact copies, so keeping the first copy of a key is a merge:
    loading the same batch twice, or batches that overlap, leaves each key once.  Copies
    fall into the same partition, so only the partitions of the load are compared.
    """
    existing = read_table(df.sparkSession, path)
    new = df.dropDuplicates(key)
    if existing is not None:
        for column in partition_by or []:
            loaded = [r[0] for r in df.select(column).distinct().collect()]
            existing = existing.where(F.col(column).isin(loaded) | F.col(column).isNull())
        new = new.join(existing.select(*key), key, "left_anti")
    writer = new.hint("rebalance", *map(F.col, partition_by or [])).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
