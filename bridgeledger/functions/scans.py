"""Ordered running values that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task.  The helpers here split each key's rows into chunks (usually calendar
days), compute the running value inside each chunk with a window over
(key, chunk), carry each chunk's total forward with a window over one row per
(key, chunk), and add the two.  A hot account is then spread over as many tasks
as it has days, and the carried table has only one row per key and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(xs):
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def running_sum(df: DataFrame, by, chunk: str, order, value: str, out: str) -> DataFrame:
    """Add column ``out``: the running sum of ``value`` per ``by`` in (chunk, *order) order,
    this row included.  ``chunk`` must be ordered consistently with ``order``."""
    by = list(by)
    keys = by + [chunk]
    w_local = Window.partitionBy(*keys).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("_local_sum", F.sum(value).over(w_local))
    chunks = df.groupBy(*keys).agg(F.sum(value).alias("_chunk_total"))
    w_chunks = Window.partitionBy(*by).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select(*keys, F.sum("_chunk_total").over(w_chunks).alias("_carry"))
    return (
        local.join(carry, keys, "inner")
        .withColumn(out, F.coalesce(F.col("_carry"), F.lit(0)) + F.col("_local_sum"))
        .drop("_carry", "_local_sum")
    )


def floored_running_total(df: DataFrame, by, chunk: str, order, change: str, start: int,
                          out: str) -> DataFrame:
    """Add column ``out``: u_k = max(0, u_{k-1} + change_k) with u_0 = ``start``, per ``by``
    in (chunk, *order) order.

    Uses the identity u_k = s_k - min(0, min_{j<=k} s_j) with s_k = start + prefix sum of
    changes, so only sums and minimums are needed and both split by chunk.
    """
    by = list(by)
    keys = by + [chunk]
    w_local = Window.partitionBy(*keys).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    local = (
        df.withColumn("_p", F.sum(change).over(w_local))
        .withColumn("_lm", F.min("_p").over(w_local))
    )
    chunk_stats = (
        local.groupBy(*keys)
        .agg(F.sum(change).alias("_t"), F.min("_p").alias("_minp"))
    )
    w_prev = Window.partitionBy(*by).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        chunk_stats
        .withColumn("_o", F.coalesce(F.sum("_t").over(w_prev), F.lit(0)))
        .withColumn("_m_prev", F.min(F.col("_o") + F.col("_minp")).over(w_prev))
        .select(*keys, "_o", "_m_prev")
    )
    s = F.lit(start) + F.col("_o") + F.col("_p")
    m_here = F.lit(start) + F.col("_o") + F.col("_lm")
    m = F.when(F.col("_m_prev").isNull(), m_here).otherwise(F.least(m_here, F.lit(start) + F.col("_m_prev")))
    return (
        local.join(carry, keys, "inner")
        .withColumn(out, s - F.least(F.lit(0), m))
        .drop("_p", "_lm", "_o", "_m_prev")
    )


def last_known(df: DataFrame, by, chunk: str, order, value: str, out: str) -> DataFrame:
    """Add column ``out``: the newest non-null ``value`` per ``by`` in (chunk, *order) order, this row included."""
    by = list(by)
    keys = by + [chunk]
    w_local = Window.partitionBy(*keys).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    newest = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*_cols(order))))
    chunks = df.groupBy(*keys).agg(newest.alias("_chunk_last"))
    w_chunks = Window.partitionBy(*by).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select(*keys, F.last("_chunk_last", ignorenulls=True).over(w_chunks).alias("_carry"))
    return (
        df.withColumn("_local_last", F.last(value, ignorenulls=True).over(w_local))
        .join(carry, keys, "inner")
        .withColumn(out, F.coalesce("_local_last", "_carry"))
        .drop("_local_last", "_carry")
    )
