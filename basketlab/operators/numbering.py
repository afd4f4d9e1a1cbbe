"""Global row numbering in a total order without funnelling rows into one task.

``row_number()`` over an unpartitioned window moves every row to a single
task.  Here the rows are range-partitioned and sorted by the ordering keys,
each row gets its position inside its partition, and per-partition row
counts (one small row per partition) give the offsets.  The sorted rows are
checkpointed first so the counts and the rows come from the same
partitioning, and so a lost executor does not re-sample the ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.session import checkpoint


def number_rows(df: DataFrame, order: list[Column], name: str = "rank", start: int = 1, dtype: str = "int") -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` in the order ``order``.

    ``order`` should be a total order (ties broken by further keys); rows
    that tie completely get consecutive numbers in an arbitrary order.
    """
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_nr_part"),
        F.monotonically_increasing_id().alias("_nr_mid"),
    )
    tagged = checkpoint(tagged)
    per_part = tagged.groupBy("_nr_part").agg(
        F.count(F.lit(1)).alias("_nr_n"), F.min("_nr_mid").alias("_nr_first")
    )
    # One row per partition: bounded by the partition count, safe to order globally.
    before = Window.orderBy("_nr_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_nr_part", "_nr_first", F.coalesce(F.sum("_nr_n").over(before), F.lit(0)).alias("_nr_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "_nr_part").withColumn(
        name,
        (F.col("_nr_offset") + F.col("_nr_mid") - F.col("_nr_first") + F.lit(start)).cast(dtype),
    )
    return numbered.drop("_nr_part", "_nr_mid", "_nr_first", "_nr_offset")


def rank_top(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1 (a top-k report).

    Spark plans sort-then-limit as a per-partition top-k followed by a merge
    of at most ``n`` rows per partition, so only the small result is ordered
    in one task.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
