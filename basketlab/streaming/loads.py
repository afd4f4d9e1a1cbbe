"""Idempotent merge of invoice lines into a staged table, one arrival day at a time.

Lines are batched by the UTC calendar day of ``loaded_at``.  Two equal lines
always share that day, so a batch only ever has to be compared with rows of
the same day.  The table is partitioned by load month (few folders) and keeps
``load_day`` as a column, so the comparison reads only the batch's month
folders and, through Parquet statistics, only the row groups of its days.  A
registry records when a day was applied; it never hides lines, as equal rows
are found by comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from basketlab.functions.dates import load_day
from basketlab.operators.reports import dedupe_lines, with_weekday
from basketlab.sources.tables import INVOICE_COLUMNS

STAGED_COLUMNS = INVOICE_COLUMNS[:6] + ["weekday"] + INVOICE_COLUMNS[6:]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def applied_days(spark: SparkSession, registry: str) -> DataFrame | None:
    """Days already applied: ``(load_day, applied_at)``, or None before the first load."""
    return _read_or_none(spark, registry)


def apply_loads(lines: DataFrame, table: str, registry: str, days: list | None = None) -> int:
    """Insert the lines that the table does not hold yet.

    ``days`` limits the batch to some load days (``datetime.date`` values);
    by default all are applied in one job, each day compared only with rows of
    the same day.  A day may come again with new lines, which are then inserted.  Returns the
    number of rows inserted.
    """
    spark = lines.sparkSession
    staged = with_weekday(lines.select(*INVOICE_COLUMNS)).withColumn("load_day", load_day("loaded_at"))
    if days is not None:
        staged = staged.where(F.col("load_day").isin(list(days)))
    # The batch's days, at most one per calendar day, are planned on the driver.
    sizes = {r["load_day"]: r["count"] for r in staged.groupBy("load_day").count().collect()}
    batch_days = sorted(day for day in sizes if day)
    if not batch_days:
        return 0
    months = sorted({d.replace(day=1) for d in batch_days})
    pending = dedupe_lines(staged, sum(sizes.values())).withColumn("load_month", F.trunc("load_day", "month"))
    existing = _read_or_none(spark, table)
    if existing is not None:
        same_days = existing.where(F.col("load_month").isin(months) & F.col("load_day").isin(batch_days))
        cond = [pending[c].eqNullSafe(same_days[c]) for c in STAGED_COLUMNS + ["load_day"]]
        pending = pending.join(same_days, cond, "left_anti")
    written = Observation()
    pending = pending.observe(written, F.count(F.lit(1)).alias("rows"))
    # Rebalance by day so each file holds few days; AQE splits a heavy day.
    pending.hint("rebalance", "load_day").write.mode("append").partitionBy("load_month").parquet(table)
    recorded = spark.createDataFrame([(d,) for d in batch_days], "load_day date")
    recorded.select("load_day", F.current_timestamp().alias("applied_at")).write.mode("append").parquet(registry)
    return int(written.get["rows"])


def read_staged(spark: SparkSession, table: str) -> DataFrame:
    """The staged table without its load-day bookkeeping columns."""
    return spark.read.parquet(table).select(*STAGED_COLUMNS)
