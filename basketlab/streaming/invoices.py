"""Streaming jobs over landed invoice lines.

Every job here takes a streaming DataFrame of invoice lines (see
:func:`invoice_stream`), a sink folder and a checkpoint folder, starts a
Structured Streaming query and returns it.  A ``read_*`` function gives the
current result table of a sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from basketlab.functions.dates import load_day, parse_invoice_day
from basketlab.operators.reports import with_weekday
from basketlab.streaming.keyed import KeyedTable, read_keyed

INVOICE_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, invoice_date string, "
    "invoice_date_ws string, customer_id bigint, country string, loaded_at timestamp"
)

# Lines may arrive up to this many days after the start of their sale day.
LATENESS_DAYS = 8


# Files read in one batch, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1000


def invoice_stream(spark: SparkSession, source: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Invoice lines landing as Parquet files (oldest first).

    ``source`` is a folder, one file, or a pattern of either; files in folders
    below are read as well.
    """
    # Spark treats a plain path as a folder of partitions; a pattern may also name a file.
    folder, _, name = source.rstrip("/").rpartition("/")
    source = source if any(c in source for c in "*?[{") else f"{folder}/{{{name}}}"
    reader = spark.readStream.schema(INVOICE_SCHEMA).options(
        maxFilesPerTrigger=int(max_files_per_trigger), recursiveFileLookup=True
    )
    return reader.parquet(source)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def _batch_dir(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/batch_id={int(batch_id)}"


def stage_invoices(stream: DataFrame, sink: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append every arriving line with its weekday to a Parquet table, exactly once.

    The file sink commits each batch in its own log, so after a restart from
    ``checkpoint_dir`` no row is lost or written twice.  No lateness cut-off.
    """
    w = with_weekday(stream).writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    return _trigger(w.outputMode("append"), available_now).start(sink)


def product_line_counts(stream: DataFrame, sink: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running count per description (NULL is a group) of lines carrying a quantity.

    The sink is a keyed table, to which every batch adds the totals that it changed.
    """
    counts = stream.groupBy("description").agg(F.count("quantity").alias("qcount"))

    table = KeyedTable(sink, _latest_counts)
    w = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(table.add)
    return _trigger(w, available_now).start()


def _latest_counts(rows: DataFrame) -> DataFrame:
    """Running counts only grow, so the latest is the largest."""
    return rows.groupBy("description").agg(F.max("qcount").alias("qcount"))


def read_product_line_counts(spark: SparkSession, sink: str) -> DataFrame:
    return read_keyed(spark, sink, _latest_counts).select("description", "qcount")


def basket_upsert(stream: DataFrame, table: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Merge each batch of lines into a table of description baskets keyed by invoice.

    An invoice's row holds all descriptions seen so far and the latest arrival
    time.  Late lines update existing baskets, in any order.
    """
    per_batch = stream.select("invoice_no", "description", "loaded_at")

    upserts = KeyedTable(table, _merged_baskets)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        upserts.add(df.select("invoice_no", F.array_compact(F.array("description")).alias("items"), F.col("loaded_at").alias("last_loaded_at")), batch_id)

    w = per_batch.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    return _trigger(w, available_now).start()


def _merged_baskets(rows: DataFrame) -> DataFrame:
    return rows.groupBy("invoice_no").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def read_baskets(spark: SparkSession, table: str) -> DataFrame:
    """The keyed basket table: one row per invoice with merged ``items`` and ``last_loaded_at``."""
    return read_keyed(spark, table, _merged_baskets).select("invoice_no", "items", "last_loaded_at")


def daily_products(stream: DataFrame, sink: str, checkpoint_dir: str, available_now: bool = True,
                   lateness_days: int = LATENESS_DAYS) -> StreamingQuery:
    """Products seen per sale day, without lines that arrive after the day's bound.

    A line is kept when its sale day is readable and it arrived at most
    ``lateness_days`` days after the start of that day (UTC).  Each batch writes its
    distinct (day, product) pairs with their latest arrival; the pair of NULLs
    stands for all lines that were not kept.  No state is held between batches, so
    a wrong sale day cannot end the intake of others.
    """
    day = parse_invoice_day("invoice_date_ws")
    bound = (F.unix_date(day).cast("bigint") + lateness_days) * F.lit(86_400_000_000)
    kept = day.isNotNull() & F.col("description").isNotNull() & (F.unix_micros("loaded_at") <= bound)
    lines = stream.select(F.when(kept, day).alias("day"), F.when(kept, F.col("description")).alias("description"), "loaded_at")

    def write_batch(df: DataFrame, batch_id: int) -> None:
        pairs = df.groupBy("day", "description").agg(F.max("loaded_at").alias("last_loaded_at"))
        pairs.write.mode("overwrite").parquet(_batch_dir(sink, batch_id))

    w = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    return _trigger(w, available_now).start()


def read_daily_products(spark: SparkSession, sink: str, final_only: bool = False,
                        lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Distinct products per day from a :func:`daily_products` sink.

    With ``final_only`` only days whose lateness bound has passed, measured
    against the latest arrival, are returned; their counts can no longer change.
    """
    pairs = spark.read.parquet(sink)
    out = pairs.where("day is not null").groupBy("day").agg(F.count_distinct("description").alias("products"))
    if final_only:
        latest = pairs.agg(F.unix_date(load_day(F.max("last_loaded_at") - F.expr("interval 1 microsecond")))).first()[0]
        out = out.where(F.unix_date("day") + lateness_days <= F.lit(latest))
    return out


def finalise_days(spark: SparkSession, sink: str, final: str, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Append the days that have become final to the table ``final``, each once, and return that table."""
    days = read_daily_products(spark, sink, True, lateness_days)
    try:
        days = days.join(spark.read.parquet(final).select("day"), "day", "left_anti")
    except AnalysisException:
        pass  # The first days to become final.
    days.write.mode("append").parquet(final)
    return spark.read.parquet(final)
