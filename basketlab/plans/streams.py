"""Incremental jobs run over the landed invoice table.

Each job streams ``invoice_lines`` from the data folder through a
Structured Streaming query until all files are processed, then returns the
result table.  Sinks and checkpoints go to a new folder under the shared
work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.plans.common import invoice_lines
from basketlab.session import fresh_dir
from basketlab.sources.tables import table_path
from basketlab.streaming import invoices as streams
from basketlab.streaming import loads


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.invoice_stream(spark, table_path(data_dir, "invoice_lines"))


def stream_stage_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_dir(spark, "stream_stage_invoices")
    q = streams.stage_invoices(_source(spark, data_dir), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(streams.INVOICE_SCHEMA.replace(
        "invoice_date_ws string,", "invoice_date_ws string, weekday string,")).parquet(f"{base}/table")


def stream_product_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_dir(spark, "stream_product_line_counts")
    q = streams.product_line_counts(_source(spark, data_dir), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return streams.read_product_line_counts(spark, f"{base}/table")


def stream_basket_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_dir(spark, "stream_basket_upsert")
    q = streams.basket_upsert(_source(spark, data_dir), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return streams.read_baskets(spark, f"{base}/table")


def stream_daily_products(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_dir(spark, "stream_daily_products")
    q = streams.daily_products(_source(spark, data_dir), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    final = streams.finalise_days(spark, f"{base}/table", f"{base}/final")
    still_open = streams.read_daily_products(spark, f"{base}/table").join(final.select("day"), "day", "left_anti")
    return final.unionByName(still_open)


def merge_invoice_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every arrival day of the invoice lines to a new staged table."""
    base = fresh_dir(spark, "merge_invoice_loads")
    loads.apply_loads(invoice_lines(spark, data_dir), f"{base}/table", f"{base}/registry")
    return loads.read_staged(spark, f"{base}/table")
