"""Landed tables, one Parquet dataset per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of an invoice line as landed, in order.
INVOICE_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "invoice_date_ws",
    "customer_id",
    "country",
    "loaded_at",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; a catalog table when ``data_dir`` is empty.

    Only columns and rows a job uses are read: projections and filters on the
    result reach the Parquet scan.
    """
    if not data_dir:
        return spark.table(name)
    return spark.read.parquet(table_path(data_dir, name))
