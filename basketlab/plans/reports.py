"""Report and loading jobs over invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import reports
from basketlab.operators.baskets import basket_items as _basket_items
from basketlab.operators.baskets import build_baskets, one_hot_baskets as _one_hot
from basketlab.operators.baskets import support_threshold as _support_threshold
from basketlab.functions.text import items_to_text
from basketlab.plans.common import exported_lines, invoice_lines
from basketlab.session import checkpoint, fresh_dir, stored
from basketlab.sources.files import write_lines, write_parquet, write_report_csv
from basketlab.sources.tables import read_table
from basketlab.functions.text import split_items


def stage_invoices(spark: SparkSession, data_dir: str, out_dir: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Invoice lines with the sale weekday, staged as Parquet; returns the staged table."""
    path = out_dir or fresh_dir(spark, "staged_invoices")
    write_parquet(reports.with_weekday(invoice_lines(spark, data_dir)), path, mode)
    return spark.read.parquet(path)


def load_invoice_text(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed invoice rows from the raw CSV export; rejected lines go to a quarantine table."""
    return exported_lines(spark, data_dir, quarantine_dir)


def read_basket_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets from the basket text table, one per line, as sorted distinct token arrays."""
    return read_table(spark, data_dir, "basket_text").select(split_items("value", " ").alias("items"))


def dedupe_invoice_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact repeated lines removed; the result is written as a table and read back."""
    path = out_dir or fresh_dir(spark, "deduped_invoice_lines")
    write_parquet(reports.dedupe_lines(invoice_lines(spark, data_dir)), path)
    return spark.read.parquet(path)


def invalid_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.invalid_invoice_dates(invoice_lines(spark, data_dir))


def invoice_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview(invoice_lines(spark, data_dir), 20)


def basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _basket_items(invoice_lines(spark, data_dir), "invoice_no", "stock_code")


def baskets_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_baskets(invoice_lines(spark, data_dir), "invoice_no", "description")


def baskets_by_stock_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_baskets(invoice_lines(spark, data_dir), "invoice_no", "stock_code")


def support_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return _support_threshold(invoice_lines(spark, data_dir), "invoice_no", "stock_code", 0.05)


def baskets_as_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each description basket as one comma-joined line, also written as a text file."""
    baskets = build_baskets(invoice_lines(spark, data_dir), "invoice_no", "description")
    lines = stored(baskets.select("invoice_no", items_to_text("items", ",").alias("line")), "basket_lines")
    write_lines(lines, "line", out_dir or fresh_dir(spark, "baskets_as_text"))
    return lines


def one_hot_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_hot(invoice_lines(spark, data_dir), "invoice_no", "description")


def product_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_line_counts(invoice_lines(spark, data_dir))


def product_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_group_counts(invoice_lines(spark, data_dir))


def product_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_days(invoice_lines(spark, data_dir))


def products_per_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct products per sale day, also written as one CSV report file."""
    report = checkpoint(reports.products_per_day(invoice_lines(spark, data_dir)))
    write_report_csv(report, out_dir or fresh_dir(spark, "products_per_day"), single_file=True)
    return report


def customer_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_product_counts(invoice_lines(spark, data_dir))


def products_per_customer(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct products per customer, also written as one CSV report file."""
    report = checkpoint(reports.products_per_customer(invoice_lines(spark, data_dir)))
    write_report_csv(report, out_dir or fresh_dir(spark, "products_per_customer"), single_file=True)
    return report


def customer_product_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_product_day_counts(invoice_lines(spark, data_dir))


def weekday_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_cube(invoice_lines(spark, data_dir))


def weekday_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins over the weekday cube's counts, total row included."""
    return reports.count_histogram(stored(reports.weekday_cube(invoice_lines(spark, data_dir)), "weekday_cube"), "count", 10)


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_items(invoice_lines(spark, data_dir), "description")


def basket_stats_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice count and basket breadth per sale weekday, for staffing and range planning."""
    return reports.basket_stats_by_weekday(invoice_lines(spark, data_dir))


def returns_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines, units returned and return share per product."""
    return reports.returns_by_product(invoice_lines(spark, data_dir))
