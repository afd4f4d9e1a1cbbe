"""Invoice reports: line counts per product, customer and day, the weekday cube, histograms.

Counts of ``quantity`` count lines that carry a quantity, not units.
"Distinct products" counts treat a missing description as one more value,
and a NULL day or customer reports 0, as the historical reports did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.dates import parse_invoice_day, weekday_name
from basketlab.operators.numbering import number_rows
from basketlab.sources.tables import INVOICE_COLUMNS

# Lines that one task compares when repeated lines are removed.
ROWS_PER_TASK = 500_000


def with_weekday(lines: DataFrame, day_col: str = "invoice_date_ws") -> DataFrame:
    """Invoice lines with ``weekday`` (English full name of the sale day) after ``day_col``.

    Rows are neither dropped nor repaired; unreadable days give NULL.
    """
    wd = weekday_name(parse_invoice_day(day_col)).alias("weekday")
    cols = []
    for c in lines.columns:
        cols.append(F.col(c))
        if c == day_col:
            cols.append(wd)
    return lines.select(*cols)


def product_line_counts(lines: DataFrame) -> DataFrame:
    """Per description (NULL is a group): lines with a quantity, ranked most to fewest."""
    counts = lines.groupBy("description").agg(F.count("quantity").alias("qcount"))
    order = [F.col("qcount").desc(), F.col("description").asc_nulls_last()]
    return number_rows(counts, order, "rank").select("description", "qcount", "rank")


def product_group_counts(lines: DataFrame) -> DataFrame:
    """The per-description report regrouped by description, counting non-NULL keys (1, or 0 for NULL)."""
    counts = lines.groupBy("description").agg(F.count("quantity").alias("qcount"))
    return counts.groupBy("description").agg(F.count("description").alias("count"))


def product_days(lines: DataFrame) -> DataFrame:
    """Distinct (description, sale day text) as ``(description, purchase_date)``."""
    return lines.select("description", F.col("invoice_date_ws").alias("purchase_date")).distinct()


def products_per_day(lines: DataFrame) -> DataFrame:
    """Distinct descriptions per sale day text; NULL description counts once, NULL day reports 0."""
    return product_days(lines).groupBy("purchase_date").agg(F.count("purchase_date").alias("count"))


def customer_product_counts(lines: DataFrame) -> DataFrame:
    """Per (description, customer): lines with a quantity, ranked by count ascending."""
    counts = lines.groupBy("description", "customer_id").agg(F.count("quantity").alias("qcount"))
    order = [F.col("qcount").asc(), F.col("description").asc_nulls_first(), F.col("customer_id").asc_nulls_first()]
    return number_rows(counts, order, "rank", dtype="bigint").select("description", "customer_id", "qcount", "rank")


def products_per_customer(lines: DataFrame) -> DataFrame:
    """Distinct descriptions per customer; NULL description counts once, the NULL customer reports 0."""
    pairs = lines.select("description", "customer_id").distinct()
    return pairs.groupBy("customer_id").agg(F.count("customer_id").alias("count"))


def customer_product_day_counts(lines: DataFrame) -> DataFrame:
    """Per (description, customer, weekday, sale day): lines with a quantity."""
    wd = weekday_name(parse_invoice_day("invoice_date_ws")).alias("weekday")
    return lines.groupBy("description", "customer_id", wd, "invoice_date_ws").agg(
        F.count("quantity").alias("qcount")
    )


def weekday_cube(lines: DataFrame) -> DataFrame:
    """Number of (description, customer, weekday, day) groups per weekday plus a total row.

    ``is_total`` tells the grand total apart from the NULL weekday.
    """
    groups = customer_product_day_counts(lines).select("weekday")
    cube = groups.cube("weekday").agg(F.count(F.lit(1)).alias("count"), F.grouping("weekday").alias("_g"))
    return cube.select("weekday", (F.col("_g") == 1).alias("is_total"), "count")


def count_histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins over ``col``: ``(bin, bin_start, bin_end, count)``, empty bins included.

    Bin b covers [lo + (b-1)w, lo + bw) with w = (hi - lo) / bins; the last
    bin also holds hi, and when lo = hi every value falls in bin 1.  NULL
    values are left out.  lo and hi are scalar subqueries.
    """
    vals = df.select(F.col(col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    lo = vals.agg(F.min("_x")).scalar()
    hi = vals.agg(F.max("_x")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    # Compare with the same edge values that are reported, so edge cases agree.
    above = sum(F.when(F.col("_x") >= lo + F.lit(j) * width, 1).otherwise(0) for j in range(1, bins))
    b = F.when(hi == lo, F.lit(1)).otherwise(above + 1)
    counts = vals.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = all_bins.select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_start"),
        (lo + F.col("bin") * width).alias("bin_end"),
    )
    return edges.join(counts, "bin", "left").select(
        "bin", "bin_start", "bin_end", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def distinct_items(lines: DataFrame, item_col: str = "description") -> DataFrame:
    """Distinct item values, a missing value included."""
    return lines.select(item_col).distinct()


def dedupe_lines(lines: DataFrame, count: int | None = None) -> DataFrame:
    """One copy of each distinct row, comparing every column (NULL equals NULL).

    Tasks grow in number with the ``count`` of rows, not in size: lines are dealt
    out before any are compared, as hardly any repeats would go earlier.
    """
    rows = lines.count() if count is None else count
    parts = max(lines.sparkSession.sparkContext.defaultParallelism, rows // ROWS_PER_TASK + 1)
    return lines.repartition(parts, *lines.columns).distinct()


def invalid_invoice_dates(lines: DataFrame) -> DataFrame:
    """Lines whose day or time text cannot be read, with ``reason`` day, time or both."""
    from basketlab.functions.dates import is_valid_day_text, is_valid_time_text

    day_ok = is_valid_day_text("invoice_date_ws")
    time_ok = is_valid_time_text("invoice_date")
    reason = (
        F.when(~day_ok & ~time_ok, F.lit("both"))
        .when(~day_ok, F.lit("day"))
        .when(~time_ok, F.lit("time"))
    )
    return lines.withColumn("reason", reason).where(F.col("reason").isNotNull())


def preview(lines: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` lines in a repeatable order (arrival time, then every column)."""
    from basketlab.operators.numbering import rank_top

    order_cols = ["loaded_at"] + [c for c in INVOICE_COLUMNS if c != "loaded_at"]
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    ranked = rank_top(lines, order, n)
    return ranked.select("rank", *[c for c in INVOICE_COLUMNS])


def first_rows(df: DataFrame, n: int, order_by: list | None = None) -> DataFrame:
    """A quick look at ``n`` rows; repeatable when ``order_by`` gives a total order."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def basket_stats_by_weekday(lines: DataFrame) -> DataFrame:
    """Per sale weekday: invoices, and the mean and largest number of distinct products per invoice.

    A basket is an invoice with its distinct non-NULL descriptions; invoices
    whose day text cannot be read fall under the NULL weekday.  An invoice
    whose lines carry different day texts counts once per weekday it shows.
    """
    wd = weekday_name(parse_invoice_day("invoice_date_ws")).alias("weekday")
    distinct_lines = lines.select(wd, "invoice_no", "description").distinct()
    per_invoice = distinct_lines.groupBy("weekday", "invoice_no").agg(F.count("description").alias("_items"))
    return per_invoice.groupBy("weekday").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.avg("_items").alias("avg_items"),
        F.max("_items").cast("bigint").alias("max_items"),
    )


def returns_by_product(lines: DataFrame) -> DataFrame:
    """Per description: return lines (invoice number starting with ``C``), units returned, share of lines.

    ``units_returned`` is the positive total of the (negative) returned
    quantities; ``return_share`` is return lines over all lines of the
    product.  Products never returned are left out; NULL is a product group.
    """
    is_return = F.col("invoice_no").startswith("C")
    per_product = lines.groupBy("description").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(is_return).alias("return_lines"),
        (-F.sum(F.when(is_return, F.col("quantity")))).cast("bigint").alias("units_returned"),
    )
    return per_product.where(F.col("return_lines") > 0).select(
        "description", "return_lines", "units_returned",
        (F.col("return_lines") / F.col("_lines").cast("double")).alias("return_share"),
    )
