"""Returned units matched to the purchases they came from, first in, first out.

A customer's purchased units of a product stand in a queue in the order of
purchase, and refunds take them from its front.  The matched units of a refund
are then one interval of places in the queue, as are the units of a purchase,
and the overlap of both is what they share.  How far the queue has been used
follows from running sums, and their running minimum, per day.  Only these daily
sums, at most one row per calendar day, are ordered for a whole customer and
product; invoices are ordered within a day, so even a pair with a large share
of all lines is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.dates import parse_invoice_day
from basketlab.operators.reports import dedupe_lines
from basketlab.session import stored

PRODUCT = ["customer_id", "stock_code"]


def overlaps(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Where intervals of ``left`` and ``right`` overlap: ``(<keys>, left, right, start, end)``.

    Both hold ``(<keys>, start, end, about)`` with whole, non-empty intervals that
    do not overlap within their table; ``about`` returns as ``left`` or ``right``.
    Every row starts a stretch in which the latest interval of each side counts,
    so one ordered pass finds all overlaps.
    """

    def side(rows: DataFrame, name: str, other: str) -> DataFrame:
        return rows.select(*keys, "start", F.struct("end", "about").alias(name)).withColumn(other, F.lit(None))

    ordered = Window.partitionBy(*keys).orderBy("start")
    seen = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = side(left, "left", "right").unionByName(side(right, "right", "left"))
    latest = both.select(
        *keys, "start", F.lead("start").over(ordered).alias("next"),
        F.last("left", ignorenulls=True).over(seen).alias("left"), F.last("right", ignorenulls=True).over(seen).alias("right"),
    )
    shared = latest.withColumn("end", F.least("next", "left.end", "right.end")).where("left is not null and right is not null and start < end")
    return shared.select(*keys, F.col("left.about").alias("left"), F.col("right.about").alias("right"), "start", "end")


def refund_matches(lines: DataFrame) -> DataFrame:
    """Refunds and the purchases they share units with, per customer and product.

    Distinct lines with a customer, a readable day and a quantity count: positive
    quantities are purchases, negative ones refunds.  Each refunded unit, by day and
    invoice number, takes the first purchased unit, in the same order, that is
    still free and was bought by the end of that day.  What finds none is one more row
    without a purchase, so a refund's ``units`` add up to what it returned.
    """
    day = parse_invoice_day("invoice_date_ws").alias("day")
    known = dedupe_lines(lines).select(*PRODUCT, "invoice_no", day, F.col("quantity").cast("bigint").alias("quantity"))
    known = known.where("customer_id is not null and day is not null and quantity != 0")
    moves = known.groupBy(*PRODUCT, "day", "invoice_no").agg(
        F.sum(F.greatest("quantity", F.lit(0))).alias("bought"), F.sum(F.greatest(-F.col("quantity"), F.lit(0))).alias("returned")
    )
    moves = stored(moves, "product_moves")

    until = Window.partitionBy(*PRODUCT).orderBy("day")
    daily = moves.groupBy(*PRODUCT, "day").agg(F.sum("bought").alias("bought"), F.sum("returned").alias("returned"))
    daily = daily.select(*PRODUCT, "day", F.sum("bought").over(until).alias("bought_until"), F.sum("returned").over(until).alias("returned_until"))
    # Units returned on days when the queue was empty found nothing.
    shortage = F.least(F.lit(0), F.min(F.col("bought_until") - F.col("returned_until")).over(until))
    daily = daily.withColumn("taken_until", F.col("returned_until") + shortage)
    daily = daily.select(
        *PRODUCT, "day", "bought_until", "taken_until",
        F.lag("bought_until", 1, 0).over(until).alias("bought_before"), F.lag("taken_until", 1, 0).over(until).alias("taken_before"),
    )
    daily = stored(daily, "product_days")

    def days(before: str, after: str) -> DataFrame:
        spans = daily.select(*PRODUCT, F.col(before).alias("start"), F.col(after).alias("end"), F.col("day").alias("about"))
        return spans.where("start < end")

    between_days = overlaps(days("taken_before", "taken_until"), days("bought_before", "bought_until"), PRODUCT)

    earlier = Window.partitionBy(*PRODUCT, "day").orderBy("invoice_no").rowsBetween(Window.unboundedPreceding, -1)
    placed = moves.join(daily, [*PRODUCT, "day"])
    purchases = placed.where("bought > 0").withColumn("start", F.col("bought_before") + F.coalesce(F.sum("bought").over(earlier), F.lit(0)))
    purchases = purchases.select(
        *PRODUCT, "day", "start", (F.col("start") + F.col("bought")).alias("end"), F.col("invoice_no").alias("about")
    )
    refunds = placed.where("returned > 0").withColumn("start", F.col("taken_before") + F.coalesce(F.sum("returned").over(earlier), F.lit(0)))
    refunds = refunds.select(
        *PRODUCT, F.col("day").alias("refund_day"), F.col("invoice_no").alias("refund_no"), "returned",
        F.least("start", "taken_until").alias("start"), F.least(F.col("start") + F.col("returned"), "taken_until").alias("end"),
    )
    refunds = stored(refunds, "refunds")

    spans = between_days.select(
        *PRODUCT, F.col("left").alias("refund_day"), F.col("right").alias("day"), F.col("start").alias("from"), F.col("end").alias("to")
    )
    pieces = refunds.join(spans, [*PRODUCT, "refund_day"]).select(
        *PRODUCT, "day", F.greatest("start", "from").alias("start"), F.least("end", "to").alias("end"),
        F.struct("refund_no", "refund_day").alias("about"),
    )
    shared = overlaps(pieces.where("start < end"), purchases, [*PRODUCT, "day"])
    matched = shared.select(
        *PRODUCT, "left.refund_no", "left.refund_day", F.col("right").alias("purchase_no"), F.col("day").alias("purchase_day"),
        (F.col("end") - F.col("start")).alias("units"),
    )
    missing = F.col("returned") - (F.col("end") - F.col("start"))
    unmatched = refunds.where(missing > 0).select(
        *PRODUCT, "refund_no", "refund_day", F.lit(None).cast("string").alias("purchase_no"),
        F.lit(None).cast("date").alias("purchase_day"), missing.alias("units"),
    )
    return matched.unionByName(unmatched)
