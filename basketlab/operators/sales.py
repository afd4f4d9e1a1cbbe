"""Sales in money and over time: line values, customer scores, next visits, usual descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.dates import parse_invoice_day
from basketlab.operators.numbering import number_rows
from basketlab.operators.reports import dedupe_lines
from basketlab.session import stored


def price_periods(prices: DataFrame) -> DataFrame:
    """``(stock_code, valid_from, valid_until, price_pence)``; a price holds until the code's next one.

    Rows without a day or price do not count, and the highest price of a code
    and day does.  ``valid_until`` is NULL for the price still in force.
    """
    known = prices.where(F.col("valid_from").isNotNull() & F.col("price_pence").isNotNull())
    daily = known.groupBy("stock_code", "valid_from").agg(F.max("price_pence").alias("price_pence"))
    following = F.lead("valid_from").over(Window.partitionBy("stock_code").orderBy("valid_from"))
    return daily.select("stock_code", "valid_from", following.alias("valid_until"), "price_pence")


def line_values(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Distinct invoice lines with ``sale_day`` and ``line_pence``, the quantity at the price of that day.

    ``line_pence`` is NULL for lines without a quantity, a readable day or a
    price in force.  Lines are partitioned by invoice before repeats are
    removed, so later sums per invoice need no further shuffle.
    """
    distinct = lines.repartition("invoice_no").distinct()
    sold = distinct.withColumn("sale_day", parse_invoice_day("invoice_date_ws"))
    periods = price_periods(prices).withColumnRenamed("stock_code", "_code")
    in_force = (F.col("sale_day") >= F.col("valid_from")) & (
        F.col("valid_until").isNull() | (F.col("sale_day") < F.col("valid_until"))
    )
    priced = sold.join(periods, (F.col("stock_code") == F.col("_code")) & in_force, "left")
    value = F.col("quantity").cast("bigint") * F.col("price_pence")
    return priced.select(*lines.columns, "sale_day", value.alias("line_pence"))


def invoice_values(values: DataFrame) -> DataFrame:
    """Per invoice of :func:`line_values`: its value, its lines and how many of them have no value."""
    return values.groupBy("invoice_no").agg(
        F.coalesce(F.sum("line_pence"), F.lit(0)).cast("bigint").alias("value_pence"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line_pence").isNull()).alias("unpriced_lines"),
    )


def customer_scores(values: DataFrame) -> DataFrame:
    """Recency, frequency and value of each known customer, each also scored from 1 (worst) to 5.

    A score is 1 plus the whole part of five times the share of customers
    that do worse, so equal customers score equally.
    """
    bought = F.col("quantity") > 0
    per_invoice = values.where(F.col("customer_id").isNotNull()).groupBy("invoice_no", "customer_id").agg(
        F.max(F.when(bought, F.col("sale_day"))).alias("_day"),
        F.coalesce(F.bool_or(bought), F.lit(False)).alias("_bought"),
        F.sum("line_pence").alias("_pence"),
    )
    customers = stored(
        per_invoice.groupBy("customer_id").agg(
            F.max("_day").alias("last_day"),
            F.count_if("_bought").alias("invoices"),
            F.coalesce(F.sum("_pence"), F.lit(0)).cast("bigint").alias("value_pence"),
        ),
        "customers",
    )
    total, scored = customers.count(), customers
    measures = {"last_day": "recency_score", "invoices": "frequency_score", "value_pence": "value_score"}
    for measure, score in measures.items():
        order = [F.col(measure).asc_nulls_first(), F.col("customer_id")]
        numbered = number_rows(customers.select("customer_id", measure), order, "_worse", start=0, dtype="bigint")
        # The first of equal customers has as many rows before it as do worse than all of them.
        worse = numbered.groupBy(F.col(measure).alias("_measure")).agg(F.min("_worse").alias("_worse"))
        points = (F.lit(1) + F.floor(F.lit(5) * F.col("_worse") / F.lit(total))).cast("int")
        scored = scored.join(worse, F.col(measure).eqNullSafe(F.col("_measure"))).withColumn(score, points)
        scored = scored.drop("_measure", "_worse")
    return scored


def next_purchases(lines: DataFrame, min_support: float, min_confidence: float, min_steps: int = 2) -> DataFrame:
    """Products bought on the visit after one with a given product: steps, confidence and lift.

    A visit is what one customer bought on one day, a step leads to the same
    customer's next visit.  A pair is returned if it occurs in ``min_steps``
    steps and in a share ``min_support`` of all steps.  Products that are not
    themselves that frequent cannot be in such a pair and go before pairs are made.
    """
    purchases = lines.where(F.col("customer_id").isNotNull() & (F.col("quantity") > 0))
    bought = purchases.select("customer_id", parse_invoice_day("invoice_date_ws").alias("day"), "stock_code")
    visits = stored(bought.where(F.col("day").isNotNull()).distinct(), "visits")
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    dated = visits.select("customer_id", "day").distinct().withColumn("next_day", following)
    steps = stored(dated.where(F.col("next_day").isNotNull()), "steps")
    total = steps.count()
    enough = (F.col("_n") >= min_steps) & (F.col("_n") >= F.lit(float(min_support)) * F.lit(float(total)))

    def side(on: str, code: str, count: str) -> tuple[DataFrame, DataFrame]:
        """Rows ``(customer, step, code)`` of the frequent codes on one side of the steps, and their counts."""
        held = steps.select("customer_id", F.col("day").alias("step"), F.col(on).alias("day"))
        rows = held.join(visits, ["customer_id", "day"]).select("customer_id", "step", F.col("stock_code").alias(code))
        counts = stored(rows.groupBy(code).agg(F.count(F.lit(1)).alias("_n")).where(enough), "step_codes")
        return rows.join(counts.select(code), code), counts.withColumnRenamed("_n", count)

    first, first_counts = side("day", "first_code", "_first")
    later, later_counts = side("next_day", "next_code", "_next")
    pairs = first.join(later, ["customer_id", "step"]).groupBy("first_code", "next_code")
    frequent = pairs.agg(F.count(F.lit(1)).alias("_n")).where(enough)
    confidence = F.col("_n") / F.col("_first").cast("double")
    rated = frequent.join(first_counts, "first_code").join(later_counts, "next_code").withColumn("confidence", confidence)
    lift = F.col("confidence") / (F.col("_next") / F.lit(float(total)))
    return rated.where(F.col("confidence") >= min_confidence).select(
        "first_code", "next_code", F.col("_n").alias("steps"), "confidence", lift.alias("lift")
    )


def repair_descriptions(lines: DataFrame) -> DataFrame:
    """Lines with their stock code's usual description where theirs is missing or differs only in case.

    The usual text is the one on most lines of the code, the smallest of
    several; spaces around a text never count.  ``repaired`` tells whether the
    description changed.  Repaired lines are left as they are by a second run.
    """
    text = F.nullif(F.trim("description"), F.lit(""))
    counts = lines.select("stock_code", text.alias("_text")).where(F.col("_text").isNotNull())
    counts = counts.groupBy("stock_code", "_text").agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("n"), F.col("_text").alias("text")))["text"]
    usual = counts.groupBy(F.col("stock_code").alias("_code")).agg(best.alias("_usual"))
    joined = lines.withColumn("_text", text).join(usual, F.col("stock_code") == F.col("_code"), "left")
    same = F.col("_text").isNull() | (F.lower("_text") == F.lower("_usual"))
    fixed = joined.withColumn("_fixed", F.when(same, F.col("_usual")).otherwise(F.col("_text")))
    columns = [F.col("_fixed").alias(c) if c == "description" else F.col(c) for c in lines.columns]
    return fixed.select(*columns, (~F.col("_fixed").eqNullSafe(F.col("description"))).alias("repaired"))


def price_effects(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Sales of each product before and after each change of its price.

    A spell is a longest run of days with one price between the first and the
    last sale of any product.  Returns one row per spell that follows another:
    ``(stock_code, from_day, old_price, new_price, old_days, new_days, old_units,
    new_units, sales_ratio)``; the ratio compares units per day and is NULL if none
    sold before.  Repeated lines count once.
    """
    sold = dedupe_lines(lines).select("stock_code", parse_invoice_day("invoice_date_ws").alias("day"), "quantity")
    daily = sold.where("day is not null and quantity > 0").groupBy("stock_code", "day").agg(F.sum("quantity").alias("units"))
    daily = stored(daily, "daily_sales")
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    end = F.date_add(F.lit(last).cast("date"), 1)
    held = price_periods(prices).select(
        "stock_code", "price_pence", F.greatest("valid_from", F.lit(first).cast("date")).alias("start"), F.least("valid_until", end).alias("end")
    )
    by_code = Window.partitionBy("stock_code").orderBy("start")
    same = F.col("price_pence") == F.lag("price_pence").over(by_code)
    starts = held.where("start < end").withColumn("same", F.coalesce(same, F.lit(False))).where("not same")
    # A spell ends where the next one starts.
    spells = starts.select("stock_code", "price_pence", "start", F.coalesce(F.lead("start").over(by_code), end).alias("end"))
    within = (F.col("stock_code") == F.col("code")) & (F.col("day") >= F.col("start")) & (F.col("day") < F.col("end"))
    sales = spells.join(daily.withColumnRenamed("stock_code", "code"), within, "left").groupBy("stock_code", "price_pence", "start", "end")
    measured = sales.agg(F.coalesce(F.sum("units"), F.lit(0)).alias("new_units")).select(
        "stock_code", F.col("start").alias("from_day"), F.col("price_pence").alias("new_price"),
        F.date_diff("end", "start").cast("bigint").alias("new_days"), "new_units",
    )
    before = Window.partitionBy("stock_code").orderBy("from_day")
    olds = [F.lag(f"new_{c}").over(before).alias(f"old_{c}") for c in ("price", "days", "units")]
    ratio = (F.col("new_units") / F.col("new_days")) / F.nullif(F.col("old_units") / F.col("old_days"), F.lit(0.0))
    return measured.select("*", *olds).where("old_days is not null").select(
        "stock_code", "from_day", "old_price", "new_price", "old_days", "new_days", "old_units", "new_units", ratio.alias("sales_ratio")
    )
