"""Weekly demand per product by exponential smoothing, with a trial on the last quarter.

A product's level is the weighted mean of its weeks so far, weeks without a
sale included, where each week counts a fixed share less than the one after it.
With seasons, a week also follows how all sales together stood 52 weeks
earlier.  Which weights serve best, and whether seasons help, is decided on the quarter
before the one to be forecast, for all products together.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.dates import parse_invoice_day
from basketlab.operators.reports import dedupe_lines
from basketlab.session import stored

QUARTER, YEAR = 13, 52
# What a week counts compared with the one after it.
DECAYS = (1.0, 0.98, 0.95, 0.9)


def weekly_sales(lines: DataFrame) -> DataFrame:
    """Units sold per code and week, ``(stock_code, week, units)``; repeated lines count once."""
    day = parse_invoice_day("invoice_date_ws")
    sold = dedupe_lines(lines).where("quantity > 0").select("stock_code", F.trunc(day, "week").alias("week"), "quantity")
    return sold.where("week is not null").groupBy("stock_code", "week").agg(F.sum("quantity").alias("units"))


def _outlook(weekly: DataFrame, totals: dict[int, int], start: int) -> DataFrame:
    """Every way to forecast the 13 weeks from number ``start``, resting on earlier weeks alone: ``(stock_code, number, ways)``."""
    levels = []
    for decay in DECAYS:
        weights = sum(decay**age for age in range(start)) or 1.0
        levels.append(F.sum(F.col("units") * F.pow(F.lit(decay), F.lit(start - 1) - F.col("number"))) / weights)
    known = weekly.where(F.col("number") < start).groupBy("stock_code").agg(F.array(*levels).alias("levels"))
    past = range(max(0, start - YEAR), start)
    usual = sum(totals.get(n, 0) for n in past) / max(1, len(past))
    seasons = {n: totals.get(n - YEAR, 0) / usual if n >= YEAR and usual else 1.0 for n in range(start, start + QUARTER)}
    season = F.create_map(*[F.lit(v) for item in seasons.items() for v in item])
    weeks = weekly.select("stock_code").distinct().select("stock_code", F.explode(F.lit(list(seasons))).alias("number"))
    level = F.coalesce("levels", F.array_repeat(F.lit(0.0), len(DECAYS)))
    ways = F.concat(level, F.transform(level, lambda v: v * season[F.col("number")]))
    return weeks.join(known, "stock_code", "left").select("stock_code", "number", ways.alias("ways"))


def demand_forecast(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Forecasts for the last 13 weeks and the 13 after them, and how the former compare.

    The first table has ``(stock_code, week, units, last_year, forecast)`` for every product ever
    sold: ``units`` is NULL in the future, ``last_year`` is the sum 52 weeks earlier.
    Forecasts of past weeks use sales before these weeks alone.  The second has the
    squared errors of the forecast and of last year's week: ``(method, squared_error)``.
    """
    dated = stored(weekly_sales(lines), "weekly_sales")
    first, last = dated.agg(F.min("week"), F.max("week")).first()
    number = (F.date_diff("week", F.lit(first).cast("date")) / 7).cast("int")
    weekly = dated.select("stock_code", number.alias("number"), "units")
    # One number per week.
    totals = {r["number"]: r["units"] for r in weekly.groupBy("number").agg(F.sum("units").alias("units")).collect()}
    end = (last - first).days // 7 + 1 if first else 0
    units = weekly.withColumnRenamed("units", "sold")

    def chosen(start: int) -> DataFrame:
        """The way that did best in the quarter before ``start``, applied to the quarter from there."""
        trial = _outlook(weekly, totals, start - QUARTER).join(units, ["stock_code", "number"], "left").fillna(0, ["sold"])
        ways = list(product((False, True), DECAYS))
        errors = trial.agg(*[F.sum((F.col("ways")[i] - F.col("sold")) ** 2) for i in range(len(ways))]).first()
        # The plain mean if there is nothing to learn from.
        best = min(range(len(ways)), key=lambda i: errors[i] or 0.0)
        return _outlook(weekly, totals, start).select("stock_code", "number", F.col("ways")[best].alias("forecast"))

    both = chosen(end - QUARTER).unionByName(chosen(end)).join(units, ["stock_code", "number"], "left")
    earlier = units.select("stock_code", (F.col("number") + YEAR).alias("number"), F.col("sold").alias("last_year"))
    both = both.join(earlier, ["stock_code", "number"], "left")
    found = both.select(
        "stock_code", F.date_add(F.lit(first).cast("date"), F.col("number") * 7).alias("week"),
        F.when(F.col("number") < end, F.coalesce("sold", F.lit(0))).alias("units"), F.coalesce("last_year", F.lit(0)).alias("last_year"), "forecast",
    )
    found = stored(found, "demand")
    methods = F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).cast("double").alias("guess")) for m in ("forecast", "last_year")]))
    tried = found.where("units is not null").select("units", methods.alias("m"))
    return found, tried.groupBy("m.method").agg(F.sum((F.col("m.guess") - F.col("units")) ** 2).alias("squared_error"))
