"""Jobs on revenue, customers and repeat visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.dates import parse_invoice_day
from basketlab.operators import demand, matching, refunds, sales, sequences, similar, tastes, valuable
from basketlab.operators.apriori import frequent_itemsets_apriori
from basketlab.operators.baskets import build_baskets
from basketlab.operators.mining import single_consequent_rules
from basketlab.plans.common import EXPLORE_SUPPORT, invoice_lines
from basketlab.session import fresh_dir, stored
from basketlab.sources.files import write_report_csv
from basketlab.sources.tables import read_table

# First day of the baskets on which rules from earlier sales are tried.
BACKTEST_FROM = "2023-01-01"


def _line_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.line_values(invoice_lines(spark, data_dir), read_table(spark, data_dir, "product_prices"))


def invoice_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice's value at the prices in force on the day of sale."""
    return sales.invoice_values(_line_values(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known customers scored by how recently, how often and for how much they bought."""
    return sales.customer_scores(_line_values(spark, data_dir))


def next_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customers buy on their next visit after buying a product, at support 0.002 and confidence 0.1."""
    return sales.next_purchases(invoice_lines(spark, data_dir), EXPLORE_SUPPORT, 0.1)


def repair_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines with gaps and case variants in descriptions replaced by the product's usual text."""
    return sales.repair_descriptions(invoice_lines(spark, data_dir))


def customer_recommendations(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Ten new products for every known customer; a CSV report compares a trial fit with best sellers."""
    bought = stored(tastes.purchases(invoice_lines(spark, data_dir)), "purchases")
    write_report_csv(tastes.trial(bought), report_dir or fresh_dir(spark, "recommendation_trial"))
    return tastes.recommend_products(tastes.interests(bought))


def itemset_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent product combinations at support 0.002 with what they and their baskets earn."""
    values = _line_values(spark, data_dir).groupBy("invoice_no", "description")
    products = values.agg(F.coalesce(F.sum("line_pence"), F.lit(0)).alias("_pence"))
    named = F.when(F.col("description").isNotNull(), F.struct("description", "_pence"))
    per_invoice = products.groupBy("invoice_no").agg(
        F.map_from_entries(F.collect_list(named)).alias("amounts"), F.sum("_pence").alias("value_pence")
    )
    baskets = stored(per_invoice.withColumn("items", F.array_sort(F.map_keys("amounts"))), "valued_baskets")
    sets = frequent_itemsets_apriori(baskets, EXPLORE_SUPPORT, basket_col="invoice_no", min_count=2)
    return matching.itemset_revenue(sets.where(F.size("items") >= 2), baskets)


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rules mined from sales before 2023, measured again in the baskets sold since."""
    day = parse_invoice_day("invoice_date_ws")
    lines = invoice_lines(spark, data_dir).select("invoice_no", "description", day.alias("_day"))
    start = F.lit(BACKTEST_FROM).cast("date")
    earlier = build_baskets(lines.where(F.col("_day") < start), "invoice_no", "description")
    later = stored(build_baskets(lines.where(F.col("_day") >= start), "invoice_no", "description"), "baskets")
    sets = frequent_itemsets_apriori(earlier, EXPLORE_SUPPORT, basket_col="invoice_no", min_count=2)
    return matching.backtest_rules(single_consequent_rules(sets, 0.1), later)


def refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every returned unit with the purchase it came from; returns without a purchase have none."""
    return refunds.refund_matches(invoice_lines(spark, data_dir))


def high_value_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product combinations in two or more baskets that bring in 0.2 % of all revenue, however rare."""
    sold = _line_values(spark, data_dir).where("description is not null and line_pence > 0")
    amounts = sold.groupBy(F.col("invoice_no").alias("basket"), F.col("description").alias("item"))
    return valuable.valuable_itemsets(amounts.agg(F.sum("line_pence").alias("pence")), 0.002)


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sequences of any length that 5 % of all customers follow from visit to visit."""
    return sequences.purchase_sequences(invoice_lines(spark, data_dir), 0.05)


def similar_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions that share 60 % of their three-letter pieces, to find and merge misspelt products."""
    return similar.similar_texts(invoice_lines(spark, data_dir), "description", "stock_code", 0.6)


def price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sales of each product changed with each change of its price."""
    return sales.price_effects(invoice_lines(spark, data_dir), read_table(spark, data_dir, "product_prices"))


def demand_forecast(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Weekly sales of every product for the last and the next quarter; a CSV report compares the errors with last year's."""
    forecast, errors = demand.demand_forecast(invoice_lines(spark, data_dir))
    write_report_csv(errors, report_dir or fresh_dir(spark, "forecast_trial"))
    return forecast
