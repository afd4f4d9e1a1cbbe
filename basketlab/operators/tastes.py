"""New products for known customers, learnt from what all customers bought (implicit-feedback ALS, Hu et al., 2008)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.dates import parse_invoice_day
from basketlab.operators.numbering import number_rows
from basketlab.session import stored

# Customers and products whose scores a task holds at once, as a matrix.
CUSTOMER_BLOCK, PRODUCT_BLOCK = 1024, 4096
# Customers' products that a task of the fit holds, beyond the least number of tasks.
FIT_BLOCK = 500_000


def purchases(lines: DataFrame) -> DataFrame:
    """Lines of known customers with a quantity above 0, with their ``day``; repeated ones count once."""
    bought = lines.where(F.col("customer_id").isNotNull() & (F.col("quantity") > 0))
    return bought.select("customer_id", "stock_code", "invoice_no", parse_invoice_day("invoice_date_ws").alias("day")).distinct()


def interests(bought: DataFrame) -> DataFrame:
    """``(customer_id, stock_code, invoices)``: on how many invoices each customer bought each product."""
    invoices = bought.select("customer_id", "stock_code", "invoice_no").distinct()
    return invoices.groupBy("customer_id", "stock_code").agg(F.count(F.lit(1)).alias("invoices"))


def _score_blocks(count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each customer's ``count`` best products of a block that this customer has not bought; of equal ones the first."""

    def factors(block: pa.StructArray) -> np.ndarray:
        return block.field("features").flatten().to_numpy().reshape(len(block), -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for customers, products in zip(batch["customers"], batch["products"]):
                customers, products = customers.values, products.values
                items, held = products.field("item").to_numpy(), customers.field("held")
                scores = factors(customers) @ factors(products).T
                owner = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
                bought = held.flatten().to_numpy()
                place = np.minimum(np.searchsorted(items, bought), len(items) - 1)
                here = items[place] == bought
                scores[owner[here], place[here]] = -np.inf
                last = max(0, len(items) - count)
                least = np.partition(scores, last, axis=1)[:, last, None]
                row, column = np.nonzero((scores >= least) & (scores > -np.inf))
                score = scores[row, column]
                order = np.lexsort((column, -score, row))
                row, column, score = row[order], column[order], score[order]
                first = np.arange(len(row)) - np.searchsorted(row, row) < count
                users = customers.field("user").to_numpy()
                found = [users[row[first]], items[column[first]], score[first].astype(float)]
                yield pa.record_batch([pa.array(c) for c in found], ["user", "item", "score"])

    return run


def recommend_products(known: DataFrame, count: int = 10, factors: int = 16, penalty: float = 0.05,
                       weight: float = 5.0, iterations: int = 8) -> DataFrame:
    """The ``count`` products with the highest scores that each customer of :func:`interests` has not bought.

    Blocks of customers meet blocks of products, and only the best new products
    of each block leave the task, however many a customer has bought.
    Customers with equal purchases get equal scores, as the last step of the
    fit derives every customer's taste from the products alone.  ``penalty`` and ``weight`` are the
    regularisation of the fit and the trust put in each further invoice.
    """
    known = stored(known, "interests")
    codes = stored(number_rows(known.select("stock_code").distinct(), [F.col("stock_code")], "item"), "codes")
    customers = stored(number_rows(known.select("customer_id").distinct(), [F.col("customer_id")], "user"), "customers")
    ratings = known.join(codes, "stock_code").join(customers, "customer_id").select("user", "item", F.col("invoices").cast("float"))
    ratings = stored(ratings, "ratings")
    rated = ratings.count()
    if not rated:
        return known.select("customer_id", F.lit(1).alias("rank"), "stock_code", F.lit(0.0).alias("score"))
    model = ALS(
        rank=factors, maxIter=iterations, regParam=penalty, alpha=weight, implicitPrefs=True, seed=7,
        userCol="user", itemCol="item", ratingCol="invoices",
        numUserBlocks=max(10, rated // FIT_BLOCK),
    ).fit(ratings)
    held = ratings.groupBy("user").agg(F.collect_list("item").alias("held"))
    tastes = model.userFactors.withColumnRenamed("id", "user").join(held, "user")
    customer_blocks = tastes.groupBy(F.floor(F.col("user") / CUSTOMER_BLOCK).alias("_block")).agg(
        F.collect_list(F.struct("user", "features", "held")).alias("customers")
    )
    products = model.itemFactors.groupBy(F.floor(F.col("id") / PRODUCT_BLOCK).alias("_block")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("id").alias("item"), "features"))).alias("products")
    )
    pairs = customer_blocks.select("customers").crossJoin(stored(products.select("products"), "products"))
    best = pairs.mapInArrow(_score_blocks(count), "user int, item int, score double")
    # Products are numbered in the order of their codes.
    order = Window.partitionBy("user").orderBy(F.col("score").desc(), "item")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    named = ranked.join(customers, "user").join(codes, "item")
    return stored(named.select("customer_id", "rank", "stock_code", "score"), "recommendations")


def best_sellers(known: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` products on most invoices that each customer has not bought, for comparison."""
    sold = known.groupBy("stock_code").agg(F.sum("invoices").alias("score"))
    ranked = number_rows(sold, [F.col("score").desc(), F.col("stock_code")], "place")
    held = known.join(ranked, "stock_code").groupBy("customer_id").agg(F.collect_list("place").alias("_held"))
    first = F.array_except(F.sequence(F.lit(1), F.size("_held") + count), "_held")
    new = held.select("customer_id", F.posexplode(F.slice(first, 1, count)).alias("_before", "place")).join(ranked, "place")
    return new.select("customer_id", (F.col("_before") + 1).alias("rank"), "stock_code", "score")


def trial(bought: DataFrame, count: int = 10) -> DataFrame:
    """How well recommendations foresee each customer's last purchase day, which the fit does not see.

    One row per method (``model``, ``best_sellers``): ``left_out``, the products
    first bought on that day by customers with earlier purchases, and ``hits``,
    those of them among the customer's ``count`` recommendations.
    """
    dated = bought.where(F.col("day").isNotNull())
    last = dated.groupBy("customer_id").agg(F.max("day").alias("_last"))
    split = stored(dated.join(last, "customer_id"), "trial")
    known = stored(interests(split.where(F.col("day") < F.col("_last"))), "interests")
    final = split.where(F.col("day") == F.col("_last")).select("customer_id", "stock_code").distinct()
    new = final.join(known, ["customer_id", "stock_code"], "left_anti")
    left_out = stored(new.join(known.select("customer_id").distinct(), "customer_id", "left_semi"), "left_out")

    def result(method: str, recommended: DataFrame) -> DataFrame:
        hit = recommended.select("customer_id", "stock_code", F.lit(1).alias("_hit"))
        matched = left_out.join(hit, ["customer_id", "stock_code"], "left")
        return matched.agg(F.lit(method).alias("method"), F.count(F.lit(1)).alias("left_out"), F.count("_hit").alias("hits"))

    return result("model", recommend_products(known, count)).unionByName(result("best_sellers", best_sellers(known, count)))
