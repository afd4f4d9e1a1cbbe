"""Product sequences that many customers follow from visit to visit.

Patterns grow one product at a time.  For every customer and sequence only the
earliest day on which it can be completed matters, because whatever may follow a
later completion may follow that one too.  A sequence is only extended by a
product if what follows its first product, that one included, is frequent too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.dates import parse_invoice_day
from basketlab.session import stored

# What customers follow is written out every this many products; in between it is cached.
STORE_EVERY = 4


def purchase_sequences(lines: DataFrame, min_share: float, min_customers: int = 2) -> DataFrame:
    """Sequences of two or more codes that customers bought on ascending days: ``(codes, customers)``.

    A sequence is returned if ``min_customers`` and a share ``min_share`` of all customers
    with a purchase follow it, whatever they bought in between.  Purchases are
    lines with a customer, a readable day and a quantity above 0.
    """
    bought = lines.where("customer_id is not null and quantity > 0")
    bought = bought.select("customer_id", F.col("stock_code").alias("code"), parse_invoice_day("invoice_date_ws").alias("day"))
    # A customer's days with a product, at most one entry per calendar day.
    days = stored(
        bought.where("day is not null").groupBy("customer_id", "code").agg(F.sort_array(F.collect_set("day")).alias("days")), "product_days"
    )
    total = float(days.select("customer_id").distinct().count())

    def frequent(counts: DataFrame) -> DataFrame:
        return counts.where((F.col("customers") >= min_customers) & (F.col("customers") >= F.lit(min_share) * F.lit(total)))

    popular = frequent(days.groupBy("code").agg(F.count(F.lit(1)).alias("customers")))
    level, levels = stored(popular.select("code", F.array("code").alias("codes"), F.monotonically_increasing_id().alias("number")), "sequences"), []
    # What customers follow stays in their partitions, so that hardly more than counts is shuffled.
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = stored(days.join(level.select("code", "number"), "code"), "product_days")
    entries = F.map_from_entries(F.collect_list(F.struct("code", "days"))).alias("history")
    histories = own.repartition(parts, "customer_id").groupBy("customer_id").agg(entries).persist()
    followed = own.select("customer_id", "number", F.col("days")[0].alias("end")).repartition(parts, "customer_id").persist()

    def extended(by: DataFrame) -> DataFrame:
        """What customers follow, made longer by the products ``by`` ``(number, code)`` that they bought later."""
        tried = followed.join(by, "number").join(histories.hint("shuffle_hash"), "customer_id")
        following = F.get(F.filter(F.col("history")[F.col("code")], lambda day: day > F.col("end")), F.lit(0))
        return tried.withColumn("end", following).where("end is not null")

    longer = level.select("number").crossJoin(level.select("code"))
    while True:
        # Few sequences are frequent, so these tables are small once written and meet the customers where they are.
        counts = frequent(extended(stored(longer, "candidates")).groupBy("number", "code").agg(F.count(F.lit(1)).alias("customers")))
        codes = F.concat("codes", F.array("code")).alias("codes")
        grown = counts.join(level.select("number", "codes"), "number").select("number", "code", codes, "customers")
        level = stored(grown.withColumn("longer", F.monotonically_increasing_id()), "sequences")
        levels.append(level.select("codes", "customers"))
        if level.isEmpty():
            break
        reached = extended(level.select("number", "code", "longer")).select("customer_id", F.col("longer").alias("number"), "end")
        if len(levels) % STORE_EVERY == 0:
            reached = stored(reached, "followed").repartition(parts, "customer_id")
        before, followed = followed, reached.persist()
        followed.count()
        before.unpersist()
        level = level.select(F.col("longer").alias("number"), "code", "codes")
        rest, start = F.slice("codes", F.lit(2), F.size("codes") - 1), F.slice("codes", F.lit(1), F.size("codes") - 1)
        ends = level.select(start.alias("shared"), "code")
        longer = level.select("number", rest.alias("shared")).join(ends, "shared").select("number", "code")
    followed.unpersist()
    histories.unpersist()
    return reduce(DataFrame.unionByName, levels)
