"""Frequent itemsets, association rules and recommendations.

Frequent itemsets are counted level by level with relational joins and
aggregations (:mod:`basketlab.operators.apriori`), or, on request, by
Spark's parallel FP-Growth (``pyspark.ml.fpm.FPGrowth``, after Li et al.,
RecSys 2008).  FP-Growth sends all conditional transactions of an item group
to one task, so an item held by a large share of baskets concentrates work;
the level-wise counts are combined on the map side and do not.  N counts
every basket, empty ones included, and an itemset is frequent when its
basket count reaches ceil(min_support * N), computed in double precision.

Recommendations are a join, not a broadcast of the whole rule set: each rule
is keyed on one antecedent item and meets the baskets holding that item.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators.apriori import frequent_itemsets_apriori


def _num_partitions(baskets: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return max(int(baskets.sparkSession.sparkContext.defaultParallelism), 1)


def fit_fpgrowth(baskets: DataFrame, min_support: float, min_confidence: float = 0.8,
                 items_col: str = "items", num_partitions: int | None = None):
    """Fit FP-Growth on a basket table whose ``items_col`` holds distinct items."""
    fp = FPGrowth(
        itemsCol=items_col,
        minSupport=float(min_support),
        minConfidence=float(min_confidence),
        numPartitions=_num_partitions(baskets, num_partitions),
    )
    return fp.fit(baskets.select(items_col))


def frequent_itemsets(baskets: DataFrame, min_support: float, items_col: str = "items",
                      num_partitions: int | None = None, basket_col: str | None = None,
                      method: str = "levelwise") -> DataFrame:
    """Every frequent itemset, single items included, as ``(items, freq)``; items sorted.

    ``method="levelwise"`` counts itemsets level by level with map-side
    combined aggregations (see :mod:`basketlab.operators.apriori`), which
    copes with items held by a large share of baskets; ``"fpgrowth"`` uses
    Spark's parallel FP-Growth.  Both return the same rows.
    """
    if method == "fpgrowth":
        model = fit_fpgrowth(baskets, min_support, items_col=items_col, num_partitions=num_partitions)
        return model.freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").cast("bigint"))
    if method != "levelwise":
        raise ValueError(f"method must be 'levelwise' or 'fpgrowth', not {method!r}")
    sets = frequent_itemsets_apriori(baskets, min_support, items_col, threshold="count", basket_col=basket_col)
    return sets.select("items", "freq")


def single_consequent_rules(sets: DataFrame, min_confidence: float) -> DataFrame:
    """Rules X -> {y} from itemsets ``(items, freq, n)``; every subset of an itemset is present.

    confidence = freq(X+y)/freq(X), lift = confidence / (freq(y)/N),
    support = freq(X+y)/N, in double precision; confidence is inclusive.
    """
    z = sets.where(F.size("items") >= 2).select(
        F.col("items").alias("_z"), F.col("freq").alias("_fz"), F.col("n").alias("_n"),
        F.explode("items").alias("_y"),
    )
    split = z.select("_fz", "_n", F.filter("_z", lambda x: x != F.col("_y")).alias("antecedent"), "_y")
    freq_x = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_fx"))
    freq_y = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("_y"), F.col("freq").alias("_fy"))
    rules = split.join(freq_x, "antecedent").join(freq_y, "_y")
    confidence = F.col("_fz") / F.col("_fx").cast("double")
    rules = rules.withColumn("confidence", confidence).where(F.col("confidence") >= F.lit(float(min_confidence)))
    return rules.select(
        "antecedent",
        F.array("_y").alias("consequent"),
        "confidence",
        (F.col("confidence") / (F.col("_fy") / F.col("_n").cast("double"))).alias("lift"),
        (F.col("_fz") / F.col("_n").cast("double")).alias("support"),
    )


def association_rules(baskets: DataFrame, min_support: float, min_confidence: float,
                      items_col: str = "items", num_partitions: int | None = None,
                      basket_col: str | None = None, method: str = "levelwise") -> DataFrame:
    """Rules X -> {y} with confidence at least ``min_confidence``.

    Columns ``antecedent`` (sorted), ``consequent`` (one item), ``confidence``,
    ``lift`` and ``support``: confidence = freq(X+y)/freq(X),
    lift = confidence / (freq(y)/N), support = freq(X+y)/N.
    """
    if method == "fpgrowth":
        model = fit_fpgrowth(baskets, min_support, min_confidence, items_col, num_partitions)
        return model.associationRules.select(
            F.sort_array("antecedent").alias("antecedent"), "consequent", "confidence", "lift", "support"
        )
    sets = frequent_itemsets_apriori(baskets, min_support, items_col, threshold="count", basket_col=basket_col)
    return single_consequent_rules(sets, min_confidence)


def recommend(baskets: DataFrame, rules: DataFrame, basket_col: str = "invoice_no",
              items_col: str = "items",
              item_counts: DataFrame | None = None) -> DataFrame:
    """Consequents of every rule whose antecedent lies in the basket, less the basket's items.

    One row per basket: ``(basket, items, prediction)``, ``prediction``
    sorted, ``[]`` when no rule applies.  Each rule is keyed on one
    antecedent item and joined to the baskets' membership rows on that item:
    the rarest one when ``item_counts`` ``(item, freq)`` gives basket counts
    (for example the single-item sets of the mining run), else the first.
    Spark broadcasts the rules if they are small, and otherwise splits the
    partition of a popular item.
    """
    if item_counts is None:
        keyed = rules.select(
            F.col("antecedent")[0].alias("_key"),
            F.col("antecedent").alias("_ante"),
            F.explode("consequent").alias("_cons"),
        )
    else:
        keyed = _key_on_rarest_item(rules, item_counts)
    members = baskets.select(basket_col, items_col, F.explode(items_col).alias("_key"))
    matched = members.join(keyed, "_key")
    hits = matched.where(
        (F.size(F.array_except("_ante", items_col)) == 0) & ~F.array_contains(items_col, F.col("_cons"))
    )
    per_basket = hits.groupBy(basket_col).agg(F.sort_array(F.collect_set("_cons")).alias("_pred"))
    return baskets.select(basket_col, items_col).join(per_basket, basket_col, "left").select(
        basket_col,
        items_col,
        F.coalesce("_pred", F.array().cast("array<string>")).alias("prediction"),
    )


def _key_on_rarest_item(rules: DataFrame, item_counts: DataFrame) -> DataFrame:
    """``(_key, _ante, _cons)``: rules keyed on the antecedent item held by the fewest baskets."""
    per_item = rules.select(
        F.col("antecedent").alias("_ante"), F.col("consequent").alias("_conss"), F.explode("antecedent").alias("_key")
    )
    counts = item_counts.select(F.col("item").alias("_key"), F.col("freq").alias("_n"))
    scored = per_item.join(counts, "_key", "left")
    rarest = scored.groupBy("_ante", "_conss").agg(F.min(F.struct(F.coalesce("_n", F.lit(0)), "_key")).alias("_best"))
    return rarest.select(F.col("_best._key").alias("_key"), "_ante", F.explode("_conss").alias("_cons"))
