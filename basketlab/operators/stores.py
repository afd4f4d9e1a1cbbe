"""Point-of-sale lines: short store ids, business dates, basket sizes and deal counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.dates import month_number, parse_day_id
from basketlab.functions.stores import short_store_id


def prepare_pos(pos: DataFrame) -> DataFrame:
    """Replace ``store_id`` by its four-character short form and add ``date`` from ``day_id``."""
    cols = []
    for c in pos.columns:
        cols.append(short_store_id("store_id").alias("store_id") if c == "store_id" else F.col(c))
    return pos.select(*cols, parse_day_id("day_id").alias("date"))


def basket_sizes(pos: DataFrame) -> DataFrame:
    """Units per (transaction, short store, date): ``basket_size``, NULL when all quantities are NULL."""
    prepared = prepare_pos(pos)
    return prepared.groupBy("pos_transaction_id", "store_id", "date").agg(
        F.sum("item_transaction_qty").cast("bigint").alias("basket_size")
    )


def store_deal_counts(pos: DataFrame) -> DataFrame:
    """Distinct deals per short store id (a NULL deal counts once) and ``store_alias`` from 1.

    Aliases follow the short id as text, NULL first.  A short id has at most
    four characters, so there are at most 11,111 stores plus NULL and the
    numbering window runs over a table of bounded size.
    """
    prepared = prepare_pos(pos).select("store_id", "deal_id").distinct()
    counts = prepared.groupBy("store_id").agg(F.count(F.lit(1)).alias("num_deals"))
    alias = F.row_number().over(Window.orderBy(F.col("store_id").asc_nulls_first())).cast("int")
    return counts.select("store_id", "num_deals", alias.alias("store_alias"))


def training_table(pos: DataFrame) -> DataFrame:
    """Basket sizes joined to their store's deal count and alias, with ``monthnum``.

    The store side is bounded (see :func:`store_deal_counts`) and broadcast.
    NULL store ids find no partner.
    """
    sizes = basket_sizes(pos)
    stores = store_deal_counts(pos)
    joined = sizes.join(F.broadcast(stores), "store_id", "inner")
    return joined.select(
        "pos_transaction_id", "store_id", "date", "basket_size", "num_deals", "store_alias",
        month_number("date").cast("int").alias("monthnum"),
    )


def department_features(stores: DataFrame, cols=("lighting_count", "snowthrower_count", "golf_count")) -> DataFrame:
    """Each store's department counts as an unscaled array, NULL when any count is NULL."""
    any_null = None
    for c in cols:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    feats = F.when(~any_null, F.array(*[F.col(c).cast("double") for c in cols]))
    return stores.select("store_id", feats.alias("features"))
