"""Co-purchase graph and itemset exploration jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators import communities, graph, influence, itemsets
from basketlab.operators.mining import frequent_itemsets
from basketlab.plans.common import EXPLORE_SUPPORT, copurchase_pairs, description_baskets, description_itemsets
from basketlab.session import checkpoint, fresh_dir
from basketlab.sources.files import read_itemsets, read_pairs, write_itemsets, write_pairs

# Product and text used by the itemset look-ups.
LOOKUP_ITEM = "KRAFT CARRIER BAG LARGE"
LOOKUP_TEXT = "HEART"


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unordered item pair of every description basket."""
    return graph.basket_pairs(description_baskets(spark, data_dir), "invoice_no")


def copurchase_pairs_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct co-purchased pairs, exported as a CSV pair list; returns the exported rows."""
    path = out_dir or fresh_dir(spark, "copurchase_pairs")
    write_pairs(copurchase_pairs(spark, data_dir), path)
    return read_pairs(spark, path)


def pair_list_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the pair list as CSV and read it back with the declared schema."""
    path = out_dir or fresh_dir(spark, "pair_list")
    write_pairs(copurchase_pairs(spark, data_dir), path)
    return read_pairs(spark, path)


def edge_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vertices of the co-purchase pair list (items of baskets with two or more items)."""
    return graph.pair_vertices(description_baskets(spark, data_dir))


def pair_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-purchase vertices numbered from 0 in name order."""
    return graph.number_vertex_table(graph.pair_vertices(description_baskets(spark, data_dir)))


def pair_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-purchase pairs resolved to vertex numbers."""
    _, edges = graph.pair_graph(copurchase_pairs(spark, data_dir))
    return edges


def frequent_pair_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of the frequent-pair graph at support 0.002 with numbered vertices."""
    edges = graph.frequent_pair_edges(description_itemsets(spark, data_dir))
    _, resolved = graph.pair_graph(edges)
    return resolved


def weighted_pair_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-basket pairs merged into weighted edges (weight = baskets holding both)."""
    return graph.weighted_edges(graph.basket_pairs(description_baskets(spark, data_dir), "invoice_no"))


def copurchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the frequent-pair graph at support 0.002."""
    return graph.connected_components(graph.frequent_pair_edges(description_itemsets(spark, data_dir)))


def itemsets_containing_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.itemsets_containing(description_itemsets(spark, data_dir), LOOKUP_ITEM)


def itemsets_matching_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.itemsets_matching(description_itemsets(spark, data_dir), LOOKUP_TEXT)


def items_to_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.items_to_itemsets(description_itemsets(spark, data_dir))


def _sources_and_itemsets(spark: SparkSession, data_dir: str):
    """First items of the pair list and the frequent itemsets, from one basket table."""
    baskets = checkpoint(description_baskets(spark, data_dir))
    sets = frequent_itemsets(baskets, EXPLORE_SUPPORT, basket_col="invoice_no")
    return graph.pair_sources(baskets), sets


def item_itemset_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.item_itemset_share(*_sources_and_itemsets(spark, data_dir))


def item_multi_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.item_multi_share(*_sources_and_itemsets(spark, data_dir))


def item_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.item_occurrences(*_sources_and_itemsets(spark, data_dir))


def itemsets_min_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.itemsets_min_size(description_itemsets(spark, data_dir), 3)


def ranked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.ranked_itemsets_of_size(description_itemsets(spark, data_dir), 2)


def ranked_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.ranked_itemsets_of_size(description_itemsets(spark, data_dir), 3)


def longest_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.longest_itemsets(description_itemsets(spark, data_dir), 5)


def itemsets_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the description itemsets as Parquet and read them back with the declared schema."""
    path = out_dir or fresh_dir(spark, "itemsets")
    write_itemsets(description_itemsets(spark, data_dir), path)
    return read_itemsets(spark, path)


def _weighted_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges ``(src, dst, weight)`` of the frequent-pair graph; an edge weighs the baskets with both products."""
    pairs = itemsets.itemsets_of_size(description_itemsets(spark, data_dir), 2)
    return pairs.select(F.col("items")[0].alias("src"), F.col("items")[1].alias("dst"), F.col("freq").alias("weight"))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products grouped into communities that are bought together more than their popularity explains."""
    return communities.communities(_weighted_frequent_pairs(spark, data_dir))


def product_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each product leads to others, directly or through products between them."""
    return influence.influence(_weighted_frequent_pairs(spark, data_dir))
