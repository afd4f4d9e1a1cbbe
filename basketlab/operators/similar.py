"""Texts that are nearly the same, found without comparing every text with every other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.session import stored

PIECE = 3


def clean_text(text: Column) -> Column:
    """Lower case, with every run of white space made one space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def text_pieces(text: Column) -> Column:
    """Distinct runs of three characters; a shorter text is its own only piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (PIECE - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(PIECE))))


def similar_texts(lines: DataFrame, text_col: str, code_col: str, min_similarity: float) -> DataFrame:
    """Pairs of different cleaned texts that share at least ``min_similarity`` of their pieces.

    Returns ``(text_a, text_b, similarity, lines_a, lines_b, shared_codes)``; the last
    is the number of codes that occur with both texts.  Two texts can only be
    similar enough if they share one of their rarest pieces, so only these are
    looked up: as many as can differ, and one more.  Frequent pieces then hardly
    ever bring texts together.
    """
    cleaned = lines.select(clean_text(F.col(text_col)).alias("text"), F.col(code_col).alias("code")).where("text != ''")
    counts = stored(cleaned.groupBy("text", "code").agg(F.count(F.lit(1)).alias("lines")), "text_codes")
    texts = counts.groupBy("text").agg(F.sum("lines").alias("lines")).withColumn("pieces", text_pieces(F.col("text")))
    texts = stored(texts, "texts")
    single = texts.select("text", F.explode("pieces").alias("piece"))
    uses = single.groupBy("piece").agg(F.count(F.lit(1)).alias("uses"))
    ordered = single.join(uses, "piece").groupBy("text").agg(F.array_sort(F.collect_list(F.struct("uses", "piece")))["piece"].alias("rarest"))
    size = F.size("rarest")
    # Rounding must not shorten the list.
    looked_up = F.slice("rarest", F.lit(1), size - F.ceil(size * min_similarity - 1e-9).cast("int") + 1)
    keys = stored(ordered.select("text", size.alias("size"), F.explode(looked_up).alias("piece")), "rare_pieces")
    a = keys.select("piece", F.col("text").alias("text_a"), F.col("size").alias("size_a"))
    b = keys.select("piece", F.col("text").alias("text_b"), F.col("size").alias("size_b"))
    alike = F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * min_similarity - 1e-9
    pairs = a.join(b, "piece").where((F.col("text_a") < F.col("text_b")) & alike).select("text_a", "text_b").distinct()

    def side(name: str) -> DataFrame:
        return texts.select(*[F.col(c).alias(f"{c}_{name}") for c in ("text", "lines", "pieces")])

    common = F.size(F.array_intersect("pieces_a", "pieces_b"))
    similarity = common / (F.size("pieces_a") + F.size("pieces_b") - common).cast("double")
    found = pairs.join(side("a"), "text_a").join(side("b"), "text_b").withColumn("similarity", similarity)
    found = stored(found.where(F.col("similarity") >= min_similarity).select("text_a", "text_b", "similarity", "lines_a", "lines_b"), "similar_texts")
    codes = counts.select("text", "code")
    both = found.select("text_a", "text_b").join(codes.withColumnRenamed("text", "text_a"), "text_a")
    both = both.join(codes.withColumnRenamed("text", "text_b"), ["text_b", "code"])
    shared = both.groupBy("text_a", "text_b").agg(F.count(F.lit(1)).alias("shared_codes"))
    return found.join(shared, ["text_a", "text_b"], "left").fillna(0, ["shared_codes"])
