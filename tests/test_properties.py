"""Properties of mining, pairs and numbering on random baskets."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketlab.operators import apriori, mining
from basketlab.operators.numbering import number_rows


def brute_force_itemsets(baskets, min_count):
    counts = Counter()
    for b in baskets:
        items = sorted(set(b))
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    return {k: v for k, v in counts.items() if v >= min_count}


def random_baskets(seed, n=60, vocab=9, max_len=6):
    rnd = random.Random(seed)
    names = [f"i{j}" for j in range(vocab)] + ["É", "a b", "x,y"]
    out = []
    for _ in range(n):
        k = rnd.randint(0, max_len)
        out.append(sorted(set(rnd.choices(names, weights=range(len(names), 0, -1), k=k))))
    return out


@pytest.mark.parametrize("seed,vocab,max_len", [(1, 9, 6), (2, 9, 6), (3, 9, 6), (4, 4, 9), (5, 5, 9)])
def test_fpgrowth_and_apriori_equal_brute_force(spark, seed, vocab, max_len):
    rows = random_baskets(seed, vocab=vocab, max_len=max_len)
    df = spark.createDataFrame([(str(i), b) for i, b in enumerate(rows)], "invoice_no string, items array<string>")
    support = 0.1
    import math

    want = brute_force_itemsets(rows, math.ceil(support * len(rows)))
    fp = {tuple(r["items"]): r["freq"]
          for r in mining.frequent_itemsets(df.repartition(3), support, method="fpgrowth").collect()}
    ap = {tuple(r["items"]): r["freq"] for r in apriori.frequent_itemsets_apriori(df.repartition(5), support).collect()}
    keyed = apriori.frequent_itemsets_apriori(df, support, basket_col="invoice_no")
    pairs = apriori.frequent_itemsets_apriori(df, support, basket_col="invoice_no", max_len=2)
    assert fp == want
    assert ap == want
    assert {tuple(r["items"]): r["freq"] for r in keyed.collect()} == want
    assert {tuple(r["items"]) for r in pairs.collect()} == {s for s in want if len(s) <= 2}
    if vocab <= 6:
        assert max(len(s) for s in want) >= 4
    for items in want:
        for k in range(1, len(items)):
            for sub in itertools.combinations(items, k):
                assert sub in want


def test_recommendations_exclude_basket_items(spark):
    rows = random_baskets(11, n=80)
    df = spark.createDataFrame([(str(i), b) for i, b in enumerate(rows)], "invoice_no string, items array<string>")
    rules = mining.association_rules(df, 0.05, 0.2)
    for r in mining.recommend(df, rules).collect():
        assert not set(r.prediction) & set(r["items"])
        assert r.prediction == sorted(r.prediction)


@pytest.mark.parametrize("parts", [1, 4, 9])
def test_number_rows_is_dense_and_ordered(spark, parts):
    rnd = random.Random(parts)
    vals = [(rnd.randint(0, 30), f"k{j}") for j in range(200)]
    df = spark.createDataFrame(vals, "a int, b string").repartition(parts)
    got = number_rows(df, [F.col("a").desc(), F.col("b")], name="n").collect()
    assert sorted(r.n for r in got) == list(range(1, 201))
    ordered = [(r.a, r.b) for r in sorted(got, key=lambda r: r.n)]
    assert ordered == sorted(vals, key=lambda t: (-t[0], t[1]))


def test_apriori_groups_use_their_own_basket_counts(spark):
    rows = [("A", ["x", "y"]), ("A", ["x"]), ("A", []), ("B", ["y"]), ("B", ["x", "y"])]
    df = spark.createDataFrame(rows, "country string, items array<string>")
    got = {(r.country, tuple(r["items"])): (r.freq, r.n)
           for r in apriori.frequent_itemsets_apriori(df, 0.5, group_col="country").collect()}
    assert got == {
        ("A", ("x",)): (2, 3),
        ("B", ("y",)): (2, 2),
        ("B", ("x",)): (1, 2),
        ("B", ("x", "y")): (1, 2),
    }
