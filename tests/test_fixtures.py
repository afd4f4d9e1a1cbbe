"""Small hand-checked inputs with known answers: baskets, invoice lines, till lines."""

from __future__ import annotations

import datetime as dt
import os
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from basketlab.operators import apriori, mining, reports, stores

BASKET_LINES = [
    "tea mug jam",
    "tea mug",
    "tea mug jam",
    "tea pen",
    "mug jam",
    "pen",
    "tea mug pen",
    "pen ink",
]


@pytest.fixture(scope="module")
def baskets(spark):
    rows = [(str(i + 1), sorted(set(line.split()))) for i, line in enumerate(BASKET_LINES)]
    return spark.createDataFrame(rows, "invoice_no string, items array<string>")


def as_map(df, key="items", val="freq"):
    return {tuple(r[key]): r[val] for r in df.collect()}


EXPECTED_SETS = {
    ("tea",): 5, ("mug",): 5, ("pen",): 4, ("jam",): 3, ("mug", "tea"): 4, ("jam", "mug"): 3,
    ("jam", "tea"): 2, ("pen", "tea"): 2, ("jam", "mug", "tea"): 2,
}


@pytest.mark.parametrize("method", ["levelwise", "fpgrowth"])
def test_frequent_itemsets(baskets, method):
    assert as_map(mining.frequent_itemsets(baskets, 0.25, method=method)) == EXPECTED_SETS


def test_apriori_itemsets_agree(baskets):
    sets = apriori.frequent_itemsets_apriori(baskets, 0.25)
    assert as_map(sets) == EXPECTED_SETS
    assert {r["n"] for r in sets.collect()} == {8}


@pytest.mark.parametrize("method", ["levelwise", "fpgrowth"])
def test_rules(baskets, method):
    rules = mining.association_rules(baskets, 0.25, 0.6, method=method)
    got = {(tuple(r.antecedent), r.consequent[0]): (r.support, r.confidence, r.lift) for r in rules.collect()}
    want = {
        (("jam",), "mug"): (Fraction(3, 8), 1, Fraction(8, 5)),
        (("jam",), "tea"): (Fraction(2, 8), Fraction(2, 3), Fraction(16, 15)),
        (("mug",), "jam"): (Fraction(3, 8), Fraction(3, 5), Fraction(8, 5)),
        (("mug",), "tea"): (Fraction(4, 8), Fraction(4, 5), Fraction(32, 25)),
        (("tea",), "mug"): (Fraction(4, 8), Fraction(4, 5), Fraction(32, 25)),
        (("jam", "mug"), "tea"): (Fraction(2, 8), Fraction(2, 3), Fraction(16, 15)),
        (("jam", "tea"), "mug"): (Fraction(2, 8), 1, Fraction(8, 5)),
    }
    assert set(got) == set(want)
    for k, vals in want.items():
        assert got[k] == pytest.approx(tuple(float(v) for v in vals))


def test_recommendations(baskets):
    rules = mining.association_rules(baskets, 0.25, 0.6)
    got = {r.invoice_no: r.prediction for r in mining.recommend(baskets, rules).collect()}
    assert got == {"1": [], "2": ["jam"], "3": [], "4": ["mug"], "5": ["tea"], "6": [], "7": ["jam"], "8": []}


def test_mining_leaves_nothing_in_memory(spark, baskets):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    rules = mining.association_rules(baskets, 0.25, 0.6)
    mining.recommend(baskets, rules).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_itemsets_per_group_with_a_least_count(spark):
    rows = [("A", "1", ["x", "y"]), ("A", "2", ["x", "y", "z"]), ("A", "3", ["z"]), ("B", "1", ["x", "y"]), ("B", "4", [])]
    df = spark.createDataFrame(rows, "country string, invoice_no string, items array<string>")
    sets = apriori.frequent_itemsets_apriori(df, 0.02, group_col="country", basket_col="invoice_no", min_count=2)
    assert {(r.country, tuple(r["items"]), r.freq, r.n) for r in sets.collect()} == {
        ("A", ("x",), 2, 3), ("A", ("y",), 2, 3), ("A", ("z",), 2, 3), ("A", ("x", "y"), 2, 3),
    }


def test_apriori_rules_with_multi_item_consequents(baskets):
    sets = apriori.frequent_itemsets_apriori(baskets, 0.25, threshold="fraction")
    rules = apriori.rules_from_itemsets(sets, 0.6, 1.2)
    got = {(tuple(r.antecedent), tuple(r.consequent)): r.lift for r in rules.collect()}
    assert set(got) == {
        (("jam",), ("mug",)), (("mug",), ("jam",)), (("mug",), ("tea",)), (("tea",), ("mug",)),
        (("jam", "tea"), ("mug",)), (("jam",), ("mug", "tea")),
    }
    assert got[(("jam",), ("mug", "tea"))] == pytest.approx(4 / 3)


INVOICE_CSV = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,InvoiceDateWS,CustomerID,Country
1001,T1,TEA,2,12/1/2010 8:26,12/1/2010,7,France
1001,T1,TEA,3,12/1/2010 8:26,12/1/2010,7,France
1001,M1,"MUG, BLUE",1,12/1/2010 8:26,12/1/2010,7,France
1002,T1,TEA,,12/1/2010 9:00,12/1/2010,8,Spain
1002,X9,,1,12/1/2010 9:00,12/1/2010,8,Spain
C1003,T1,TEA,-1,12/2/2010 10:00,12/2/2010,,France
1004,X9,,4,unknown,13/45/2010,7,France
1005,J1,JAM,1,,,8,Spain
"""


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (5.0,), (10.0,), (None,)], "x double")
    got = {r.bin: (r.bin_start, r.bin_end, r["count"]) for r in reports.count_histogram(df, "x", 10).collect()}
    assert got[1] == (0.0, 1.0, 1) and got[2] == (1.0, 2.0, 1) and got[6][2] == 1 and got[10][2] == 1
    assert sum(v[2] for v in got.values()) == 4
    same = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    got = {r.bin: r["count"] for r in reports.count_histogram(same, "x", 10).collect()}
    assert got[1] == 2 and sum(got.values()) == 2


POS_ROWS = [
    (1, 9000000000010042, 20161125, 2, 501),
    (1, 9000000000010042, 20161125, 3, None),
    (2, 9000000000020042, 20161231, 4, 502),
    (3, 9000000000010100, 20160105, 1, 501),
    (3, 9000000000010100, 20160105, 1, 501),
    (4, 7, 20160229, 6, None),
]


def test_pos_training_table(spark):
    pos = spark.createDataFrame(
        POS_ROWS, "pos_transaction_id bigint, store_id bigint, day_id int, item_transaction_qty bigint, deal_id bigint"
    )
    got = {
        r.pos_transaction_id: (r.store_id, r.basket_size, r.store_alias, r.monthnum, r.num_deals)
        for r in stores.training_table(pos).collect()
    }
    assert got == {1: ("0042", 5, 1, 11, 3), 2: ("0042", 4, 1, 12, 3), 3: ("0100", 2, 2, 1, 1), 4: ("7", 6, 3, 2, 1)}
    dates = {r.pos_transaction_id: r.date for r in stores.basket_sizes(pos).collect()}
    assert dates[4] == dt.date(2016, 2, 29)


def test_recommendations_keyed_on_rarest_item_agree(baskets):
    rules = mining.association_rules(baskets, 0.25, 0.6)
    want = {r.invoice_no: r.prediction for r in mining.recommend(baskets, rules).collect()}
    singles = mining.frequent_itemsets(baskets, 0.25).where(F.size("items") == 1).select(
        F.col("items")[0].alias("item"), "freq")
    got = {r.invoice_no: r.prediction for r in mining.recommend(baskets, rules, item_counts=singles).collect()}
    assert got == want
