"""Recommendations, description repair and line values on small invented lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from basketlab.operators import sales, tastes
from basketlab.plans import sales as jobs
from basketlab.plans.common import invoice_lines


def test_recommendations_are_new_ranked_and_personal(spark, sf001, tmp_out):
    report = f"{tmp_out}/trial"
    got = jobs.customer_recommendations(spark, sf001, report).cache()
    known = tastes.interests(tastes.purchases(invoice_lines(spark, sf001))).cache()
    assert got.join(known, ["customer_id", "stock_code"]).count() == 0
    assert got.select("customer_id").distinct().count() == known.select("customer_id").distinct().count()
    per_customer = got.orderBy("customer_id", "rank").groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "score", "stock_code"))).alias("r")
    )
    lists = [[tuple(x) for x in row["r"]] for row in per_customer.collect()]
    for rows in lists:
        assert [r[0] for r in rows] == list(range(1, 11))
        assert [r[1] for r in rows] == sorted((r[1] for r in rows), reverse=True)
        assert len({r[2] for r in rows}) == 10
    assert len({tuple(r[2] for r in rows) for rows in lists}) > len(lists) / 2
    trial = {r["method"]: r for r in spark.read.csv(report, header=True, inferSchema=True).collect()}
    assert trial["model"]["left_out"] == trial["best_sellers"]["left_out"] > 0


def test_equal_customers_get_equal_scores_and_few_products_end_the_list(spark):
    rows = [(1, "a", 2), (1, "b", 1), (2, "a", 2), (2, "b", 1), (3, "b", 1), (3, "c", 3), (4, "a", 1), (4, "b", 1), (4, "c", 1)]
    got = tastes.recommend_products(spark.createDataFrame(rows, "customer_id bigint, stock_code string, invoices bigint")).collect()
    found = {(r["customer_id"], r["stock_code"]): r["score"] for r in got}
    assert set(found) == {(1, "c"), (2, "c"), (3, "a")}
    assert abs(found[1, "c"] - found[2, "c"]) < 1e-5


def test_recommendations_need_only_the_best_new_products_of_each_block(spark, monkeypatch):
    rows = [(c, f"p{p:02}", 1 + (c * p) % 3) for c in range(9) for p in range(20) if (c + p * p) % 5 < 2 or c == 8 and p > 1]
    known = spark.createDataFrame(rows, "customer_id bigint, stock_code string, invoices bigint")
    whole = {(r["customer_id"], r["rank"]): r for r in tastes.recommend_products(known, 4).collect()}
    score_blocks = tastes._score_blocks

    def counted(count):
        def run(batches):
            for batch in score_blocks(count)(batches):
                assert max(Counter(batch["user"].to_pylist()).values(), default=0) <= count
                yield batch

        return run

    monkeypatch.setattr(tastes, "_score_blocks", counted)
    monkeypatch.setattr(tastes, "CUSTOMER_BLOCK", 2)
    monkeypatch.setattr(tastes, "PRODUCT_BLOCK", 3)
    parts = {(r["customer_id"], r["rank"]): r for r in tastes.recommend_products(known, 4).collect()}
    assert set(parts) == set(whole) == {(c, r) for c in {r[0] for r in rows} - {8} for r in range(1, 5)} | {(8, 1), (8, 2)}
    assert all(abs(parts[k]["score"] - whole[k]["score"]) < 1e-5 for k in whole)
    assert not {(r["customer_id"], r["stock_code"]) for r in parts.values()} & {r[:2] for r in rows}


def test_best_sellers_skip_what_a_customer_has(spark):
    rows = [(1, "a", 3), (1, "c", 1), (2, "b", 3), (3, "c", 1), (3, "a", 1), (3, "b", 1), (3, "d", 1)]
    got = tastes.best_sellers(spark.createDataFrame(rows, "customer_id bigint, stock_code string, invoices bigint"), 2).collect()
    assert {tuple(r) for r in got} == {(1, 1, "b", 4), (1, 2, "d", 1), (2, 1, "a", 4), (2, 2, "c", 2)}


def test_no_customers_give_no_recommendations(spark):
    empty = spark.createDataFrame([], "customer_id bigint, stock_code string, invoices bigint")
    assert tastes.recommend_products(empty).count() == 0


def test_a_price_holds_until_the_next_one(spark):
    d = dt.date
    prices = [("a", d(2022, 1, 1), 5), ("a", d(2022, 1, 1), 7), ("a", d(2022, 2, 1), 9), ("a", None, 99), ("a", d(2022, 1, 9), None)]
    lines = [("1", "a", 2, "1/31/2022"), ("1", "a", 2, "1/31/2022"), ("1", "a", -1, "2/1/2022"), ("2", "a", 1, "12/31/2021"), ("2", "b", 1, "x")]
    values = sales.line_values(
        spark.createDataFrame(lines, "invoice_no string, stock_code string, quantity int, invoice_date_ws string"),
        spark.createDataFrame(prices, "stock_code string, valid_from date, price_pence bigint"),
    )
    assert sorted(map(tuple, sales.invoice_values(values).collect())) == [("1", 5, 2, 0), ("2", 0, 2, 2)]
