"""Physical plans: no Python evaluation or Cartesian products, pruned and pushed-down scans."""

from __future__ import annotations

import pytest

from basketlab.plans import graph, mining, reports, stores


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        reports.product_line_counts,
        reports.weekday_cube,
        reports.customer_product_day_counts,
        graph.weighted_pair_edges,
        graph.basket_pairs,
        stores.basket_size_training_table,
        mining.apriori_rules_low_support,
    ],
)
def test_relational_jobs_stay_in_the_jvm(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    df = reports.product_days(spark, sf001)
    text = plan_text(df)
    assert "ReadSchema: struct<description:string,invoice_date_ws:string>" in text
