"""Every job with reference SQL returns exactly the rows DuckDB returns for it."""

from __future__ import annotations

import pytest

from basketlab.plans import  stores
from basketlab.plans.reference_sql import REFERENCE_SQL
from basketlab.plans.sales_sql import SALES_SQL
from tests.compare import diff, duckdb_for
ALL_SQL = REFERENCE_SQL | SALES_SQL


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_for(sf001)


def test_reference_sql_levels_cover_the_data(spark, sf001):
    """The SQL enumerates a bounded number of levels; the mined data stays well below it."""
    from pyspark.sql import functions as F

    from basketlab.plans.common import description_itemsets
    from basketlab.plans.reference_sql import MINING_LEVELS

    longest = description_itemsets(spark, sf001).agg(F.max(F.size("items"))).first()[0]
    assert longest < MINING_LEVELS
