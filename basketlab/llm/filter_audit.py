"""What each filter removes in every order in which the filters could run.

A document's failed filters are a row of a mask matrix, an order's inverse
permutation says at which step each filter runs.  The smallest step over the
failed filters (a min-plus product of both matrices) is the step that removes
the document.  Documents with equal masks behave alike, so Spark first counts
them, and a part of the corpus has at most ``2 ** filters`` masks however many
documents it holds.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.session import stored


def removals(failed: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and what each step of each order removes.

    ``failed`` has one row per mask and one column per filter, ``weights`` one
    row per mask and any number of columns, which are summed.  Returns the
    orders ``(orders, filters)`` and the sums ``(orders, filters + 1, columns)``;
    the last step holds what no filter removes.
    """
    filters = failed.shape[1]
    orders = np.array(list(permutations(range(filters))), np.int64).reshape(-1, filters)
    position = np.argsort(orders, 1)
    step = np.where(failed[:, None, :], position, filters).min(2, initial=filters)
    sums = np.zeros((len(orders), filters + 1, weights.shape[1]), np.int64)
    np.add.at(sums, (np.arange(len(orders)), step), weights[:, None, :])
    return orders, sums


def audit(rows: DataFrame, filters: list[str], part_col: str, count_col: str, lost_cols: list[str]) -> DataFrame:
    """Effects of every filter in every order, for each value of ``part_col``.

    ``rows`` are documents or counts of documents: a boolean column per filter
    (NULL: not failed), their number in ``count_col`` and the number of special
    documents among them in each of ``lost_cols``.  Rows of one part and mask are
    summed; negative counts correct others.  Returns one row per part, order and
    step ``(part, filter_order, step, kept, removed, redundant, unique_fails,
    <lost_cols>, shapley)``: documents left after the step, removed by it, failing
    its filter but removed before, failing only its filter, special ones removed,
    and the filter's removals summed over all orders.  NULL parts are a part.

    The orders are all permutations, so this suits up to about seven filters.
    """
    masks = rows.groupBy(F.col(part_col).alias("part"), *[F.coalesce(f, F.lit(False)).alias(f) for f in filters])
    counts = masks.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in (count_col, *lost_cols)])

    def run(table: pd.DataFrame) -> pd.DataFrame:
        failed, weights = table[filters].to_numpy(bool), table[[count_col, *lost_cols]].to_numpy(np.int64)
        orders, sums = removals(failed, weights)
        removed = sums[:, :-1, 0]
        fails = weights[:, 0] @ failed
        alone = weights[:, 0] @ (failed & (failed.sum(1, keepdims=True) == 1))
        shapley = np.bincount(orders.ravel(), removed.ravel(), len(filters)).astype(np.int64)
        columns = {
            "part": table["part"].iloc[0],
            "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], len(filters)),
            "step": np.tile(np.arange(1, len(filters) + 1), len(orders)),
            "kept": (weights[:, 0].sum() - removed.cumsum(1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (fails[orders] - removed).ravel(),
            "unique_fails": alone[orders].ravel(),
            **{c: sums[:, :-1, i].ravel() for i, c in enumerate(lost_cols, 1)},
            "shapley": shapley[orders].ravel(),
        }
        return pd.DataFrame(columns)

    longs = ["kept", "removed", "redundant", "unique_fails", *lost_cols, "shapley"]
    kind = counts.schema["part"].dataType.simpleString()
    return counts.groupBy("part").applyInPandas(run, f"part {kind}, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in longs))


def with_repeats(docs: DataFrame, content: Column, order_col: str, name: str, count_col: str, lost_cols: list[str]) -> DataFrame:
    """Counts of documents for :func:`audit`, with a filter ``name`` that all but the first of equal contents fail.

    The first is the one with the smallest ``order_col``, NULL before all others;
    of rows equal in that too, one counts as first.  Every document is counted as
    a repeat, and the first of each content is then moved, so copies are only
    reduced to their smallest and never gathered, however many there are.
    """
    columns = [c for c in docs.columns if c != order_col]
    rows = stored(docs.select(content.alias("_content"), order_col, *columns), "filtered_documents")
    first = rows.groupBy("_content").agg(F.min(F.struct(order_col, *columns)).alias("first")).select("first.*")
    marks = [c for c in columns if c not in (count_col, *lost_cols)]

    def counted(table: DataFrame, repeat: bool, sign: int) -> DataFrame:
        sums = [(F.sum(c) * sign).alias(c) for c in (count_col, *lost_cols)]
        return table.groupBy(*marks).agg(*sums).withColumn(name, F.lit(repeat))

    firsts = stored(counted(first, True, -1), "first_documents")
    moved = firsts.select(*marks, *[(-F.col(c)).alias(c) for c in (count_col, *lost_cols)], F.lit(False).alias(name))
    return counted(rows, True, 1).unionByName(firsts).unionByName(moved)
