"""Store identifiers of point-of-sale lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def short_store_id(c, n: int = 4) -> Column:
    """Last ``n`` characters of the id's decimal text.

    Ids shorter than ``n`` digits stay whole and unpadded, NULL stays NULL.
    Stores that share their last digits merge; that is the reporting rule.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.right(c.cast("string"), F.lit(n))
