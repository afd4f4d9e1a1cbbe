"""Basket text: splitting lines into items and joining items into text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space removed from a basket line: space, tab, carriage return, line feed.
_OUTER_BLANKS = r"^[ \t\r\n]+|[ \t\r\n]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_items(c, sep: str = " ") -> Column:
    """Trim outer white space, split on ``sep``, drop empty tokens, keep each token once.

    The result is sorted by code point.  Only ``sep`` separates tokens, so a
    tab inside a space-separated line stays part of its token.
    """
    trimmed = F.regexp_replace(_col(c), _OUTER_BLANKS, "")
    tokens = F.split(trimmed, re.escape(sep))
    return F.sort_array(F.array_distinct(F.array_remove(tokens, "")))


def items_to_text(c, sep: str = ",") -> Column:
    """Join an item array into one line of text, items as they are."""
    return F.array_join(_col(c), sep)


def tie_key(c) -> Column:
    """Tie-breaker for itemset rankings: the sorted items joined with ``|``."""
    return F.array_join(_col(c), "|")
