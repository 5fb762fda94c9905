"""Expressions over the nested catalogue columns (category paths, sales ranks, related lists).

All accessors are null-safe and never raise under ANSI mode: ``get`` returns NULL for an index
past the end, where ``[]`` indexing would fail on an empty path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_category(categories: str | Column = "categories") -> Column:
    """First element of the first category path; NULL for a null or empty list or path."""
    return F.get(F.get(_col(categories), 0), 0)


def category_or_unknown(categories: str | Column = "categories", fill: str = "unknown") -> Column:
    """The top category, with NULL and '' replaced by ``fill``."""
    top = top_category(categories)
    return F.when(top.isNull() | (top == ""), F.lit(fill)).otherwise(top)


def best_sales_rank(sales_rank: str | Column = "salesRank") -> Column:
    """Smallest non-null rank in the sales-rank map; NULL when there is none."""
    return F.array_min(F.map_values(_col(sales_rank)))


def map_list(related: str | Column, key: str) -> Column:
    """The list stored under ``key`` in a map of lists, or NULL when the key is absent."""
    return F.try_element_at(_col(related), F.lit(key))
