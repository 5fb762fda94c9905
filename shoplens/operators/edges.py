"""The related-product graph as edge tables.

A product's ``related`` map (relation -> list of product keys) becomes rows of
``(src, relation, position, dst)``. Generators keep the work inside the scan stage: no shuffle
is needed to flatten, and each list is unnested separately, so one NULL list never hides the
row's other lists (unlike ``flatten(map_values(..))``, which is NULL if any list is).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.nested import map_list


def relation_edges(products: DataFrame, *carry: str | Column) -> DataFrame:
    """One row per element of every related list: src, relation, position, dst (+ ``carry``).

    NULL elements are kept as NULL ``dst``; NULL maps and NULL or empty lists give no rows.
    """
    lists = products.select(F.col("asin").alias("src"), *carry,
                            F.explode("related").alias("relation", "dsts"))
    carried = [c for c in lists.columns if c not in ("src", "relation", "dsts")]
    return lists.select("src", "relation", *carried,
                        F.posexplode("dsts").alias("position", "dst"))


def relation_links(products: DataFrame, relation: str, *carry: str | Column,
                   outer: bool = False) -> DataFrame:
    """One row per element of the list under one relation: asin, position, dst.

    The list is looked up by key rather than by exploding the whole map and filtering. With
    ``outer`` a product without such a list keeps one row with NULL position and dst.
    """
    gen = F.posexplode_outer if outer else F.posexplode
    return products.select("asin", *carry,
                           gen(map_list("related", relation)).alias("position", "dst"))
