"""shoplens: Spark-native profiling, auditing, cleaning and modelling of a product
catalogue and its customer reviews.

Layout
------
- ``sources``   reading the catalogue, review and model tables; CSV exports; Python-literal
                text; writing named records and result tables.
- ``functions`` column expressions (missing-value rules, nested-column access, statistics).
- ``operators`` reusable DataFrame -> DataFrame building blocks (edges, orphans, dedup,
                imputation, encoding, word vectors, nearest neighbours, trees).
- ``plans``     the reports and feature tables, each a lazy DataFrame over input DataFrames.
- ``streaming`` Structured Streaming jobs over arriving reviews.
- ``jobs``      one function per query taking ``(spark, data_dir)``.
"""

__all__ = ["jobs"]
