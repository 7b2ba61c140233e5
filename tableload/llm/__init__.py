"""Operators that turn a crawl of documents into language-model training data.

Each module holds one operator: a general function over DataFrames and a
function of ``(spark, root)`` that applies it to the Parquet tables under
``root``.
"""
