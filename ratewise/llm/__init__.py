"""Preparation of text corpora for training language models.

Every module holds one operator over a DataFrame of texts, pages or addresses,
and a job ``(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
"""
