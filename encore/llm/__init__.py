"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames and, at its end, the ready-made job of
(spark, table_dir) that applies it to a whole table. Operators read only the columns they are
told to and return only the columns they document, so further input columns never clash.
"""
