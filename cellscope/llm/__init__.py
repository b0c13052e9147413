"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator as DataFrame functions plus a thin job of
``(spark, tables_dir)`` that applies it to a whole table.
"""
