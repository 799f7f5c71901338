"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface, and a function of
``(spark, root)`` that applies it to the raw tables under ``root``.
"""
