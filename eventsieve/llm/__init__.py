"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function over DataFrames, plus a thin
query of ``(spark, folder)`` that applies it to the ``documents`` or
``embeddings`` table of a folder.  Nothing outside this package imports it.
"""
