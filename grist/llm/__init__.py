"""Operators that prepare text and web pages for training language models.

Each module holds one operator as a function of DataFrames, next to a ``*_from(spark, tables)``
function that applies it to the tables of a folder. Nothing else in the library imports this package.
"""
