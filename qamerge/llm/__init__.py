"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames and a ``*_job(spark, folder)``
function that applies it to the tables of a folder.  Nothing else in the
library imports this package.
"""
