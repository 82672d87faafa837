"""Operators that prepare text for training language models.

Each module holds one operator with a general interface and a thin job
function of (spark, data folder) that applies it to a whole table.  Nothing
else in the library imports this package.
"""
