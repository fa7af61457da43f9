"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator: a general function over DataFrames, and a query that
applies it to a whole table of a folder.
"""
