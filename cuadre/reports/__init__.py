"""Reports: pure functions that transform ledger DataFrames into result DataFrames.

Each one pre-aggregates the ledger by day or month before any join or window, so that even a book with a
third of all rows causes no skew in those steps.
"""
