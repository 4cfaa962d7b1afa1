"""Approximate aggregates across all books, using mergeable sketches whose size does not grow with the ledger."""
