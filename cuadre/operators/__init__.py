"""Reusable DataFrame transformations: load steps and skew-tolerant joins and rankings."""
