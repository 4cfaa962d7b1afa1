"""Load manually maintained account books into a warehouse and report on them with PySpark."""

__version__ = "0.1.0"
