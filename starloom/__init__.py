"""A dimensional warehouse for review-site data, built and incrementally updated with PySpark."""

__version__ = "0.1.0"
