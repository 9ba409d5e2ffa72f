"""Analytics for very large exports of product reviews, built from Spark DataFrame operations."""

__version__ = "0.1.0"
