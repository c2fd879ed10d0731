"""Seller health analytics for online marketplaces, built on Apache Spark."""

__version__ = "0.2.0"
