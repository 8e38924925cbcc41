"""Freshness and reliability monitoring for polled real-time transit feeds, built on PySpark."""

__version__ = "0.1.0"
