"""Behavioural security analytics for access logs, built on Apache Spark."""

__version__ = "0.1.0"
