"""Spark jobs that turn football exports and listening logs into validated, query-ready tables."""

__version__ = "0.1.0"
