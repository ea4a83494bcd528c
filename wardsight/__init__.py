"""Spark jobs for sepsis prediction from hourly intensive-care charts."""

__version__ = "0.1.0"
