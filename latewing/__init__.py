"""Explain and predict flight arrival delays with Spark."""

__version__ = "0.1.0"
