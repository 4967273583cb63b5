"""Lakegate turns messy CSV and JSON order files into validated, layered tables with PySpark."""

__version__ = "0.1.0"
