"""Airline on-time analytics on PySpark: staging, enrichment, delay reports, route paths and publishing."""

__version__ = "0.1.0"
