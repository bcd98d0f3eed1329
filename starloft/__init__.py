"""A layered sales warehouse on PySpark: staging, normalized data store, star schema, marts and dashboard data."""

__version__ = "0.1.0"
