"""Datasets and extracts for the business dashboards."""
