"""Readers for source data, and writers for the warehouse's tables, load log and extracts."""
