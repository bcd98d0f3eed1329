"""Reusable DataFrame transformations that are independent of the warehouse's tables.

Column names must be plain identifiers. Names starting with an underscore are reserved for the operators' internal use.
"""
