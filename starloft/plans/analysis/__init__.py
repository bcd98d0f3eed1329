"""Exploratory analysis of the source data before modelling."""
