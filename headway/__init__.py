"""Headway: cleaning, reporting and modelling of taxi, for-hire, subway and bus data on Spark."""

__version__ = "0.3.2"
