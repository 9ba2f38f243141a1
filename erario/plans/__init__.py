"""Audit jobs, implemented as functions that take DataFrames and return DataFrames or write tables."""
