"""Operators that take and return DataFrames or fitted models."""
