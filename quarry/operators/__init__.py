"""Operators: functions from DataFrames to DataFrames, one per kind of work."""
