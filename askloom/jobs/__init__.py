"""Batch jobs that take DataFrames, write their output to a directory and return a report."""
