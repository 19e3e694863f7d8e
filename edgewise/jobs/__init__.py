"""Batch jobs that read folders or DataFrames and write their results to storage."""
