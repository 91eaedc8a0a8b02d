"""Batch jobs. Each takes DataFrames or paths, writes its results, and is safe to rerun after a failure."""
