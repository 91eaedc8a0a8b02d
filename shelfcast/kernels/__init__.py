"""Numerical kernels that run inside Spark tasks: NumPy vectorized across series, and a Java UDF that trains trees.

Spark builds the features, groups the series and distributes the models. This package holds only logic that column
expressions can't implement: tree training and traversal, and fitting small per-series models.
"""
