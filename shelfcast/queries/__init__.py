"""Predefined queries over a directory of the retail chain's tables. Each takes `(spark, data_dir)`.

Queries that write output use a scratch directory that exists for the lifetime of the application. To persist the
output, call the underlying job in `shelfcast.plans` or `shelfcast.streaming` with your own path.
"""
