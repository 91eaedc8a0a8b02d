"""Structured Streaming jobs that keep stored tables up to date.

Corrections can arrive months late, so no job uses a watermark. Instead, each keeps the row with the highest sequence
number per key, which makes its result independent of arrival order, duplicates and micro-batch boundaries.
"""
