"""Rolling statistics over a window (`run`) of consecutive lag columns, ordered newest first.

These columns encode missing values as NaN, which propagates through the arithmetic without per-term null checks
and is converted to null at the end. A statistic is therefore null unless its window is complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def null_if_missing(expression: str) -> Column:
    """Evaluate a SQL expression over lag columns, returning null if any input is missing (NaN)."""
    return expr(f"nanvl({expression}, NULL)")


def run_mean(run: Sequence[str]) -> Column:
    """Compute the rolling mean, summing the columns in the given order."""
    return null_if_missing(f"({' + '.join(run)}) / {len(run)}")


def run_deviation(run: Sequence[str]) -> Column:
    """Compute the rolling sample standard deviation.

    Subtracting the newest value preserves precision at large magnitudes and gives exactly 0 for a constant window.
    """
    offsets = [f"({name} - {run[0]})" for name in run[1:]]
    sum_squares = " + ".join(f"pow({offset}, 2)" for offset in offsets)
    return null_if_missing(
        f"sqrt(({sum_squares} - pow({' + '.join(offsets)}, 2) / {len(run)}) / {len(run) - 1})"
    )
