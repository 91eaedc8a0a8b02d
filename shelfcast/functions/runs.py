"""Find runs of consecutive non-null values in an array column.

The array is encoded as a null mask string with one character per element, so finding runs takes a single search.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    instr,
    regexp_replace,
    split,
    transform,
    when,
)


def find_first_run(values: Column, length: int) -> Column:
    """Return the 0-based start index of the first run of `length` non-null values, or -1 if there is none."""
    return instr(_encode_null_mask(values), "1" * length) - 1


def followed_by_run(values: Column, length: int) -> Column:
    """Flag each element of a non-empty array that is immediately followed by `length` non-null values."""
    flagged_mask = regexp_replace(
        _encode_null_mask(values), f".(?={'1' * length})", "+"
    )
    return transform(split(flagged_mask, ""), lambda char: char == "+")


def _encode_null_mask(values: Column) -> Column:
    return array_join(
        transform(values, lambda value: when(value.isNull(), "0").otherwise("1")), ""
    )
