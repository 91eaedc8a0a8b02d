"""Column names and types shared by all jobs.

A *series* is one SKU in one store. A *panel* has at most one row per series and date, so the size of a
series is bounded by its date range regardless of skew in the raw feed. For that reason, every per-series
window, list and model in this library operates on a panel.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

Keys = Sequence[str]

SERIES_KEYS = ("store_id", "sku_id")
DAY_KEYS = (*SERIES_KEYS, "date")
# Each uploaded file is an independent dataset, even when files share a store and SKU.
UPLOAD_SERIES_KEYS = ("upload_id", *SERIES_KEYS)

SALES_TYPES = {
    "date": "date",
    "store_id": "string",
    "sku_id": "string",
    "sales": "double",
    "price": "double",
    "on_promo": "int",
    "holiday": "int",
}
SALES_COLUMNS = tuple(SALES_TYPES)
REQUIRED_COLUMNS = ("date", *SERIES_KEYS, "sales")
DRIVERS = ("price", "on_promo", "holiday")

# Map column holding the fields of an input file that are not in the sales schema.
EXTRAS_COLUMN = "extras"

LAGS = (1, 2, 3, 7, 14, 28)
ROLLING_ROWS = (7, 14, 28)
PROMO_ROWS = 7
LOOKBACK_ROWS = max(*LAGS, *ROLLING_ROWS, PROMO_ROWS)

CALENDAR_FEATURES = ("dow", "week", "month", "year", "is_weekend")
LAG_FEATURES = tuple(f"sales_lag_{lag}" for lag in LAGS)
ROLLING_FEATURES = tuple(
    f"sales_roll{stat}_{window_size}"
    for window_size in ROLLING_ROWS
    for stat in ("mean", "std")
)
PROMO_FEATURE = f"promo_last{PROMO_ROWS}"
FEATURES = (
    *CALENDAR_FEATURES,
    *DRIVERS,
    *LAG_FEATURES,
    *ROLLING_FEATURES,
    PROMO_FEATURE,
)

# User-supplied columns with these prefixes are used as model features. They are treated as 0 on future dates.
LOOKBACK_PREFIXES = ("sales_lag_", "sales_roll", "promo_last")

# Maps a feature to the optional input column it requires.
FEATURE_SOURCE_COLUMNS = {
    "price": "price",
    "on_promo": "on_promo",
    "holiday": "holiday",
    PROMO_FEATURE: "on_promo",
}
# A standard deviation of at most this fraction of the mean is floating-point noise on a constant feature.
CONSTANT_FEATURE_TOLERANCE = 1e-12


def supplied_features(columns: Iterable[str]) -> list[str]:
    """Return the user-supplied lookback columns, excluding those the library computes itself."""
    return [
        name
        for name in columns
        if name.startswith(LOOKBACK_PREFIXES) and name not in FEATURES
    ]


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    present = set(columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"{source} lacks required column(s): {', '.join(missing)}")
