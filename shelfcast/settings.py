"""Planning run settings and their YAML loader."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, field, fields, replace
from pathlib import Path

# Supported values of `model_type` in a settings file.
BOOSTED_TREES, SEASONAL_ARIMA = MODEL_TYPES = ("xgboost", "sarimax")

MAX_BINS = 4096


def require_at_least(name: str, value: float, minimum: float) -> None:
    if value < minimum:
        raise ValueError(f"{name} must be at least {minimum}, got {value}")


@dataclass(frozen=True)
class Economics:
    """Per-unit purchase cost, selling price, holding cost and stockout cost."""

    unit_cost: float = 10.0
    unit_price: float = 15.0
    holding_cost: float = 0.5
    stockout_cost: float = 5.0

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if not math.isfinite(value):
                raise ValueError(f"{name} must be finite, got {value}")


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for each series' gradient-boosted trees. `max_bin` caps the histogram bins per feature."""

    max_depth: int = 6
    n_estimators: int = 400
    learning_rate: float = 0.06
    subsample: float = 0.8
    colsample_bytree: float = 0.8
    reg_lambda: float = 1.0
    max_bin: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        require_at_least("max_depth", self.max_depth, 1)
        require_at_least("n_estimators", self.n_estimators, 1)
        require_at_least("reg_lambda", self.reg_lambda, 0)
        require_at_least("seed", self.seed, 0)
        if not 2 <= self.max_bin <= MAX_BINS:
            raise ValueError(f"max_bin must be 2 to {MAX_BINS}, got {self.max_bin}")
        for name in ("learning_rate", "subsample", "colsample_bytree"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(
                    f"{name} must be above 0 and at most 1, got {getattr(self, name)}"
                )


@dataclass(frozen=True)
class SeasonalArimaParams:
    """Orders (p, d, q) and seasonal orders (P, D, Q, period in days) of a seasonal ARIMA."""

    order: tuple[int, int, int] = (1, 1, 1)
    seasonal_order: tuple[int, int, int, int] = (1, 1, 1, 7)

    def __post_init__(self) -> None:
        object.__setattr__(self, "order", tuple(self.order))
        object.__setattr__(self, "seasonal_order", tuple(self.seasonal_order))
        if len(self.order) != 3 or len(self.seasonal_order) != 4:
            raise ValueError("order takes three numbers and seasonal_order four")
        require_at_least("every order", min(*self.order, *self.seasonal_order), 0)
        require_at_least("the seasonal period", self.period, 1)

    @property
    def period(self) -> int:
        return self.seasonal_order[3]


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a planning run."""

    horizon: int = 14
    test_days: int = 28
    model_type: str = BOOSTED_TREES
    boosting: BoostingParams = field(default_factory=BoostingParams)
    arima: SeasonalArimaParams = field(default_factory=SeasonalArimaParams)
    economics: Economics = field(default_factory=Economics)

    def __post_init__(self) -> None:
        require_at_least("horizon", self.horizon, 1)
        require_at_least("test_days", self.test_days, 1)
        if self.model_type not in MODEL_TYPES:
            raise ValueError(
                f"model_type must be one of {MODEL_TYPES}, got {self.model_type!r}"
            )


DEFAULTS = Settings()

# Maps each YAML section to its Settings attribute and dataclass.
_SECTIONS = {
    "xgb": ("boosting", BoostingParams),
    "sarimax": ("arima", SeasonalArimaParams),
    "economics": ("economics", Economics),
}


def load_settings(path: str) -> Settings:
    """Load a YAML settings file. Missing keys use their defaults; unknown keys raise an error."""
    import yaml

    config = yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
    for section, (attribute, section_cls) in _SECTIONS.items():
        config[attribute] = _build_section(section_cls, config.pop(section, None) or {})
    return _build_section(Settings, config)


def resolve_settings(path: str | None = None, horizon: int | None = None) -> Settings:
    """Return the settings from `path`, or the defaults if omitted, with an optional `horizon` override."""
    settings = load_settings(path) if path else DEFAULTS
    return settings if horizon is None else replace(settings, horizon=horizon)


def _build_section(section_cls: type, config: dict):
    unknown_keys = sorted(
        set(config) - {section_field.name for section_field in fields(section_cls)}
    )
    if unknown_keys:
        raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
    return section_cls(**config)
