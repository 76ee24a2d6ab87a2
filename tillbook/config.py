"""Report thresholds and settings. Amounts are in roubles; shares and changes are fractions."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Ingredient:
    """An ingredient, matched by product names that contain ``keyword`` but not ``unless``."""

    keyword: str
    unless: str | None = None


TAPIOCA = Ingredient("тапиок", unless="не тапиок")
TAPIOCA_PORTION = Ingredient("порция тапиоки")


@dataclass(frozen=True)
class AnomalyThresholds:
    """Thresholds for flagging a store day as anomalous."""

    min_trading_revenue: float = 500
    low_sales_share: float = 0.50
    cash_markers: tuple[str, ...] = ("cash", "нал")
    min_usual_cash_share: float = 0.10
    cash_drop: float = 0.25
    severe_cash_drop: float = 0.30
    sales_gap_minutes: int = 60
    ingredient: Ingredient = TAPIOCA
    stockout_minutes: int = 60
    stockout_min_revenue: float = 1000


# Live alerts and reports that name the staff on shift only include severe cash drops.
SEVERE_CASH_DROPS = AnomalyThresholds(cash_drop=0.30)


@dataclass(frozen=True)
class UpsellSettings:
    """Settings for estimating a store's revenue gap to the stores with the best food attach rate."""

    benchmark_quantile: float = 0.75
    min_drink_orders: int = 30
    default_food_price: float = 180
    top_tier_gap: float = 500
    notable_network_gap: float = 1000


@dataclass(frozen=True)
class SignalThresholds:
    """Weekly report thresholds for recommending that a product be promoted, reviewed or cut."""

    promote_min_revenue: float = 5000
    promote_min_change: float = 0.10
    falling_change: float = -0.15
    review_below_revenue: float = 3000
    cut_below_revenue: float = 2000


@dataclass(frozen=True)
class MonthlyThresholds:
    """Monthly report thresholds for recommending that a product be promoted, demoted or cut."""

    promote_min_revenue: float = 5000
    promote_share_of_featured: float = 0.50
    demote_share_of_subcategory: float = 0.50
    demote_change: float = -0.25
    cut_max_revenue: float = 1500
    cut_change: float = -0.30


@dataclass(frozen=True)
class CookingSettings:
    """Lookback window and portion weight for the cooking plan."""

    window_days: int = 90
    grams_per_portion: int = 50
