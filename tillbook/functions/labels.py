"""Classification labels for weekly metrics. Each function applies the first matching rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.amounts import Ratio

BASELINE_WEEKS = 4
MIN_ACTIVE_REVENUE = 1000


def change_vs_baseline(current_week: Column, baseline_total: Column) -> Ratio:
    """Return a week's relative change from the weekly average of the baseline period."""
    return Ratio.change(current_week * BASELINE_WEEKS, baseline_total)


def trend_status(
    current_week: Column, prior_week: Column, baseline_total: Column
) -> Column:
    """Classify a week against both the prior week and the baseline, to dampen one-week outliers."""
    wow_change = Ratio.change(current_week, prior_week, otherwise=0)
    baseline_change = change_vs_baseline(current_week, baseline_total)
    return (
        F.when(current_week < MIN_ACTIVE_REVENUE, "Inactive")
        .when(baseline_total <= 0, "New / Baseline")
        .when((baseline_change >= 0.05) & (wow_change >= 0), "Breakout")
        .when((wow_change >= 0.05) & (baseline_change < -0.05), "Rebound")
        .when((baseline_change <= -0.05) & (wow_change <= 0), "Underperforming")
        .when(baseline_change <= -0.10, "Action Needed")
        .when((wow_change < 0) & (baseline_change >= 0.03), "Normalizing")
        .when(baseline_change > 0.05, "Solid")
        .when(baseline_change < -0.05, "Stable")
        .otherwise("Core")
    )


def change_cause(traffic: Ratio, ticket: Ratio) -> Column:
    """Attribute a week's change to order count (traffic), ticket size or both."""
    is_traffic_driven = traffic >= ticket
    return (
        F.when((traffic > 0.05) & (ticket > 0.03), "Traffic & Ticket")
        .when(is_traffic_driven & (traffic > 0), "Traffic")
        .when(~is_traffic_driven & (ticket > 0), "Ticket")
        .when((traffic < -0.05) & (ticket < -0.05), "Traffic & Ticket Slump")
        .when(traffic <= ticket, "Traffic Slump")
        .otherwise("Ticket Drop")
    )


def day_pattern(weekdays: Ratio, weekend: Ratio) -> Column:
    """Classify a week by its weekday and weekend changes."""
    weekdays_declined = weekdays < -0.05
    weekend_declined = weekend < -0.05
    return (
        F.when((weekdays > 0.05) & (weekend > 0.05), "Full Growth")
        .when(weekend_declined & (weekdays > 0.03), "Weekend Drag")
        .when(weekdays_declined & (weekend > 0.03), "Weekday Weakness")
        .when(weekdays_declined & weekend_declined, "Full Slump")
        .otherwise("Balanced")
    )
