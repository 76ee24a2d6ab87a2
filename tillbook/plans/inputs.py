"""Loaders for manually maintained inputs shared across jobs, with fallbacks for missing data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.functions.calendar import ALL_DATES, DateRange
from tillbook.operators import rota
from tillbook.operators.menu import Menu, NameRules
from tillbook.sources.warehouse import Warehouse


def load_rules(warehouse: Warehouse) -> NameRules:
    return NameRules.from_table(warehouse.read("product_rules"))


def load_menu(warehouse: Warehouse, sheet: DataFrame | None = None) -> Menu:
    """Load the menu from ``sheet``, falling back to the stored product sheet.

    If there is no sheet, or it lacks a required column, no product is mapped.
    """
    if sheet is None and warehouse.has("product_sheet"):
        sheet = warehouse.read_as_found("product_sheet")
    elif sheet is None:
        sheet = warehouse.read_or_empty("product_sheet")
    return Menu(sheet, load_rules(warehouse))


def load_schedule(
    warehouse: Warehouse,
    dates: DateRange = ALL_DATES,
    live_sheets: DataFrame | None = None,
) -> DataFrame:
    """Load the shift assignments within ``dates``.

    Weeks without a snapshot fall back to ``live_sheets``, which defaults to the fetched sheets.
    """
    snapshots = warehouse.read_or_empty("shift_snapshots").filter(dates.covers())
    sheets = (
        warehouse.read_or_empty("shift_sheets") if live_sheets is None else live_sheets
    )
    return rota.build_schedule(snapshots, sheets).filter(dates.covers())
