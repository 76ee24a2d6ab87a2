"""Analyses exported as files for end users: tapioca gaps, product catalogue and cooking plan."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import TAPIOCA_PORTION, CookingSettings, Ingredient
from tillbook.functions.calendar import ALL_DATES, DateRange
from tillbook.operators import catalogue, cooking, gaps
from tillbook.scratch import materialize, materialize_all
from tillbook.session import run_concurrently
from tillbook.sinks.exports import write_csv, write_json_lines, write_parquet
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GapStudy:
    """Detected gaps, product names that matched the topping, and summary statistics."""

    gaps: DataFrame
    matched_products: DataFrame
    gap_count: int
    store_count: int
    mean_minutes: float | None
    longest_minutes: int | None


@dataclass(frozen=True)
class KitchenPlan:
    plan: DataFrame
    backtest: DataFrame


def study_gaps(
    warehouse: Warehouse,
    output_dir: str,
    ingredient: Ingredient = TAPIOCA_PORTION,
    dates: DateRange = ALL_DATES,
) -> GapStudy:
    """Export the gaps in each store's sales of a topping, along with the matched product names."""
    store_sales = gaps.get_store_sales(warehouse.lines(dates))
    portion_gaps, matched_products = materialize_all(
        gaps.find_portion_gaps(store_sales, ingredient),
        gaps.matched_products(store_sales, ingredient),
    )
    agg_exprs = (
        F.count("*"),
        F.count_distinct("store"),
        F.avg("gap_minutes"),
        F.max("gap_minutes"),
    )
    steps = {
        "gaps": partial(
            write_csv, portion_gaps.orderBy("store", "gap_start"), output_dir, "gaps"
        ),
        "names": partial(write_csv, matched_products, output_dir, "matched_products"),
        "figures": portion_gaps.agg(*agg_exprs).first,
    }
    stats = run_concurrently(warehouse.spark, steps)["figures"]
    log.info("%d gaps in %d stores; mean %s minutes, longest %s", *stats)
    return GapStudy(portion_gaps, matched_products, *stats)


def export_catalogue(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Export all sold product names to CSV for manual mapping and return the products."""
    products = materialize(catalogue.summarise_sold_products(warehouse.lines()))
    write_csv(catalogue.build_mapping_sheet(products), output_dir, "products_to_map")
    return products


def plan_cooking(
    ingredient_lines: DataFrame,
    output_dir: str,
    settings: CookingSettings = CookingSettings(),
) -> KitchenPlan:
    """Write the cooking plan and its backtest.

    Expects the output of ``cooking.filter_ingredient_lines`` or ``sheets.read_ingredient_lines``.
    """
    demand = materialize(cooking.aggregate_slot_demand(ingredient_lines))
    tables = {
        "plan": cooking.cooking_plan(demand, settings),
        "backtest": cooking.backtest(demand, settings),
    }
    steps = {
        name: partial(write_parquet, df, output_dir, name)
        for name, df in tables.items()
    }
    return KitchenPlan(**run_concurrently(demand.sparkSession, steps))


def export_documents(documents: DataFrame, output_dir: str) -> DataFrame:
    """Write one nested document per store as JSON Lines and return them as JSON strings."""
    _, content_col = documents.columns
    documents = materialize(documents)
    write_json_lines(documents, output_dir, f"{content_col}_json")
    return documents.select(
        "store", F.to_json(content_col).alias(f"{content_col}_json")
    )
