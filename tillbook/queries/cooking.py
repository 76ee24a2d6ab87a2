"""Tapioca demand and cooking plan queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cooking
from tillbook.plans.studies import export_documents, plan_cooking
from tillbook.scratch import materialize, new_scratch_path
from tillbook.sources.warehouse import Warehouse


def _load_tapioca_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cooking.filter_ingredient_lines(Warehouse(spark, data_dir).lines())


def _load_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return cooking.aggregate_slot_demand(_load_tapioca_lines(spark, data_dir))


def slot_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net tapioca demand per store, day and cooking slot."""
    return _load_demand(spark, data_dir).drop("centi")


def cooking_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the plan and its backtest; return the portions to cook at five safety levels."""
    return plan_cooking(
        _load_tapioca_lines(spark, data_dir), new_scratch_path(spark, "cooking")
    ).plan


def cooking_plan_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each safety level and return the frequency and size of its shortfalls."""
    return cooking.backtest(materialize(_load_demand(spark, data_dir)))


def cooking_plan_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return walk-forward shortfall and surplus, planning each week from prior days only."""
    return cooking.run_walk_forward_backtest(_load_demand(spark, data_dir))


def cooking_plan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each store's plan as a JSON document for the kitchen page."""
    plan = cooking.cooking_plan(materialize(_load_demand(spark, data_dir)))
    return export_documents(
        cooking.build_plan_documents(plan), new_scratch_path(spark, "cooking")
    )


def cooking_backtest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each store's backtest as a JSON document for the kitchen page."""
    documents = cooking.build_backtest_documents(cooking_plan_backtest(spark, data_dir))
    return export_documents(documents, new_scratch_path(spark, "cooking"))
