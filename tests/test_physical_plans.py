"""Tests for the physical plan properties that queries need to scale to large tables."""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from tests.builders import day
from tests.plans import find_table_scans
from tillbook.functions.calendar import DAY, DateRange
from tillbook.operators import flatten
from tillbook.operators.joins import with_group_aggregates
from tillbook.operators.ranking import top_n_per_period
from tillbook.queries import anomalies, audits, cooking, estimates, staff
from tillbook.session import preferred_setting
from tillbook.sources.warehouse import Warehouse


def get_final_plan(rows, **settings):
    """Execute ``rows`` with the given ``spark.sql`` settings and return the final physical plan."""
    settings = {"maxMetadataStringLength": "2000", **settings}
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(
                preferred_setting(rows.sparkSession, f"spark.sql.{key}", value)
            )
        rows.collect()
        return (
            rows._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (anomalies.sales_gaps, 4),
        (anomalies.stockout_gaps, 8),
        (audits.daily_store_orders, 6),
        (cooking.cooking_plan_walk_forward, 7),
        (estimates.approx_product_reach, 5),
        (estimates.approx_top_products, 3),
        (staff.staffed_anomaly_days, 6),
    ],
)
def test_lines_are_scanned_once_with_column_pruning(spark, awkward_dir, query, columns):
    (scan,) = find_table_scans(
        "pos_transactions", get_final_plan(query(spark, awkward_dir))
    )
    assert scan.partition("ReadSchema:")[2].count(":") == columns


def test_date_range_filter_is_pushed_down(spark, awkward_dir):
    source = Warehouse(spark, awkward_dir)
    date_range = DateRange.day(day("2026-03-08"))
    orders = source.read("pos_orders").filter(flatten.may_be_in_date_range(date_range))
    assert "GreaterThanOrEqual(date,2026-03-08)" in get_final_plan(
        source.lines(date_range)
    )
    assert "LessThan(date_wtz,2026-03-08 24:00)" in get_final_plan(orders)


def test_top_n_applies_partial_limit_before_shuffle(spark, awkward_dir):
    top_lines = top_n_per_period(
        Warehouse(spark, awkward_dir).lines(), DAY, [F.desc("revenue")], 10
    )
    assert re.search("WindowGroupLimit.*Partial", get_final_plan(top_lines))


def test_group_aggregate_join_splits_skewed_partition(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(30_000, numPartitions=8).withColumn("group", skewed_key)
    skew_settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    result = with_group_aggregates(df, ["group"], size=F.count("*"))
    assert "skew=true" in get_final_plan(result, **skew_settings)
