"""Tests for reading, streaming and refreshing custom-schema tables through column formulas."""

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    frame,
    line,
    make_lines_df,
    march_range,
    order,
    to_sorted_tuples,
)
from tests.comparing import assert_same_rows
from tests.plans import get_executed_plan
from tests.stops import stopped_while_inserting
from tillbook.operators import rollups
from tillbook.plans import refresh
from tillbook.schemas import SchemaError
from tillbook.sources.warehouse import LINES_TABLE, Warehouse
from tillbook.streaming.sales import LiveDailySales

FORMULAS = {
    f"{LINES_TABLE}.datetime": ["{sold at}"],
    f"{LINES_TABLE}.date": ["date({sold at})"],
    f"{LINES_TABLE}.revenue": ["{price} * {qty}", "{Kopecks} / 100"],
    f"{LINES_TABLE}.is_return": ["{qty} < 0"],
}
SALES_LINES = [
    line("2026-03-01 23:59:59", 12.34),
    line("2026-03-02 00:00", -5, qty=-2.0, is_return=True),
    line("2026-03-03 10:00", 7),
]


def to_source_schema(lines_df):
    source_df = lines_df.withColumn(
        "kopecks", F.round(F.col("revenue") * 100).cast("long")
    )
    return source_df.withColumnRenamed("datetime", "sold at").drop(
        "date", "revenue", "is_return"
    )


def make_warehouse(spark, source, formulas=FORMULAS, folder="unused", **options):
    return Warehouse(
        spark,
        folder,
        sources={LINES_TABLE: [str(source)]},
        formulas=formulas,
        **options,
    )


def test_each_source_schema_uses_first_formula_with_available_inputs(spark, tmp_path):
    lines_df = make_lines_df(spark, SALES_LINES)
    folder = str(tmp_path / "lines")
    priced_df = lines_df.withColumns(
        {"price": F.col("revenue") / F.col("qty"), "kopecks": F.lit(0)}
    )
    schema_variants = (
        to_source_schema(lines_df),
        priced_df.drop("revenue"),
        priced_df.withColumn("price", F.lit(0)),
    )
    for variant_df in schema_variants:
        variant_df.write.parquet(folder, "append")
    warehouse = make_warehouse(spark, folder)
    assert_same_rows(warehouse.lines(), make_lines_df(spark, SALES_LINES * 3))
    assert_same_rows(
        warehouse.lines(march_range(2, 2)), make_lines_df(spark, [SALES_LINES[1]] * 3)
    )
    assert "GreaterThanOrEqual(`sold at`,2026-03-02" in get_executed_plan(
        warehouse.lines(march_range(2, 2))
    )

    adaptations = warehouse.evolving(LINES_TABLE).adaptations()
    assert {
        adaptation.derived.get("revenue"): adaptation.dropped
        for adaptation in adaptations
    } == {
        "{Kopecks} / 100": [],
        "{price} * {qty}": ["kopecks"],
        None: ["price", "kopecks"],
    }
    live_sales_df = LiveDailySales(spark, str(tmp_path / "live")).catch_up(
        warehouse.arriving_lines()
    )
    assert to_sorted_tuples(live_sales_df) == to_sorted_tuples(
        rollups.aggregate_daily_sales(warehouse.lines())
    )


def test_formulas_apply_to_any_table_at_its_default_path(spark, tmp_path):
    terminals_df = spark.createDataFrame([(7, "A")], "till int, shop string")
    terminals_df.write.parquet(f"{tmp_path}/terminal_map.parquet")
    formulas = {
        "terminal_map.rnm": ["lpad({till}, 4, '0')"],
        "terminal_map.store": ["{shop}"],
    }
    warehouse = Warehouse(spark, str(tmp_path), formulas=formulas)
    assert to_sorted_tuples(warehouse.read("terminal_map")) == [("0007", "A")]
    with pytest.raises(SchemaError, match="cannot rename"):
        warehouse.stream("terminal_map")


def test_invalid_formula_raises_descriptive_error(spark, tmp_path):
    folder = tmp_path / "lines"
    make_lines_df(spark, SALES_LINES).drop("order_number").write.parquet(str(folder))

    def read_order_numbers(formula):
        warehouse = make_warehouse(
            spark, folder, {f"{LINES_TABLE}.order_number": [formula]}
        )
        return to_sorted_tuples(warehouse.lines(), "order_number")

    assert read_order_numbers("NULL") == [(None,)] * 3
    assert read_order_numbers("regexp_extract({rnm}, '[0-9]{2}$', 0)") == [(1,)] * 3
    with pytest.raises(SchemaError, match="lacks order_number"):
        read_order_numbers("{receipt} + 1")
    with pytest.raises(SchemaError, match="no_such_function"):
        read_order_numbers("no_such_function({qty})")
    with pytest.raises(Exception, match="holds a value that is no bigint: 12.34"):
        read_order_numbers("abs({revenue})")
    for column in (f"{LINES_TABLE}.turnover", "sales.revenue"):
        with pytest.raises(ValueError, match="There is no"):
            make_warehouse(spark, folder, {column: ["0"]})


def test_in_place_refresh_without_date_column_recovers_from_interruption(
    spark, catalog
):
    table_name = catalog.full_name("sold")
    to_source_schema(make_lines_df(spark, SALES_LINES)).write.saveAsTable(table_name)

    def make_target(**computed):
        options = {"in_place": True, "computed": computed}
        return make_warehouse(
            spark, f"table:{table_name}", folder=catalog.folder, **options
        )

    new_df = make_lines_df(spark, [line("2026-03-02 09:00", 1.15)])
    with pytest.raises(SchemaError, match="read through kopecks"):
        make_target().table(LINES_TABLE).replace_range(new_df, march_range(2, 2))
    target = make_target(kopecks="round(revenue * 100)")
    with stopped_while_inserting():
        target.table(LINES_TABLE).replace_range(new_df, march_range(2, 2))
    orders_df = frame(spark, "pos_orders", [order(1, "2026-03-03 12:00:00")])
    refresh.refresh_transactions(target, orders_df, frame(spark, "terminal_map", []))
    assert to_sorted_tuples(spark.table(table_name), "kopecks") == [
        (115,),
        (1234,),
        (10000,),
    ]
