"""Tests for terminal reassignment: single-pass rewrites and consistent results for any map size."""

import pytest

from tests.builders import frame, line, make_lines_df, to_sorted_tuples
from tests.plans import executed_plans, get_executed_plan, find_table_scans
from tillbook.operators import terminals
from tillbook.plans import maintenance


@pytest.mark.parametrize("place", ["warehouse", "catalog"])
def test_partitions_are_scanned_once_and_rewritten_without_shuffle(
    spark, request, place
):
    target = request.getfixturevalue(place)
    days = range(1, 21)
    existing = [
        line(f"2026-03-{n:02} 10:00", store_name=s)
        for n in days
        for s in ("B", "UNKNOWN_1")
    ]
    target.table("pos_transactions").append(make_lines_df(spark, existing))
    terminal_map = frame(spark, "terminal_map", [{"rnm": "0001", "store": "A"}])
    with executed_plans(spark) as plans:
        maintenance.reassign_unknown_terminals(target, terminal_map)
    staging_plan, rewrite_plan = (plan for plan in plans if "discount_amount" in plan)
    # The scan for null dates and unaffected days is pruned to zero files.
    scans = find_table_scans("pos_transactions", staging_plan)
    assert sum("isnull(date" not in scan for scan in scans) == 1
    assert "Exchange" not in rewrite_plan
    reassigned = to_sorted_tuples(target.lines().selectExpr("day(date)", "store_name"))
    assert reassigned == [(n, store) for n in days for store in "AB"]


@pytest.mark.parametrize("size_is_known", [True, False])
def test_edge_case_results_match_with_and_without_broadcast(spark, size_is_known):
    mappings = [
        ("1", "A"),
        ("2", "UNKNOWN_2"),
        ("3", None),
        (None, "C"),
        ("4", "D"),
        ("4", "D"),
    ]
    terminal_map = frame(
        spark, "terminal_map", [{"rnm": r, "store": s} for r, s in mappings]
    )
    if not size_is_known:
        terminal_map = terminal_map.rdd.toDF(terminal_map.schema)
    assignments = [
        *((n, f"UNKNOWN_{n}") for n in "112345"),
        (None, "UNKNOWN_"),
        ("4", "B"),
        ("1", None),
    ]
    lines = make_lines_df(
        spark, [line("2026-03-02 10:00", rnm=r, store_name=s) for r, s in assignments]
    )
    reassigned = terminals.reassign_lines(lines, terminal_map)
    assert ("Broadcast" in get_executed_plan(reassigned)) == size_is_known
    assert reassigned.columns == [*lines.columns, "moved"]
    assert to_sorted_tuples(reassigned, "rnm", "store_name", "moved") == [
        *[("1", "A", True)] * 2,
        ("2", "UNKNOWN_2", False),
        ("3", "UNKNOWN_3", False),
        ("4", "B", False),
        *[("4", "D", True)] * 2,
        ("5", "UNKNOWN_5", False),
        (None, "UNKNOWN_", False),
    ]
    assert terminals.preview_reassignments(lines, terminal_map.limit(0)).isEmpty()
