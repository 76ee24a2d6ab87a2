"""Tests that queries match their reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.plans import executed_plans
from tillbook.queries import (
    anomalies,
    anomalies_sql,
    audits,
    audits_sql,
    baskets,
    baskets_sql,
    cooking,
    cooking_sql,
    estimates,
    estimates_sql,
    loading,
    loading_sql,
    products,
    products_sql,
    sales,
    sales_sql,
    staff,
    staff_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    loading.ingest_order_pages: loading_sql.INGESTED_ORDER_OVERVIEW,
    loading.replay_daily_refreshes: loading_sql.LATEST_COMPLETE_FETCHES,
    loading.refresh_transactions: loading_sql.REFRESHED_TRANSACTIONS,
    loading.refresh_daily_sales: loading_sql.REFRESHED_DAILY_SALES,
    loading.refresh_product_sales: loading_sql.PRODUCT_SALES,
    loading.refresh_all_tables: loading_sql.REFRESH_SUMMARY,
    loading.refresh_from_pages: loading_sql.PAGE_REFRESH_SUMMARY,
    loading.refresh_point_days: loading_sql.REFRESHED_POINT_DAYS,
    loading.refresh_from_current_orders: loading_sql.STORE_DAYS_FROM_CURRENT_ORDERS,
    loading.snapshot_shift_schedule: loading_sql.REFRESHED_SHIFT_SNAPSHOTS,
    loading.merge_order_versions: loading_sql.CURRENT_ORDERS,
    loading.order_version_history: loading_sql.ORDER_VERSIONS,
    loading.purge_doubles_in_place: loading_sql.DEDUPLICATED_LINES,
    loading.arrange_line_table: loading_sql.STORE_DAY_PROFILES,
    loading.remap_unknown_terminals: loading_sql.REBOOKED_STORE_DAYS,
    loading.backfill_preview: loading_sql.BACKFILL_PREVIEW,
    audits.order_quality_audit: audits_sql.ORDER_PROBLEMS,
    audits.fetch_completeness_audit: audits_sql.FETCH_COMPLETENESS,
    audits.payment_reconciliation: audits_sql.PAYMENT_MISMATCHES,
    audits.daily_sales_reconciliation: audits_sql.DAILY_SALES_FINDINGS,
    audits.double_loaded_lines: audits_sql.DUPLICATES_PER_STORE_DAY,
    audits.trace_returns_to_sales: audits_sql.TRACED_RETURNS,
    audits.terminal_explorer: audits_sql.TERMINAL_INVENTORY,
    audits.daily_store_orders: audits_sql.DAILY_STORE_ORDERS,
    audits.store_identity_groups: audits_sql.STORE_IDENTITY_GROUPS,
    sales.weekly_report: sales_sql.WEEKLY_HEADLINE,
    sales.weekly_executive_snapshot: sales_sql.EXECUTIVE_SNAPSHOT,
    sales.weekly_chain_trend: sales_sql.CHAIN_TREND,
    sales.weekly_store_matrix: sales_sql.STORE_MATRIX,
    sales.weekly_store_callouts: sales_sql.STORE_CALLOUTS,
    sales.weekly_day_type_split: sales_sql.DAY_TYPE_SPLIT,
    sales.weekly_channel_mix: sales_sql.CHANNEL_MIX,
    sales.weekly_store_channel_grid: sales_sql.STORE_CHANNEL_GRID,
    sales.weekly_display_figures: sales_sql.DISPLAY_FIGURES,
    sales.weekly_traffic_ticket: sales_sql.TRAFFIC_AND_TICKET,
    sales.weekly_basket_size: sales_sql.BASKET_SIZE,
    sales.weekly_chain_basket: sales_sql.CHAIN_BASKET,
    sales.period_order_counts: sales_sql.PERIOD_ORDER_COUNTS,
    baskets.order_profiles: baskets_sql.ORDER_PROFILES,
    baskets.weekly_attach_rates: baskets_sql.ATTACH_RATES,
    baskets.weekly_addon_rate: baskets_sql.ADDON_RATES,
    baskets.weekly_upsell_gap: baskets_sql.UPSELL_GAPS,
    baskets.coffee_no_topping: baskets_sql.PLAIN_COFFEE_BY_STORE,
    baskets.coffee_no_topping_monthly: baskets_sql.PLAIN_COFFEE_BY_MONTH,
    baskets.product_pair_lift: baskets_sql.PAIR_LIFT,
    baskets.frequent_baskets: baskets_sql.FREQUENT_BASKETS,
    products.enrich_product_lines: products_sql.ENRICHED_LINES,
    products.product_catalogue_export: products_sql.SOLD_PRODUCTS,
    products.product_mapping_audit: products_sql.MAPPING_PROBLEMS,
    products.product_name_groups: products_sql.PRODUCT_NAME_GROUPS,
    products.weekly_category_mix: products_sql.WEEKLY_CATEGORY_MIX,
    products.weekly_product_mix: products_sql.WEEKLY_PRODUCT_MIX,
    products.weekly_menu_signals: products_sql.MENU_SIGNALS,
    products.monthly_product_report: products_sql.MONTH_SUMMARIES,
    products.monthly_category_mix: products_sql.MONTHLY_CATEGORY_MIX,
    products.monthly_product_performance: products_sql.PRODUCT_PERFORMANCE,
    products.monthly_promote_candidates: products_sql.PROMOTE_CANDIDATES,
    products.monthly_demote_candidates: products_sql.DEMOTE_CANDIDATES,
    products.monthly_cut_candidates: products_sql.CUT_CANDIDATES,
    anomalies.low_sales_days: anomalies_sql.LOW_SALES_DAYS,
    anomalies.cash_drop_alerts: anomalies_sql.CASH_DROP_ALERTS,
    anomalies.sales_gaps: anomalies_sql.SALES_GAPS,
    anomalies.stockout_gaps: anomalies_sql.STOCKOUT_GAPS,
    anomalies.tapioca_gap_study: anomalies_sql.PORTION_GAPS,
    anomalies.tapioca_gap_summary: anomalies_sql.PORTION_GAP_SUMMARY,
    anomalies.tapioca_matched_products: anomalies_sql.MATCHED_PRODUCTS,
    staff.schedule_sheet_long: staff_sql.LIVE_ASSIGNMENTS,
    staff.schedule_with_fallback: staff_sql.SCHEDULE_WITH_FALLBACK,
    staff.schedule_snapshot_changes: staff_sql.SNAPSHOT_CHANGES,
    staff.on_duty_staff: staff_sql.ON_DUTY_STAFF,
    staff.staffed_anomaly_days: staff_sql.STAFFED_ANOMALY_DAYS,
    staff.cash_share_by_employee: staff_sql.CASH_SHARE_BY_EMPLOYEE,
    staff.schedule_coverage: staff_sql.SCHEDULE_COVERAGE,
    cooking.slot_demand: cooking_sql.SLOT_DEMAND,
    cooking.cooking_plan: cooking_sql.COOKING_PLAN,
    cooking.cooking_plan_backtest: cooking_sql.PLAN_BACKTEST,
    cooking.cooking_plan_walk_forward: cooking_sql.WALK_FORWARD,
    cooking.cooking_plan_json: cooking_sql.PLAN_DOCUMENTS,
    streams.stream_order_lines: streams_sql.DELIVERED_LINES,
    streams.stream_late_orders: streams_sql.LATE_ORDERS,
    streams.stream_daily_sales: streams_sql.RUNNING_DAILY_SALES,
    streams.stream_product_leaders: streams_sql.PRODUCT_LEADERS,
    streams.stream_trading_spells: streams_sql.TRADING_SESSIONS,
    streams.stream_stockout_alerts: streams_sql.STOCKOUT_ALERTS,
    streams.stream_cash_alerts: streams_sql.CASH_ALERTS,
    streams.stream_plan_overruns: streams_sql.PLAN_OVERRUNS,
    streams.stream_current_sales: streams_sql.CURRENT_PRODUCT_SALES,
    streams.stream_silent_tills: streams_sql.INACTIVITY_ALERTS,
    streams.stream_corrected_silences: streams_sql.CORRECTED_INACTIVITY_ALERTS,
    streams.stream_purged_sales: streams_sql.PURGED_PRODUCT_SALES,
    streams.stream_day_closing: streams_sql.CLOSED_DAYS,
    estimates.approx_top_products: estimates_sql.FREQUENT_PRODUCTS,
    estimates.smoothed_store_baseline: estimates_sql.SMOOTHED_BASELINES,
}

# Physical operators that do not scale: Cartesian or nested-loop joins, and Python UDFs.
FORBIDDEN_STEPS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, folder):
    """Yield a (rows, plans) future per selected query. They are small, so they run concurrently."""

    def run_query(query):
        with executed_plans(spark) as plans:
            return query(spark, folder).toArrow(), "\n".join(plans)

    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    selected = dict.fromkeys(test.callspec.params["query"] for test in module_tests)
    pool = ThreadPoolExecutor(6)
    yield {query: pool.submit(run_query, query) for query in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, folder, outcomes, empty_dir):
    actual, plan = outcomes[query].result()
    assert_same_rows(actual, run_sql(folder, REFERENCE_SQL[query]))
    assert (actual.num_rows == 0) == (folder == empty_dir)
    assert not [operator for operator in FORBIDDEN_STEPS if operator in plan]
