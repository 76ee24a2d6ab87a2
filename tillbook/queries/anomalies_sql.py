"""DuckDB SQL reference implementation of ``tillbook.queries.anomalies``."""

from tillbook.queries.shared_sql import (
    LINES,
    build_gaps_cte,
    round_half_even,
    trim_whitespace,
)

_DAILY_METRICS = f"""{LINES},
days AS (
    SELECT {trim_whitespace("store_name")} AS store, date, week_start, sum(revenue) AS r,
        sum(if(regexp_matches(lower(transaction_type), 'cash|нал'), revenue, 0)) AS c
    FROM lines WHERE NOT is_return GROUP BY ALL),
weeks AS (SELECT DISTINCT week_start FROM lines),
periods AS (
    SELECT w.week_start, count(h.week_start) > 0 AS has_history,
        w.week_start - if(has_history, 28, 0) AS first_day,
        w.week_start + if(has_history, -1, 6) AS last_day
    FROM weeks w LEFT JOIN weeks h ON h.week_start BETWEEN w.week_start - 28 AND w.week_start - 1
    GROUP BY w.week_start),
measured AS (
    SELECT d.store, d.date, d.r, d.c, sum(b.r) AS br, sum(b.c) AS bc, count(*) AS open_days
    FROM days d JOIN periods USING (week_start)
    JOIN days b ON b.store = d.store AND b.date BETWEEN first_day AND last_day GROUP BY ALL)"""

LOW_SALES_DAYS = f"""
WITH {_DAILY_METRICS}
SELECT store, date, r::DOUBLE AS revenue, br::DOUBLE / open_days AS rolling_avg,
    100 * revenue / rolling_avg AS pct_of_avg
FROM measured WHERE r > 500 AND 2 * r * open_days < br
"""

CASH_DROP_ALERTS = f"""
WITH {_DAILY_METRICS}
SELECT store, date, c::DOUBLE AS cash, r::DOUBLE AS total, cash / total AS cash_ratio,
    bc::DOUBLE / br AS baseline_ratio, baseline_ratio - cash_ratio AS ratio_drop,
    if(bc * r - c * br >= 0.30 * br * r OR c = 0, 'High Alert', 'Notice') AS alert
FROM measured WHERE r > 500 AND br > 0 AND bc > 0.10 * br AND bc * r - c * br >= 0.25 * br * r
"""

SALES_GAPS = f"""
WITH {LINES}, {build_gaps_cte(trim_whitespace("store_name"), "true")}
SELECT store, date, gap_start, gap_end, strftime(gap_start, '%H:%M') AS start_label,
    strftime(gap_end, '%H:%M') AS end_label, micros // 60000000 AS gap_minutes
FROM gaps
"""

_GAPS_WITH_REVENUE = """priced AS (
    SELECT g.*, coalesce(sum(s.revenue), 0) AS taken
    FROM gaps g LEFT JOIN sales s
        ON s.store = g.store AND s.date = g.date AND s.datetime > gap_start AND s.datetime < gap_end
    GROUP BY ALL)"""

STOCKOUT_GAPS = f"""
WITH {LINES},
{build_gaps_cte(trim_whitespace("store_name"), "tapioca AND (qty > 0 OR transaction_type = 'Non-Fiscal')")},
{_GAPS_WITH_REVENUE}
SELECT store, date, gap_start, gap_end, micros // 60000000 AS gap_minutes,
    {round_half_even("taken")}::BIGINT AS revenue_in_gap
FROM priced WHERE taken >= 1000
"""

_IS_PORTION = "is_topping AND qty > 0 AND contains(lower(product), 'порция тапиоки')"

PORTION_GAPS = f"""
WITH {LINES}, {build_gaps_cte("store_name", _IS_PORTION)}, {_GAPS_WITH_REVENUE}
SELECT store, date, gap_start, gap_end, {round_half_even("micros", "60000000")}::BIGINT AS gap_minutes,
    {round_half_even("taken")}::BIGINT AS revenue_during_gap
FROM priced
"""

PORTION_GAP_SUMMARY = f"""
SELECT store, count(*) AS total_gaps,
    {round_half_even("10 * sum(gap_minutes)", "count(*)")} / 10 AS avg_gap_minutes,
    max(gap_minutes) AS max_gap_minutes, sum(revenue_during_gap)::BIGINT AS total_revenue,
    {round_half_even("10 * sum(revenue_during_gap)", "count(*)")} / 10 AS avg_revenue
FROM ({PORTION_GAPS}) GROUP BY store
"""

MATCHED_PRODUCTS = f"""
WITH {LINES}
SELECT product, count(*) AS line_count, sum(qty)::DOUBLE AS portions
FROM lines WHERE NOT is_return AND {_IS_PORTION} GROUP BY product
"""
