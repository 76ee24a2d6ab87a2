"""DuckDB SQL equivalents of the queries in ``tillbook.queries.sales``."""

from tillbook.queries.shared_sql import (
    DAILY_AGGREGATES,
    LINES,
    build_gaps_cte,
    round_half_even,
)

# Join each week to its own daily rows (age 0) and those of the four preceding weeks.
_LOOKBACK = """daily AS (
    SELECT date, date_trunc('week', date)::DATE AS own_week, store, payment_type,
        revenue::DECIMAL(18, 2) AS revenue
    FROM daily_sales WHERE date IS NOT NULL AND store IS NOT NULL),
weeks AS (SELECT own_week AS week_start, sum(revenue) AS total FROM daily GROUP BY 1),
seen AS (
    SELECT *, (week_start - own_week) // 7 AS age, if(age = 0, revenue, 0) AS now,
        if(age = 1, revenue, 0) AS before, if(age > 0, revenue, 0) AS earlier
    FROM weeks JOIN daily ON own_week BETWEEN week_start - 28 AND week_start),
stores AS (
    SELECT week_start, store, total, sum(now) AS c, sum(before) AS p, sum(earlier) * 0.25 AS a,
        min(age) AS age
    FROM seen GROUP BY 1, 2, 3 HAVING min(age) <= 1)"""

_STATUS = """CASE
    WHEN c < 1000 THEN 'Inactive'
    WHEN a <= 0 THEN 'New / Baseline'
    WHEN c >= 1.05 * a AND (p <= 0 OR c >= p) THEN 'Breakout'
    WHEN p > 0 AND c >= 1.05 * p AND c < 0.95 * a THEN 'Rebound'
    WHEN c <= 0.95 * a AND (p <= 0 OR c <= p) THEN 'Underperforming'
    WHEN c <= 0.90 * a THEN 'Action Needed'
    WHEN p > 0 AND c < p AND c >= 1.03 * a THEN 'Normalizing'
    WHEN abs(c - a) <= 0.05 * a THEN 'Core'
    WHEN c > a THEN 'Solid' ELSE 'Stable' END"""

CHAIN_TREND = f"""
WITH {_LOOKBACK},
chain AS (
    SELECT week_start, sum(now) AS c, sum(before) AS p, sum(earlier) * 0.25 AS a
    FROM seen GROUP BY 1)
SELECT week_start, c::DOUBLE AS this_week, p::DOUBLE AS prior_week, a::DOUBLE AS avg_4w,
    (c - p)::DOUBLE AS net_change, {_STATUS} AS status
FROM chain
"""

STORE_MATRIX = f"""
WITH {_LOOKBACK}
SELECT week_start, store, c::DOUBLE AS this_week, p::DOUBLE AS prior_week, a::DOUBLE AS avg_4w,
    if(total > 0, 100 * c / total, 0)::DOUBLE AS share_pct, {_STATUS} AS status
FROM stores WHERE NOT (starts_with(store, 'UNKNOWN_') AND c = 0 AND p = 0)
"""

STORE_CALLOUTS = f"""
WITH {_LOOKBACK}
SELECT week_start, 'top_growth' AS callout,
    (row_number() OVER (PARTITION BY week_start ORDER BY c DESC, store))::INT AS rank,
    store, c::DOUBLE AS this_week, p::DOUBLE AS prior_week
FROM stores WHERE c > p QUALIFY rank <= 3
UNION ALL
SELECT week_start, 'action_needed',
    (row_number() OVER (PARTITION BY week_start ORDER BY c, store))::INT, store, c, p
FROM stores WHERE c < p AND c >= 1000 AND a > 0 AND c <= 0.95 * a
"""

DAY_TYPE_SPLIT = f"""
WITH {_LOOKBACK},
parts AS (
    SELECT week_start, store,
        sum(if(isodow(date) < 5, now, 0)) AS d, sum(if(isodow(date) < 5, before, 0)) AS pd,
        sum(if(isodow(date) < 5, 0, now)) AS e, sum(if(isodow(date) < 5, 0, before)) AS pe
    FROM seen WHERE age <= 1 GROUP BY ALL)
SELECT week_start, store, d::DOUBLE AS weekday_revenue, pd::DOUBLE AS weekday_prior,
    e::DOUBLE AS weekend_revenue, pe::DOUBLE AS weekend_prior,
    if(d + e > 0, 100 * e / (d + e), 0)::DOUBLE AS weekend_share_pct,
    CASE WHEN pd <= 0 OR pe <= 0 THEN 'Balanced'
         WHEN d > 1.05 * pd AND e > 1.05 * pe THEN 'Full Growth'
         WHEN d > 1.03 * pd AND e < 0.95 * pe THEN 'Weekend Drag'
         WHEN d < 0.95 * pd AND e > 1.03 * pe THEN 'Weekday Weakness'
         WHEN d < 0.95 * pd AND e < 0.95 * pe THEN 'Full Slump' ELSE 'Balanced' END AS pattern
FROM parts WHERE NOT (starts_with(store, 'UNKNOWN_') AND d = 0 AND e = 0)
"""

CHANNEL_MIX = f"""
WITH {_LOOKBACK}
SELECT week_start, payment_type, sum(now)::DOUBLE AS this_week, sum(before)::DOUBLE AS prior_week,
    sum(now - before)::DOUBLE AS net_change, 100 * net_change / nullif(prior_week, 0) AS change_pct,
    if(total > 0, 100 * this_week / total, 0) AS share_pct
FROM seen WHERE age <= 1 AND payment_type IS NOT NULL GROUP BY week_start, payment_type, total
"""

STORE_CHANNEL_GRID = f"""
WITH {_LOOKBACK},
channels AS (SELECT DISTINCT own_week AS week_start, payment_type FROM daily)
SELECT week_start, store, payment_type AS channel, coalesce(sum(now), 0)::DOUBLE AS this_week,
    coalesce(sum(before), 0)::DOUBLE AS prior_week, this_week - prior_week AS net_change,
    if(c > 0, 100 * this_week / c, 0) AS share_pct
FROM stores JOIN channels USING (week_start) LEFT JOIN seen USING (week_start, store, payment_type)
WHERE payment_type IS NOT NULL AND NOT starts_with(store, 'UNKNOWN_') AND (c <> 0 OR p <> 0)
GROUP BY week_start, store, payment_type, c
"""

DISPLAY_FIGURES = f"""
WITH {_LOOKBACK}
SELECT week_start, store, printf('₽%,d', {round_half_even("c")}::BIGINT) AS revenue_text,
    if(abs(c - p) < 1, '₽0',
       if(c > p, '+', '-') || printf('₽%,d', {round_half_even("abs(c - p)")}::BIGINT)) AS change_text,
    if(p = 0, '–', CASE sign(c - p) * sign(p) WHEN 1 THEN '↑' WHEN -1 THEN '↓' ELSE '→' END
       || printf(' %.1f%%', {round_half_even("1000 * abs(c - p)", "abs(p)")} / 10)) AS trend_text,
    if(c > 0 AND total > 0, printf('%.1f%%', {round_half_even("1000 * c", "total")} / 10), '0.0%')
        AS share_text
FROM stores WHERE age = 0
"""


def _build_store_orders_cte(predicate: str) -> str:
    """Build CTEs for weekly store orders ``n``, revenue ``r`` and prior-week ``pn``, ``pr``."""
    return f"""{LINES},
own AS (
    SELECT week_start AS own_week, store_name AS store, sum(revenue) AS revenue,
        count(DISTINCT order_number) FILTER (NOT is_return) AS orders
    FROM lines WHERE {predicate} GROUP BY ALL),
stores AS (
    SELECT week_start, store,
        sum(if(own_week = week_start, orders, 0))::BIGINT AS n,
        sum(if(own_week < week_start, orders, 0))::BIGINT AS pn,
        sum(if(own_week = week_start AND orders > 0, revenue, 0)) AS r,
        sum(if(own_week < week_start AND orders > 0, revenue, 0)) AS pr
    FROM (SELECT DISTINCT own_week AS week_start FROM own)
    JOIN own ON own_week BETWEEN week_start - 7 AND week_start GROUP BY ALL)"""


# The growth factors are oa / ob for order count and ta / tb for average ticket.
TRAFFIC_AND_TICKET = f"""
WITH {_build_store_orders_cte("in_store AND order_number IS NOT NULL")},
growth AS (
    SELECT *, if(pn > 0, n, 1) AS oa, if(pn > 0, pn, 1) AS ob,
        if(pr > 0, r * pn, 1) AS ta, if(pr > 0, pr * greatest(n, 1), 1) AS tb
    FROM stores)
SELECT week_start, store, n AS order_count, pn AS prior_order_count,
    r::DOUBLE / greatest(n, 1) AS ticket, pr::DOUBLE / greatest(pn, 1) AS prior_ticket,
    oa / ob - 1 AS order_change, ta::DOUBLE / tb::DOUBLE - 1 AS ticket_change,
    CASE WHEN oa > 1.05 * ob AND ta > 1.03 * tb THEN 'Traffic & Ticket'
         WHEN oa * tb >= ta * ob AND oa > ob THEN 'Traffic'
         WHEN ta * ob > oa * tb AND ta > tb THEN 'Ticket'
         WHEN oa < 0.95 * ob AND ta < 0.95 * tb THEN 'Traffic & Ticket Slump'
         WHEN oa * tb <= ta * ob THEN 'Traffic Slump' ELSE 'Ticket Drop' END AS driver
FROM growth WHERE NOT (starts_with(store, 'UNKNOWN_') AND n = 0)
"""

BASKET_SIZE = f"""
WITH {_build_store_orders_cte("in_store")}
SELECT week_start, store, n AS order_count, pn AS prior_order_count,
    (100 * r)::BIGINT / (100 * greatest(n, 1)) AS avg_basket,
    pr::DOUBLE / greatest(pn, 1) AS prior_basket,
    (row_number() OVER (PARTITION BY week_start ORDER BY avg_basket DESC, store))::INT
        AS basket_rank
FROM stores WHERE NOT (starts_with(store, 'UNKNOWN_') AND n = 0 AND pn = 0)
"""

EXECUTIVE_SNAPSHOT = f"""
WITH {DAILY_AGGREGATES},
keys AS (SELECT unnest(['number', 'store_number']) AS order_key),
orders AS (
    SELECT week_start, order_key, sum(revenue) AS revenue,
        count(DISTINCT (if(order_key = 'number', '', store_name), order_number))
            FILTER (NOT is_return) AS n
    FROM lines, keys WHERE in_store AND order_number IS NOT NULL GROUP BY ALL),
weeks AS (
    SELECT week_start, order_key, total, coalesce(n, 0) AS n, if(n > 0, revenue, 0) AS r
    FROM (SELECT week_start, order_key, sum(revenue)::HUGEINT AS total
          FROM cells, keys GROUP BY ALL)
    LEFT JOIN orders USING (week_start, order_key))
SELECT w.week_start, w.order_key, w.total::DOUBLE AS revenue,
    coalesce(p.total, 0)::DOUBLE AS prior_revenue,
    (SELECT coalesce(sum(c.revenue), 0) / 4 FROM cells c
     WHERE c.date BETWEEN w.week_start - 28 AND w.week_start - 1) AS avg_4w,
    w.n AS order_count, coalesce(p.n, 0) AS prior_order_count,
    w.r::DOUBLE / greatest(w.n, 1) AS ticket,
    coalesce(p.r, 0)::DOUBLE / greatest(p.n, 1) AS prior_ticket,
    CASE WHEN w.n > 0 AND p.n > 0 THEN
        if(if(p.total > 0, w.n * p.total > w.total * p.n, w.n > p.n), 'Traffic-Led', 'Traffic')
    END AS traffic_status,
    CASE WHEN w.n > 0 AND p.n > 0 THEN if(w.r * p.n > 1.03 * p.r * w.n, 'Upsell Win', 'Stable')
    END AS ticket_status
FROM weeks w LEFT JOIN weeks p ON p.order_key = w.order_key AND p.week_start = w.week_start - 7
"""

WEEKLY_HEADLINE = f"""
WITH {DAILY_AGGREGATES}, {build_gaps_cte("store_name", "true")},
figures(own_week, section, subject, figure) AS (
    SELECT week_start, 'store', store, revenue FROM cells
    UNION ALL SELECT week_start, 'channel', payment_type, revenue FROM cells
    UNION ALL SELECT week_start, 'orders', store, count(DISTINCT order_number) FROM sales
        WHERE in_store AND order_number IS NOT NULL GROUP BY week_start, store
    UNION ALL SELECT DISTINCT week_start, 'sales_gaps', store, 0 FROM sales
    UNION ALL SELECT date_trunc('week', date)::DATE, 'sales_gaps', store, 1 FROM gaps)
SELECT week_start, section, subject, sum(if(own_week = week_start, figure, 0)) AS this_week,
    sum(if(own_week < week_start, figure, 0)) AS prior_week
FROM (SELECT max(week_start) - 7 AS week_start FROM lines)
JOIN figures ON own_week BETWEEN week_start - 7 AND week_start GROUP BY ALL
"""

CHAIN_BASKET = f"""
WITH {LINES},
weeks AS (
    SELECT week_start, order_key, sum(revenue)::DOUBLE AS revenue,
        count(DISTINCT (if(order_key = 'number', '', store_name), order_number))
            FILTER (NOT is_return AND order_number IS NOT NULL) AS order_count
    FROM lines, (SELECT unnest(['number', 'store_number']) AS order_key)
    WHERE in_store GROUP BY ALL),
baskets AS (SELECT *, if(order_count > 0, revenue / order_count, 0) AS avg_basket FROM weeks)
SELECT b.week_start, b.order_key, b.order_count, b.revenue, b.avg_basket,
    coalesce(p.avg_basket, 0) AS prior_basket, b.avg_basket - prior_basket AS net_change,
    100 * net_change / nullif(prior_basket, 0) AS change_pct
FROM baskets b LEFT JOIN baskets p ON p.order_key = b.order_key AND p.week_start = b.week_start - 7
"""

PERIOD_ORDER_COUNTS = f"""
WITH {LINES},
used AS (FROM lines WHERE in_store AND order_number IS NOT NULL),
placed AS (
    SELECT *, 'week' AS period, week_start AS first_date, week_start + 6 AS last_date FROM used
    UNION ALL
    SELECT used.*, 'four_weeks', week_start - back, week_start - back + 27
    FROM used, (VALUES (0), (7), (14), (21)) earlier(back)
    UNION ALL
    SELECT *, 'month', month_start, last_day(date) FROM used
    UNION ALL
    SELECT *, 'all', min(date) OVER (), max(date) OVER () FROM used)
SELECT period, first_date, last_date, store_name AS store,
    count(DISTINCT (store_name, order_number)) FILTER (NOT is_return) AS order_count,
    count(DISTINCT order_number) FILTER (NOT is_return) AS number_count,
    sum(revenue)::DOUBLE AS revenue,
    coalesce(sum(revenue)::DOUBLE / nullif(order_count, 0), 0) AS avg_ticket
FROM placed GROUP BY period, first_date, last_date, ROLLUP (store_name)
"""
