"""DuckDB equivalents of the ``tillbook.queries.estimates`` queries that are expressible in SQL."""

from tillbook.queries.shared_sql import LINES

FREQUENT_PRODUCTS = f"""
WITH {LINES}
SELECT month_start, product, (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT AS month_lines,
    count(*) AS approx_lines
FROM lines WHERE NOT is_return AND product IS NOT NULL
GROUP BY month_start, product QUALIFY 100 * approx_lines >= month_lines
"""

SMOOTHED_BASELINES = f"""
WITH RECURSIVE {LINES},
days AS (
    SELECT store_name AS store, date, sum(revenue)::DOUBLE AS revenue,
        row_number() OVER (PARTITION BY store_name ORDER BY date) AS n
    FROM lines WHERE NOT is_return GROUP BY store_name, date HAVING sum(revenue) > 500),
walk AS (
    SELECT *, revenue AS baseline FROM days WHERE n = 1
    UNION ALL
    SELECT d.*, 0.8 * baseline + 0.2 * least(greatest(w.revenue, baseline / 2), 2 * baseline)
    FROM walk w JOIN days d ON d.store = w.store AND d.n = w.n + 1)
SELECT store, date, revenue, baseline, revenue / baseline AS ratio FROM walk
"""
