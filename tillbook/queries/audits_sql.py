"""DuckDB SQL equivalents of the queries in ``tillbook.queries.audits``."""

from tillbook.queries.loading_sql import PAGES
from tillbook.queries.shared_sql import (
    DAILY_AGGREGATES,
    LINES,
    ORDER_ENTRIES,
    parse_order_time,
    trim_whitespace,
)

ORDER_PROBLEMS = f"""
WITH checked AS (
    SELECT delivery_id, point_id, number, deleted,
        {parse_order_time("date_wtz")} IS NULL AS bad_time,
        number IS NULL AS no_number,
        coalesce(len(sale_nomenclatures), 0) = 0 AS no_items,
        len([1 FOR i IN sale_nomenclatures
             IF i.name IS NULL OR i.quantity IS NULL OR i.catalog_price IS NULL]) > 0
            AS incomplete_item,
        coalesce(payments[1].kkt_number, '') = '' AS no_terminal,
        NOT no_terminal AND payments[1].kkt_number NOT IN (SELECT rnm FROM terminal_map)
            AS unknown_terminal,
        NOT no_number AND delivery_id > min(delivery_id) OVER (PARTITION BY point_id, number)
            AS repeated
    FROM pos_orders)
SELECT delivery_id, problem, point_id, number
FROM checked UNPIVOT (found FOR problem IN (
    bad_time, no_number, no_items, incomplete_item, no_terminal, unknown_terminal, repeated))
WHERE found AND deleted IS NOT TRUE
"""

FETCH_COMPLETENESS = f"""
WITH {PAGES},
fetches AS (
    SELECT point_id, sales_day, fetched_at, count(*) AS page_count,
        sum(copies - 1)::BIGINT AS repeated_pages, count(*) FILTER (NOT good) AS bad_pages,
        max(page_no) + 1 - count(*) AS missing_pages, sum(order_count)::BIGINT AS order_count,
        CASE WHEN bad_pages > 0 THEN 'corrupt' WHEN missing_pages > 0 THEN 'holes'
             WHEN arg_max(more, page_no) THEN 'cut_short' ELSE 'complete' END AS status
    FROM pages GROUP BY 1, 2, 3)
SELECT *, status <> 'complete'
    AND fetched_at = max(fetched_at) OVER (PARTITION BY point_id, sales_day) AS refetch
FROM fetches
"""

PAYMENT_MISMATCHES = f"""
WITH {ORDER_ENTRIES},
amounts AS (
    SELECT delivery_id, point_id, number,
        (SELECT coalesce(sum(price * quantity - discount), 0) FROM entries e
         WHERE e.delivery_id = o.delivery_id) AS due,
        list_sum([coalesce(nullif(p.bank_sum, 0), p.pay_bank, 0)::DECIMAL(18, 2)
                  + coalesce(nullif(p.cash_sum, 0), p.pay_cash, 0)::DECIMAL(18, 2)
                  FOR p IN payments]) AS paid
    FROM pos_orders o
    WHERE len(payments) > 0 AND deleted IS NOT TRUE
        AND len([1 FOR p IN payments IF p.nonfiscal]) = 0
        AND NOT contains(lower(coalesce(customer_name, '')), 'онлайн'))
SELECT delivery_id, point_id, number, a.due::DOUBLE AS due, a.paid::DOUBLE AS paid,
    (a.paid - a.due)::DOUBLE AS difference
FROM amounts a WHERE abs(a.paid - a.due) >= 0.01
"""

DAILY_SALES_FINDINGS = f"""
WITH {DAILY_AGGREGATES},
kept AS (
    SELECT date, store, payment_type, sum(revenue::DECIMAL(18, 2))::DOUBLE AS total, count(*) AS n
    FROM daily_sales
    WHERE store IS NOT NULL AND payment_type IS NOT NULL
        AND date BETWEEN (SELECT min(date) FROM cells) AND (SELECT max(date) FROM cells)
    GROUP BY ALL),
compared AS (
    SELECT date, store, payment_type, coalesce(revenue, 0) AS expected,
        coalesce(total, 0) AS stored, coalesce(n, 0) AS stored_rows
    FROM cells FULL JOIN kept USING (date, store, payment_type))
SELECT date, store, payment_type,
    CASE WHEN stored_rows > 1 THEN 'repeated' WHEN stored_rows = 0 AND expected <> 0 THEN 'missing'
         WHEN stored_rows = 1 AND stored <> expected THEN 'differs' END AS finding,
    expected, stored, stored_rows
FROM compared WHERE finding IS NOT NULL
"""

TERMINAL_INVENTORY = """
SELECT rnm, store_name,
    if(contains(store_name, 'UNKNOWN'), coalesce(store, store_name), store_name) AS resolved_name,
    count(DISTINCT order_number) AS order_count, count(*) AS line_count
FROM pos_transactions LEFT JOIN store_renames ON old_name = 'UNKNOWN_' || right(rnm, 4)
GROUP BY ALL
"""

DAILY_STORE_ORDERS = f"""
WITH {LINES}
SELECT date, coalesce(r.store, store_name) AS store, sum(revenue)::DOUBLE AS revenue,
    count(DISTINCT order_number) AS order_count
FROM lines LEFT JOIN store_renames r ON old_name = store_name AND starts_with(old_name, 'UNKNOWN_')
WHERE NOT is_return AND NOT is_topping GROUP BY 1, 2
"""

STORE_IDENTITY_GROUPS = f"""
WITH RECURSIVE
pairs AS (
    SELECT upper({trim_whitespace("a")}) AS a, upper({trim_whitespace("b")}) AS b
    FROM (SELECT store AS a, alias AS b FROM store_aliases
          UNION SELECT store, old_name FROM store_renames)),
earned AS (
    SELECT upper({trim_whitespace("store")}) AS name, sum(revenue::DECIMAL(18, 2)) AS revenue
    FROM daily_sales GROUP BY 1),
links AS (FROM (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs) WHERE a <> ''),
reach(name, other) AS (
    SELECT name, name FROM (SELECT name FROM earned UNION SELECT a FROM links) WHERE name <> ''
    UNION
    SELECT name, b FROM reach JOIN links ON a = other WHERE b <> '')
SELECT r.name, min(other) AS group_name, count(*) AS group_size,
    coalesce(sum(revenue), 0)::DOUBLE AS group_revenue
FROM reach r LEFT JOIN earned e ON e.name = r.other GROUP BY r.name
"""

DUPLICATES_PER_STORE_DAY = """
WITH loads AS (
    SELECT * EXCLUDE (line_id, loaded_at), count(*) AS copies FROM loaded_lines GROUP BY ALL),
distinct_lines AS (
    SELECT * EXCLUDE (load_id, copies), max(copies) AS kept, sum(copies) - max(copies) AS doubles
    FROM loads GROUP BY ALL)
SELECT store_name AS store, date, sum(kept + doubles)::BIGINT AS line_count,
    sum(doubles)::BIGINT AS double_lines, sum(kept - 1)::BIGINT AS real_repeats,
    sum(kept * revenue::DECIMAL(18, 2))::DOUBLE AS kept_revenue,
    sum(doubles::BIGINT * revenue::DECIMAL(18, 2))::DOUBLE AS double_revenue,
    sum(doubles::BIGINT * abs(revenue)::DECIMAL(18, 2))::DOUBLE AS revenue_at_stake
FROM distinct_lines GROUP BY ALL
"""

TRACED_RETURNS = f"""
WITH {LINES},
orders AS (
    SELECT store_name AS store, datetime, order_number, is_return, sum(revenue) AS revenue,
        to_json(list_sort(list(DISTINCT {{'product': product, 'qty': abs(qty)}})))::TEXT AS basket
    FROM lines GROUP BY 1, 2, 3, 4),
traced AS (
    SELECT r.store, r.datetime AS returned_at, r.order_number AS return_number,
        (-r.revenue)::DOUBLE AS refund, s.datetime AS sold_at, s.order_number AS sale_number
    FROM (FROM orders WHERE is_return) r
    LEFT JOIN (FROM orders WHERE NOT is_return) s
        ON s.store = r.store AND s.basket = r.basket AND s.datetime <= r.datetime
    QUALIFY row_number() OVER (PARTITION BY r.store, r.datetime, r.order_number
                               ORDER BY s.datetime DESC, s.order_number DESC NULLS LAST) = 1)
SELECT *,
    CASE WHEN sold_at IS NULL THEN 'no_sale'
         WHEN row_number() OVER (PARTITION BY store, sold_at, sale_number
                                 ORDER BY returned_at, return_number NULLS FIRST) > 1
         THEN 'refunded_again' ELSE 'matched' END AS status
FROM traced
"""
