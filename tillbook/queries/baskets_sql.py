"""DuckDB SQL equivalents of the queries in ``tillbook.queries.baskets``."""

from tillbook.queries.shared_sql import (
    LINES,
    WEEKLY_NAMES,
    round_half_even,
    strip_suffixes,
)

_PROFILES = f"""{WEEKLY_NAMES},
sold AS (
    SELECT *, basket_category = 'Drink' AS drink, basket_category IN ('Food', 'Dessert') AS food
    FROM lines JOIN names USING (product)
    WHERE in_store AND NOT is_return AND order_number IS NOT NULL),
profiles AS (
    SELECT week_start, store_name AS store, order_number, bool_or(drink) AS has_drink,
        bool_or(food) AS has_food, bool_or(basket_category = 'Toppings & Modifiers') AS has_topping,
        sum(if(drink, qty, 0))::DOUBLE AS drink_qty, sum(if(food, qty, 0))::DOUBLE AS food_qty,
        sum(if(food, revenue, 0))::DOUBLE AS food_revenue
    FROM sold GROUP BY ALL),
rates AS (
    SELECT week_start, store, count(*) AS drink_orders, 100 * avg(has_food::INT) AS food_attach_pct,
        100 * avg(has_topping::INT) AS topping_attach_pct,
        100 * avg((drink_qty >= 2)::INT) AS multi_drink_pct
    FROM profiles WHERE has_drink GROUP BY ALL)"""

ORDER_PROFILES = f"WITH {_PROFILES} SELECT * FROM profiles"

ATTACH_RATES = f"""
WITH {_PROFILES}
SELECT r.*, coalesce(p.food_attach_pct, 0) AS prior_food_attach_pct,
    coalesce(p.topping_attach_pct, 0) AS prior_topping_attach_pct
FROM rates r LEFT JOIN rates p ON p.store = r.store AND p.week_start = r.week_start - 7
"""

ADDON_RATES = f"""
WITH {_PROFILES},
stores AS (
    SELECT week_start, store, count(*) AS order_count,
        count(*) FILTER (has_drink AND has_food) AS addon_orders
    FROM profiles GROUP BY ALL)
SELECT *, 100 * addon_orders / order_count AS addon_pct,
    100 * sum(addon_orders) OVER chain / sum(order_count) OVER chain AS chain_addon_pct
FROM stores WINDOW chain AS (PARTITION BY week_start)
"""

UPSELL_GAPS = f"""
WITH {_PROFILES},
marks AS (
    SELECT week_start, if(count(*) FILTER (drink_orders >= 30) >= 2,
        quantile_cont(food_attach_pct, 0.75) FILTER (drink_orders >= 30),
        max(food_attach_pct)) AS benchmark_pct
    FROM rates GROUP BY 1),
prices AS (
    SELECT week_start, if(sum(food_qty) > 0, sum(food_revenue) / sum(food_qty), 180) AS food_price
    FROM profiles GROUP BY 1),
priced AS (
    SELECT week_start, store, drink_orders, food_attach_pct, benchmark_pct, food_price,
        greatest(0, benchmark_pct - food_attach_pct) / 100 * drink_orders * food_price AS upsell_gap
    FROM rates JOIN marks USING (week_start) JOIN prices USING (week_start))
SELECT *, round(upsell_gap, 8) <= 500 AS top_tier,
    sum(upsell_gap) OVER (PARTITION BY week_start) AS network_gap
FROM priced
"""

_COFFEE_LINES = f"""{LINES},
coffees AS (
    SELECT product FROM (SELECT DISTINCT product FROM lines)
    WHERE {strip_suffixes("product")} IN (
        SELECT product_ru FROM product_sheet WHERE status = 'mapped' AND subcategory = 'Coffee')),
studied AS (
    SELECT *, (product IN (SELECT product FROM coffees)) IS TRUE AS is_coffee FROM lines
    WHERE date >= (SELECT max(month_start) - INTERVAL 6 MONTH FROM lines)
        AND in_store AND NOT is_return AND order_number IS NOT NULL
        AND store_name NOT IN ('САГОЗЕЛИ', 'ДОТАТАТУ'))"""

PLAIN_COFFEE_BY_STORE = f"""
WITH {_COFFEE_LINES},
orders AS (
    SELECT store_name, order_number, bool_or(is_coffee) AS coffee, bool_or(is_topping) AS topping
    FROM studied GROUP BY ALL)
SELECT store_name, count(*) AS total_orders, count(*) FILTER (coffee) AS coffee_orders,
    count(*) FILTER (coffee AND NOT topping) AS coffee_no_topping,
    {round_half_even("1000 * coffee_no_topping", "total_orders")} / 10 AS pct_of_orders,
    {round_half_even("1000 * coffee_no_topping", "nullif(coffee_orders, 0)")} / 10 AS pct_of_coffee_orders
FROM orders GROUP BY store_name
"""

PLAIN_COFFEE_BY_MONTH = f"""
WITH {_COFFEE_LINES},
orders AS (
    SELECT store_name, strftime(date, '%Y-%m') AS month, order_number,
        bool_or(is_coffee) AND NOT bool_or(is_topping) AS plain
    FROM studied GROUP BY ALL)
SELECT store_name, month, count(*) AS total_orders, count(*) FILTER (plain) AS coffee_no_topping,
    {round_half_even("1000 * coffee_no_topping", "total_orders")} / 10 AS pct_of_orders
FROM orders GROUP BY store_name, month
"""


def _build_basket_items_cte(predicate: str) -> str:
    return f"""{LINES},
items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY store_name, date, order_number) AS basket, product
    FROM lines
    WHERE in_store AND NOT is_return AND order_number IS NOT NULL
        AND product IS NOT NULL AND {predicate}),
baskets AS (SELECT count(DISTINCT basket) AS n FROM items)"""


PAIR_LIFT = f"""
WITH {_build_basket_items_cte("NOT is_topping")},
counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS orders FROM items)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT n FROM baskets) / (a.orders * b.orders) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders HAVING count(*) >= 3
"""

FREQUENT_BASKETS = f"""
WITH RECURSIVE {_build_basket_items_cte("true")},
grown(basket, products, orders) AS (
    SELECT basket, [product], count(*) OVER (PARTITION BY product) FROM items
    UNION ALL
    SELECT g.basket, list_append(products, product), count(*) OVER (PARTITION BY products, product)
    FROM grown g JOIN items i ON i.basket = g.basket AND i.product > products[-1], baskets
    WHERE orders >= 5 AND 1000 * orders >= n)
SELECT DISTINCT products, len(products)::INT AS set_size, orders AS order_count,
    orders / n AS support
FROM grown, baskets WHERE len(products) > 1 AND orders >= 5 AND 1000 * orders >= n
"""
