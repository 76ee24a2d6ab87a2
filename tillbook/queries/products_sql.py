"""DuckDB SQL equivalents of the queries in ``tillbook.queries.products``."""

from tillbook.queries.shared_sql import (
    LINES,
    WEEKLY_NAMES,
    collapse_whitespace,
    has_rule,
    trim_whitespace,
    strip_suffixes,
)

ENRICHED_LINES = f"""
WITH {WEEKLY_NAMES}
SELECT datetime, store_name, order_number, product, qty, revenue, name, category, subcategory,
    product_en, if(variant = '' AND name <> product, 'no balls', variant) AS variant, featured,
    if(name = product_en, name, name || ' / ' || product_en) AS display_name
FROM pos_transactions JOIN names USING (product)
"""

SOLD_PRODUCTS = rf"""
WITH {LINES}
SELECT product, is_topping,
    regexp_matches(lower(product), 'без шариков|no balls|без топпинга|\(.*\)') IS TRUE
        AS likely_subproduct,
    sum(qty)::DOUBLE AS total_qty, sum(revenue)::DOUBLE AS total_revenue,
    count(order_number) AS times_sold
FROM lines GROUP BY ALL
"""

MAPPING_PROBLEMS = f"""
WITH {WEEKLY_NAMES},
listed AS (
    SELECT name, count(*) AS n, count(DISTINCT (category, subcategory)) AS places,
        bool_and(category IS NULL OR category = 'Uncategorised') AS blank
    FROM sheet GROUP BY name)
SELECT name, CASE WHEN n IS NULL THEN 'unmapped' WHEN places > 1 THEN 'conflict'
                  WHEN blank THEN 'no_category' WHEN n > 1 THEN 'repeated' END AS problem,
    coalesce(n, 0) AS sheet_rows, count(*) AS line_count, sum(revenue)::DOUBLE AS revenue,
    count(DISTINCT store_name) AS store_count, min(date) AS first_sold, max(date) AS last_sold
FROM lines JOIN names USING (product) LEFT JOIN listed l USING (name)
WHERE problem IS NOT NULL GROUP BY ALL
"""

PRODUCT_NAME_GROUPS = f"""
WITH RECURSIVE
typed AS (SELECT product, count(*) AS n FROM pos_transactions GROUP BY 1),
names AS (
    SELECT name, sum(n)::BIGINT AS line_count
    FROM (SELECT lower({strip_suffixes(collapse_whitespace("product"))}) AS name, n FROM typed)
    WHERE name <> '' GROUP BY 1),
cuts AS (
    SELECT name, i, left(name, i - 1) || substr(name, i + 1) AS rest
    FROM (SELECT name, unnest(generate_series(1, length(name))) AS i FROM names)),
links AS (
    SELECT a.name AS a, b.name AS b FROM cuts a JOIN cuts b USING (i, rest)
    UNION SELECT c.name, n.name FROM cuts c JOIN names n ON n.name = c.rest
    UNION SELECT n.name, c.name FROM cuts c JOIN names n ON n.name = c.rest),
reach(name, other) AS (
    SELECT name, name FROM names UNION SELECT name, b FROM reach JOIN links ON a = other)
SELECT r.name, first(other ORDER BY o.line_count DESC, other) AS usual_name, count(*) AS group_size,
    n.line_count
FROM reach r JOIN names o ON o.name = r.other JOIN names n ON n.name = r.name
GROUP BY r.name, n.line_count
"""


def _build_comparison_ctes(
    period_col: str, interval: str, fallback_categories: tuple[str, str]
) -> str:
    """Build the period-over-period ``groups`` and ``products`` CTEs from the ``sold`` CTE."""
    return f"""periods AS (SELECT DISTINCT {period_col} FROM sold),
seen AS (
    SELECT p.{period_col}, category, subcategory, featured, product_en, s.{period_col} = p.{period_col} AS now,
        if(now, s.revenue, 0) AS revenue, if(now, s.qty, 0) AS qty, if(now, 0, s.revenue) AS prior
    FROM periods p JOIN sold s ON s.{period_col} BETWEEN p.{period_col} - INTERVAL {interval} AND p.{period_col}),
groups AS (
    SELECT {period_col}, if(grouping(featured) = 1, 'category', 'subcategory') AS level,
        category, subcategory, featured, sum(revenue) AS r, sum(qty) AS q, sum(prior) AS p
    FROM seen GROUP BY {period_col}, category, ROLLUP ((subcategory, featured)) HAVING r > 0 OR p > 0),
named AS (
    SELECT {period_col}, product_en, name, category, subcategory, featured,
        sum(revenue) AS r, sum(qty) AS q
    FROM sold GROUP BY ALL),
products AS (
    SELECT {period_col}, product_en, name, if(name IS NULL, '{fallback_categories[0]}', category) AS category,
        if(name IS NULL, '{fallback_categories[1]}', subcategory) AS subcategory,
        coalesce(featured, 0) AS featured, coalesce(r, 0) AS r, coalesce(q, 0) AS q, p
    FROM (SELECT {period_col}, product_en, sum(prior) AS p FROM seen GROUP BY ALL)
    LEFT JOIN named USING ({period_col}, product_en) WHERE r > 0 OR p > 0)"""


_WEEKLY_CTES = f"""{WEEKLY_NAMES},
sold AS (
    SELECT week_start, name, product_en, category, subcategory, featured,
        sum(revenue) AS revenue, sum(qty) AS qty
    FROM lines JOIN names USING (product) WHERE NOT is_return AND revenue > 0 GROUP BY ALL),
{_build_comparison_ctes("week_start", "7 DAY", ("Other", "Miscellaneous"))}"""

WEEKLY_CATEGORY_MIX = f"""
WITH {_WEEKLY_CTES}
SELECT week_start, level, category, subcategory, featured,
    subcategory || if(featured = 1, ' ★', '') AS group_label,
    r::DOUBLE AS revenue, q::DOUBLE AS qty, p::DOUBLE AS prior_revenue,
    100 * r::DOUBLE / sum(r) OVER (PARTITION BY week_start, level) AS share_pct
FROM groups
"""

WEEKLY_PRODUCT_MIX = f"""
WITH {_WEEKLY_CTES}
SELECT week_start, product_en, name, category, subcategory,
    r::DOUBLE AS revenue, q::DOUBLE AS qty, p::DOUBLE AS prior_revenue,
    100 * r::DOUBLE / nullif(sum(r) OVER (PARTITION BY week_start, category), 0)
        AS category_share_pct
FROM products
"""

MENU_SIGNALS = f"""
WITH {_WEEKLY_CTES}
SELECT week_start, name, category,
    CASE WHEN featured = 0 AND r >= 5000 AND r >= 1.10 * p
              AND category IS DISTINCT FROM 'Toppings & Modifiers' THEN 'Promote'
         WHEN featured = 1 AND (r <= 0.85 * p OR r < 3000) THEN 'Review'
         WHEN featured = 0 AND r < 2000 AND r <= 0.85 * p
              AND category IN ('Drink', 'Dessert', 'Food') THEN 'Cut' END AS action,
    r::DOUBLE AS revenue, if(p > 0, (r - p)::DOUBLE / p, 1) AS change
FROM products WHERE name IS NOT NULL AND action IS NOT NULL
"""

_MONTHLY_CTES = f"""{LINES},
tidy AS (SELECT DISTINCT product, {trim_whitespace("product")} AS tidy FROM lines),
names AS (
    SELECT product, {strip_suffixes("tidy")} AS name FROM tidy
    WHERE tidy IS NOT NULL
        AND NOT {has_rule("write_off", "starts_with(lower(tidy), lower(r.phrase))")}
        AND NOT {has_rule("modifier", "lower(tidy) = lower(r.phrase)")}),
sheet AS (
    FROM product_sheet WHERE status = 'mapped'
    QUALIFY row_no = min(row_no) OVER (PARTITION BY product_ru)),
sold AS (
    SELECT month_start, name, coalesce(s.product, name) AS product_en,
        coalesce(category, 'Uncategorised') AS category,
        coalesce(subcategory, 'Uncategorised') AS subcategory, coalesce(featured, 0) AS featured,
        sum(revenue) AS revenue, sum(qty) AS qty
    FROM lines JOIN names USING (product) LEFT JOIN sheet s ON product_ru = name
    WHERE NOT is_return GROUP BY ALL),
calendar AS (SELECT month_start, count(DISTINCT week(date))::INT AS weeks FROM lines GROUP BY 1),
{_build_comparison_ctes("month_start", "1 MONTH", ("Uncategorised", "Uncategorised"))},
peers AS (
    SELECT *, sum(r) OVER sub AS peer_total, count(*) OVER sub AS peer_count,
        sum(if(featured = 1, r, 0)) OVER sub AS featured_total,
        greatest(count(*) FILTER (featured = 1) OVER sub, 1) AS featured_count,
        CASE WHEN p > 0 THEN (r - p)::DOUBLE / p END AS change
    FROM products WINDOW sub AS (PARTITION BY month_start, category, subcategory))"""

MONTH_SUMMARIES = f"""
WITH {_MONTHLY_CTES},
totals AS (
    SELECT month_start, sum(r)::DOUBLE AS r, trunc(sum(q))::BIGINT AS q,
        count(*) FILTER (r > 0) AS active
    FROM (SELECT month_start, product_en, sum(revenue) AS r, sum(qty) AS q FROM sold GROUP BY ALL)
    GROUP BY 1)
SELECT c.month_start, coalesce(t.r, 0) AS revenue, coalesce(p.r, 0) AS prior_revenue,
    coalesce(t.q, 0) AS items_sold, coalesce(p.q, 0) AS prior_items_sold,
    coalesce(t.active, 0) AS active_products, weeks
FROM calendar c LEFT JOIN totals t ON t.month_start = c.month_start
LEFT JOIN totals p ON p.month_start = c.month_start - INTERVAL 1 MONTH
WHERE last_day(c.month_start) < (SELECT max(date) FROM lines)
"""

MONTHLY_CATEGORY_MIX = f"""
WITH {_MONTHLY_CTES}
SELECT month_start, level, category, subcategory, featured,
    r::DOUBLE AS revenue, q::DOUBLE AS qty, p::DOUBLE AS prior_revenue,
    100 * r::DOUBLE / nullif(sum(r) OVER (PARTITION BY month_start, level), 0) AS share_pct
FROM groups
"""

PRODUCT_PERFORMANCE = f"""
WITH {_MONTHLY_CTES}
SELECT month_start, product_en, name, category, subcategory, featured, q::DOUBLE AS qty,
    r::DOUBLE AS revenue, p::DOUBLE AS prior_revenue, r::DOUBLE / weeks AS weekly_avg,
    100 * r::DOUBLE / nullif(peer_total, 0) AS subcategory_share_pct
FROM peers JOIN calendar USING (month_start)
"""

PROMOTE_CANDIDATES = f"""
WITH {_MONTHLY_CTES}
SELECT month_start, name, product_en, category, subcategory, r::DOUBLE AS revenue,
    featured_total::DOUBLE / featured_count AS featured_avg
FROM peers WHERE featured = 0 AND r >= 5000 AND 2 * r * featured_count >= featured_total
"""

DEMOTE_CANDIDATES = f"""
WITH {_MONTHLY_CTES}
SELECT month_start, name, category, subcategory, r::DOUBLE AS revenue,
    peer_total::DOUBLE / peer_count AS subcategory_avg, change,
    concat_ws(' + ', CASE WHEN 2 * r * peer_count <= peer_total THEN 'low revenue' END,
                     CASE WHEN p > 0 AND r <= 0.75 * p THEN 'MoM' END) AS reason
FROM peers WHERE featured = 1 AND reason <> ''
"""

CUT_CANDIDATES = f"""
WITH {_MONTHLY_CTES}
SELECT month_start, product_en, name, category, r::DOUBLE AS revenue, p::DOUBLE AS prior_revenue,
    change
FROM peers WHERE featured = 0 AND r <= 1500 AND (p <= 0 OR r <= 0.70 * p)
"""
