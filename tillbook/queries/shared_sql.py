"""Shared DuckDB SQL fragments. Each table is expected as a view of the same name."""

_WHITESPACE_PATTERN = r"[\s\x{0B}\x{85}\p{Z}]"


def trim_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def collapse_whitespace(expr: str) -> str:
    return trim_whitespace(
        f"regexp_replace({expr}, '{_WHITESPACE_PATTERN}+', ' ', 'g')"
    )


def strip_suffixes(expr: str) -> str:
    pattern = f"""(
        SELECT coalesce('{_WHITESPACE_PATTERN}*(' || string_agg(regexp_escape(phrase), '|' ORDER BY rule_no)
                        || ')', '^$')
        FROM product_rules WHERE kind = 'suffix')"""
    return trim_whitespace(f"regexp_replace({expr}, {pattern}, '', 'gi')")


def has_rule(kind: str, condition: str) -> str:
    return f"EXISTS (FROM product_rules r WHERE r.kind = '{kind}' AND {condition})"


def round_half_even(numerator: str, denominator: str = "1") -> str:
    """Return SQL for a quotient rounded half to even to a whole number, as a double."""
    return f"(round_even(({numerator})::DOUBLE / ({denominator})::DOUBLE, 0) + 0)"


def parse_order_time(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS TIMESTAMP), NULL)"


LINES = """lines AS (
    SELECT * REPLACE (qty::DECIMAL(18, 2) AS qty, revenue::DECIMAL(18, 2) AS revenue),
        date_trunc('week', date)::DATE AS week_start,
        date_trunc('month', date)::DATE AS month_start,
        NOT online AND transaction_type <> 'Non-Fiscal' AS in_store,
        CASE WHEN online THEN 'online' WHEN transaction_type = 'Cash' THEN 'cash'
             WHEN transaction_type = 'Card' THEN 'card' ELSE 'other' END AS channel,
        contains(lower(product), 'тапиок') AND NOT contains(lower(product), 'не тапиок') AS tapioca
    FROM pos_transactions)"""

DAILY_AGGREGATES = f"""{LINES},
cells AS (
    SELECT date, week_start, store_name AS store, channel AS payment_type,
        count(*) AS line_count, {round_half_even("sum(revenue)")} AS revenue
    FROM lines GROUP BY ALL)"""

SHEET = f"""sheet AS (
    SELECT *, {strip_suffixes(collapse_whitespace("product_ru"))} AS name
    FROM product_sheet WHERE status = 'mapped')"""

# Normalize and categorize all product names leniently. Basket reports use a subset of the keywords.
WEEKLY_NAMES = f"""{LINES}, {SHEET},
tidy AS (SELECT DISTINCT product, {collapse_whitespace("product")} AS tidy FROM lines),
cleaned AS (
    SELECT product, {strip_suffixes("tidy")} AS name FROM tidy
    WHERE tidy IS NOT NULL
        AND NOT {has_rule("write_off", "contains(lower(tidy), lower(r.phrase))")}
        AND NOT {has_rule("modifier", "lower(tidy) = lower(r.phrase)")}),
hits AS (
    SELECT c.product, min(rule_no) AS rule_no, min(rule_no) FILTER (for_baskets) AS basket_rule_no
    FROM cleaned c JOIN product_rules r
        ON r.kind = 'keyword' AND contains(lower(c.name), lower(r.phrase))
    GROUP BY ALL),
names AS (
    SELECT c.product, c.name, coalesce(s.category <> 'Uncategorised', false) AS listed,
        if(listed, s.category, if(k.rule_no IS NULL, 'Other', k.category)) AS category,
        if(listed, s.subcategory, if(k.rule_no IS NULL, 'Miscellaneous', k.subcategory))
            AS subcategory,
        coalesce(if(listed, s.category, b.category), 'Other') AS basket_category,
        if(listed, coalesce(s.product, c.name), c.name) AS product_en,
        coalesce(s.variant, '') AS variant, coalesce(s.featured, 0) AS featured
    FROM cleaned c
    LEFT JOIN (FROM sheet QUALIFY row_no = min(row_no) OVER (PARTITION BY name)) s USING (name)
    LEFT JOIN hits h ON h.product = c.product
    LEFT JOIN product_rules k ON k.rule_no = h.rule_no
    LEFT JOIN product_rules b ON b.rule_no = h.basket_rule_no)"""

ORDER_ENTRIES = """items AS (
    SELECT delivery_id, unnest(sale_nomenclatures) AS item,
        generate_subscripts(sale_nomenclatures, 1) AS item_no
    FROM pos_orders),
positions AS (
    SELECT delivery_id, item_no, unnest(item.positions) AS entry,
        generate_subscripts(item.positions, 1) AS position_no
    FROM items),
raw_entries AS (
    SELECT delivery_id, item_no, 0 AS position_no, item.name AS product, item.quantity AS quantity,
        item.catalog_price AS price, item.check_discount AS main, item.total_discount AS stand_by
    FROM items
    UNION ALL
    SELECT delivery_id, item_no, position_no, entry.name, entry.quantity, entry.catalog_price,
        entry.check_discount, entry.total_discount
    FROM positions WHERE entry.is_modifier),
entries AS (
    SELECT delivery_id, item_no, position_no, product,
        coalesce(quantity, 0)::DECIMAL(19, 2) AS quantity,
        coalesce(price, 0)::DECIMAL(19, 2) AS price,
        coalesce(nullif(main, 0), stand_by, 0)::DECIMAL(19, 2) AS discount
    FROM raw_entries)"""

NEW_LINES = f"""{ORDER_ENTRIES},
heads AS (
    SELECT delivery_id, {parse_order_time("date_wtz")} AS datetime, number AS order_number,
        coalesce(nullif(payments[1].kkt_number, ''), 'Non-Fiscal') AS rnm,
        coalesce(customer_name, '') AS customer, contains(lower(customer), 'онлайн') AS online,
        coalesce(is_return, false) AS returned,
        coalesce(nullif(payments[1].bank_sum, 0), payments[1].pay_bank, 0) AS bank,
        coalesce(nullif(payments[1].cash_sum, 0), payments[1].pay_cash, 0) AS cash,
        payments[1].nonfiscal OR coalesce(len(payments), 0) = 0 AS nonfiscal
    FROM pos_orders WHERE deleted IS NOT TRUE),
new_lines AS (
    SELECT delivery_id, item_no::INT AS item_no, position_no::INT AS position_no,
        datetime, datetime::DATE AS date, order_number,
        coalesce(store, 'UNKNOWN_' || right(rnm, 4)) AS store_name, rnm,
        CASE WHEN online THEN 'Online' WHEN bank > 0 AND cash > 0 THEN 'Mixed'
             WHEN bank > 0 THEN 'Card' WHEN cash > 0 THEN 'Cash'
             WHEN nonfiscal THEN 'Non-Fiscal' ELSE 'Unknown' END AS transaction_type,
        customer AS customer_name, online, product, returned AS is_return,
        position_no > 0 AS is_topping, quantity * if(returned, -1, 1) AS qty,
        if(online, discount, price * quantity - discount) * if(returned, -1, 1) AS revenue,
        discount AS discount_amount
    FROM heads JOIN entries USING (delivery_id) LEFT JOIN terminal_map USING (rnm)
    WHERE datetime IS NOT NULL)"""

DEMAND = f"""{LINES},
demand AS (
    SELECT store_name AS store, date,
        CASE WHEN hour(datetime) BETWEEN 2 AND 15 THEN '9:30 AM'
             WHEN hour(datetime) BETWEEN 16 AND 19 THEN '2:00 PM' ELSE '6:00 PM' END AS slot,
        if(isodow(date) > 5, 'Weekend', 'Weekday') AS day_type,
        sum(abs(qty) * if(is_return, -1, 1))::DECIMAL(18, 6) AS demand, count(*) AS line_count
    FROM lines WHERE tapioca AND transaction_type <> 'Non-Fiscal' GROUP BY ALL)"""


def ceil_quantile(expr: str, quantile: float) -> str:
    """Return SQL for an interpolated quantile's ceiling; the inner round removes float error."""
    return f"ceil(round(quantile_cont({expr}::DOUBLE, {quantile}), 6))::BIGINT"


def build_gaps_cte(store_expr: str, condition: str) -> str:
    """Build a ``gaps`` CTE: an hour or more between consecutive matching sales per store-day."""
    return f"""sales AS (SELECT *, {store_expr} AS store FROM lines WHERE NOT is_return),
gaps AS (
    SELECT store, date,
        lag(datetime) OVER (PARTITION BY store, date ORDER BY datetime) AS gap_start,
        datetime AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS micros
    FROM (SELECT DISTINCT store, date, datetime FROM sales WHERE {condition})
    QUALIFY micros >= 3600000000)"""
