"""DuckDB SQL equivalents of the queries in ``tillbook.queries.loading``."""

from tillbook.queries.shared_sql import (
    DAILY_AGGREGATES,
    LINES,
    NEW_LINES,
    parse_order_time,
)
from tillbook.queries.staff_sql import SHEET_CELLS

PAGES = """pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS good,
        if(good, body, '{}') AS doc,
        coalesce(json_array_length(doc, '$.orders'), 0) AS order_count,
        coalesce((doc ->> '$.outcome.hasMore') = 'true', false) AND order_count > 0 AS more
    FROM (SELECT *, count(*) AS copies FROM order_pages GROUP BY ALL))"""

_PAGE_ORDERS = f"""{PAGES},
listed AS (SELECT *, json_extract(doc, '$.orders[*]') AS docs FROM pages),
placed AS (
    SELECT point_id, sales_day, fetched_at, page_no, unnest(docs) AS doc,
        generate_subscripts(docs, 1)::INT AS position
    FROM listed),
page_orders AS (
    SELECT *, coalesce((doc ->> 'Deleted')::BOOLEAN, false) AS deleted,
        coalesce((doc ->> 'Return')::BOOLEAN, false) AS is_return,
        coalesce(json_extract(doc, '$.SaleNomenclatures[*]'), []) AS items,
        coalesce([p FOR p IN json_extract(doc, '$.SaleNomenclatures[*].Positions[*]')
                  IF (p ->> 'IsModifier') = 'true'], []) AS modifiers
    FROM placed)"""

INGESTED_ORDER_OVERVIEW = f"""
WITH {_PAGE_ORDERS},
timed AS (SELECT *, {parse_order_time("(doc ->> 'DateWTZ')")} AS datetime FROM page_orders)
SELECT point_id, sales_day, fetched_at, page_no, position,
    if(datetime IS NULL, 'bad_time', 'ok') AS status, (doc ->> 'Number')::BIGINT AS number,
    datetime, doc ->> 'CustomerName' AS customer_name, deleted, is_return,
    coalesce(json_array_length(doc, '$.Payments'), 0)::INT AS payment_count,
    len(items)::INT AS item_count, len(modifiers)::INT AS modifier_count
FROM timed
UNION ALL BY NAME
SELECT point_id, sales_day, fetched_at, page_no, 0 AS position, 'bad_page' AS status
FROM pages WHERE NOT good
"""

_LATEST_COMPLETE_FETCH_CTES = f"""{_PAGE_ORDERS},
ends AS (
    SELECT point_id, sales_day, fetched_at, min(page_no) AS last_page
    FROM pages WHERE NOT more GROUP BY ALL),
complete AS (
    SELECT point_id, sales_day, fetched_at, last_page
    FROM ends JOIN pages USING (point_id, sales_day, fetched_at)
    WHERE good AND page_no <= last_page GROUP BY ALL HAVING count(*) = last_page + 1),
standing AS (
    SELECT *, count(*) OVER day - 1 AS replaced_fetches FROM complete
    WINDOW day AS (PARTITION BY point_id, sales_day) QUALIFY fetched_at = max(fetched_at) OVER day),
sold AS (
    SELECT *, list_concat(items, modifiers) AS entries,
        list_sum([(e ->> 'Quantity')::DECIMAL(18, 2) FOR e IN entries]) AS quantity
    FROM page_orders WHERE NOT deleted AND len(items) > 0)"""

LATEST_COMPLETE_FETCHES = f"""
WITH {_LATEST_COMPLETE_FETCH_CTES}
SELECT s.point_id, s.sales_day, s.fetched_at, replaced_fetches, count(o.position) AS order_count,
    coalesce(sum(len(entries)), 0)::BIGINT AS line_count,
    coalesce(sum(quantity * if(is_return, -1, 1)), 0)::DOUBLE AS qty
FROM standing s LEFT JOIN sold o
    ON (o.point_id, o.sales_day, o.fetched_at) = (s.point_id, s.sales_day, s.fetched_at)
    AND o.page_no <= s.last_page
GROUP BY ALL
"""

REFRESHED_TRANSACTIONS = f"""
WITH {NEW_LINES}
SELECT * EXCLUDE (delivery_id, item_no, position_no) REPLACE (
    qty::DOUBLE AS qty, revenue::DOUBLE AS revenue, discount_amount::DOUBLE AS discount_amount)
FROM new_lines
UNION ALL
SELECT * FROM pos_transactions
WHERE (date BETWEEN (SELECT min(date) FROM new_lines) AND (SELECT max(date) FROM new_lines))
    IS NOT TRUE
"""

REFRESHED_DAILY_SALES = f"""
WITH {DAILY_AGGREGATES}
SELECT date, store, payment_type, coalesce(revenue, 0) AS revenue
FROM (FROM (SELECT DISTINCT date FROM cells), (SELECT DISTINCT store FROM cells),
           (SELECT unnest(['card', 'cash', 'online', 'other']) AS payment_type))
LEFT JOIN cells USING (date, store, payment_type)
UNION ALL
SELECT * FROM daily_sales
WHERE (date BETWEEN (SELECT min(date) FROM cells) AND (SELECT max(date) FROM cells)) IS NOT TRUE
"""

PRODUCT_SALES = f"""
WITH {LINES}
SELECT date, store_name AS store, product, sum(qty)::DOUBLE AS qty,
    trunc(sum(revenue))::DOUBLE AS revenue
FROM lines WHERE product IS NOT NULL GROUP BY ALL
"""

_SUMMARY_OF_NEW_LINES = """
products AS (
    SELECT date, store_name AS store, product, count(*) AS line_count, sum(qty) AS qty,
        sum(revenue) AS revenue
    FROM new_lines GROUP BY ALL)
SELECT date, store, coalesce(sum(line_count), 0)::BIGINT AS line_count,
    coalesce(sum(qty), 0)::DOUBLE AS qty, coalesce(sum(revenue), 0)::DOUBLE AS revenue,
    4::BIGINT AS daily_rows, count(product) AS product_rows,
    coalesce(sum(trunc(revenue)) FILTER (product IS NOT NULL), 0)::DOUBLE AS product_revenue
FROM (FROM (SELECT DISTINCT date FROM products), (SELECT DISTINCT store FROM products))
LEFT JOIN products USING (date, store)
GROUP BY date, store
"""

REFRESH_SUMMARY = f"WITH {NEW_LINES}, {_SUMMARY_OF_NEW_LINES}"

_FETCHED_LINES = f"""{_LATEST_COMPLETE_FETCH_CTES},
entries AS (
    SELECT point_id, {parse_order_time("(doc ->> 'DateWTZ')")} AS datetime, if(is_return, -1, 1) AS sign,
        (doc ->> 'Number')::BIGINT AS order_number, sales_day,
        coalesce(nullif(doc ->> '$.Payments[0].KKTNumber', ''), 'Non-Fiscal') AS rnm,
        contains(lower(doc ->> 'CustomerName'), 'онлайн') AS online, unnest(entries) AS e
    FROM standing JOIN sold USING (point_id, sales_day, fetched_at) WHERE page_no <= last_page),
fetched AS (
    SELECT point_id, sales_day, rnm, datetime, order_number, datetime::DATE AS date,
        coalesce(store, 'UNKNOWN_' || right(rnm, 4)) AS store_name, e ->> 'Name' AS product,
        sign * coalesce((e ->> 'Quantity')::DECIMAL(19, 2), 0) AS qty,
        coalesce((e ->> 'CatalogPrice')::DECIMAL(19, 2), 0) AS price,
        sign * coalesce(nullif((e ->> 'CheckDiscount')::DECIMAL(19, 2), 0),
                        (e ->> 'TotalDiscount')::DECIMAL(19, 2), 0) AS discount,
        if(online, discount, price * qty - discount) AS revenue
    FROM entries LEFT JOIN terminal_map USING (rnm) WHERE datetime IS NOT NULL)"""

REFRESHED_POINT_DAYS = f"""
WITH {_FETCHED_LINES},
afterwards AS (
    SELECT point_id, date, store_name, revenue FROM fetched WHERE date = sales_day
    UNION ALL
    SELECT point_id, date, store_name, revenue::DECIMAL(19, 2)
    FROM point_transactions
    ANTI JOIN (SELECT point_id, sales_day AS date FROM standing) USING (point_id, date))
SELECT point_id, date, store_name AS store, count(*) AS line_count, sum(revenue)::DOUBLE AS revenue
FROM afterwards GROUP BY ALL
"""

PAGE_REFRESH_SUMMARY = f"""
WITH {_FETCHED_LINES},
used AS (SELECT DISTINCT point_id, rnm FROM fetched WHERE rnm <> 'Non-Fiscal'),
covered AS (
    SELECT rnm, sales_day AS date
    FROM (SELECT *, count(*) OVER (PARTITION BY rnm) AS points FROM used)
    JOIN standing USING (point_id)
    GROUP BY ALL HAVING count(*) = max(points)),
new_lines AS (
    SELECT date, store_name, product, qty, revenue FROM fetched
    UNION ALL
    SELECT date, store_name, product, qty::DECIMAL(19, 2), revenue::DECIMAL(19, 2)
    FROM pos_transactions t ANTI JOIN covered USING (rnm, date)
    WHERE date IN (SELECT date FROM covered UNION SELECT date FROM fetched)
        AND NOT EXISTS (FROM fetched f WHERE f.rnm = t.rnm AND f.datetime = t.datetime
                        AND f.order_number IS NOT DISTINCT FROM t.order_number)),
{_SUMMARY_OF_NEW_LINES}
"""

REFRESHED_SHIFT_SNAPSHOTS = f"""
WITH {SHEET_CELLS},
latest AS (
    SELECT sheet_id, year(fetched_on)::INT AS snapshot_year,
        month(fetched_on)::INT AS snapshot_month, if(day(fetched_on) <= 15, 1, 2) AS snapshot_half,
        max(fetched_on) AS fetched_on
    FROM shift_sheets GROUP BY 1, 2, 3, 4)
SELECT date, store, shift, employee, snapshot_year, snapshot_month, snapshot_half, column_no
FROM sheet_cells JOIN latest USING (sheet_id, fetched_on)
UNION ALL
SELECT s.* FROM shift_snapshots s
ANTI JOIN latest USING (snapshot_year, snapshot_month, snapshot_half)
"""

CURRENT_ORDERS = """
SELECT delivery_id, point_id, number, received_at, count(*) OVER versions AS deliveries,
    coalesce(len(sale_nomenclatures), 0)::INT AS item_count,
    coalesce(list_sum([i.catalog_price * i.quantity FOR i IN sale_nomenclatures]), 0) AS gross
FROM pos_orders
WINDOW versions AS (PARTITION BY point_id, number, if(number IS NULL, delivery_id, 0))
QUALIFY row_number() OVER (versions ORDER BY received_at DESC, delivery_id DESC) = 1
    AND deleted IS NOT TRUE
"""

STORE_DAYS_FROM_CURRENT_ORDERS = f"""
WITH {NEW_LINES},
all_lines AS (
    SELECT date, store_name, product, qty, revenue FROM new_lines
    WHERE delivery_id IN (SELECT delivery_id FROM ({CURRENT_ORDERS}))
    UNION ALL
    SELECT date, store_name, product, qty::DECIMAL(19, 2), revenue::DECIMAL(19, 2)
    FROM pos_transactions
    ANTI JOIN (SELECT {parse_order_time("date_wtz")}::DATE AS date FROM pos_orders) USING (date))
SELECT date, store_name AS store, count(*) AS line_count, sum(qty)::DOUBLE AS qty,
    sum(revenue)::DOUBLE AS revenue, count(DISTINCT product) AS product_rows
FROM all_lines GROUP BY ALL
"""

REBOOKED_STORE_DAYS = f"""
WITH {LINES},
rebooked AS (
    SELECT date, revenue,
        (starts_with(store_name, 'UNKNOWN_') AND store <> store_name) IS TRUE AS moved,
        if(moved, store, store_name) AS booked_to
    FROM lines LEFT JOIN terminal_map USING (rnm))
SELECT date, booked_to AS store_name, count(*) AS line_count, sum(revenue)::DOUBLE AS revenue,
    count(*) FILTER (moved) AS moved_lines, sum(if(moved, revenue, 0))::DOUBLE AS moved_revenue
FROM rebooked GROUP BY ALL
"""

LEGACY_ROWS = r"""placed AS (
    SELECT try_cast(l.date AS DATE) AS date, coalesce(r.store, l.store) AS store, cash, total
    FROM legacy_sales l LEFT JOIN store_renames r ON r.old_name = l.store
    WHERE l.store IS NOT NULL AND regexp_full_match(l.date, '\d{4}-\d\d-\d\d')),
legacy AS (
    SELECT *, (SELECT sum(d.revenue::DECIMAL(18, 2)) > 0 FROM daily_sales d
               WHERE d.date = p.date AND d.store = p.store) IS TRUE AS taken
    FROM placed p WHERE date IS NOT NULL)"""

BACKFILL_PREVIEW = f"""
WITH {LEGACY_ROWS}
SELECT store, count(*) FILTER (NOT taken) AS inserted_rows, count(*) FILTER (taken) AS skipped_rows,
    min(date) FILTER (NOT taken) AS first_date, max(date) FILTER (NOT taken) AS last_date
FROM legacy GROUP BY store
"""

_PRICED_FIELDS_TEMPLATE = (
    "{0}.name, {0}.quantity, {0}.catalog_price, {0}.check_discount, {0}.total_discount"
)

ORDER_VERSIONS = f"""
WITH facts AS (
    SELECT delivery_id, point_id, number, received_at, deleted IS TRUE AS gone,
        (date_wtz, customer_name, is_return IS TRUE,
         [(p.kkt_number, p.bank_sum, p.pay_bank, p.cash_sum, p.pay_cash, p.nonfiscal IS TRUE)
          FOR p IN payments],
         [({_PRICED_FIELDS_TEMPLATE.format("i")},
           [({_PRICED_FIELDS_TEMPLATE.format("m")}, m.is_modifier IS TRUE) FOR m IN i.positions])
          FOR i IN sale_nomenclatures]) AS content,
        if(gone, 0, coalesce(list_sum([i.catalog_price::DECIMAL(19, 2) * i.quantity::DECIMAL(19, 2)
                                       FOR i IN sale_nomenclatures]), 0)) AS value
    FROM pos_orders)
SELECT delivery_id, point_id, number, received_at, (row_number() OVER versions)::INT AS version_no,
    lead(received_at) OVER versions AS superseded_at,
    CASE WHEN version_no = 1 THEN 'new'
         WHEN gone > lag(gone) OVER versions THEN 'voided'
         WHEN gone < lag(gone) OVER versions THEN 'restored'
         WHEN content IS NOT DISTINCT FROM lag(content) OVER versions THEN 'repeat'
         ELSE 'corrected' END AS change,
    value::DOUBLE AS gross, (value - lag(value, 1, 0) OVER versions)::DOUBLE AS gross_change
FROM facts
WINDOW versions AS (
    PARTITION BY point_id, number, if(number IS NULL, delivery_id, 0)
    ORDER BY received_at, delivery_id)
"""

DEDUPLICATED_LINES = """
WITH copies AS (
    SELECT *, (datetime, date, order_number, store_name, rnm, transaction_type, customer_name,
               online, product, is_return, is_topping, qty, revenue, discount_amount) AS line
    FROM loaded_lines),
counted AS (SELECT *, count(*) OVER (PARTITION BY line, load_id) AS in_load FROM copies)
SELECT * EXCLUDE (line, in_load) FROM counted
QUALIFY load_id = first(load_id) OVER (PARTITION BY line ORDER BY in_load DESC, load_id)
    OR date >= date_trunc('week', max(date) OVER ())
"""

STORE_DAY_PROFILES = f"""
WITH {LINES},
times AS (
    SELECT *, epoch_us(datetime) - lag(epoch_us(datetime))
        OVER (PARTITION BY store_name, date ORDER BY datetime) AS pause
    FROM (SELECT DISTINCT store_name, date, datetime FROM lines WHERE NOT is_return)),
hours AS (
    SELECT store_name, date, min(datetime) AS first_sale, max(datetime) AS last_sale,
        max(pause) // 60000000 AS longest_pause_minutes
    FROM times GROUP BY ALL),
sizes AS (
    SELECT store_name, date, order_number, count(*) AS size FROM lines
    WHERE NOT is_return AND order_number IS NOT NULL GROUP BY ALL),
orders AS (SELECT store_name, date, count(*) AS orders, max(size) AS most FROM sizes GROUP BY ALL),
days AS (
    SELECT store_name, date, count(*) AS line_count, sum(revenue)::DOUBLE AS revenue
    FROM lines GROUP BY ALL)
SELECT * EXCLUDE (orders, most), coalesce(orders, 0) AS order_count,
    coalesce(most, 0) AS largest_order_lines
FROM days LEFT JOIN hours USING (store_name, date) LEFT JOIN orders USING (store_name, date)
"""
