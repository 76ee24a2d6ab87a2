"""DuckDB SQL that reproduces the final results of ``tillbook.queries.streams``."""

from tillbook.queries.loading_sql import (
    CURRENT_ORDERS,
    DEDUPLICATED_LINES,
    REFRESHED_TRANSACTIONS,
)
from tillbook.queries.shared_sql import (
    DAILY_AGGREGATES,
    DEMAND,
    LINES,
    NEW_LINES,
    parse_order_time,
    ceil_quantile,
    trim_whitespace,
)

DELIVERED_LINES = f"""
WITH {NEW_LINES}
SELECT delivery_id, item_no, position_no, datetime, store_name, product, qty::DOUBLE AS qty,
    revenue::DOUBLE AS revenue
FROM new_lines
"""

LATE_ORDERS = f"""
WITH timed AS (SELECT *, {parse_order_time("date_wtz")} AS sold_at FROM pos_orders)
SELECT point_id, sold_at::DATE AS date, count(*) AS deliveries,
    count(DISTINCT number) + count(*) FILTER (number IS NULL) AS order_count,
    count(*) FILTER (received_at::DATE > sold_at::DATE) AS late_deliveries,
    late_deliveries > 0 AS needs_refresh,
    floor(max(epoch_us(received_at) - epoch_us(sold_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM timed WHERE sold_at IS NOT NULL GROUP BY 1, 2
"""

RUNNING_DAILY_SALES = (
    f"WITH {DAILY_AGGREGATES} SELECT * EXCLUDE (week_start) FROM cells"
)

PRODUCT_LEADERS = f"""
WITH {LINES}
SELECT date,
    (row_number() OVER (PARTITION BY date ORDER BY sum(revenue) DESC, product))::INT AS rank,
    product, sum(revenue)::DOUBLE AS revenue, sum(qty)::DOUBLE AS qty
FROM lines WHERE product IS NOT NULL AND NOT is_topping AND transaction_type <> 'Non-Fiscal'
GROUP BY date, product QUALIFY rank <= 10
"""

TRADING_SESSIONS = f"""
WITH {LINES},
sales AS (SELECT store_name AS store, datetime, revenue FROM lines WHERE NOT is_return),
starts AS (
    SELECT store, datetime AS spell_start FROM (SELECT DISTINCT store, datetime FROM sales)
    QUALIFY (lag(datetime) OVER (PARTITION BY store ORDER BY datetime)
             > datetime - INTERVAL 60 MINUTE) IS NOT TRUE)
SELECT s.store, spell_start, max(datetime) AS spell_end, count(*) AS line_count,
    sum(revenue)::DOUBLE AS revenue
FROM sales s ASOF JOIN starts t ON s.store = t.store AND s.datetime >= t.spell_start GROUP BY 1, 2
"""

STOCKOUT_ALERTS = f"""
WITH {LINES},
sales AS (SELECT *, store_name AS store FROM lines WHERE NOT is_return),
stretches AS (
    SELECT store, date, datetime AS last_tapioca,
        lead(datetime) OVER (PARTITION BY store, date ORDER BY datetime) AS resolved_at
    FROM (SELECT DISTINCT store, date, datetime FROM sales
          WHERE tapioca AND (qty > 0 OR transaction_type = 'Non-Fiscal'))),
running AS (
    SELECT *, sum(revenue) OVER (PARTITION BY store, date, last_tapioca ORDER BY datetime) AS taken
    FROM stretches JOIN sales USING (store, date)
    WHERE datetime > last_tapioca AND (resolved_at IS NULL OR datetime < resolved_at))
SELECT store, date, last_tapioca, min(datetime) AS alert_at,
    arg_min(taken, datetime)::DOUBLE AS revenue_at_alert, resolved_at
FROM running WHERE taken >= 1000 AND datetime >= last_tapioca + INTERVAL 60 MINUTE GROUP BY ALL
"""

CASH_ALERTS = f"""
WITH {LINES},
history AS (
    SELECT store, sum(revenue::DECIMAL(18, 2)) AS br,
        sum(if(payment_type = 'cash', revenue, 0)::DECIMAL(18, 2)) AS bc
    FROM daily_sales GROUP BY store),
days AS (
    SELECT store_name AS store, date, sum(revenue) AS r,
        sum(if(transaction_type = 'Cash', revenue, 0)) AS c
    FROM lines WHERE NOT is_return GROUP BY ALL)
SELECT store, date, r::DOUBLE AS total, c::DOUBLE / r AS cash_ratio,
    bc::DOUBLE / br AS baseline_ratio
FROM days JOIN history USING (store)
WHERE r > 500 AND br > 0 AND bc > 0.10 * br AND bc * r - c * br >= 0.30 * br * r
"""

PLAN_OVERRUNS = f"""
WITH {DEMAND},
split AS (SELECT *, date > (SELECT max(date) - 28 FROM lines) AS watched FROM demand),
plan AS (
    SELECT store, slot, day_type, {ceil_quantile("demand", 0.75)} AS portions
    FROM split WHERE NOT watched GROUP BY ALL)
SELECT store, date, slot, day_type, s.demand::DOUBLE AS demand, coalesce(portions, 0) AS planned,
    (s.demand - planned)::DOUBLE AS shortfall
FROM split s LEFT JOIN plan USING (store, slot, day_type) WHERE watched AND s.demand > planned
"""

CURRENT_PRODUCT_SALES = f"""
WITH {NEW_LINES}
SELECT date, store_name AS store, product, count(*) AS line_count, sum(qty)::DOUBLE AS qty,
    sum(revenue)::DOUBLE AS revenue
FROM new_lines WHERE delivery_id IN (SELECT delivery_id FROM ({CURRENT_ORDERS})) GROUP BY ALL
"""

_INACTIVITY_ALERTS_BODY = f"""times AS (
    SELECT DISTINCT {trim_whitespace("store_name")} AS store, date, datetime AS last_sale
    FROM watched WHERE NOT is_return),
silences AS (
    SELECT *, last_sale + INTERVAL 60 MINUTE AS alert_at,
        lead(last_sale) OVER (PARTITION BY store, date ORDER BY last_sale) AS resumed_at,
        max(last_sale) OVER () AS clock
    FROM times)
SELECT * EXCLUDE (clock),
    CASE WHEN resumed_at IS NOT NULL THEN 'resumed' WHEN clock::DATE > date THEN 'day_ended'
         ELSE 'open' END AS status,
    (epoch_us(resumed_at) - epoch_us(last_sale)) // 60000000 AS silent_minutes
FROM silences WHERE alert_at <= coalesce(resumed_at, clock)
"""

INACTIVITY_ALERTS = (
    f"WITH watched AS (FROM pos_transactions), {_INACTIVITY_ALERTS_BODY}"
)

CORRECTED_INACTIVITY_ALERTS = (
    f"WITH watched AS ({REFRESHED_TRANSACTIONS}), {_INACTIVITY_ALERTS_BODY}"
)

PURGED_PRODUCT_SALES = f"""
SELECT date, store_name AS store, product, count(*) AS line_count,
    sum(qty::DECIMAL(18, 2))::DOUBLE AS qty, sum(revenue::DECIMAL(18, 4))::DOUBLE AS revenue
FROM ({DEDUPLICATED_LINES}) GROUP BY ALL
"""

CLOSED_DAYS = """
WITH stamped AS (
    SELECT *, revenue::DECIMAL(18, 2) AS amount, date + INTERVAL 48 HOUR AS closing,
        loaded_at >= closing AS late, max(loaded_at) OVER () >= closing AS closed
    FROM loaded_lines)
SELECT date, store_name AS store, count(*) FILTER (NOT late) AS line_count,
    count(DISTINCT order_number) FILTER (NOT late AND NOT is_return) AS order_count,
    sum(if(late, 0, amount))::DOUBLE AS revenue, count(*) FILTER (late) AS late_lines,
    sum(if(late, amount, 0))::DOUBLE AS late_revenue, closed
FROM stamped GROUP BY ALL
"""
